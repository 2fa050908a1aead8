, totals AS (SELECT ingest_date, count(*) AS n FROM silver_events GROUP BY ALL),
u AS (
  SELECT ingest_date, user_id, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_products,
    CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views
  FROM silver_events WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT u.ingest_date, u.user_id, u.events, u.events / t.n AS share, u.distinct_products, u.views
FROM u JOIN totals t USING (ingest_date) WHERE u.events >= 0.002 * t.n
