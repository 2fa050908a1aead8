, per_day AS (
  SELECT ingest_date,
    CAST(count(*) - count(DISTINCT product_id) AS BIGINT) AS key_unique,
    CAST(count(*) AS BIGINT) AS gold_rows,
    CAST(count(*) FILTER (WHERE (total_views IS NULL) <> (total_orders IS NULL)) AS BIGINT) AS event_metrics_consistent,
    CAST(count(*) FILTER (WHERE total_revenue IS NOT NULL AND (total_orders IS NULL OR total_orders = 0)) AS BIGINT) AS revenue_without_orders,
    CAST(count(*) FILTER (WHERE total_views < 0 OR total_orders < 0 OR total_revenue < 0 OR review_count < 0) AS BIGINT) AS negative_metric,
    CAST(count(*) FILTER (WHERE avg_rating < 1 OR avg_rating > 5) AS BIGINT) AS rating_out_of_range
  FROM gold GROUP BY ingest_date
), cat AS (SELECT ingest_date, count(*) AS n FROM silver_products GROUP BY ingest_date),
long AS (
  SELECT d.ingest_date, 'key_unique' AS rule, key_unique AS violations FROM per_day d
  UNION ALL SELECT d.ingest_date, 'matches_catalogue', CAST(abs(d.gold_rows - coalesce(c.n, 0)) AS BIGINT) FROM per_day d LEFT JOIN cat c USING (ingest_date)
  UNION ALL SELECT ingest_date, 'event_metrics_consistent', event_metrics_consistent FROM per_day
  UNION ALL SELECT ingest_date, 'revenue_without_orders', revenue_without_orders FROM per_day
  UNION ALL SELECT ingest_date, 'negative_metric', negative_metric FROM per_day
  UNION ALL SELECT ingest_date, 'rating_out_of_range', rating_out_of_range FROM per_day
)
SELECT ingest_date, rule, violations, violations = 0 AS passed FROM long
