, g AS (
  SELECT ingest_date, campaign, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
    CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
    sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM silver_events GROUP BY ALL
)
SELECT *, CASE WHEN views <> 0 THEN purchases / views END AS conversion FROM g
