SELECT product_id,
  CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS BIGINT) AS viewers,
  CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers,
  min(ingest_date) AS first_day, max(ingest_date) AS last_day
FROM silver_events WHERE product_id IS NOT NULL GROUP BY product_id
