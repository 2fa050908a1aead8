, bought AS (
  SELECT * FROM silver_events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts_utc IS NOT NULL
),
marked AS (
  SELECT b.*, EXISTS (
    SELECT 1 FROM bought n WHERE n.user_id = b.user_id AND n.product_id = b.product_id AND n.event_id <> b.event_id
      AND n.event_ts_utc > b.event_ts_utc AND n.event_ts_utc <= b.event_ts_utc + INTERVAL 168 HOUR
  ) AS again
  FROM bought b
)
SELECT m.ingest_date, p.category, CAST(count(DISTINCT m.user_id) AS BIGINT) AS buyers,
  CAST(count(DISTINCT m.user_id) FILTER (WHERE again) AS BIGINT) AS repeat_buyers,
  count(DISTINCT m.user_id) FILTER (WHERE again) / count(DISTINCT m.user_id) AS repeat_rate
FROM marked m JOIN silver_products p ON p.ingest_date = m.ingest_date AND p.product_id = m.product_id
GROUP BY ALL
