, as_ofs AS (
  SELECT DISTINCT ingest_date AS as_of FROM silver_events
  WHERE ingest_date <= (SELECT max(ingest_date) FROM silver_events) - 3
),
known AS (
  SELECT a.as_of, e.*, row_number() OVER (PARTITION BY a.as_of, e.event_id ORDER BY e.ingest_date DESC) AS copy
  FROM as_ofs a JOIN silver_events e ON e.ingest_date <= a.as_of AND e.ingest_date > a.as_of - 7
)
SELECT k.as_of, k.user_id, count(*) AS events,
  count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'add_to_cart') AS carts,
  count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
  sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS spend,
  CAST(k.as_of - max(ingest_date) AS INTEGER) AS idle_days,
  EXISTS (
    FROM silver_events n WHERE n.user_id = k.user_id AND n.event_type = 'purchase' AND n.ingest_date > k.as_of
      AND CAST(n.event_ts_utc AS DATE) > k.as_of AND CAST(n.event_ts_utc AS DATE) <= k.as_of + 3
  ) AS buys_next
FROM known k WHERE copy = 1 AND k.user_id IS NOT NULL
GROUP BY k.as_of, k.user_id
