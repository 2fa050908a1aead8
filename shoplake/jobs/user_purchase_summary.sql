SELECT user_id, CAST(count(*) AS BIGINT) AS purchases, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
  sum(order_value_usd) AS revenue, min(event_ts_utc) AS first_purchase_ts, max(event_ts_utc) AS last_purchase_ts,
  CAST(count(DISTINCT ingest_date) AS BIGINT) AS active_days
FROM silver_events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
