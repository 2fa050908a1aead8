SELECT ingest_date, order_id, CAST(count(*) AS BIGINT) AS purchase_events, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
  sum(order_value_usd) AS order_value, min(event_ts_utc) AS first_event_ts
FROM silver_events WHERE event_type = 'purchase' AND order_id IS NOT NULL GROUP BY ALL
