SELECT ingest_date, user_id, product_id,
  CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS adds,
  CAST(count(*) FILTER (WHERE event_type = 'remove_from_cart') AS BIGINT) AS removes,
  max(event_ts_utc) FILTER (WHERE event_type = 'add_to_cart') AS last_add_ts
FROM silver_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
HAVING count(*) FILTER (WHERE event_type = 'add_to_cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
