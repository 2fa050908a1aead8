SELECT date_trunc('hour', event_ts_utc) AS window_start, product_id, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases
FROM silver_events WHERE event_ts_utc IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
