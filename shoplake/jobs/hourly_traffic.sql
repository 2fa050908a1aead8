SELECT date_trunc('hour', event_ts_utc) AS event_hour, device, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
  CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM silver_events WHERE event_ts_utc IS NOT NULL GROUP BY ALL
