, ordered AS (
  SELECT *, epoch_us(event_ts_utc) - epoch_us(lag(event_ts_utc) OVER (PARTITION BY user_id ORDER BY event_ts_utc)) AS gap
  FROM silver_events WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM ordered
)
, sessions AS (
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, min(event_ts_utc) AS session_start, max(event_ts_utc) AS session_end,
  CAST(count(*) AS BIGINT) AS events, CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
  CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases,
  CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM numbered GROUP BY user_id, seq
)
SELECT CAST(session_start AS DATE) AS session_day, CAST(count(*) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE purchases > 0) AS BIGINT) AS buying_sessions,
  count(*) FILTER (WHERE purchases > 0) / count(*) AS purchase_rate, avg(events) AS mean_events
FROM sessions GROUP BY ALL
