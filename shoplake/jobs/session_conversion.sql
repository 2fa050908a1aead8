, ordered AS (
  SELECT *, epoch_us(event_ts_utc) - epoch_us(lag(event_ts_utc) OVER (PARTITION BY user_id ORDER BY event_ts_utc)) AS gap
  FROM silver_events WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL
), numbered AS (
  SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1800000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY event_ts_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM ordered
), sessions AS (
  SELECT CAST(min(event_ts_utc) AS DATE) AS session_date,
    first(device ORDER BY event_ts_utc, device) FILTER (WHERE device IS NOT NULL) AS device,
    bool_or(coalesce(event_type = 'purchase', false)) AS bought
  FROM numbered GROUP BY user_id, seq
)
SELECT session_date, device, CAST(count(*) AS BIGINT) AS sessions, CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS converted,
  count(*) FILTER (WHERE bought) / count(*) AS conversion
FROM sessions GROUP BY ALL
