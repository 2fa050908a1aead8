, timed AS (SELECT row_number() OVER () AS rid, * FROM silver_events WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL),
purchases AS (SELECT * FROM timed WHERE event_type = 'purchase'),
touch_time AS (
  SELECT p.rid, max(t.event_ts_utc) AS tt FROM purchases p JOIN timed t
    ON t.user_id = p.user_id AND t.referrer IS NOT NULL
   AND t.event_ts_utc <= p.event_ts_utc AND t.event_ts_utc >= p.event_ts_utc - INTERVAL 24 HOURS
  GROUP BY p.rid
), touch AS (
  SELECT tt.rid, max(t.referrer) AS channel FROM touch_time tt JOIN purchases p ON p.rid = tt.rid
    JOIN timed t ON t.user_id = p.user_id AND t.referrer IS NOT NULL AND t.event_ts_utc = tt.tt
  GROUP BY tt.rid
)
SELECT p.ingest_date, coalesce(touch.channel, 'unattributed') AS channel, CAST(count(*) AS BIGINT) AS purchases,
  sum(p.order_value_usd) AS revenue
FROM purchases p LEFT JOIN touch ON touch.rid = p.rid GROUP BY ALL
