, buyers AS (
  SELECT user_id, product_id, min(event_ts_utc) AS bought FROM silver_events
  WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts_utc IS NOT NULL GROUP BY ALL
),
answers AS (
  SELECT b.product_id, (
    SELECT min(epoch_us(r.review_ts_utc)) FROM silver_reviews r
    WHERE r.user_id = b.user_id AND r.product_id = b.product_id AND r.review_ts_utc >= b.bought
  ) - epoch_us(b.bought) AS lag
  FROM buyers b
)
SELECT product_id, CAST(count(*) AS BIGINT) AS buyers, CAST(count(lag) AS BIGINT) AS reviewers,
  min(lag) / 86400000000 AS min_lag_days, avg(lag) / 86400000000 AS mean_lag_days
FROM answers GROUP BY product_id
