, g AS (
  SELECT experiment_variant, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers,
    sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS revenue
  FROM silver_events WHERE experiment_variant IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT experiment_variant, users, buyers, buyers / users AS conversion, revenue, revenue / users AS revenue_per_user FROM g
