, retyped AS (
  SELECT * REPLACE (translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type)
  FROM silver_events
),
changed AS (
  SELECT ingest_date, product_id, count(*) FILTER (WHERE event_type = 'view') AS total_views,
    count(*) FILTER (WHERE event_type = 'purchase') AS total_orders,
    sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS total_revenue
  FROM retyped GROUP BY ALL
),
pairs AS (
  SELECT g.ingest_date, g.product_id, 'total_views' AS metric, g.total_views::DOUBLE AS before, c.total_views::DOUBLE AS after
  FROM gold g LEFT JOIN changed c USING (ingest_date, product_id)
  UNION ALL SELECT g.ingest_date, g.product_id, 'total_orders', g.total_orders, c.total_orders
  FROM gold g LEFT JOIN changed c USING (ingest_date, product_id)
  UNION ALL SELECT g.ingest_date, g.product_id, 'total_revenue', g.total_revenue, c.total_revenue
  FROM gold g LEFT JOIN changed c USING (ingest_date, product_id)
)
SELECT * FROM pairs WHERE before IS DISTINCT FROM after AND coalesce(abs(before - after) >= 0.005, true)
