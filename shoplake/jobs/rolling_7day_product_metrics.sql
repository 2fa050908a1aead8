, d AS (SELECT * FROM event_metrics)
SELECT a.product_id, a.ingest_date, CAST(sum(b.total_views) AS BIGINT) AS views_7d, CAST(sum(b.total_orders) AS BIGINT) AS orders_7d,
  sum(b.total_revenue) AS revenue_7d
FROM d a JOIN d b ON b.product_id = a.product_id AND b.ingest_date BETWEEN a.ingest_date - 6 AND a.ingest_date
GROUP BY a.product_id, a.ingest_date
