, shown AS (
  SELECT 'product_metrics_p' AS object_name, * FROM gold
  UNION ALL
  SELECT 'v_product_metrics_latest', * FROM gold WHERE ingest_date = (SELECT max(ingest_date) FROM gold)
)
SELECT object_name, ingest_date, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(total_views) AS BIGINT) AS total_views,
  CAST(sum(total_orders) AS BIGINT) AS total_orders, sum(total_revenue) AS total_revenue
FROM shown GROUP BY ALL
