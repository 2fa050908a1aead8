, newest AS (SELECT max(ingest_date) AS d FROM silver_products),
sold AS (
  SELECT product_id, count(DISTINCT event_id) AS sold FROM silver_events, newest
  WHERE event_type = 'purchase' AND ingest_date BETWEEN d - 6 AND d GROUP BY product_id
)
SELECT p.product_id, p.name, p.inventory, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
  CASE WHEN s.sold > 0 AND p.inventory IS NOT NULL THEN greatest(p.inventory, 0) * 7.0 / s.sold END AS days_left
FROM silver_products p JOIN newest ON p.ingest_date = d LEFT JOIN sold s ON s.product_id = p.product_id
