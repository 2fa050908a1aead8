, x AS (
  SELECT product_id, ingest_date, lag(ingest_date) OVER w AS prev_date, lag(inventory) OVER w AS prev_inventory, inventory
  FROM silver_products WINDOW w AS (PARTITION BY product_id ORDER BY ingest_date)
)
SELECT product_id, ingest_date, prev_date, prev_inventory, inventory, inventory - prev_inventory AS delta,
  coalesce(prev_inventory > 0 AND inventory <= 0, false) AS went_out_of_stock
FROM x WHERE prev_date IS NOT NULL AND inventory IS DISTINCT FROM prev_inventory
