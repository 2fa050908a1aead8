, x AS (
  SELECT ingest_date, product_id, inventory, is_active,
    CASE WHEN inventory < 0 THEN 'negative_stock' WHEN inventory IS NULL OR is_active IS NULL THEN 'missing'
         WHEN is_active <> (inventory > 0) THEN 'mismatch' END AS issue
  FROM silver_products
)
SELECT * FROM x WHERE issue IS NOT NULL
