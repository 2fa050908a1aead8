, x AS (
  SELECT *, CASE WHEN brand IS NOT NULL AND category IS NOT NULL AND regexp_matches(substr(product_id, 2), '^[0-9]+$')
    THEN upper(substr(brand, 1, 3)) || '-' || upper(substr(category, 1, 3)) || '-' ||
         CASE WHEN length(ltrim(substr(product_id, 2), '0')) = 0 THEN '000000'
              WHEN length(ltrim(substr(product_id, 2), '0')) < 6 THEN lpad(ltrim(substr(product_id, 2), '0'), 6, '0')
              ELSE ltrim(substr(product_id, 2), '0') END
    END AS expected_sku
  FROM silver_products
)
SELECT ingest_date, product_id, sku, expected_sku FROM x
WHERE sku IS NULL OR expected_sku IS NULL OR sku <> expected_sku
