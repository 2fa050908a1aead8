, x AS (
  SELECT p.ingest_date, p.product_id, p.category, p.price, c.base_price,
    CASE WHEN p.price IS NULL THEN 'no_price' WHEN c.base_price IS NULL THEN 'no_category'
         WHEN p.price < 0.7 * c.base_price OR p.price > 2.2 * c.base_price THEN 'out_of_band' END AS reason,
    p.price / c.base_price AS ratio
  FROM silver_products p LEFT JOIN category_prices c ON c.category = p.category
)
SELECT * FROM x WHERE reason IS NOT NULL
