, days AS (SELECT ingest_date, row_number() OVER (ORDER BY ingest_date) AS di FROM (SELECT DISTINCT ingest_date FROM silver_products)),
x AS (
  SELECT p.*, d.di,
    lag(d.di) OVER w AS pdi,
    (lag(sku) OVER w IS DISTINCT FROM sku OR lag(name) OVER w IS DISTINCT FROM name OR lag(brand) OVER w IS DISTINCT FROM brand
     OR lag(category) OVER w IS DISTINCT FROM category OR lag(price) OVER w IS DISTINCT FROM price
     OR lag(currency) OVER w IS DISTINCT FROM currency OR lag(is_active) OVER w IS DISTINCT FROM is_active) AS changed
  FROM silver_products p JOIN days d USING (ingest_date)
  WINDOW w AS (PARTITION BY product_id ORDER BY ingest_date)
), v AS (
  SELECT *, sum(CASE WHEN pdi IS NULL OR di - pdi > 1 OR changed THEN 1 ELSE 0 END)
    OVER (PARTITION BY product_id ORDER BY ingest_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM x
)
SELECT product_id, CAST(version AS INTEGER) AS version, a.sku, a.name, a.brand, a.category, a.price, a.currency, a.is_active,
  valid_from, valid_to, valid_to = (SELECT max(ingest_date) FROM silver_products) AS is_current
FROM (
  SELECT product_id, version,
    arg_min({'sku': sku, 'name': name, 'brand': brand, 'category': category, 'price': price, 'currency': currency,
             'is_active': is_active}, ingest_date) AS a,
    min(ingest_date) AS valid_from, max(ingest_date) AS valid_to
  FROM v GROUP BY product_id, version
)
