, days AS (SELECT ingest_date, lag(ingest_date) OVER (ORDER BY ingest_date) AS prev FROM (SELECT DISTINCT ingest_date FROM silver_products)),
cur AS (SELECT p.ingest_date, p.product_id, p.price, d.prev FROM silver_products p JOIN days d USING (ingest_date) WHERE d.prev IS NOT NULL),
pre AS (SELECT d.ingest_date, p.product_id, p.price FROM days d JOIN silver_products p ON p.ingest_date = d.prev)
SELECT coalesce(c.ingest_date, p.ingest_date) AS ingest_date, coalesce(c.product_id, p.product_id) AS product_id,
  CASE WHEN p.product_id IS NULL THEN 'added' WHEN c.product_id IS NULL THEN 'removed' ELSE 'repriced' END AS status,
  p.price AS old_price, c.price AS new_price
FROM cur c FULL JOIN pre p ON p.ingest_date = c.ingest_date AND p.product_id = c.product_id
WHERE p.product_id IS NULL OR c.product_id IS NULL OR p.price IS DISTINCT FROM c.price
