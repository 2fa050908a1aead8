, rated AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS rated_reviews, avg(rating) AS avg_rating
  FROM silver_reviews WHERE rating IS NOT NULL GROUP BY product_id HAVING count(*) >= 20
), newest AS (
  SELECT product_id, name, category FROM (
    SELECT product_id, name, category, row_number() OVER (PARTITION BY product_id ORDER BY ingest_date DESC) AS rn
    FROM silver_products
  ) WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY r.avg_rating DESC, r.rated_reviews DESC, r.product_id ASC) AS INTEGER) AS rank,
       r.product_id, n.name, n.category, r.rated_reviews, r.avg_rating
FROM rated r LEFT JOIN newest n ON n.product_id = r.product_id
ORDER BY rank LIMIT 100
