, rating_sums AS (
  SELECT ingest_date, product_id, sum(rating) AS rs, count(rating) AS rn FROM silver_reviews GROUP BY ALL
)
SELECT g.ingest_date, g.category, CAST(count(*) AS BIGINT) AS products,
       CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       sum(total_revenue) AS total_revenue, CAST(sum(review_count) AS BIGINT) AS reviews,
       CASE WHEN sum(rn) > 0 THEN sum(rs) / sum(rn) END AS avg_rating
FROM gold g LEFT JOIN rating_sums r ON r.ingest_date = g.ingest_date AND r.product_id = g.product_id
GROUP BY g.ingest_date, g.category
