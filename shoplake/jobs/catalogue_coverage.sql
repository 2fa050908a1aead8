, g AS (
  SELECT ingest_date, CAST(count(*) AS BIGINT) AS catalogue_products,
    CAST(count(*) FILTER (WHERE total_views > 0) AS BIGINT) AS viewed_products,
    CAST(count(*) FILTER (WHERE total_orders > 0) AS BIGINT) AS ordered_products
  FROM gold GROUP BY ingest_date
)
SELECT *, viewed_products / catalogue_products AS viewed_share, ordered_products / catalogue_products AS ordered_share FROM g
