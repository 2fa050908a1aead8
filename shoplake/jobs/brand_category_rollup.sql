SELECT ingest_date,
       CASE grouping(brand, category) WHEN 0 THEN 'brand_category' WHEN 1 THEN 'brand' ELSE 'total' END AS level,
       brand, category, CAST(count(*) AS BIGINT) AS products,
       CAST(sum(total_views) AS BIGINT) AS total_views, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       sum(total_revenue) AS total_revenue
FROM gold
GROUP BY GROUPING SETS ((ingest_date, brand, category), (ingest_date, brand), (ingest_date))
