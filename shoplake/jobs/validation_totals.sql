SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(sum(total_views) AS BIGINT) AS total_views,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       round(sum(total_revenue), 2) AS total_revenue
FROM gold
