SELECT c.product_id, c.ingest_date, c.total_views, p.total_views AS prev_views,
       c.total_views - p.total_views AS views_change,
       c.total_orders, p.total_orders AS prev_orders, c.total_orders - p.total_orders AS orders_change,
       c.total_revenue, p.total_revenue AS prev_revenue, c.total_revenue - p.total_revenue AS revenue_change
FROM gold c LEFT JOIN gold p ON p.product_id = c.product_id AND p.ingest_date = c.ingest_date - 1
