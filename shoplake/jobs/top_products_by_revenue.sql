SELECT ingest_date, category, CAST(rnk AS INTEGER) AS rank, product_id, name, total_revenue, total_orders FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_date, category ORDER BY total_revenue DESC, product_id ASC) AS rnk
  FROM gold WHERE total_revenue IS NOT NULL
) WHERE rnk <= 10
