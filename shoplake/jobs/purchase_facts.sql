, bought AS (
  SELECT *, coalesce(CAST(event_ts_utc AS DATE), ingest_date) AS purchase_date
  FROM silver_events WHERE event_type = 'purchase'
)
SELECT b.ingest_date, b.event_id, b.purchase_date, b.user_id, b.product_id, b.order_id, b.order_value_usd,
  p.ingest_date AS catalogue_date, p.name, p.brand, p.category, p.price
FROM bought b ASOF LEFT JOIN silver_products p ON b.product_id = p.product_id AND b.purchase_date >= p.ingest_date
