SELECT product_id, r.sku, r.name, r.brand, r.category, r.price, r.currency, r.inventory, r.is_active,
  r.last_updated_utc, first_seen, last_seen
FROM (
  SELECT product_id,
    arg_max({'sku': sku, 'name': name, 'brand': brand, 'category': category, 'price': price, 'currency': currency,
             'inventory': inventory, 'is_active': is_active, 'last_updated_utc': last_updated_utc}, ingest_date) AS r,
    min(ingest_date) AS first_seen, max(ingest_date) AS last_seen
  FROM silver_products GROUP BY product_id
)
