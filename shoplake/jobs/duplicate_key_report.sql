SELECT 'products' AS source, ingest_date, product_id AS record_id, CAST(count(*) AS BIGINT) AS copies,
  CAST(count(DISTINCT (sku, name, brand, category, price, currency, inventory, is_active, last_updated_utc)) AS BIGINT) AS versions,
  count(DISTINCT (sku, name, brand, category, price, currency, inventory, is_active, last_updated_utc)) > 1 AS conflicting
FROM bronze_products WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'events', ingest_date, event_id, CAST(count(*) AS BIGINT),
  CAST(count(DISTINCT (user_id, event_type, product_id, event_ts_utc, ingest_ts_utc, metadata)) AS BIGINT),
  count(DISTINCT (user_id, event_type, product_id, event_ts_utc, ingest_ts_utc, metadata)) > 1
FROM bronze_events WHERE event_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'reviews', ingest_date, review_id, CAST(count(*) AS BIGINT),
  CAST(count(DISTINCT (user_id, product_id, rating, review_text, review_ts_utc, ingest_ts_utc)) AS BIGINT),
  count(DISTINCT (user_id, product_id, rating, review_text, review_ts_utc, ingest_ts_utc)) > 1
FROM bronze_reviews WHERE review_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
