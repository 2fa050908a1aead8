, src AS (
  SELECT 'products' AS source, ingest_date, product_id AS k, product_id IS NOT NULL AS ok FROM bronze_products
  UNION ALL SELECT 'events', ingest_date, event_id, event_id IS NOT NULL FROM bronze_events
  UNION ALL SELECT 'reviews', ingest_date, review_id, review_id IS NOT NULL AND product_id IS NOT NULL FROM bronze_reviews
)
SELECT source, ingest_date, CAST(count(*) AS BIGINT) AS raw_rows,
  CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS null_key_rows,
  CAST(count(*) FILTER (WHERE ok) - count(DISTINCT k) FILTER (WHERE ok) AS BIGINT) AS duplicate_rows,
  CAST(count(DISTINCT k) FILTER (WHERE ok) AS BIGINT) AS clean_rows
FROM src GROUP BY ALL
