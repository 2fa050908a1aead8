SELECT 'events' AS source, e.ingest_date, e.product_id, CAST(count(*) AS BIGINT) AS fact_rows
FROM silver_events e WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.ingest_date = e.ingest_date AND p.product_id = e.product_id)
GROUP BY ALL
UNION ALL
SELECT 'reviews', r.ingest_date, r.product_id, CAST(count(*) AS BIGINT)
FROM silver_reviews r WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.ingest_date = r.ingest_date AND p.product_id = r.product_id)
GROUP BY ALL
