SELECT ingest_date, CAST(count(*) AS BIGINT) AS row_count FROM gold
WHERE ingest_date = (SELECT max(ingest_date) FROM bronze_products) GROUP BY ingest_date
