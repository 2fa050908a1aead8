SELECT ingest_date, CAST(count(*) AS BIGINT) AS row_count FROM gold GROUP BY ingest_date ORDER BY ingest_date
