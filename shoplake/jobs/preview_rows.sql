SELECT * FROM silver_events ORDER BY ingest_date, event_id LIMIT 10
