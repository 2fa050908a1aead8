SELECT * FROM gold WHERE ingest_date = (SELECT max(ingest_date) FROM gold)
