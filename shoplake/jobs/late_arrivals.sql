, g AS (SELECT ingest_date, CAST(ingest_date - CAST(event_ts_utc AS DATE) AS INTEGER) AS lag_days, count(*) AS events
        FROM silver_events GROUP BY ALL)
SELECT ingest_date, lag_days, CAST(events AS BIGINT) AS events, events / sum(events) OVER (PARTITION BY ingest_date) AS share FROM g
