, days AS (SELECT DISTINCT ingest_date AS as_of FROM silver_events),
known AS (
  SELECT d.as_of, e.event_id, max_by(e.event_type, e.ingest_date) AS event_type, max(e.ingest_date) AS newest
  FROM days d JOIN silver_events e ON e.ingest_date <= d.as_of GROUP BY ALL
),
sold AS (
  SELECT k.as_of, CAST(e.event_ts_utc AS DATE) AS sales_date, e.order_value_usd
  FROM known k JOIN silver_events e ON e.event_id = k.event_id AND e.ingest_date = k.newest
  WHERE e.event_type = 'purchase' AND e.event_ts_utc IS NOT NULL
),
firsts AS (SELECT sales_date, min(as_of) AS first_day FROM sold GROUP BY ALL)
SELECT f.sales_date, d.as_of, CAST(count(s.as_of) AS BIGINT) AS purchases, sum(s.order_value_usd) AS revenue
FROM firsts f JOIN days d ON d.as_of >= f.first_day
LEFT JOIN sold s ON s.sales_date = f.sales_date AND s.as_of = d.as_of
GROUP BY ALL
