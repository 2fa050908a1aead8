SELECT ingest_date,
  CASE grouping(referrer, device) WHEN 0 THEN 'both' WHEN 1 THEN 'referrer' WHEN 2 THEN 'device' ELSE 'total' END AS level,
  referrer, device, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM silver_events
GROUP BY GROUPING SETS ((ingest_date, referrer, device), (ingest_date, referrer), (ingest_date, device), (ingest_date))
