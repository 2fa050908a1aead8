, ev AS (SELECT ingest_date, count(*) FILTER (WHERE event_type = 'view') AS sv, count(*) FILTER (WHERE event_type = 'purchase') AS so FROM silver_events GROUP BY ALL),
rv AS (SELECT ingest_date, count(*) AS sr FROM silver_reviews GROUP BY ALL),
gd AS (SELECT ingest_date, sum(total_views) AS gv, sum(total_orders) AS go, sum(review_count) AS gr FROM gold GROUP BY ALL),
days AS (SELECT ingest_date FROM ev UNION SELECT ingest_date FROM rv)
SELECT d.ingest_date,
  CAST(coalesce(sv, 0) AS BIGINT) AS silver_views, CAST(coalesce(gv, 0) AS BIGINT) AS gold_views,
  CAST(coalesce(sv, 0) - coalesce(gv, 0) AS BIGINT) AS lost_views,
  CAST(coalesce(so, 0) AS BIGINT) AS silver_orders, CAST(coalesce(go, 0) AS BIGINT) AS gold_orders,
  CAST(coalesce(so, 0) - coalesce(go, 0) AS BIGINT) AS lost_orders,
  CAST(coalesce(sr, 0) AS BIGINT) AS silver_reviews, CAST(coalesce(gr, 0) AS BIGINT) AS gold_reviews,
  CAST(coalesce(sr, 0) - coalesce(gr, 0) AS BIGINT) AS lost_reviews
FROM days d LEFT JOIN ev USING (ingest_date) LEFT JOIN rv USING (ingest_date) LEFT JOIN gd USING (ingest_date)
