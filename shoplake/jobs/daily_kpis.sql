, ev AS (SELECT ingest_date, count(*) AS events, count(DISTINCT user_id) AS active_users,
           count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
           sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS revenue FROM silver_events GROUP BY ALL),
pr AS (SELECT ingest_date, count(*) AS n FROM silver_products GROUP BY ALL),
rv AS (SELECT ingest_date, count(*) AS n, avg(rating) AS mean_rating FROM silver_reviews GROUP BY ALL),
days AS (SELECT ingest_date FROM ev UNION SELECT ingest_date FROM pr UNION SELECT ingest_date FROM rv)
SELECT d.ingest_date, CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(active_users, 0) AS BIGINT) AS active_users,
  CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(purchases, 0) AS BIGINT) AS purchases, revenue,
  CAST(coalesce(pr.n, 0) AS BIGINT) AS catalogue_products, CAST(coalesce(rv.n, 0) AS BIGINT) AS reviews, mean_rating
FROM days d LEFT JOIN ev USING (ingest_date) LEFT JOIN pr USING (ingest_date) LEFT JOIN rv USING (ingest_date)
