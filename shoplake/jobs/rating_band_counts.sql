SELECT ingest_date, product_id,
  CASE WHEN rating >= 4 THEN 'positive' WHEN rating <= 2 THEN 'negative' ELSE 'neutral' END AS band,
  CAST(count(*) AS BIGINT) AS reviews
FROM silver_reviews GROUP BY ALL
