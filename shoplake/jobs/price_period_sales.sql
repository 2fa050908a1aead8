, priced AS (
  SELECT g.*, p.price, lag(p.price) OVER (PARTITION BY g.product_id ORDER BY g.ingest_date) AS before
  FROM gold g JOIN silver_products p ON p.ingest_date = g.ingest_date AND p.product_id = g.product_id
  WHERE p.price IS NOT NULL
),
starts AS (
  SELECT product_id, ingest_date AS first_day, price, before AS previous_price,
    lead(ingest_date) OVER (PARTITION BY product_id ORDER BY ingest_date) AS next_start
  FROM priced WHERE before IS NULL OR before <> price
)
SELECT s.product_id, s.first_day, max(d.ingest_date) AS last_day, s.price, s.previous_price, count(*) AS listed_days,
  CAST(coalesce(sum(d.total_views), 0) AS BIGINT) AS views, CAST(coalesce(sum(d.total_orders), 0) AS BIGINT) AS orders,
  sum(d.total_revenue) AS revenue
FROM starts s JOIN priced d
  ON d.product_id = s.product_id AND d.ingest_date >= s.first_day AND (s.next_start IS NULL OR d.ingest_date < s.next_start)
GROUP BY ALL
