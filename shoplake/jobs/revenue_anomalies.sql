, rev AS (
  SELECT p.category, e.ingest_date, sum(e.order_value_usd) AS r
  FROM silver_events e JOIN silver_products p ON p.ingest_date = e.ingest_date AND p.product_id = e.product_id
  WHERE e.event_type = 'purchase' GROUP BY ALL
), cats AS (SELECT DISTINCT category FROM silver_products),
days AS (SELECT DISTINCT ingest_date FROM silver_events),
grid AS (SELECT c.category, d.ingest_date, coalesce(rev.r, 0.0) AS revenue FROM cats c CROSS JOIN days d
         LEFT JOIN rev ON rev.category IS NOT DISTINCT FROM c.category AND rev.ingest_date = d.ingest_date),
stats AS (
  SELECT category, ingest_date, revenue,
    count(revenue) OVER w AS n, avg(revenue) OVER w AS m, stddev_pop(revenue) OVER w AS s
  FROM grid
  WINDOW w AS (PARTITION BY category ORDER BY ingest_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT category, ingest_date, revenue, m AS baseline_mean, s AS baseline_stddev, (revenue - m) / s AS z
FROM stats WHERE n >= 3 AND s > 0 AND abs(revenue - m) > 3 * s
