, sold AS (
  SELECT e.ingest_date, p.category, e.device, e.referrer, e.campaign, e.order_value_usd
  FROM silver_events e LEFT JOIN silver_products p ON p.ingest_date = e.ingest_date AND p.product_id = e.product_id
  WHERE e.event_type = 'purchase'
),
sides AS (
  SELECT *, true AS own FROM sold
  UNION ALL SELECT * REPLACE (ingest_date + 1 AS ingest_date), false FROM sold
)
SELECT ingest_date,
  concat_ws('+', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(device) = 0 THEN 'device' END,
            CASE WHEN grouping(referrer) = 0 THEN 'referrer' END, CASE WHEN grouping(campaign) = 0 THEN 'campaign' END) AS sliced_by,
  category, device, referrer, campaign,
  count(*) FILTER (WHERE own) AS orders, count(*) FILTER (WHERE NOT own) AS previous_orders,
  coalesce(sum(order_value_usd) FILTER (WHERE own), 0) AS revenue,
  coalesce(sum(order_value_usd) FILTER (WHERE NOT own), 0) AS previous_revenue,
  round(coalesce(sum(order_value_usd) FILTER (WHERE own), 0) - coalesce(sum(order_value_usd) FILTER (WHERE NOT own), 0), 2) AS change
FROM sides
WHERE ingest_date IN (SELECT ingest_date FROM silver_events) AND ingest_date - 1 IN (SELECT ingest_date FROM silver_events)
GROUP BY ingest_date, CUBE (category, device, referrer, campaign)
