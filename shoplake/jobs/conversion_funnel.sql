, g AS (
  SELECT ingest_date, product_id,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS BIGINT) AS viewers,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS carters,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'checkout_start') AS BIGINT) AS checkouts,
    CAST(count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS buyers
  FROM silver_events
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_type IN ('view', 'add_to_cart', 'checkout_start', 'purchase')
  GROUP BY ALL
)
SELECT *, CASE WHEN viewers <> 0 THEN carters / viewers END AS cart_rate,
  CASE WHEN carters <> 0 THEN checkouts / carters END AS checkout_rate,
  CASE WHEN checkouts <> 0 THEN buyers / checkouts END AS purchase_rate
FROM g
