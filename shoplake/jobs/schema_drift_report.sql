, counts AS (
  SELECT ingest_date, f AS field, count(v) AS n FROM (
    UNPIVOT (SELECT ingest_date, metadata.device AS device, metadata.browser AS browser, metadata.referrer AS referrer,
                    metadata.campaign AS campaign, metadata.experiment_variant AS experiment_variant, metadata.order_id AS order_id,
                    metadata.order_value_usd AS order_value_usd, metadata.coupon AS coupon FROM bronze_events)
    ON device, browser, referrer, campaign, experiment_variant, order_id, order_value_usd, coupon INTO NAME f VALUE v
  ) GROUP BY ALL
), days AS (SELECT DISTINCT ingest_date FROM bronze_events),
fields AS (SELECT unnest(['device', 'browser', 'referrer', 'campaign', 'experiment_variant', 'order_id', 'order_value_usd', 'coupon']) AS field),
grid AS (SELECT d.ingest_date, f.field, coalesce(c.n, 0) AS n FROM days d CROSS JOIN fields f
         LEFT JOIN counts c ON c.ingest_date = d.ingest_date AND c.field = f.field),
cmp AS (SELECT *, lag(n) OVER (PARTITION BY field ORDER BY ingest_date) AS pn FROM grid)
SELECT ingest_date, field, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, CAST(n AS BIGINT) AS rows_with_field,
  field <> 'coupon' AS known
FROM cmp WHERE pn IS NOT NULL AND (n > 0) <> (pn > 0)
