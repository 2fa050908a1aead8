, items AS (SELECT DISTINCT ingest_date, user_id, product_id FROM silver_events
            WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT ingest_date, user_id FROM items)),
support AS (SELECT product_id, count(*) AS s FROM items GROUP BY ALL),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
          FROM items a JOIN items b ON a.ingest_date = b.ingest_date AND a.user_id = b.user_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING count(*) >= 2)
SELECT product_a, product_b, CAST(baskets AS BIGINT) AS baskets, CAST(sa.s AS BIGINT) AS support_a, CAST(sb.s AS BIGINT) AS support_b,
  baskets * total.n / (sa.s * sb.s) AS lift
FROM pairs JOIN support sa ON sa.product_id = product_a JOIN support sb ON sb.product_id = product_b, total
