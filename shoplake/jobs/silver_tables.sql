-- Silver and gold tables stated in DuckDB SQL over the landed tables
-- bronze_products, bronze_events and bronze_reviews. Query files that build on
-- them are appended after these common table expressions.
WITH
num_products AS (
  SELECT
    product_id, sku, name, brand, category,
    CASE WHEN regexp_matches(price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    currency,
    CASE WHEN regexp_matches(inventory, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trunc(TRY_CAST(trim(inventory) AS DOUBLE)) AS INTEGER) END AS inventory,
    CASE WHEN lower(trim(is_active)) IN ('true', 't', 'yes', 'y', '1') THEN true
         WHEN lower(trim(is_active)) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active,
    CASE WHEN regexp_matches(last_updated_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(last_updated_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS last_updated_utc,
    ingest_date
  FROM bronze_products
  WHERE product_id IS NOT NULL
),
silver_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ingest_date, product_id
      ORDER BY last_updated_utc DESC NULLS LAST, sku DESC NULLS LAST, name DESC NULLS LAST,
               brand DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST,
               currency DESC NULLS LAST, inventory DESC NULLS LAST, is_active DESC NULLS LAST
    ) AS rn
    FROM num_products
  ) WHERE rn = 1
),
num_events AS (
  SELECT
    event_id,
    CASE WHEN regexp_matches(event_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(event_ts_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_ts_utc,
    event_type,
    CASE WHEN regexp_matches(ingest_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(ingest_ts_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ingest_ts_utc,
    product_id, user_id,
    metadata.browser AS browser,
    metadata.campaign AS campaign,
    metadata.device AS device,
    metadata.experiment_variant AS experiment_variant,
    metadata.order_id AS order_id,
    CASE WHEN regexp_matches(metadata.order_value_usd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trim(metadata.order_value_usd) AS DOUBLE) END AS order_value_usd,
    metadata.referrer AS referrer,
    ingest_date
  FROM bronze_events
  WHERE event_id IS NOT NULL
),
silver_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ingest_date, event_id
      ORDER BY ingest_ts_utc DESC NULLS LAST, event_ts_utc DESC NULLS LAST,
               event_type DESC NULLS LAST, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
               browser DESC NULLS LAST, campaign DESC NULLS LAST, device DESC NULLS LAST,
               experiment_variant DESC NULLS LAST, order_id DESC NULLS LAST,
               order_value_usd DESC NULLS LAST, referrer DESC NULLS LAST
    ) AS rn
    FROM num_events
  ) WHERE rn = 1
),
num_reviews AS (
  SELECT
    review_id, product_id, user_id,
    CASE WHEN regexp_matches(rating, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
         THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating,
    review_text,
    CASE WHEN regexp_matches(review_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(review_ts_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS review_ts_utc,
    CASE WHEN regexp_matches(ingest_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
         THEN TRY_CAST(ingest_ts_utc AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ingest_ts_utc,
    ingest_date
  FROM bronze_reviews
  WHERE review_id IS NOT NULL AND product_id IS NOT NULL
),
silver_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY ingest_date, review_id
      ORDER BY ingest_ts_utc DESC NULLS LAST, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
               rating DESC NULLS LAST, review_text DESC NULLS LAST, review_ts_utc DESC NULLS LAST
    ) AS rn
    FROM num_reviews
  ) WHERE rn = 1
),
event_metrics AS (
  SELECT ingest_date, product_id,
         CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS total_views,
         CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS total_orders,
         sum(order_value_usd) FILTER (WHERE event_type = 'purchase') AS total_revenue
  FROM silver_events WHERE product_id IS NOT NULL
  GROUP BY ingest_date, product_id
),
review_metrics AS (
  SELECT ingest_date, product_id, avg(rating) AS avg_rating,
         CAST(count(*) AS BIGINT) AS review_count
  FROM silver_reviews
  GROUP BY ingest_date, product_id
),
gold AS (
  SELECT p.product_id, p.name, p.brand, p.category,
         e.total_views, e.total_orders, e.total_revenue,
         r.avg_rating, r.review_count, p.ingest_date
  FROM silver_products p
  LEFT JOIN event_metrics e ON e.ingest_date = p.ingest_date AND e.product_id = p.product_id
  LEFT JOIN review_metrics r ON r.ingest_date = p.ingest_date AND r.product_id = p.product_id
)
