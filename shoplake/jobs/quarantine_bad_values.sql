, checks AS (
  SELECT 'products' AS source, b.ingest_date, b.product_id AS record_id, [
    CASE WHEN b.inventory IS NOT NULL AND n.inventory IS NULL THEN {'f': 'inventory', 'v': b.inventory} END,
    CASE WHEN b.is_active IS NOT NULL AND n.is_active IS NULL THEN {'f': 'is_active', 'v': b.is_active} END,
    CASE WHEN b.last_updated_utc IS NOT NULL AND n.last_updated_utc IS NULL THEN {'f': 'last_updated_utc', 'v': b.last_updated_utc} END,
    CASE WHEN b.price IS NOT NULL AND n.price IS NULL THEN {'f': 'price', 'v': b.price} END
  ] AS bad
  FROM bronze_products b, LATERAL (
    SELECT
      CASE WHEN regexp_matches(b.price, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(b.price) AS DOUBLE) END AS price,
      CASE WHEN regexp_matches(b.inventory, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trunc(TRY_CAST(trim(b.inventory) AS DOUBLE)) AS INTEGER) END AS inventory,
      CASE WHEN lower(trim(b.is_active)) IN ('true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0') THEN true END AS is_active,
      CASE WHEN regexp_matches(b.last_updated_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(b.last_updated_utc AS TIMESTAMPTZ) END AS last_updated_utc
  ) n
  UNION ALL
  SELECT 'events', b.ingest_date, b.event_id, [
    CASE WHEN b.event_ts_utc IS NOT NULL AND n.ets IS NULL THEN {'f': 'event_ts_utc', 'v': b.event_ts_utc} END,
    CASE WHEN b.ingest_ts_utc IS NOT NULL AND n.its IS NULL THEN {'f': 'ingest_ts_utc', 'v': b.ingest_ts_utc} END,
    CASE WHEN b.metadata.order_value_usd IS NOT NULL AND n.v IS NULL THEN {'f': 'order_value_usd', 'v': b.metadata.order_value_usd} END
  ]
  FROM bronze_events b, LATERAL (
    SELECT
      CASE WHEN regexp_matches(b.event_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(b.event_ts_utc AS TIMESTAMPTZ) END AS ets,
      CASE WHEN regexp_matches(b.ingest_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(b.ingest_ts_utc AS TIMESTAMPTZ) END AS its,
      CASE WHEN regexp_matches(b.metadata.order_value_usd, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(b.metadata.order_value_usd) AS DOUBLE) END AS v
  ) n
  UNION ALL
  SELECT 'reviews', b.ingest_date, b.review_id, [
    CASE WHEN b.ingest_ts_utc IS NOT NULL AND n.its IS NULL THEN {'f': 'ingest_ts_utc', 'v': b.ingest_ts_utc} END,
    CASE WHEN b.rating IS NOT NULL AND n.r IS NULL THEN {'f': 'rating', 'v': b.rating} END,
    CASE WHEN b.review_ts_utc IS NOT NULL AND n.rts IS NULL THEN {'f': 'review_ts_utc', 'v': b.review_ts_utc} END
  ]
  FROM bronze_reviews b, LATERAL (
    SELECT
      CASE WHEN regexp_matches(b.ingest_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(b.ingest_ts_utc AS TIMESTAMPTZ) END AS its,
      CASE WHEN regexp_matches(b.rating, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') THEN TRY_CAST(trim(b.rating) AS DOUBLE) END AS r,
      CASE WHEN regexp_matches(b.review_ts_utc, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$') THEN TRY_CAST(b.review_ts_utc AS TIMESTAMPTZ) END AS rts
  ) n
), kept AS (SELECT source, ingest_date, record_id, list_filter(bad, lambda x: x IS NOT NULL) AS bad FROM checks)
SELECT source, ingest_date, record_id, list_transform(bad, lambda x: x.f) AS bad_fields, list_transform(bad, lambda x: x.v) AS bad_values
FROM kept WHERE len(bad) > 0
