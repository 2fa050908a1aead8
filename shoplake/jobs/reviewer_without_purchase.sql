SELECT r.ingest_date, r.review_id, r.user_id, r.product_id, r.rating FROM silver_reviews r
WHERE NOT EXISTS (
  SELECT 1 FROM silver_events e
  WHERE e.user_id = r.user_id AND e.product_id = r.product_id AND e.event_type = 'purchase'
    AND CASE WHEN e.event_ts_utc IS NOT NULL AND r.review_ts_utc IS NOT NULL THEN e.event_ts_utc <= r.review_ts_utc
             ELSE e.ingest_date <= r.ingest_date END
)
