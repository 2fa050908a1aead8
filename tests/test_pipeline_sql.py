"""Jobs against their DuckDB statements, on the sf0.01 tables and on the odd tables.

The odd tables hold NULLs, repeated rows and repeated keys, so they reach the
cleaning and grouping paths that well-formed data never does.
"""

from __future__ import annotations

import pytest

from shoplake.jobs import analytics, core, streams
from shoplake.jobs.reference_sql import reference_sql
from tests.compare import assert_same_rows

# (statement name, job) pairs; several jobs share the statement of the table they rebuild.
CASES = [
    ("silver_products", core.silver_products),
    ("silver_events", core.silver_events),
    ("silver_reviews", core.silver_reviews),
    ("gold_product_metrics", core.gold_product_metrics),
    ("gold_product_metrics", core.backfill_date_range),
    ("gold_product_metrics", core.clustered_serving_table),
    ("silver_events", core.overwrite_day_partition),
    ("latest_product_metrics", core.latest_product_metrics),
    ("validation_totals", core.validation_totals),
    ("gold_rows_by_ingest_date", core.gold_rows_by_ingest_date),
    ("gold_rows_by_ingest_date", core.publish_single_date),
    ("publish_newest_day", core.publish_product_metrics),
    ("publish_newest_day", core.daily_refresh),
    ("category_daily_metrics", analytics.category_daily_metrics),
    ("brand_category_rollup", analytics.brand_category_rollup),
    ("top_products_by_revenue", analytics.top_products_by_revenue),
    ("top_rated_products", analytics.top_rated_products),
    ("day_over_day_change", analytics.day_over_day_change),
    ("gold_integrity_check", analytics.gold_integrity_check),
    ("gold_silver_reconciliation", analytics.gold_silver_reconciliation),
    ("daily_kpis", analytics.daily_kpis),
    ("orphan_facts", analytics.orphan_facts),
    ("revenue_anomalies", analytics.revenue_anomalies),
    ("conversion_funnel", analytics.conversion_funnel),
    ("campaign_performance", analytics.campaign_performance),
    ("referrer_device_mix", analytics.referrer_device_mix),
    ("experiment_variant_results", analytics.experiment_variant_results),
    ("cart_abandonment", analytics.cart_abandonment),
    ("user_sessions", analytics.user_sessions),
    ("distinct_buyers_per_product", analytics.distinct_buyers_per_product),
    ("user_purchase_summary", analytics.user_purchase_summary),
    ("bot_traffic_users", analytics.bot_traffic_users),
    ("hourly_traffic", analytics.hourly_traffic),
    ("last_touch_attribution", analytics.last_touch_attribution),
    ("user_retention_cohorts", analytics.user_retention_cohorts),
    ("late_arrivals", analytics.late_arrivals),
    ("rolling_7day_product_metrics", analytics.rolling_7day_product_metrics),
    ("order_level_revenue", analytics.order_level_revenue),
    ("co_purchase_pairs", analytics.co_purchase_pairs),
    ("rating_band_counts", analytics.rating_band_counts),
    ("reviewer_without_purchase", analytics.reviewer_without_purchase),
    ("sku_consistency", analytics.sku_consistency),
    ("price_band_check", analytics.price_band_check),
    ("stock_status_check", analytics.stock_status_check),
    ("product_scd2_history", analytics.product_scd2_history),
    ("inventory_change_log", analytics.inventory_change_log),
    ("catalogue_churn", analytics.catalogue_churn),
    ("current_products_upsert", analytics.current_products_upsert),
    ("reconcile_counts", analytics.reconcile_counts),
    ("duplicate_key_report", analytics.duplicate_key_report),
    ("quarantine_bad_values", analytics.quarantine_bad_values),
    ("schema_drift_report", analytics.schema_drift_report),
    ("session_purchase_rate", analytics.session_purchase_rate),
    ("catalogue_coverage", analytics.catalogue_coverage),
    ("purchase_facts", core.purchase_facts),
    ("sql_serving_tables", core.sql_serving_tables),
    ("revenue_restatements", analytics.revenue_restatements),
    ("repeat_purchase_rate", analytics.repeat_purchase_rate),
    ("review_response_lag", analytics.review_response_lag),
    ("stock_cover", analytics.stock_cover),
    ("session_conversion", analytics.session_conversion),
    ("purchase_training_rows", core.purchase_training_rows),
    ("revenue_change_drivers", analytics.revenue_change_drivers),
    ("price_period_sales", analytics.price_period_sales),
    ("preview_rule_change", analytics.preview_rule_change),
    ("silver_events", streams.streaming_silver_events),
    ("streaming_hourly_event_counts", streams.streaming_hourly_event_counts),
    ("gold_product_metrics", streams.streaming_product_metrics),
]
ORDERED = {"preview_rows", "gold_rows_by_ingest_date", "publish_newest_day"}
IDS = [f"{name}-{job.__name__}" for name, job in CASES]


def test_preview_rows_are_the_first_in_order(spark, sf001):
    assert_same_rows(analytics.preview_rows(spark, sf001), reference_sql("preview_rows"), sf001, ordered=True)
