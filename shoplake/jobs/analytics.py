"""Runnable analytics jobs over the cleaned tables.

Each job takes a Spark session and the folder of landed tables, cleans what
it needs with the silver rules (without writing) and returns its result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoplake.jobs.core import gold, silver
from shoplake.operators import (
    baskets,
    catalogue,
    clickstream,
    comparisons,
    graph,
    purchases,
    quality,
    reviews,
    rollups,
    sketches,
)
from shoplake.plans import current
from shoplake.session import new_workspace, prepare
from shoplake.sources.tables import read_bronze, read_table


def _events(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root, "events")


def _products(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root, "products")


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return silver(spark, root, "reviews")


def _bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    prepare(spark)
    return {s: read_bronze(spark, root, s) for s in ("products", "events", "reviews")}


# Gold-based roll-ups and rankings.


def category_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Product metrics rolled up to category and day."""
    return rollups.category_daily_metrics(gold(spark, root), _reviews(spark, root))


def brand_category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Views, orders and revenue by brand and category with subtotals per day."""
    return rollups.brand_category_rollup(gold(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue products per day and category."""
    return rollups.top_products_by_revenue(gold(spark, root))


def top_rated_products(spark: SparkSession, root: str) -> DataFrame:
    """The hundred best-rated products with at least 20 rated reviews."""
    return rollups.top_rated_products(_reviews(spark, root), _products(spark, root))


def day_over_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Change of each product's metrics against its previous calendar day."""
    return rollups.day_over_day_change(gold(spark, root))


def gold_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the gold table's laws per day and rule."""
    return quality.gold_integrity_check(gold(spark, root), _products(spark, root))


def gold_silver_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Silver fact totals against gold totals per day."""
    return quality.gold_silver_reconciliation(
        _events(spark, root), _reviews(spark, root), gold(spark, root)
    )


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Shop-wide totals per arrival day from cleaned rows."""
    return rollups.daily_kpis(_products(spark, root), _events(spark, root), _reviews(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned facts whose product is NULL or missing from that day's catalogue."""
    return quality.orphan_facts(_products(spark, root), _events(spark, root), _reviews(spark, root))


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Category-days whose revenue deviates by more than three deviations from the prior week."""
    return rollups.revenue_anomalies(_events(spark, root), _products(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate purchase-value quantiles per category and day."""
    return sketches.approx_order_value_quantiles(_events(spark, root), _products(spark, root))


# Clickstream.


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users per funnel stage per product and day, with conversion rates."""
    return clickstream.conversion_funnel(_events(spark, root))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Traffic, purchases, revenue and conversion per day and campaign."""
    return clickstream.campaign_performance(_events(spark, root))


def referrer_device_mix(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per referrer and device with subtotals per day."""
    return clickstream.referrer_device_mix(_events(spark, root))


def experiment_variant_results(spark: SparkSession, root: str) -> DataFrame:
    """Users, buyers, conversion and revenue per experiment variant."""
    return clickstream.experiment_variant_results(_events(spark, root))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Products added to the cart and not bought the same day, per user."""
    return clickstream.cart_abandonment(_events(spark, root))


def user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Users' events split into sessions at gaps over thirty minutes."""
    return clickstream.user_sessions(_events(spark, root))


def distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct viewers and buyers per product over all days."""
    return clickstream.distinct_buyers_per_product(_events(spark, root))


def user_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime purchase summary per user."""
    return clickstream.user_purchase_summary(_events(spark, root))


def bot_traffic_users(spark: SparkSession, root: str, threshold: float = 0.002) -> DataFrame:
    """Users with an implausible share of a day's events."""
    return clickstream.bot_traffic_users(_events(spark, root), threshold)


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC event hour and device."""
    return clickstream.hourly_traffic(_events(spark, root))


def last_touch_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to the latest referrer within 24 hours."""
    return clickstream.last_touch_attribution(_events(spark, root))


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-day cohort active on later days."""
    return clickstream.user_retention_cohorts(_events(spark, root))


def session_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions (thirty-minute gaps) that include a purchase, per day of session start."""
    return clickstream.session_purchase_rate(_events(spark, root))


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day, the share of catalogue products that were viewed and that were ordered."""
    return rollups.catalogue_coverage(gold(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Events per arrival day by lateness in days."""
    return rollups.late_arrivals(_events(spark, root))


def rolling_7day_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per product and day, metrics over the trailing seven days."""
    return rollups.rolling_7day_product_metrics(_events(spark, root))


def order_level_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Purchase events collapsed into orders per day."""
    return rollups.order_level_revenue(_events(spark, root))


def co_purchase_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Products bought together by a user on a day, with support and lift."""
    return baskets.co_purchase_pairs(_events(spark, root))


def approx_distinct_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users per product and day."""
    return sketches.approx_distinct_users(_events(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated daily and trailing seven-day active users."""
    return sketches.approx_daily_active_users(_events(spark, root))


def heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Most viewed products with approximate counts, in bounded memory."""
    return sketches.heavy_hitter_products(_events(spark, root))


def product_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of products over consecutive views by the same user."""
    return graph.product_pagerank(_events(spark, root))


def product_co_view_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of products viewed by the same user on the same day."""
    return graph.co_view_components(_events(spark, root))


# Reviews.


def rating_band_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per product, day and sentiment band."""
    return rollups.rating_band_counts(_reviews(spark, root))


def review_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent review terms per sentiment band."""
    return reviews.review_term_counts(_reviews(spark, root))


def duplicate_review_text(spark: SparkSession, root: str) -> DataFrame:
    """Users posting the same text in several reviews."""
    return reviews.duplicate_review_text(_reviews(spark, root))


def reviewer_without_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Reviews whose author had not bought the product before writing."""
    return reviews.reviewer_without_purchase(_reviews(spark, root), _events(spark, root))


def near_duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of nearly identical review texts."""
    return reviews.near_duplicate_reviews(_reviews(spark, root))


# Catalogue.


def sku_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows whose SKU differs from the derived one."""
    return catalogue.sku_consistency(_products(spark, root))


def price_band_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows priced outside their category's band."""
    return catalogue.price_band_check(_products(spark, root), read_table(spark, root, "category_prices"))


def stock_status_check(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows whose active flag disagrees with stock."""
    return catalogue.stock_status_check(_products(spark, root))


def product_scd2_history(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with validity intervals from daily snapshots."""
    return catalogue.product_scd2_history(_products(spark, root))


def inventory_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Inventory changes between consecutive snapshots of each product."""
    return catalogue.inventory_change_log(_products(spark, root))


def catalogue_churn(spark: SparkSession, root: str) -> DataFrame:
    """Products added, removed or repriced per day."""
    return catalogue.catalogue_churn(_products(spark, root))


def current_products_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current-products table after merging every day's catalogue.

    The folder ``target`` keeps the table's versions: a later call merges only
    the days that came since. Without one, all days are merged into a fresh folder.
    """
    prepare(spark)
    folder = target or new_workspace(spark, "current-products")
    merged = current.merge_days(spark, _products(spark, root), folder)
    if merged is None:
        return spark.createDataFrame([], catalogue_schema())
    return merged


def catalogue_schema() -> str:
    return (
        "product_id string, sku string, name string, brand string, category string, price double, "
        "currency string, inventory int, is_active boolean, last_updated_utc timestamp, "
        "first_seen date, last_seen date"
    )


# Landed-row checks.


def reconcile_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows landed, dropped for missing keys, removed as duplicates and kept, per source and day."""
    return quality.reconcile_counts(_bronze(spark, root))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed more than once a day and whether their copies agree."""
    return quality.duplicate_key_report(_bronze(spark, root))


def quarantine_bad_values(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows with values that fail their type, written to a quarantine table."""
    prepare(spark)
    table = f"{new_workspace(spark, 'quarantine')}/quarantine"
    quality.quarantine_bad_values(_bronze(spark, root)).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Event metadata fields appearing or vanishing between arrival days."""
    return quality.schema_drift_report(_bronze(spark, root)["events"])


def _cleaned(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A cleaned table by name: products, events, reviews or gold."""
    return gold(spark, root) if table == "gold" else silver(spark, root, table)


def profile_table(spark: SparkSession, root: str, table: str = "events") -> DataFrame:
    """Column profile of a cleaned table: products, events, reviews or gold."""
    return quality.profile_table(_cleaned(spark, root, table))


def preview_rows(spark: SparkSession, root: str, n: int = 10, table: str = "events") -> DataFrame:
    """First rows of a cleaned table by day and key: products, events, reviews or gold."""
    key = {"events": "event_id", "reviews": "review_id"}.get(table, "product_id")
    return quality.preview_rows(_cleaned(spark, root, table), ["ingest_date", key], n)


def partition_inventory(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Which tables and days exist, with rows; missing tables are reported."""
    prepare(spark)
    names = tables or ["bronze_products", "bronze_events", "bronze_reviews", "landing_lines", "missing_table"]
    return quality.partition_inventory(spark, {n: f"{root.rstrip('/')}/{n}.parquet" for n in names})


# Purchases in time.


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and revenue of each sales day as known on every later arrival day."""
    return purchases.revenue_restatements(_events(spark, root))


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of buyers per category and day who bought the same product again within seven days."""
    return purchases.repeat_purchase_rate(_events(spark, root), _products(spark, root))


def review_response_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a buyer's first purchase of a product to their first review of it, per product."""
    return purchases.review_response_lag(_events(spark, root), _reviews(spark, root))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days that each listed product's stock lasts at the rate of sale of the last seven days."""
    return purchases.stock_cover(_products(spark, root), _events(spark, root))


def session_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Share of sessions with a purchase, per day and device."""
    return clickstream.session_conversion(_events(spark, root))


# Comparisons.


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Revenue of each day against the day before, by every combination of category, device, referrer and campaign."""
    return comparisons.revenue_change_drivers(_events(spark, root), _products(spark, root))


def price_period_sales(spark: SparkSession, root: str) -> DataFrame:
    """Views, orders and revenue of each product at each price it had."""
    return comparisons.price_period_sales(_products(spark, root), _events(spark, root))


def preview_rule_change(
    spark: SparkSession, root: str, rule: Callable[[DataFrame], DataFrame] = comparisons.plain_event_types
) -> DataFrame:
    """Gold metrics that would change if ``rule`` rewrote the silver events; no table is touched."""
    return comparisons.metric_changes(_products(spark, root), _events(spark, root), rule)
