"""Product metrics: per-product aggregates of the fact tables joined to the catalogue.

Each fact table is scanned once and aggregated to one row per (day, product)
before it meets the catalogue, so the joins see at most one row per catalogue
product on either side and a hot product cannot skew them; partial aggregation
absorbs it map-side. No join strategy is forced: both sides grow with the
catalogue, and adaptive execution picks a broadcast only from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.contracts import DAY, GOLD_SCHEMA

PRODUCT = "product_id"


def is_event(event_type: str) -> Column:
    """Exact, case-sensitive event type test; NULL types never match."""
    return F.col("event_type") == F.lit(event_type)


def count_events(event_type: str) -> Column:
    return F.count_if(is_event(event_type))


def purchase_revenue(value: str = "order_value_usd") -> Column:
    """Sum of purchase values, NULL when no purchase has a value."""
    return F.sum(F.when(is_event("purchase"), F.col(value)))


def event_metrics(events: DataFrame, by: tuple[str, ...] = (DAY, PRODUCT)) -> DataFrame:
    """Views, purchase events and revenue per group, in one aggregate over events."""
    return events.where(F.col(PRODUCT).isNotNull()).groupBy(*by).agg(
        count_events("view").alias("total_views"),
        count_events("purchase").alias("total_orders"),
        purchase_revenue().alias("total_revenue"),
    )


def review_metrics(reviews: DataFrame, by: tuple[str, ...] = (DAY, PRODUCT)) -> DataFrame:
    """Mean of present ratings and number of reviews per group, in one aggregate."""
    return reviews.where(F.col(PRODUCT).isNotNull()).groupBy(*by).agg(
        F.avg("rating").alias("avg_rating"),
        F.count("*").alias("review_count"),
    )


def product_metrics(products: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per catalogue product and day with its five metrics.

    Facts whose product is missing from that day's catalogue are left out, and
    no metric is filled in: a product without events has NULL event metrics,
    one without reviews NULL review metrics.
    """
    keys = [DAY, PRODUCT]
    catalogue = products.select(DAY, PRODUCT, "name", "brand", "category")
    joined = catalogue.join(event_metrics(events), keys, "left").join(
        review_metrics(reviews), keys, "left"
    )
    return joined.select(*GOLD_SCHEMA.fieldNames())
