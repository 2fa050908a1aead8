"""What changed and where: revenue between days, sales between prices, metrics between rules."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import PRODUCT, event_metrics, is_event

SLICES = ("category", "device", "referrer", "campaign")
HALF_A_CENT = 0.005


def revenue_change_drivers(events: DataFrame, products: DataFrame) -> DataFrame:
    """Purchases and revenue of each day against the day before, by every combination of four columns.

    ``sliced_by`` names the columns of a row's combination. The others are NULL in it, while a
    NULL in a named column is a group of its own. Days whose previous calendar day has no
    events are left out.
    """
    arrived = events.select(F.collect_set(DAY)).scalar()
    # Few rows for each product remain before the catalogue is joined and the 16 groupings multiply them.
    sold = events.where(is_event("purchase")).groupBy(DAY, PRODUCT, *SLICES[1:]).agg(
        F.count("*").alias("_orders"), F.sum("order_value_usd").alias("_revenue")
    )
    sold = sold.join(products.select(DAY, PRODUCT, "category"), [DAY, PRODUCT], "left").groupBy(DAY, *SLICES).agg(
        F.sum("_orders").alias("_orders"), F.sum("_revenue").alias("_revenue")
    )
    # Each day's sales count once for the day itself and once as the next day's previous ones.
    sides = F.array(F.struct(F.col(DAY).alias("_day"), F.lit(True).alias("_own")), F.struct(F.date_add(DAY, 1).alias("_day"), F.lit(False).alias("_own")))
    compared = sold.select("*", F.inline(sides)).drop(DAY).withColumnRenamed("_day", DAY)
    compared = compared.where(F.array_contains(arrived, F.col(DAY)) & F.array_contains(arrived, F.date_sub(DAY, 1)))

    def total(column: str, own: Column) -> Column:
        return F.coalesce(F.sum(F.when(own, F.col(column))), F.lit(0))

    own = F.col("_own")
    subsets = [[DAY, *chosen] for size in range(len(SLICES) + 1) for chosen in combinations(SLICES, size)]
    totals = compared.groupingSets(subsets, DAY, *SLICES).agg(
        F.concat_ws("+", *(F.when(F.grouping(c) == 0, F.lit(c)) for c in SLICES)).alias("sliced_by"),
        total("_orders", own).alias("orders"),
        total("_orders", ~own).alias("previous_orders"),
        total("_revenue", own).alias("revenue"),
        total("_revenue", ~own).alias("previous_revenue"),
    )
    change = F.round(F.col("revenue") - F.col("previous_revenue"), 2).alias("change")
    return totals.select(DAY, "sliced_by", *SLICES, "orders", "previous_orders", "revenue", "previous_revenue", change)


def price_period_sales(products: DataFrame, events: DataFrame) -> DataFrame:
    """Each product's sales in every period during which its price stayed the same.

    Days on which a product isn't listed, or has no price, neither end nor split a period.
    A product that returns to an old price starts a new one.
    """
    priced = products.where(F.col("price").isNotNull()).select(DAY, PRODUCT, "price")
    by_day = Window.partitionBy(PRODUCT).orderBy(DAY)
    before = F.lag("price").over(by_day)
    days = priced.join(event_metrics(events), [DAY, PRODUCT], "left").withColumn("_before", before)
    starts = F.col("_before").isNull() | (F.col("_before") != F.col("price"))
    periods = days.withColumn("_period", F.count_if(starts).over(by_day)).groupBy(PRODUCT, "_period").agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        F.min_by("price", DAY).alias("price"),
        F.min_by("_before", DAY).alias("previous_price"),
        F.count("*").alias("listed_days"),
        F.coalesce(F.sum("total_views"), F.lit(0)).alias("views"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("orders"),
        F.sum("total_revenue").alias("revenue"),
    )
    return periods.drop("_period")


def plain_event_types(events: DataFrame) -> DataFrame:
    """Events whose type has no spaces around it and its letters A to Z in lower case."""
    return events.withColumn("event_type", F.translate(F.trim("event_type"), ascii_uppercase, ascii_lowercase))


def metric_changes(products: DataFrame, events: DataFrame, rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Event metrics of catalogue products that differ once ``rule`` has rewritten the events.

    One row for each changed metric of a product and day. NULL differs from every number;
    revenues less than half a cent apart are the same.
    """
    metrics = ("total_views", "total_orders", "total_revenue")
    keys = [DAY, PRODUCT]
    listed = products.select(*keys)
    for side, rows in (("before", events), ("after", rule(events))):
        named = event_metrics(rows).select(*keys, F.struct(*(F.col(m).cast("double").alias(m) for m in metrics)).alias(side))
        listed = listed.join(named, keys, "left")
    pairs = F.array(*(F.struct(F.lit(m).alias("metric"), F.col("before")[m].alias("before"), F.col("after")[m].alias("after")) for m in metrics))
    differs = F.abs(F.col("before") - F.col("after")) >= HALF_A_CENT
    return listed.select(*keys, F.inline(pairs)).where(F.coalesce(differs, F.col("before").isNull() != F.col("after").isNull()))
