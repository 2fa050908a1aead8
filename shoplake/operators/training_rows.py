"""Training rows for purchase forecasts: what was known about a user on a day, and what came next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.clickstream import USER
from shoplake.operators.metrics import count_events, is_event, purchase_revenue


def purchase_training_rows(events: DataFrame, back: int = 7, ahead: int = 3) -> DataFrame:
    """One row per day and user seen in the ``back`` days up to it, and whether they bought in the ``ahead`` days after it.

    Rows cover the arrival days that lie at least ``ahead`` days before the newest. An event
    that arrived on several days counts by its newest copy as of each day, so later
    arrivals never change what was known. A purchase counts as next only if it
    also arrived after the day.
    """
    days = events.select(F.col(DAY).alias("as_of")).distinct()
    as_ofs = days.where(F.col("as_of") <= F.date_sub(days.select(F.max("as_of")).scalar(), ahead))

    # A copy is what is known from its arrival until the next copy arrives or the window has passed.
    next_copy = F.lead(DAY).over(Window.partitionBy("event_id").orderBy(DAY))
    until = F.least(F.date_add(DAY, back - 1), F.date_sub(next_copy, 1))
    # Equal spans of a user are summed before they are spread over their days.
    spans = events.withColumn("_until", until).where(F.col(USER).isNotNull()).groupBy(USER, DAY, "_until").agg(
        F.count("*").alias("events"),
        count_events("view").alias("views"),
        count_events("add_to_cart").alias("carts"),
        count_events("purchase").alias("purchases"),
        purchase_revenue().alias("spend"),
    )
    known = spans.withColumn("as_of", F.explode(F.sequence(DAY, "_until"))).drop("_until")

    bought = events.where(is_event("purchase") & F.col(USER).isNotNull())
    bought = bought.select(USER, F.to_date("event_ts_utc").alias("_on"), F.date_sub(DAY, 1).alias("_unseen")).distinct()
    first, last = F.date_sub("_on", ahead), F.least(F.date_sub("_on", 1), "_unseen")
    coming = bought.where(first <= last).select(USER, F.explode(F.sequence(first, last)).alias("as_of"), F.lit(True).alias("_buys"))

    users = known.unionByName(coming, allowMissingColumns=True).groupBy("as_of", USER).agg(
        *(F.sum(c).alias(c) for c in ("events", "views", "carts", "purchases", "spend")),
        F.date_diff("as_of", F.max(DAY)).alias("idle_days"),
        F.coalesce(F.bool_or("_buys"), F.lit(False)).alias("buys_next"),
    )
    return users.where(F.col("events").isNotNull()).join(as_ofs, "as_of")
