"""Purchases in time: their catalogue row, restated totals, repeats, reviews and stock cover.

All jobs here look from one row to the nearest earlier or later one of another kind.
They first reduce rows to the keys that matter, such as a product and a day, and
search among those in order. A product or user with a large share of all rows so
becomes a few keys, and no rows are joined with all others of their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY, schema_of
from shoplake.operators.clickstream import PRODUCT, USER, ratio
from shoplake.operators.metrics import is_event

MICROS_A_DAY = 86_400_000_000

PURCHASE_FACTS_SCHEMA = schema_of(
    "ingest_date date, event_id string, purchase_date date, user_id string, product_id string, "
    "order_id string, order_value_usd double, catalogue_date date, name string, brand string, "
    "category string, price double"
)


def purchase_facts(events: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase event with its product's catalogue row of the purchase date or the nearest day before.

    A purchase without a time counts for its arrival day. Without such a catalogue row, the
    catalogue columns are NULL; a NULL within the row stays NULL.
    """
    bought = events.where(is_event("purchase")).withColumn("purchase_date", F.coalesce(F.to_date("event_ts_utc"), DAY))
    listed = products.select(PRODUCT, F.col(DAY).alias("purchase_date"), F.struct(F.col(DAY).alias("catalogue_date"), "name", "brand", "category", "price").alias("_row"))
    asked = bought.where(F.col(PRODUCT).isNotNull()).select(PRODUCT, "purchase_date").distinct()
    # One short series of days for each product: its catalogue rows, and the days to look up.
    so_far = Window.partitionBy(PRODUCT).orderBy("purchase_date")
    known = listed.unionByName(asked, allowMissingColumns=True).withColumn("_row", F.last("_row", ignorenulls=True).over(so_far))
    known = known.groupBy(PRODUCT, "purchase_date").agg(F.first("_row").alias("_row"))
    return bought.join(known, [PRODUCT, "purchase_date"], "left").select("*", "_row.*").select(*PURCHASE_FACTS_SCHEMA.fieldNames())


def revenue_restatements(events: DataFrame) -> DataFrame:
    """Purchases and revenue of each sales date as known at the end of every arrival day since its first purchase.

    Of an event that arrived on several days, the newest copy counts, even if it is no
    purchase any more. Each copy is valid from its arrival day to that of the next one;
    it adds to the figures at the first and takes away at the second.
    """
    arrived = events.select(F.sort_array(F.collect_set(DAY))).scalar()
    valid = events.select(
        F.when(is_event("purchase"), F.to_date("event_ts_utc")).alias("sales_date"),
        F.col("order_value_usd").alias("_value"),
        F.col(DAY).alias("_from"),
        F.lead(DAY).over(Window.partitionBy("event_id").orderBy(DAY)).alias("_until"),
    ).where(F.col("sales_date").isNotNull())
    steps = F.array(F.struct(F.col("_from").alias("as_of"), F.lit(1).alias("_sign")), F.struct(F.col("_until").alias("as_of"), F.lit(-1).alias("_sign")))
    changes = valid.select("sales_date", "_value", F.inline(steps)).where(F.col("as_of").isNotNull()).groupBy("sales_date", "as_of").agg(
        F.sum("_sign").alias("_purchases"),
        F.sum(F.when(F.col("_value").isNotNull(), F.col("_sign"))).alias("_valued"),
        F.sum(F.col("_sign") * F.col("_value")).alias("_revenue"),
    )
    first = changes.groupBy("sales_date").agg(F.min("as_of").alias("_first"))
    days = first.withColumn("_days", arrived).select("sales_date", "_first", F.explode("_days").alias("as_of")).where("as_of >= _first")
    so_far = Window.partitionBy("sales_date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.drop("_first").join(changes, ["sales_date", "as_of"], "left").select(
        "sales_date",
        "as_of",
        F.sum("_purchases").over(so_far).alias("purchases"),
        F.when(F.sum("_valued").over(so_far) > 0, F.sum("_revenue").over(so_far)).alias("revenue"),
    )


def repeat_purchase_rate(events: DataFrame, products: DataFrame, days: int = 7) -> DataFrame:
    """Per arrival day and category, the share of buyers who bought the same product again within ``days`` days.

    Only another event at a later moment repeats a purchase, whatever day it arrived on.
    """
    timed = F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull() & F.col("event_ts_utc").isNotNull()
    bought = events.where(is_event("purchase") & timed).select(USER, PRODUCT, "event_ts_utc", "event_id", DAY)
    same = [USER, PRODUCT]
    moments = bought.groupBy(*same, "event_ts_utc").agg(F.min("event_id").alias("_a"), F.max("event_id").alias("_b"))
    # Latest moment first: what comes later is then behind the row, and read once.
    order = Window.partitionBy(*same).orderBy(F.desc("event_ts_utc"))
    # A moment is news unless it only has the one event that the moment before it had.
    news = ~F.col("_a").eqNullSafe(F.lead("_a").over(order)) | ~F.col("_b").eqNullSafe(F.lead("_b").over(order)) | (F.col("_a") != F.col("_b"))
    moments = moments.withColumn("_news", F.when(news, F.col("event_ts_utc")))
    moments = moments.select(
        *same,
        "event_ts_utc",
        F.lag("event_ts_utc").over(order).alias("_next"),
        F.when(F.lag("_a").over(order) == F.lag("_b").over(order), F.lag("_a").over(order)).alias("_next_event"),
        F.last("_news", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -2)).alias("_next_news"),
    )
    again = F.when(F.col("event_id").eqNullSafe(F.col("_next_event")), F.col("_next_news")).otherwise(F.col("_next"))
    soon = F.unix_micros(again) - F.unix_micros("event_ts_utc") <= days * MICROS_A_DAY
    repeated = bought.join(moments, [*same, "event_ts_utc"]).withColumn("_again", F.coalesce(soon, F.lit(False)))
    buyers = repeated.join(products.select(DAY, PRODUCT, "category"), [DAY, PRODUCT]).groupBy(DAY, "category", USER).agg(F.bool_or("_again").alias("_again"))
    return buyers.groupBy(DAY, "category").agg(F.count("*").alias("buyers"), F.count_if("_again").alias("repeat_buyers")).withColumn(
        "repeat_rate", ratio("repeat_buyers", "buyers")
    )


def review_response_lag(events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product, its buyers, those who then reviewed it, and the days from first purchase to first review.

    Reviews from before the first purchase, or without a time, don't count.
    """
    named = F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull()
    first = events.where(is_event("purchase") & named & F.col("event_ts_utc").isNotNull()).groupBy(USER, PRODUCT).agg(F.min("event_ts_utc").alias("_bought"))
    written = reviews.where(named).select(USER, PRODUCT, "review_ts_utc")
    answered = F.min(F.when(F.col("review_ts_utc") >= F.col("_bought"), F.col("review_ts_utc")))
    buyers = first.join(written, [USER, PRODUCT], "left").groupBy(USER, PRODUCT, "_bought").agg(answered.alias("_reviewed"))
    lag = (F.unix_micros("_reviewed") - F.unix_micros("_bought")) / F.lit(MICROS_A_DAY)
    return buyers.groupBy(PRODUCT).agg(
        F.count("*").alias("buyers"),
        F.count("_reviewed").alias("reviewers"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
    )


def stock_cover(products: DataFrame, events: DataFrame, window: int = 7) -> DataFrame:
    """Per product of the newest catalogue, the days its stock lasts at the rate of sale of the last ``window`` days."""
    newest = products.select(F.max(DAY)).scalar()
    recent = is_event("purchase") & (F.col(DAY) <= newest) & (F.col(DAY) > F.date_sub(newest, window))
    # An event that was sent again on another day is one unit.
    sold = events.where(recent & F.col(PRODUCT).isNotNull()).select(PRODUCT, "event_id").distinct()
    sold = sold.groupBy(PRODUCT).agg(F.count("*").alias("sold"))
    listed = products.where(F.col(DAY) == newest).select(PRODUCT, "name", "inventory").join(sold, PRODUCT, "left")
    listed = listed.withColumn("sold", F.coalesce("sold", F.lit(0)).cast("long"))
    stock = F.when(F.col("inventory").isNotNull(), F.greatest(F.col("inventory"), F.lit(0))).cast("double")
    return listed.withColumn("days_left", ratio(stock * window, "sold"))
