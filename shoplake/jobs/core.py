"""Runnable jobs of the daily pipeline: cleaning, product metrics and publishing.

Each job takes a Spark session and the folder holding the landed tables
(``bronze_products``, ``bronze_events``, ``bronze_reviews`` as Parquet) and
returns a DataFrame. Jobs that write tables return what they read back. They
write to the lake in the folder ``target``, where a later call replaces the same
days again; without one, to a fresh folder in the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import DAY, GOLD_SCHEMA
from shoplake.operators import privacy, purchases
from shoplake.operators.purchases import PURCHASE_FACTS_SCHEMA
from shoplake.operators.training_rows import purchase_training_rows as training_rows
from shoplake.plans import serving, upkeep
from shoplake.plans.lake import (
    SOURCES,
    Lake,
    added_fields,
    build_silver,
    gold_frame,
    landed_days,
    read_gold,
    read_silver,
    rows_by_ingest_date,
    run_days,
    silver_frame,
    without_erased,
)
from shoplake.session import new_workspace, prepare, small_shares
from shoplake.sources.storage import create_table, overwrite_day, overwrite_days, read_days, rows_by_day
from shoplake.sources.tables import as_date


def silver(spark: SparkSession, root: str | Lake, source: str) -> DataFrame:
    """Silver rows of one source over every day.

    A folder name means the landed tables in it, whose rows are cleaned without
    writing; a ``Lake`` means the silver table that earlier runs wrote there.
    """
    small_shares(prepare(spark))
    if isinstance(root, Lake):
        return read_silver(spark, root, source)
    return silver_frame(spark, root, source)


def gold(spark: SparkSession, root: str | Lake) -> DataFrame:
    """Gold rows over every day: computed from landed tables, or as written to a ``Lake``."""
    prepare(spark)
    if isinstance(root, Lake):
        return read_gold(spark, root)
    return gold_frame(*(silver(spark, root, s) for s in SOURCES))


def _lake(spark: SparkSession, target: str | None, job: str) -> Lake:
    prepare(spark)
    return Lake(target or new_workspace(spark, job))


def _written_silver(spark: SparkSession, root: str, source: str, target: str | None) -> DataFrame:
    lake = _lake(spark, target, f"silver-{source}")
    build_silver(spark, root, lake, source, landed_days(spark, root, sources=(source,)))
    return read_silver(spark, lake, source)


def silver_products(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed, one-row-per-product catalogue per arrival day, written per day and read back."""
    return _written_silver(spark, root, "products", target)


def silver_events(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Flat, typed, one-row-per-event clickstream per arrival day, written per day."""
    return _written_silver(spark, root, "events", target)


def silver_reviews(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Typed, one-row-per-review reviews that name a product, written per day."""
    return _written_silver(spark, root, "reviews", target)


def gold_product_metrics(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Five metrics per catalogue product and day: silver partitions first, then gold."""
    lake = _lake(spark, target, "gold")
    run_days(spark, root, lake, landed_days(spark, root))
    return read_gold(spark, lake)


def latest_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows of the newest ingest date of the whole gold table."""
    return serving.latest_snapshot(gold(spark, root))


def validation_totals(spark: SparkSession, root: str) -> DataFrame:
    """One-row check of gold: row count and totals of views, orders and revenue."""
    return serving.validation_totals(gold(spark, root))


def gold_rows_by_ingest_date(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows per ingest date, ascending, as the check after a load."""
    return rows_by_ingest_date(gold(spark, root))


def publish_product_metrics(
    spark: SparkSession, root: str, day: str | None = None, target: str | None = None
) -> DataFrame:
    """Replace the serving table with one day's gold rows and count its rows per date.

    The day is the given one or the newest of the catalogue.
    """
    return _refreshed(spark, root, day, _lake(spark, target, "publish"), ("products",))


def refresh_day(
    spark: SparkSession, root: str, lake: Lake, day: dt.date, fmt: str = "parquet", table_name: str | None = None
) -> DataFrame:
    """One arrival day from landed rows to the serving table; returns its rows per date.

    ``root`` holds the landed rows as Parquet tables or, with ``fmt="jsonl"``,
    as JSON Lines landing folders. Steps run in order and the first failure
    stops the run, so publishing never sees a partial day. Every step rewrites
    only day ``day``, so running again after a stop yields the same tables.
    With a ``table_name``, SQL finds the serving table under that name.
    """
    spark = prepare(spark)
    run_days(spark, root, lake, [day], fmt)
    serving.publish_replace(read_gold(spark, lake, day, day), lake.serving, table_name)
    return rows_by_ingest_date(serving.read_serving(spark, lake.serving))


def _refreshed(
    spark: SparkSession,
    root: str,
    day: str | None,
    lake: Lake,
    sources: tuple[str, ...],
    table_name: str | None = None,
) -> DataFrame:
    """``refresh_day`` for the given or the newest landed day; if none has landed, the lake stays as it is."""
    days = [as_date(day)] if day else landed_days(spark, root, sources=sources)
    if not days:
        return rows_by_ingest_date(spark.createDataFrame([], GOLD_SCHEMA))
    return refresh_day(spark, root, lake, days[-1], table_name=table_name)


def daily_refresh(
    spark: SparkSession,
    root: str,
    day: str | None = None,
    target: str | None = None,
    table_name: str | None = None,
) -> DataFrame:
    """Take the newest (or the given) arrival day through silver, gold and publishing."""
    return _refreshed(spark, root, day, _lake(spark, target, "refresh"), SOURCES, table_name)


def backfill(
    spark: SparkSession, root: str, lake: Lake, first_day: dt.date | None, last_day: dt.date | None
) -> DataFrame:
    """Rebuild silver and gold for an inclusive range of days in one run; None leaves an end open."""
    prepare(spark)
    days = landed_days(spark, root, first_day, last_day)
    run_days(spark, root, lake, days)
    return read_gold(spark, lake, first_day, last_day)


def backfill_date_range(
    spark: SparkSession,
    root: str,
    first_day: str | None = None,
    last_day: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Silver and gold rebuilt for a range of arrival days (default: all landed days)."""
    first = as_date(first_day) if first_day else None
    last = as_date(last_day) if last_day else None
    return backfill(spark, root, _lake(spark, target, "backfill"), first, last)


def publish_single_date(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load each day's gold into the serving table, replacing only that date."""
    lake = _lake(spark, target, "publish-dates")
    days = landed_days(spark, root)
    run_days(spark, root, lake, days)
    create_table(spark, lake.serving, GOLD_SCHEMA)
    serving.publish_dates(read_gold(spark, lake), lake.serving, days)
    return rows_by_ingest_date(serving.read_serving(spark, lake.serving))


def checked_publish(spark: SparkSession, root: str, target: str | None = None, share: float = 0.5) -> DataFrame:
    """Publish the gold of each day whose landings look complete; of other days, readers keep what they had.

    A day is complete if it has silver rows of every source, and at least ``share`` as many as
    the newest complete day before it. Returns each landed day with its silver rows, whether it
    was published now, and its rows in the serving table.
    """
    lake = _lake(spark, target, "checked-publish")
    days = landed_days(spark, root)
    run_days(spark, root, lake, days)
    create_table(spark, lake.serving, GOLD_SCHEMA)
    silver_rows = [rows_by_day(read_silver(spark, lake, s)) for s in SOURCES]
    counts = {day: tuple(rows.get(day, 0) for rows in silver_rows) for day in days}
    complete = serving.complete_days(counts, share)
    if complete:
        serving.publish_dates(read_gold(spark, lake).where(F.col(DAY).isin(*complete)), lake.serving, complete)
    served = rows_by_day(serving.read_serving(spark, lake.serving))
    report = [(day, *counts[day], day in complete, served.get(day, 0)) for day in days]
    columns = "ingest_date date, product_rows long, event_rows long, review_rows long, published boolean, serving_rows long"
    return spark.createDataFrame(report, columns)


def clustered_serving_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Gold history written partitioned by date and sorted by product, read back."""
    lake = _lake(spark, target, "clustered")
    serving.write_clustered(gold(spark, root), lake.serving)
    return serving.read_serving(spark, lake.serving)


def overwrite_day_partition(
    spark: SparkSession, root: str, day: str | None = None, target: str | None = None
) -> DataFrame:
    """Recompute one day of silver events and replace only that day's partition."""
    lake = _lake(spark, target, "overwrite-day")
    days = landed_days(spark, root, sources=("events",))
    build_silver(spark, root, lake, "events", days)
    for d in [as_date(day)] if day else days[-1:]:
        rows = without_erased(spark, lake, silver_frame(spark, root, "events", d, d, fields=tuple(added_fields(spark, lake))))
        overwrite_day(rows, lake.silver("events"), d)
    return read_silver(spark, lake, "events")


def purchase_facts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Purchases with their product's catalogue row as of the purchase, written per arrival day and read back."""
    lake = _lake(spark, target, "purchase-facts")
    create_table(spark, lake.purchases, PURCHASE_FACTS_SCHEMA)
    facts = purchases.purchase_facts(silver(spark, root, "events"), silver(spark, root, "products"))
    overwrite_days(facts, lake.purchases, landed_days(spark, root, sources=("events",)))
    return read_days(spark, lake.purchases, PURCHASE_FACTS_SCHEMA)


def purchase_training_rows(
    spark: SparkSession, root: str, target: str | None = None, back: int = 7, ahead: int = 3
) -> DataFrame:
    """What was known about each user on a day, and whether they bought soon after, written per day and read back."""
    lake = _lake(spark, target, "training-rows")
    rows = training_rows(_written_silver(spark, root, "events", lake.root), back, ahead)
    # All days are written anew, since the days after them decide whether a user bought.
    whole = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    whole.partitionBy("as_of").parquet(lake.training_rows)
    return spark.read.schema(rows.schema).parquet(lake.training_rows).select(*rows.columns)


def pseudonymised_copy(spark: SparkSession, root: str, secret: str, target: str | None = None) -> DataFrame:
    """Write copies of the silver events and reviews that can be joined by user without naming the users.

    Copies made with the same secret have the same keys. Returns one row for each copied row.
    """
    lake = _lake(spark, target, "outside-copy")
    copied = []
    for source, record in (("events", "event"), ("reviews", "review")):
        rows = privacy.pseudonymised(without_erased(spark, lake, silver(spark, root, source)), secret)
        table = lake.outside_copy(source)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(DAY).parquet(table)
        written = spark.read.schema(rows.schema).parquet(table)
        copied.append(written.select(F.lit(record).alias("record_type"), DAY, F.col(f"{record}_id").alias("record_id"), "product_id", "user_key"))
    return copied[0].unionByName(copied[1])


def sql_serving_tables(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    name: str = "product_metrics_p",
    view: str = "v_product_metrics_latest",
) -> DataFrame:
    """Gold as a table that SQL knows by name, loaded one date at a time, and a view of its newest date.

    The view is made once, after the first load, and follows all later ones.
    """
    lake = _lake(spark, target, "sql-tables")
    days = landed_days(spark, root)
    run_days(spark, root, lake, days)
    create_table(spark, lake.serving, GOLD_SCHEMA)
    serving.name_table(spark, lake.serving, name)
    for day in days:
        serving.load_date(read_gold(spark, lake, day, day), name, day)
        serving.name_latest(spark, name, view)
    return serving.totals_by_name(spark, [name, view]) if days else serving.totals_by_name(spark, [name])


def catch_up_refresh(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Bring the lake in ``target`` up to date: build new days, rebuild changed ones, leave the others."""
    return upkeep.refresh_changed_days(spark, root, _lake(spark, target, "catch-up"))


def user_erasure(spark: SparkSession, target: str, users: list[str]) -> DataFrame:
    """Erase users from the lake in ``target`` for good and rebuild the metrics of the days they touched."""
    asked = spark.createDataFrame([(user,) for user in users], "user_id string")
    return upkeep.erase_users(spark, _lake(spark, target, "erasure"), asked)


def extend_silver_events(spark: SparkSession, root: str, target: str, fields: list[str]) -> DataFrame:
    """Add metadata fields that cleaning ignored so far to the silver events of the lake in ``target``, past days included."""
    return upkeep.extend_events(spark, root, _lake(spark, target, "extend"), fields)


def compact_lake(spark: SparkSession, target: str, target_size: int = 128 * 1024 * 1024) -> DataFrame:
    """Merge the small files of each day of the lake in ``target``, without changing any row."""
    return upkeep.compact(spark, _lake(spark, target, "compact"), target_size)
