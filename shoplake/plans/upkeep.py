"""Looking after a written lake: changed days, erased users, new event fields and small files.

All these jobs can be stopped at any time and run again. Each keeps a short note of
what it has finished, or has yet to finish, under ``upkeep`` in the lake.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import DAY, EVENTS, GOLD_SCHEMA, field_or_null
from shoplake.operators.cleaning import conform
from shoplake.operators.fingerprints import day_fingerprints
from shoplake.plans.lake import (
    SOURCES,
    Lake,
    added_fields,
    build_gold,
    read_gold,
    read_if_there,
    read_silver,
    run_days,
    silver_schema,
    without_erased,
)
from shoplake.sources.storage import create_table, overwrite_days, read_days, rows_by_day
from shoplake.sources.tables import read_bronze

BUILT_FROM = "fingerprint string, ingest_date date"


def refresh_changed_days(
    spark: SparkSession, bronze_root: str, lake: Lake, at_once: int = 7, fmt: str = "parquet"
) -> DataFrame:
    """Build the landed days that the lake lacks, rebuild those whose landed rows changed, and leave the others.

    The lake notes what each day was built from once it is complete, for ``at_once`` days
    at a time; a run after a stop goes on from there. Returns each landed day with its
    action (built, rebuilt or kept) and its gold rows.
    """
    landed = [day_fingerprints(read_bronze(spark, bronze_root, s, fmt=fmt)).withColumn("source", F.lit(s)) for s in SOURCES]
    sources = F.array_sort(F.collect_list(F.concat_ws(" ", "source", "fingerprint")))
    now = reduce(DataFrame.unionByName, landed).groupBy(DAY).agg(F.concat_ws(", ", sources).alias("fingerprint"))
    # One row for each day, so this is little data however many rows have landed.
    current = {r[DAY]: r.fingerprint for r in now.collect() if r[DAY] is not None}
    create_table(spark, lake.built_from, spark.createDataFrame([], BUILT_FROM).schema)
    known = {r[DAY]: r.fingerprint for r in read_if_there(spark, lake.built_from, BUILT_FROM).collect()}
    actions = {day: "built" if day not in known else "kept" if known[day] == current[day] else "rebuilt" for day in current}

    def note(fingerprints: dict[dt.date, str]) -> None:
        rows = spark.createDataFrame([(text, day) for day, text in fingerprints.items()], BUILT_FROM).coalesce(1)
        overwrite_days(rows, lake.built_from, list(fingerprints))

    due = sorted(day for day, action in actions.items() if action != "kept")
    for first in range(0, len(due), at_once):
        days = due[first : first + at_once]
        begun = {day: "" for day in days if day in known}
        if begun:  # until they are complete, these days match no landed rows, old or new
            note(begun)
        run_days(spark, bronze_root, lake, days, fmt)
        note({day: current[day] for day in days})
    gold_rows = rows_by_day(read_gold(spark, lake)) if current else {}
    return spark.createDataFrame(
        [(day, actions[day], gold_rows.get(day, 0)) for day in sorted(current)], "ingest_date date, action string, gold_rows long"
    )


def erase_users(spark: SparkSession, lake: Lake, users: DataFrame) -> DataFrame:
    """Remove all silver rows of the given users (``user_id``) and rebuild gold of the days that had any.

    The lake keeps the list of erased users, so that they stay out when a day is built again
    from landed rows, which themselves stay as they are. Returns the days that lost
    rows, with the rows removed and the totals of their gold.
    """
    asked = users.select("user_id").where("user_id is not null").distinct()
    fresh = asked.join(read_if_there(spark, lake.erased_users, "user_id string"), "user_id", "left_anti")
    fresh.write.mode("append").parquet(lake.erased_users)
    erased = spark.read.schema("user_id string").parquet(lake.erased_users)
    removed = {}
    for source in ("events", "reviews"):
        finish_replacing(spark, lake, lake.silver(source), silver_schema(spark, lake, source))
        removed[source] = rows_by_day(read_silver(spark, lake, source).join(erased, "user_id", "left_semi"))
    # Gold of these days is due even if this run stops once their silver rows are gone.
    days = sorted(set().union(*removed.values(), (r[0] for r in read_if_there(spark, lake.gold_due, "ingest_date date").collect())))
    if days:
        _one_file(spark, [(d,) for d in days], "ingest_date date", lake.gold_due)
        for source, counts in removed.items():
            files = data_files(spark, lake.silver(source))
            left = without_erased(spark, lake, read_silver(spark, lake, source))
            replace_days(left, lake, lake.silver(source), {day: files[day][0] for day in counts})
        build_gold(spark, lake, days)
        _one_file(spark, [], "ingest_date date", lake.gold_due)
    lost = [(day, *(removed[s].get(day, 0) for s in removed)) for day in days if any(day in counts for counts in removed.values())]
    metrics = ("total_views", "total_orders", "total_revenue", "review_count")
    totals = read_gold(spark, lake).groupBy(DAY).agg(*(F.sum(c).alias(c) for c in metrics))
    return spark.createDataFrame(lost, "ingest_date date, removed_events long, removed_reviews long").join(totals, DAY, "left")


def extend_events(
    spark: SparkSession, bronze_root: str, lake: Lake, fields: list[str], at_once: int = 31, fmt: str = "parquet"
) -> DataFrame:
    """Give the silver events table a text column for each named metadata field, filled in for its past days.

    The lake notes the fields first, so that days cleaned from now on have them too. Then the
    landed rows that the table's rows came from supply the values, for ``at_once`` days at a
    time; rows and their old columns stay as they are. A name that is a column already,
    in whatever case, changes nothing. After a stop, the next run fills all days again.
    """
    table = lake.silver("events")
    finish_replacing(spark, lake, table, silver_schema(spark, lake, "events"))
    taken = {c.lower() for c in silver_schema(spark, lake, "events").fieldNames()}
    place = len(taken)
    for field in fields:
        if field.lower() not in taken:
            taken.add(field.lower())
            _note_field(spark, lake, field, place, filled=False)
            place += 1
    due = tuple(field for field, filled in added_fields(spark, lake).items() if not filled)
    files = data_files(spark, table) if due else {}
    days = sorted(files)
    for first in range(0, len(days), at_once):
        part = days[first : first + at_once]
        stored = read_silver(spark, lake, "events", part[0], part[-1]).drop(*due)
        landed = read_bronze(spark, bronze_root, "events", part[0], part[-1], fmt, due)
        # Rows without any of the fields have nothing to supply.
        landed = conform(landed.where(F.coalesce(*(field_or_null(landed, f"metadata.{f}") for f in due)).isNotNull()), EVENTS, due)
        # Structs are equal if all their fields are, NULLs included.
        row = F.struct(*EVENTS.columns).alias("_row")
        others = [c for c in stored.columns if c not in EVENTS.columns]
        filled = stored.select(row, *others).join(landed.select(row, *due), "_row", "left").select("_row.*", *others, *due)
        filled = filled.select(*silver_schema(spark, lake, "events").fieldNames())
        replace_days(filled, lake, table, {day: files[day][0] for day in part})
    for field in due:
        _note_field(spark, lake, field, place, filled=True)
    return read_silver(spark, lake, "events")


def _note_field(spark: SparkSession, lake: Lake, field: str, place: int, filled: bool) -> None:
    note = spark.createDataFrame([(field, place, filled)], "field string, place int, filled boolean")
    note.coalesce(1).write.mode("append").parquet(lake.event_fields)


def compact(spark: SparkSession, lake: Lake, target_size: int = 128 * 1024 * 1024) -> DataFrame:
    """Merge the data files of each day of the silver and gold tables into as few as ``target_size`` bytes each allow.

    Days that have no more files than that are left alone. Returns each table's days with
    their rows and their files before and after.
    """
    tables = {f"silver_{s}": (lake.silver(s), silver_schema(spark, lake, s)) for s in SOURCES} | {"gold_product_metrics": (lake.gold, GOLD_SCHEMA)}
    report = []
    for name, (table, schema) in tables.items():
        finish_replacing(spark, lake, table, schema)
        before = data_files(spark, table)
        fewer = {day: wanted for day, (files, size) in before.items() if (wanted := max(1, -(-size // target_size))) < files}
        replace_days(read_days(spark, table, schema), lake, table, fewer)
        after, rows = data_files(spark, table), rows_by_day(read_days(spark, table, schema))
        report += [(name, day, rows[day], before[day][0], after[day][0]) for day in sorted(rows)]
    return spark.createDataFrame(report, "table_name string, ingest_date date, row_count long, files_before long, files_after long")


def data_files(spark: SparkSession, table: str) -> dict[dt.date, tuple[int, int]]:
    """The number of data files of each day and their size in bytes; their content isn't read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("basePath", table).load(table)
    if DAY not in files.columns:
        return {}
    return {r[0]: (r[1], r[2]) for r in files.groupBy(DAY).agg(F.count("length"), F.sum("length")).collect()}


def replace_days(rows: DataFrame, lake: Lake, table: str, files: dict[dt.date, int]) -> None:
    """Replace some days of a table by rows that may come from the table itself, in at most so many files a day.

    All rows are first written beside the table, and then the list of days. If the run stops
    while it replaces the days, ``finish_replacing`` does so again from that copy.
    """
    if not files:
        return
    spark, copy = rows.sparkSession, lake.copy_of(table)
    rows.where(F.col(DAY).isin(*files)).write.mode("overwrite").parquet(f"{copy}/rows")
    _one_file(spark, list(files.items()), "ingest_date date, files int", f"{copy}/days")
    finish_replacing(spark, lake, table, rows.schema)


def finish_replacing(spark: SparkSession, lake: Lake, table: str, schema: T.StructType) -> None:
    """Replace the days for which a complete copy of their new rows is still waiting, if there are any."""
    copy = lake.copy_of(table)
    days = read_if_there(spark, f"{copy}/days", "ingest_date date, files int")
    waiting = [r[0] for r in days.collect()]
    if not waiting:
        return
    stored = spark.read.schema(schema).parquet(f"{copy}/rows").join(days, DAY)
    part = F.pmod(F.xxhash64(*(c for c in schema.fieldNames() if c != DAY)), F.col("files"))
    overwrite_days(stored.repartition(DAY, part).select(*schema.fieldNames()), table, waiting)
    _one_file(spark, [], "ingest_date date, files int", f"{copy}/days")
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{copy}/rows")


def _one_file(spark: SparkSession, rows: list[tuple], schema: str, table: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(table)
