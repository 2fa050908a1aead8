"""Structured Streaming jobs that keep silver, hourly counts and gold up to date.

Landed JSON Lines folders are read as one file stream per source and merged
into a single stream of envelopes (source, day, record as JSON), so the three
sources share one query, one checkpoint and one ordering of micro-batches.

Each micro-batch is handled in ``foreachBatch``:

1. its rows are cleaned (typed, keyed, newest copy per key within the batch)
   and appended to a change table, in a folder named by the batch id, so a
   replayed batch after a restart rewrites the same folder instead of adding
   rows twice;
2. the silver rows of the days the batch touched are the newest copy per key
   over all changes of those days, which equals cleaning all rows landed so
   far; an older copy arriving late changes nothing, a newer one wins. A day
   with many changes gets a merged folder, which later reads start from;
3. derived tables (hourly counts, gold) are recomputed for exactly those days
   and their day partitions replaced. A stream that stops once all landed files
   are read can leave this to ``refresh_changed``, which does it once for all batches.

Progress lives in the checkpoint folder; restarting the query resumes after
the last committed batch without loss or duplication, and rows of any past
day are still merged, however late they arrive.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplake.contracts import CONTRACTS, DAY, GOLD_SCHEMA, SILVER_SCHEMAS
from shoplake.operators.cleaning import conform, dedup_columns, drop_null_keys, keep_newest
from shoplake.operators.metrics import count_events, product_metrics
from shoplake.plans.lake import read_if_there
from shoplake.sources.storage import overwrite_days, read_days

#: Folders of changes that a day may have before they are merged into one.
MOST_CHANGES = 16
CHANGE_FOLDER = re.compile(rf"{DAY}=([^/]+)/batch=(\d+)/merged=(true|false)/")


def landed_stream(
    spark: SparkSession, landing_root: str, sources: tuple[str, ...], files_per_trigger: int | None = None
) -> DataFrame:
    """One stream over landed JSON Lines folders.

    A single source streams its typed rows with a ``source`` column; several
    sources are merged as (source, ingest_date, record JSON) envelopes, since
    their rows differ in shape.
    """
    streams = []
    for source in sources:
        folder = f"{landing_root.rstrip('/')}/source={source}"
        reader = spark.readStream.schema(CONTRACTS[source].bronze_schema).option("basePath", folder)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        rows = reader.json(folder)
        if len(sources) == 1:
            return rows.withColumn("source", F.lit(source))
        record = F.to_json(F.struct(*[c for c in rows.columns if c != DAY]))
        streams.append(rows.select(F.lit(source).alias("source"), DAY, record.alias("record")))
    out = streams[0]
    for more in streams[1:]:
        out = out.unionByName(more)
    return out


@dataclass(frozen=True)
class ChangeStore:
    """Folders of a streaming job: per-source changes and derived day-partitioned tables."""

    root: str

    def changes(self, source: str) -> str:
        return f"{self.root.rstrip('/')}/changes/{source}"

    def derived(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/derived/{name}"

    @property
    def refreshed(self) -> str:
        return f"{self.root.rstrip('/')}/refreshed"

    @property
    def checkpoint(self) -> str:
        return f"{self.root.rstrip('/')}/checkpoint"


def _batch_rows(batch: DataFrame, source: str) -> DataFrame:
    """A micro-batch's landed rows of one source, typed, keyed and deduplicated."""
    contract = CONTRACTS[source]
    schema = contract.bronze_schema
    record_schema = ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if f.name != DAY
    )
    mine = batch.where(F.col("source") == source)
    if "record" in batch.columns:
        landed = mine.select(F.from_json("record", record_schema).alias("_r"), DAY).select("_r.*", DAY)
    else:
        landed = mine.drop("source")
    typed = drop_null_keys(conform(landed, contract), contract.required)
    keys, tie = dedup_columns(contract)
    return keep_newest(typed, keys, contract.recency, tie)


def append_changes(store: ChangeStore, source: str, rows: DataFrame, batch_id: int, merged: bool = False) -> None:
    """Write a batch's rows under its batch id; a replay rewrites the same folders.

    ``merged`` rows stand for all changes of their days up to this batch.
    """
    (
        rows.withColumn("batch", F.lit(batch_id))
        .withColumn("merged", F.lit(merged))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY, "batch", "merged")
        .parquet(store.changes(source))
    )


def change_folders(spark: SparkSession, store: ChangeStore, source: str) -> dict[str, list[str]]:
    """The folders that hold each day's current changes: the last merged one and those of later batches."""
    root = store.changes(source)
    try:
        files = spark.read.schema(SILVER_SCHEMAS[source]).parquet(root).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}  # no batch has written changes of this source yet
    found = defaultdict(set)
    for day, batch, merged in {m.groups() for f in files if (m := CHANGE_FOLDER.search(f))}:
        found[day].add((int(batch), merged == "true"))
    current = {}
    for day, parts in found.items():
        start = max((batch for batch, merged in parts if merged), default=-1)
        current[day] = [
            f"{root}/{DAY}={day}/batch={batch}/merged={str(merged).lower()}"
            for batch, merged in sorted(parts)
            if batch > start or (merged and batch == start)
        ]
    return current


def merge_changes(
    spark: SparkSession, store: ChangeStore, source: str, days: list[dt.date], batch_id: int, most: int = MOST_CHANGES
) -> None:
    """Write one merged folder for each of the days that has over ``most`` folders to read.

    The folders it replaces stay on disk, for readers that have begun; none of them is read again.
    """
    folders = change_folders(spark, store, source)
    long = [day for day in days if len(folders.get(day.isoformat(), ())) > most]
    if long:
        append_changes(store, source, current_silver(spark, store, source, long), batch_id, merged=True)


def current_silver(
    spark: SparkSession, store: ChangeStore, source: str, days: list[dt.date] | None = None
) -> DataFrame:
    """Silver rows as of the committed changes: the newest copy per key and day."""
    contract = CONTRACTS[source]
    schema = SILVER_SCHEMAS[source]
    folders = change_folders(spark, store, source)
    wanted = folders if days is None else {day.isoformat() for day in days} & folders.keys()
    paths = [path for day in sorted(wanted) for path in folders[day]]
    if not paths:
        return spark.createDataFrame([], schema)
    changes = spark.read.option("basePath", store.changes(source)).parquet(*paths)
    rows = changes.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    keys, tie = dedup_columns(contract)
    return keep_newest(rows, keys, contract.recency, tie)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Events, views and purchases per product and UTC event hour, per arrival day."""
    timed = events.where(F.col("event_ts_utc").isNotNull() & F.col("product_id").isNotNull())
    return timed.groupBy(
        F.date_trunc("hour", "event_ts_utc").alias("window_start"), "product_id", DAY
    ).agg(
        F.count("*").alias("events"),
        count_events("view").alias("views"),
        count_events("purchase").alias("purchases"),
    )


def _days_of(batch: DataFrame, source: str | None = None) -> list[dt.date]:
    rows = batch if source is None else batch.where(F.col("source") == source)
    return sorted(r[0] for r in rows.select(DAY).distinct().collect() if r[0] is not None)


Refresher = Callable[[SparkSession, ChangeStore, list[dt.date]], None]


def refresh_hourly(spark: SparkSession, store: ChangeStore, days: list[dt.date]) -> None:
    """Recompute the hourly counts contributed by the given arrival days."""
    overwrite_days(hourly_counts(current_silver(spark, store, "events", days)), store.derived("hourly"), days)


def refresh_gold(spark: SparkSession, store: ChangeStore, days: list[dt.date]) -> None:
    """Recompute gold for the given arrival days from the current silver rows."""
    frames = [current_silver(spark, store, s, days) for s in ("products", "events", "reviews")]
    overwrite_days(product_metrics(*frames), store.derived("gold"), days)


def refresh_changed(spark: SparkSession, store: ChangeStore, sources: tuple[str, ...], refresh: Refresher) -> None:
    """Recompute derived tables for the days that have changes since the last call.

    The newest batch of each day is noted after its tables are written, so the next
    call makes up for one that was stopped.
    """
    schema = "source string, day string, batch long"
    noted = read_if_there(spark, store.refreshed, schema).groupBy("source", "day").agg(F.max("batch").alias("batch"))
    before = {(r.source, r.day): r.batch for r in noted.collect()}
    changed = {}
    for source in sources:
        for day, folders in change_folders(spark, store, source).items():
            batch = int(folders[-1].split("/batch=")[-1].split("/")[0])
            if batch > before.get((source, day), -1):
                changed[source, day] = batch
    if changed:
        refresh(spark, store, sorted({dt.date.fromisoformat(day) for _, day in changed}))
        rows = [(source, day, batch) for (source, day), batch in changed.items()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(store.refreshed)


def start(
    spark: SparkSession,
    landing_root: str,
    store: ChangeStore,
    sources: tuple[str, ...],
    refresh: Refresher | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the merging stream; with ``available_now`` it stops once all landed files are read."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            touched = _days_of(batch)
            for source in sources:
                append_changes(store, source, _batch_rows(batch, source), batch_id)
                merge_changes(spark, store, source, touched, batch_id)
            if refresh is not None and touched:
                refresh(spark, store, touched)
        finally:
            batch.unpersist()

    writer = (
        landed_stream(spark, landing_root, sources, files_per_trigger)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", store.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_hourly(spark: SparkSession, store: ChangeStore) -> DataFrame:
    """Final hourly counts: contributions of all arrival days added up."""
    schema = "window_start timestamp, product_id string, events bigint, views bigint, purchases bigint, ingest_date date"
    try:
        parts = spark.read.schema(schema).option("basePath", store.derived("hourly")).parquet(store.derived("hourly"))
    except AnalysisException:
        # No batch has produced counts yet.
        parts = spark.createDataFrame([], schema)
    return parts.groupBy("window_start", "product_id").agg(
        F.sum("events").alias("events"), F.sum("views").alias("views"), F.sum("purchases").alias("purchases")
    )


def read_gold(spark: SparkSession, store: ChangeStore) -> DataFrame:
    return read_days(spark, store.derived("gold"), GOLD_SCHEMA)
