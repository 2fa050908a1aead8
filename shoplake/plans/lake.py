"""The table jobs: landed rows to silver, silver to gold, gold to the serving table.

A ``Lake`` names where the written tables live. Every job takes the days it
works on and rewrites exactly those days, so a rerun, or a run resumed after a
stop, leaves the same partitions; days outside the range are never touched.
Deduplication, grouping and joins always include ``ingest_date``, so one run
over many days equals the daily runs put together.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import CONTRACTS, DAY, GOLD_SCHEMA, SILVER_SCHEMAS
from shoplake.operators.cleaning import clean
from shoplake.operators.metrics import product_metrics
from shoplake.sources.storage import create_table, overwrite_days, read_days, rows_by_day
from shoplake.sources.tables import read_bronze

SOURCES = ("products", "events", "reviews")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Lake:
    """Locations of the written tables under one root folder."""

    root: str

    def silver(self, source: str) -> str:
        return f"{self.root.rstrip('/')}/silver/{source}"

    @property
    def gold(self) -> str:
        return f"{self.root.rstrip('/')}/gold/product_metrics"

    @property
    def purchases(self) -> str:
        return f"{self.root.rstrip('/')}/gold/purchase_facts"

    @property
    def erased_users(self) -> str:
        return f"{self.root.rstrip('/')}/upkeep/erased_users"

    @property
    def event_fields(self) -> str:
        return f"{self.root.rstrip('/')}/upkeep/event_fields"

    def outside_copy(self, source: str) -> str:
        return f"{self.root.rstrip('/')}/outside/{source}"

    @property
    def training_rows(self) -> str:
        return f"{self.root.rstrip('/')}/gold/purchase_training_rows"

    @property
    def built_from(self) -> str:
        return f"{self.root.rstrip('/')}/upkeep/built_from"

    @property
    def gold_due(self) -> str:
        return f"{self.root.rstrip('/')}/upkeep/gold_due"

    def copy_of(self, table: str) -> str:
        """Where new rows of a table wait while they replace old ones."""
        root = self.root.rstrip("/")
        return f"{root}/upkeep/copies/{table.removeprefix(root).strip('/')}"

    @property
    def serving(self) -> str:
        return f"{self.root.rstrip('/')}/serving/product_metrics_p"


def silver_frame(
    spark: SparkSession,
    bronze_root: str,
    source: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    fmt: str = "parquet",
    fields: tuple[str, ...] = (),
) -> DataFrame:
    """Silver rows computed from the landed rows, without writing them."""
    contract = CONTRACTS[source]
    return clean(read_bronze(spark, bronze_root, source, first_day, last_day, fmt, fields), contract, fields)


def gold_frame(products: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    return product_metrics(products, events, reviews)


def landed_days(
    spark: SparkSession,
    bronze_root: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    sources: tuple[str, ...] = SOURCES,
    fmt: str = "parquet",
) -> list[dt.date]:
    """Arrival days with landed rows in any source.

    The result has one value per day of data, so it is small metadata; only
    the day column is read, and Parquet statistics keep that scan cheap.
    """
    frames = [read_bronze(spark, bronze_root, s, first_day, last_day, fmt).select(DAY) for s in sources]
    union = frames[0]
    for frame in frames[1:]:
        union = union.union(frame)
    return sorted(r[0] for r in union.distinct().collect() if r[0] is not None)


def read_if_there(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """A table of the lake, or no rows if nothing has been written to it yet."""
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def added_fields(spark: SparkSession, lake: Lake, source: str = "events") -> dict[str, bool]:
    """Metadata fields that the lake's silver events have columns for besides the declared ones.

    In the order in which they were added, each with whether all past days are filled in.
    """
    if source != "events":
        return {}
    noted = read_if_there(spark, lake.event_fields, "field string, place int, filled boolean")
    rows = noted.groupBy("field").agg(F.min("place").alias("place"), F.bool_or("filled").alias("filled"))
    return {r.field: r.filled for r in rows.orderBy("place").collect()}


def silver_schema(spark: SparkSession, lake: Lake, source: str) -> T.StructType:
    """Schema of a silver table of the lake, with the metadata fields added to it."""
    added = [T.StructField(field, T.StringType()) for field in added_fields(spark, lake, source)]
    return T.StructType(SILVER_SCHEMAS[source].fields + added)


def without_erased(spark: SparkSession, lake: Lake, silver: DataFrame) -> DataFrame:
    """Silver rows without those of users whom the lake has been asked to erase."""
    if "user_id" not in silver.columns:
        return silver
    return silver.join(read_if_there(spark, lake.erased_users, "user_id string"), "user_id", "left_anti").select(silver.columns)


def build_silver(
    spark: SparkSession, bronze_root: str, lake: Lake, source: str, days: list[dt.date], fmt: str = "parquet"
) -> list[tuple]:
    """Rewrite the silver partitions of the given days for one source.

    Returns and logs, per day, the rows landed, dropped for a missing key,
    removed as duplicates or as an erased user's, and kept. Landed rows are counted by one more scan
    that reads the key columns alone, written rows from the file footers.
    """
    contract = CONTRACTS[source]
    wanted = sorted(set(days))
    if not wanted:
        create_table(spark, lake.silver(source), SILVER_SCHEMAS[source])
        return []
    fields = tuple(added_fields(spark, lake, source))
    landed = read_bronze(spark, bronze_root, source, wanted[0], wanted[-1], fmt, fields).where(F.col(DAY).isin(*wanted))
    overwrite_days(without_erased(spark, lake, clean(landed, contract, fields)), lake.silver(source), wanted)
    keyed = reduce(and_, (F.col(c).isNotNull() for c in contract.required))
    arrived = landed.groupBy(DAY).agg(F.count("*"), F.count_if(~keyed)).orderBy(DAY).collect()
    kept = rows_by_day(read_silver(spark, lake, source, wanted[0], wanted[-1]))
    counts = []
    for day, rows, missing in arrived:
        clean_rows = kept.get(day, 0)
        counts.append((source, day, rows, missing, rows - missing - clean_rows, clean_rows))
        log.info("silver %s %s: landed %d, missing key %d, duplicates %d, clean %d", *counts[-1])
    return counts


def read_silver(
    spark: SparkSession,
    lake: Lake,
    source: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    return read_days(spark, lake.silver(source), silver_schema(spark, lake, source), first_day, last_day)


def build_gold(spark: SparkSession, lake: Lake, days: list[dt.date]) -> list[tuple]:
    """Rewrite the gold partitions of the given days from the written silver tables.

    Returns and logs the gold rows per rewritten day.
    """
    wanted = sorted(set(days))
    if not wanted:
        create_table(spark, lake.gold, GOLD_SCHEMA)
        return []
    frames = [read_silver(spark, lake, s, wanted[0], wanted[-1]) for s in SOURCES]
    overwrite_days(gold_frame(*frames), lake.gold, wanted)
    written = rows_by_day(read_gold(spark, lake, wanted[0], wanted[-1]))
    counts = [(day, written.get(day, 0)) for day in wanted]
    for row in counts:
        log.info("gold %s: %d rows", *row)
    return counts


def read_gold(
    spark: SparkSession,
    lake: Lake,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    return read_days(spark, lake.gold, GOLD_SCHEMA, first_day, last_day)


def run_days(
    spark: SparkSession, bronze_root: str, lake: Lake, days: list[dt.date], fmt: str = "parquet"
) -> None:
    """Silver for every source, then gold, for the given days.

    The three silver tables are independent, so their jobs are submitted
    together and share the cluster; gold starts only once all three
    succeeded, and the first failure is raised before anything downstream runs.
    """
    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:
        pending = [pool.submit(build_silver, spark, bronze_root, lake, s, days, fmt) for s in SOURCES]
        for job in pending:
            job.result()
    build_gold(spark, lake, days)


def rows_by_ingest_date(table: DataFrame) -> DataFrame:
    """Rows per ingest date, ascending by date."""
    return table.groupBy(DAY).agg(F.count("*").alias("row_count")).orderBy(DAY)
