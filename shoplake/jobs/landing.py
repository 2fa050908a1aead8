"""Runnable jobs over raw landed lines and JSON Lines landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import CONTRACTS, DAY, EVENTS, SILVER_SCHEMAS
from shoplake.operators import landing
from shoplake.operators.cleaning import clean
from shoplake.operators.fingerprints import changed_days
from shoplake.plans.lake import Lake, added_fields, read_silver
from shoplake.session import new_workspace, prepare
from shoplake.sources.storage import create_table, overwrite_days
from shoplake.sources.tables import read_bronze, read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, "landing_lines")


def parse_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every landed line parsed by its source's declared schema; corrupt lines kept as text."""
    return landing.parse_landing_lines(_lines(spark, root))


def raw_line_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines and unparseable lines per landed file."""
    return landing.raw_line_stats(_lines(spark, root))


def discover_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every field path present in landed JSON lines, with counts, types and first day."""
    return landing.discover_schema(_lines(spark, root))


def silver_events_from_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Silver events built straight from raw landed lines; corrupt lines set aside.

    The silver table is written per day and corrupt lines go to their own
    table beside it, with file name and line number.
    """
    lines = _lines(spark, root)
    records, corrupt = landing.records_from_lines(lines, "events")
    lake = Lake(target or new_workspace(spark, "events-from-lines"))
    corrupt.write.mode("overwrite").parquet(f"{lake.root}/corrupt/events")
    days = sorted(r[0] for r in lines.where(F.col("source") == "events").select(DAY).distinct().collect())
    create_table(spark, lake.silver("events"), SILVER_SCHEMAS["events"])
    overwrite_days(clean(records, EVENTS, tuple(added_fields(spark, lake))), lake.silver("events"), days)
    return read_silver(spark, lake, "events")


def land_bronze_jsonl(spark: SparkSession, root: str, overwrite: bool = False) -> DataFrame:
    """Land every bronze row as JSON Lines per source and day; count lines written per folder."""
    prepare(spark)
    target = f"{new_workspace(spark, 'landing')}/bronze"
    frames = {s: read_bronze(spark, root, s) for s in CONTRACTS}
    landing.land_jsonl(spark, frames, target, overwrite=overwrite)
    return landed_line_counts(spark, target)


def land_jsonl_folders(
    spark: SparkSession, root: str, target: str, sources: tuple[str, ...]
) -> str:
    """Land all rows of the given sources that ``target`` lacks, as gzipped JSON Lines; returns ``target``.

    Rows that came later for a day that has landed before go to further files of that day.
    """
    prepare(spark)
    frames = {}
    for source in sources:
        rows, folder = read_bronze(spark, root, source), f"{target.rstrip('/')}/source={source}"
        landed = landing.landed_already(rows, folder)
        if landed:
            before = read_landed(spark, target, source).select(rows.columns)
            late = changed_days(rows.where(F.col(DAY).isin(*landed)), before)
            if late:
                new = rows.where(F.col(DAY).isin(*late)).exceptAll(before.where(F.col(DAY).isin(*late)))
                new.write.mode("append").partitionBy(DAY).json(folder, compression="gzip")
            rows = rows.where(~F.col(DAY).isin(*landed))
        frames[source] = rows
    landing.land_jsonl(spark, frames, target, compression="gzip")
    return target


def landed_line_counts(spark: SparkSession, target: str) -> DataFrame:
    """Lines per (source, ingest_date) folder of a landing root."""
    text = spark.read.option("basePath", target).text(f"{target.rstrip('/')}/source=*/{DAY}=*")
    return text.groupBy("source", F.col(DAY).cast("date").alias(DAY)).agg(F.count("*").alias("line_count"))


def read_landed(spark: SparkSession, target: str, source: str) -> DataFrame:
    """Rows of one landed source read back with its declared schema."""
    schema = CONTRACTS[source].bronze_schema
    folder = f"{target.rstrip('/')}/source={source}"
    return spark.read.schema(schema).option("basePath", folder).json(folder)

