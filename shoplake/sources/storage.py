"""Writing day-partitioned tables.

A table is a folder of Parquet files partitioned by ``ingest_date``. Replacing a
day rewrites exactly that day's folder: other days stay, and a day whose new
result is empty is cleared rather than left stale (dynamic partition overwrite
alone would keep it).
"""

from __future__ import annotations

import datetime as dt
from itertools import groupby

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import DAY

# Bits of the bitmap that one bitmap_construct_agg fills.
BITMAP_DAYS = 32768


def day_folder(table: str, day: dt.date) -> str:
    return f"{table.rstrip('/')}/{DAY}={day.isoformat()}"


def overwrite_day(df: DataFrame, table: str, day: dt.date) -> None:
    """Replace one day of a table with the rows of ``df`` for that day."""
    rows = df.where(F.col(DAY) == F.lit(day)).drop(DAY)
    rows.write.mode("overwrite").parquet(day_folder(table, day))


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Make sure that the table's folder exists; rows already in it stay."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(DAY).parquet(table)


def rows_by_day(df: DataFrame) -> dict[dt.date, int]:
    """Rows per day. On a stored table Spark takes them from the file footers."""
    return {r[DAY]: r["count"] for r in df.groupBy(DAY).count().collect()}


def overwrite_days(df: DataFrame, table: str, days: list[dt.date]) -> list[dt.date]:
    """Replace the given days of a table; days without rows are cleared.

    The rows are computed once. The write itself notes its days in a bitmap,
    one bit for each, so its cost per row is the same for any number of days.
    Returns the days that were written with rows.
    """
    written = []
    # A bitmap covers 89 years; the first begins in 1970, so that one write is the rule.
    for _, span in groupby(sorted(set(days)), key=lambda day: _epoch_day(day) // BITMAP_DAYS):
        written += _overwrite_span(df, table, list(span))
    return written


def _epoch_day(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _overwrite_span(df: DataFrame, table: str, days: list[dt.date]) -> list[dt.date]:
    spark = df.sparkSession
    observation = Observation("days_written")
    bit = F.pmod(F.unix_date(DAY).cast("long"), F.lit(BITMAP_DAYS))
    observed = df.where(F.col(DAY).isin(*days)).observe(observation, F.bitmap_construct_agg(bit).alias("days"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(table)
    )
    bits = int.from_bytes(observation.get["days"] or b"", "little")
    written = [day for day in days if bits >> _epoch_day(day) % BITMAP_DAYS & 1]
    without_rows = sorted(set(days) - set(written))
    if without_rows:
        stored = read_days(spark, table, df.schema, without_rows[0], without_rows[-1])
        empty = spark.createDataFrame([], df.drop(DAY).schema)
        for day in rows_by_day(stored.where(F.col(DAY).isin(*without_rows))):
            empty.write.mode("overwrite").parquet(day_folder(table, day))
    return written


def read_days(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """A day-partitioned table read with its declared schema; day filters prune folders."""
    df = spark.read.schema(schema).option("basePath", table).parquet(table)
    if first_day is not None:
        df = df.where(F.col(DAY) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(DAY) <= F.lit(last_day))
    return df.select(*schema.fieldNames())
