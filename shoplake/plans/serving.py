"""The serving table and its views.

The serving table holds gold rows laid out for readers: one folder per
ingest date, files range-partitioned and sorted by product within each date so
that lookups by product read few row groups. It is loaded either by replacing
its whole contents with one day (the daily load) or by replacing only the
loaded dates (keeping history).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import DAY, GOLD_SCHEMA
from shoplake.sources.storage import overwrite_days, read_days

PRODUCT = "product_id"


def clustered(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned by (date, product) and sorted within each task.

    Each task then holds a contiguous key range, so the writer's per-date files
    are few and each is in ascending product order.
    """
    spread = df.repartitionByRange(partitions, DAY, PRODUCT) if partitions else (
        df.repartitionByRange(DAY, PRODUCT)
    )
    return spread.sortWithinPartitions(DAY, PRODUCT)


def write_clustered(df: DataFrame, table: str, partitions: int | None = None) -> None:
    """Replace a table's whole contents, partitioned by date and ordered by product."""
    writer = clustered(df, partitions).write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(DAY).parquet(table)


def publish_replace(gold_day: DataFrame, table: str, name: str | None = None) -> None:
    """Load gold rows into the serving table, replacing all of its contents.

    With a ``name``, the catalogue of the session lists the table under it.
    """
    write_clustered(gold_day, table)
    if name:
        register_table(gold_day.sparkSession, table, name)


def name_table(spark: SparkSession, table: str, name: str) -> None:
    """List the stored table in the catalogue as ``name``, whichever folder had that name before."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    if spark.catalog.tableExists(name):
        known = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if known.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} is a table of its own, not a name for a stored one")
        if known["Location"].rstrip("/") != folder.rstrip("/"):
            spark.sql(f"DROP TABLE {name}")  # only the name goes; the files of an external table stay
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in GOLD_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({DAY}) LOCATION '{folder}'")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def name_latest(spark: SparkSession, name: str, view: str) -> None:
    """List a view of the named table's newest date. It finds that date whenever it is read."""
    newest = f"SELECT max({DAY}) FROM {name}"
    spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS SELECT * FROM {name} WHERE {DAY} = ({newest})")


def register_table(spark: SparkSession, table: str, name: str) -> None:
    """List the stored table in the catalogue as ``name``, and its newest date as ``<name>_latest``."""
    name_table(spark, table, name)
    name_latest(spark, name, f"{name}_latest")


def load_date(gold: DataFrame, name: str, day: dt.date) -> None:
    """Replace one date of a named table with the gold rows of that date, sorted by product."""
    columns = ", ".join(c for c in GOLD_SCHEMA.fieldNames() if c != DAY)
    rows = clustered(gold.where(F.col(DAY) == F.lit(day)))
    gold.sparkSession.sql(f"INSERT OVERWRITE {name} PARTITION ({DAY} = DATE'{day}') SELECT {columns} FROM {{rows}}", rows=rows)


def totals_by_name(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and totals per ingest date that each table or view shows under its name.

    The database is part of the name, since a session's temporary view would hide a listed one.
    """
    database = spark.catalog.currentDatabase()
    shown = [
        spark.table(name if "." in name else f"{database}.{name}").groupBy(F.lit(name).alias("object_name"), DAY).agg(
            F.count("*").alias("row_count"), *(F.sum(c).alias(c) for c in ("total_views", "total_orders", "total_revenue"))
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, shown)


def publish_dates(gold: DataFrame, table: str, days: list[dt.date]) -> None:
    """Load gold rows replacing only the loaded dates; a date without rows is cleared."""
    overwrite_days(clustered(gold), table, days)


def complete_days(counts: dict[dt.date, tuple[int, ...]], share: float) -> list[dt.date]:
    """Days whose row counts are all above zero and at least ``share`` of those of the newest complete day before."""
    complete: list[dt.date] = []
    for day, rows in sorted(counts.items()):
        usual = counts[complete[-1]] if complete else (0,) * len(rows)
        if all(n > 0 and n >= share * before for n, before in zip(rows, usual, strict=True)):
            complete.append(day)
    return complete


def read_serving(spark: SparkSession, table: str) -> DataFrame:
    return read_days(spark, table, GOLD_SCHEMA)


def latest_snapshot(table: DataFrame) -> DataFrame:
    """Rows of the table's newest date (not each product's newest row)."""
    # A scalar subquery: Spark computes the newest date first and then uses it
    # as a partition filter, so only that date's files are read.
    return table.where(F.col(DAY) == table.select(F.max(DAY)).scalar())


def register_latest_view(spark: SparkSession, table: str, view: str = "v_product_metrics_latest") -> DataFrame:
    """A temporary view of the serving table restricted to its newest date."""
    latest = latest_snapshot(read_serving(spark, table))
    latest.createOrReplaceTempView(view)
    return latest


def validation_totals(gold: DataFrame) -> DataFrame:
    """One row: row count and totals of views, orders and revenue rounded to cents."""
    return gold.agg(
        F.count("*").alias("total_rows"),
        F.sum("total_views").alias("total_views"),
        F.sum("total_orders").alias("total_orders"),
        F.round(F.sum("total_revenue"), 2).alias("total_revenue"),
    )
