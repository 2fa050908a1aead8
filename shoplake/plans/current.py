"""The current-products table, kept up to date by merging new days.

A run starts from the newest version present, merges all later days at once
and writes the result as a new version folder ``through=<newest day>`` beside
the earlier ones. A stopped run leaves no complete version, so the next one
merges the same days again. A day is never merged into a version that already
covers it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.catalogue import merge_catalogue

PREFIX = "through="


def merged_versions(spark: SparkSession, folder: str) -> list[dt.date]:
    """Days through which complete versions of the table exist, oldest first."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    days = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if status.isDirectory() and name.startswith(PREFIX) and fs.exists(done):
            days.append(dt.date.fromisoformat(name[len(PREFIX):]))
    return sorted(days)


def merge_days(spark: SparkSession, products: DataFrame, folder: str) -> DataFrame | None:
    """Merge all catalogue days after the newest stored version; returns the newest table, None if there is none."""
    versions = merged_versions(spark, folder)
    current = spark.read.parquet(f"{folder}/{PREFIX}{versions[-1].isoformat()}") if versions else None
    pending = products if not versions else products.where(F.col(DAY) > F.lit(versions[-1]))
    newest = pending.agg(F.max(DAY)).first()[0]
    if newest is None:
        return current
    path = f"{folder}/{PREFIX}{newest.isoformat()}"
    merge_catalogue(current, pending.where(F.col(DAY) <= F.lit(newest))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
