"""Reading landed and reference tables.

Landed tables are read with their declared schema, so a column or metadata
field that a batch lacks reads as NULL instead of failing analysis, and fields
the contract does not know are never materialised. Filters on ``ingest_date``
placed on these frames reach the Parquet scan as pushed or partition filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import CONTRACTS, DAY, SilverContract


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def landed_schema(contract: SilverContract, fields: tuple[str, ...] = ()) -> T.StructType:
    """The declared landing schema, its metadata record widened by further text fields."""
    schema = T.StructType(list(contract.bronze_schema.fields))
    for i, column in enumerate(schema.fields):
        if column.name == "metadata":
            more = [T.StructField(f, T.StringType()) for f in fields if f not in column.dataType.fieldNames()]
            schema.fields[i] = T.StructField(column.name, T.StructType(column.dataType.fields + more))
    return schema


def read_bronze(
    spark: SparkSession,
    root: str,
    source: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    fmt: str = "parquet",
    fields: tuple[str, ...] = (),
) -> DataFrame:
    """One landed source, optionally restricted to an inclusive range of arrival days.

    ``fmt="parquet"`` reads the table ``<root>/bronze_<source>.parquet``;
    ``fmt="jsonl"`` reads the JSON Lines landing folders
    ``<root>/source=<source>/ingest_date=<day>/``, where the day filter prunes
    whole folders before any file is opened. ``fields`` names metadata fields to
    read besides the declared ones.
    """
    contract = CONTRACTS[source]
    schema = landed_schema(contract, fields)
    if fmt == "jsonl":
        folder = f"{root.rstrip('/')}/source={source}"
        df = spark.read.schema(schema).option("basePath", folder).json(folder)
    elif fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(root, contract.bronze_table))
    else:
        raise ValueError(f"unknown landed format: {fmt}")
    return restrict_days(df, first_day, last_day)


def restrict_days(
    df: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None
) -> DataFrame:
    if first_day is not None:
        df = df.where(F.col(DAY) >= F.lit(first_day))
    if last_day is not None:
        df = df.where(F.col(DAY) <= F.lit(last_day))
    return df


def as_date(value: str | dt.date) -> dt.date:
    """A day argument as a date, parsed before it is used in any path or filter."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
