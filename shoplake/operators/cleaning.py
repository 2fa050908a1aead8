"""Cleaning operators: typing, key checks and per-day deduplication.

``clean`` turns a landed frame into its silver rows in one narrow pass plus one
shuffle on the day and key. Rows that lack a required key are removed before
deduplication, so a newer copy without a product never displaces a valid one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY, SilverContract, field_or_null


def conform(df: DataFrame, contract: SilverContract, fields: tuple[str, ...] = ()) -> DataFrame:
    """Typed output columns in contract order; unknown landed fields are dropped.

    Each of the metadata ``fields`` adds a text column with its value as landed. Rows that
    are equal in all other columns then become one, with each field's greatest value.
    """
    if not fields:
        return df.select(*contract.derive(df))
    landed = df.select(*contract.derive(df), *(field_or_null(df, f"metadata.{f}").alias(f) for f in fields))
    return landed.groupBy(*contract.columns).agg(*(F.max(f).alias(f) for f in fields))


def drop_null_keys(df: DataFrame, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Rows whose required columns are all present; empty text is a valid value."""
    condition: Column | None = None
    for name in required:
        present = F.col(name).isNotNull()
        condition = present if condition is None else condition & present
    return df if condition is None else df.where(condition)


def newest_first(recency: str, tie_breakers: list[str]) -> list[Column]:
    """Newest copy first; NULL recency counts as oldest; ties go to the greatest values."""
    return [F.col(recency).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_breakers]


def keep_newest(df: DataFrame, keys: list[str], recency: str, tie_breakers: list[str]) -> DataFrame:
    """One row per key: the newest copy, ties broken on the remaining columns.

    A rank filter (``row_number() = 1``) plans as a partial limit in every map
    task before the shuffle and a final one after it, so however many copies
    a key has, at most one per map task crosses the shuffle: a key repeated
    across a large share of the input cannot pile up in one task.
    """
    window = Window.partitionBy(*keys).orderBy(*newest_first(recency, tie_breakers))
    return df.withColumn("_copy_rank", F.row_number().over(window)).where("_copy_rank = 1").drop(
        "_copy_rank"
    )


def dedup_columns(contract: SilverContract) -> tuple[list[str], list[str]]:
    """Key columns and the tie-break columns (all others in output order) of a contract."""
    keys = [DAY, contract.key]
    tie = [c for c in contract.columns if c not in keys and c != contract.recency]
    return keys, tie


def clean(bronze: DataFrame, contract: SilverContract, fields: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of a landed frame: typed, keyed and one row per key and day.

    Further metadata ``fields`` become text columns and have no say in which row is kept.
    """
    typed = drop_null_keys(conform(bronze, contract, fields), contract.required)
    keys, tie = dedup_columns(contract)
    return keep_newest(typed, keys, contract.recency, tie)
