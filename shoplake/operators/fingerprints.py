"""Fingerprints of a day's rows, to tell whether a day has changed without comparing its rows.

The hashes of all rows are added up, so their order doesn't matter but every repeat counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.contracts import DAY


def _leaves(schema: T.StructType, within: Column | None = None) -> list[Column]:
    """All columns and the fields inside them; a record itself counts too, as it can be missing as a whole."""
    found = []
    for field in schema.fields:
        column = F.col(field.name) if within is None else within.getField(field.name)
        found += [column.isNotNull(), *_leaves(field.dataType, column)] if isinstance(field.dataType, T.StructType) else [column]
    return found


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """Per day, the number of rows and 128 bits that depend on all of their values."""
    leaves = _leaves(rows.schema)
    # Hashing passes over NULLs, so where they stand is hashed as well.
    nulls = F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in leaves))
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *leaves).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(DAY).agg(F.concat_ws(" ", F.count("*"), *sums).alias("fingerprint"))


def changed_days(rows: DataFrame, before: DataFrame) -> list[dt.date]:
    """Days of ``rows`` whose rows aren't the same as in ``before``."""
    known = day_fingerprints(before).withColumnRenamed("fingerprint", "known")
    compared = day_fingerprints(rows).join(known, DAY, "left")
    return sorted(r[0] for r in compared.where(~F.col("fingerprint").eqNullSafe(F.col("known"))).select(DAY).collect())
