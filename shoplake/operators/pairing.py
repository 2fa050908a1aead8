"""Pairs of the members of groups, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_within(members: DataFrame, group: list[str], item: str, block: int = 1000) -> DataFrame:
    """Every two items ``a`` < ``b`` of a group, as rows with the group's columns.

    ``members`` holds each item of a group once. Groups of more than ``block`` items
    are cut into blocks by hash, and each two blocks meet under a join key of their
    own, so the pairs of one large group are spread over many tasks.
    """
    sizes = members.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block)
    placed = members.join(sizes, group).select(
        *group, item, F.pmod(F.xxhash64(item), blocks).alias("_own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other")
    )
    meeting = [*group, "_low", "_high"]
    met = placed.withColumn("_low", F.least("_own", "_other")).withColumn("_high", F.greatest("_own", "_other"))
    a = met.select(*meeting, F.col(item).alias("a"), F.col("_own").alias("_own_a"))
    b = met.select(*meeting, F.col(item).alias("b"), F.col("_own").alias("_own_b"))
    # Two items of one block meet only where the block meets itself.
    return a.join(b, meeting).where("a < b and (_low = _high or _own_a <> _own_b)").select(*group, "a", "b")
