"""Pairs within groups of any size."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from shoplake.operators.pairing import pairs_within


def test_every_pair_once_whatever_the_block(spark):
    groups = {"one": ["x"], "few": ["p", "q", "r"], "many": [f"i{n:03}" for n in range(90)]}
    rows = [(g, i) for g, items in groups.items() for i in items] + [(None, "x"), (None, "y")]
    members = spark.createDataFrame(rows, "g string, i string")
    wanted = sorted((g, a, b) for g, items in groups.items() for a, b in combinations(sorted(items), 2))
    for block in (7, 1000):
        assert sorted(tuple(r) for r in pairs_within(members, ["g"], "i", block).collect()) == wanted


def test_pairs_of_one_large_group_come_from_many_tasks(spark):
    members = spark.range(2000).select(F.lit("g").alias("g"), F.col("id").alias("i"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in plain}
    try:
        for key, value in plain.items():
            spark.conf.set(key, value)
        pairs = pairs_within(members, ["g"], "i", 250)
        counts = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(counts) == 2000 * 1999 // 2
    assert len(counts) > 4 and max(counts) < sum(counts) / 2
