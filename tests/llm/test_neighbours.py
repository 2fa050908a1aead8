import math
import random

import pytest
from pyspark.sql import functions as F

from shoplake.llm.neighbours import top_matches

SCHEMA = "vec_id long, embedding array<float>, label int"


def test_equals_scoring_every_pair(spark):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.2) + (i % 3) for _ in range(19)] for i in range(900)]
    vectors += vectors[:40] * 3 + [[0.5] * 19] * 50
    odd = [None, [None] * 19, [float("nan")] + [0.0] * 18, [float("inf")] * 19, [], [1.0, 2.0], [3.0, -1.0]]
    all_vectors = vectors + odd
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(all_vectors)], SCHEMA)
    got = {}
    for r in top_matches(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    single = {i: [math.floor(64 * x) for x in v] for i, v in enumerate(
        [r["embedding"] for r in df.limit(len(vectors)).orderBy("vec_id").collect()])}
    for q in range(0, len(vectors), 20):
        scores = [(-sum(a * b for a, b in zip(single[q], v, strict=True)), i) for i, v in single.items() if i != q]
        assert got[q] == sorted(scores)[:20]
    assert all(q < len(vectors) for q in got)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0], 0), (1, [2.0], 0), (2, [-1.0], 0)], SCHEMA)
    rows = top_matches(df, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in sorted(rows)] == [(0, 1, 1, 64 * 128), (0, 2, 2, -64 * 64)]
    assert top_matches(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_scores_beyond_the_exact_range_of_doubles(spark):
    large = [[3e6 + i, 2e6 - i, 1.5] for i in range(40)]
    rows = top_matches(spark.createDataFrame([(i, v, 0) for i, v in enumerate(large)], SCHEMA), F.col("vec_id") == 0).collect()
    whole = [[math.floor(64 * x) for x in v] for v in large]
    best = sorted((-sum(a * b for a, b in zip(whole[0], v, strict=True)), i) for i, v in enumerate(whole) if i)[:20]
    assert sorted((-r["score"], r["vec_id"]) for r in rows) == best


def test_too_large_components_are_an_error(spark):
    df = spark.createDataFrame([(0, [1.0], 0), (1, [5e6], 0), (2, [2.0], 0)], SCHEMA)
    with pytest.raises(Exception, match="over 4000000"):
        top_matches(df, F.col("vec_id") == 0).collect()
