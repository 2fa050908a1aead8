"""Table scores are inner products, and mined negatives equal a plain search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplake.llm import hard_negatives
from shoplake.llm.hard_negatives import bit_planes, mine_hard_negatives, subset_sums, table_scores

SCHEMA = "vec_id long, embedding array<float>, label int, length string"


def test_table_scores_are_inner_products():
    rng = np.random.default_rng(3)
    for size, low, high in ((1, -1, 1), (8, 0, 5), (13, -300, 200), (64, -(2**20), 2**20), (9, 0, 1)):
        anchors, others = rng.integers(low, high, (7, size)), rng.integers(low, high, (11, size))
        assert (table_scores(subset_sums(anchors), bit_planes(others)) == others @ anchors.T).all()


def _plain(rows, anchors, positives=5, negatives=10):
    """The same search, one score at a time."""
    whole = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            value = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            whole[vec_id] = min(whole.get(vec_id, value), value)
    found = set()
    for a in (i for i in whole if i % anchors == 0):
        label, v = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(v, w, strict=True)), i, other) for i, (other, w) in whole.items() if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:positives]:
            fitting = [s for s in scores if s[2] != label and -30 * p <= -100 * s[0] <= -90 * p][:negatives]
            found.update((a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fitting, 1))
    return found


def test_mined_negatives_equal_a_plain_search(spark, monkeypatch):
    for name, size in (("ANCHORS", 5), ("CANDIDATES", 60), ("AT_ONCE", 17)):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 0.3) for _ in range(10)] for _ in range(4)]
    rows = []
    for i in range(240):
        label = 0 if i % 3 == 0 else rng.randrange(4)  # one label holds over a third of the rows
        mixed = centres[rng.randrange(4)] if rng.random() < 0.3 else centres[label]
        rows.append((i, [round(x + rng.gauss(0, 0.2), 1) for x in mixed], label, "x"))  # coarse values give ties
    rows += [(300, None, 1, "x"), (310, [0.1] * 10, None, "x"), (None, [0.1] * 10, 1, "x"), (320, [None] + [0.1] * 9, 1, "x"),
             (330, [math.inf] * 10, 1, "x"), (340, [math.nan] * 10, 1, "x"), (350, [0.5, 0.5], 1, "x"), (351, [0.5, 0.4], 1, "x"),
             (352, [0.3, 0.1], 2, "x"), (360, [], 2, "x"), rows[10], rows[20], (20, [9.0] * 10, 3, "x"), (400, [0.0] * 10, 0, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    want = _plain([r for r in rows if r[1] != []], 10)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert len({r[0] for r in want}) > 15


def test_no_rows_and_oversized_scores(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    large = spark.createDataFrame([(0, [1e12], 1, ""), (1, [1e12], 1, "")], SCHEMA)
    with pytest.raises(Exception, match="fit a long"):
        mine_hard_negatives(large, F.col("vec_id") % 10 == 0).count()
