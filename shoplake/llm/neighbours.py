"""Exact top-k search by inner product, pruned with segment statistics.

Two vectors are at least as far apart as the means and deviations of their segments
say. An inner product falls as the distance grows, so this lower bound on distance
is an upper bound on the score. Few long segments rule out most candidates, more
and shorter ones most of the rest, and only what is left gets exact scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that meet in one block of either side, and queries scored at once.
BLOCK, AT_ONCE = 4096, 64
#: Larger components could take a score out of a long's range.
LARGEST = 4_000_000.0


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that distances between rows bound those of the vectors."""
    edges = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
    size = np.diff(edges)
    mean = np.add.reduceat(vectors, edges[:-1], axis=1) / size
    square = np.add.reduceat(vectors * vectors, edges[:-1], axis=1) / size
    return np.hstack((mean, np.sqrt(np.maximum(square - mean * mean, 0)))) * np.sqrt(np.tile(size, 2))


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, levels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best (query, candidate, score) of each query, ties to the smaller id; whole numbers as vectors."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    statistics = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in levels]
    longest = np.sqrt((vectors * vectors).sum(1).max(initial=0))
    slack = 1e-9 * (np.sqrt((queries * queries).sum(1)) * longest + 1)  # for rounding
    exact_q, exact_c = queries.astype(np.int64), vectors.astype(np.int64)
    found: list[list[np.ndarray]] = [[], [], []]

    def scores(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", exact_q[q], exact_c[c])

    # Doubles hold whole numbers exactly up to 2^53, and multiply much faster.
    small = np.sqrt((queries * queries).sum(1).max(initial=0)) * longest < 2**53
    lowest = -np.inf if small else np.iinfo(np.int64).min

    def product(q: np.ndarray, c: np.ndarray) -> np.ndarray:
        return queries[q] @ vectors[c].T if small else exact_q[q] @ exact_c[c].T

    for first in range(0, len(queries), AT_ONCE):
        rows = np.arange(first, min(first + AT_ONCE, len(queries)))
        open_pairs = query_ids[rows][:, None] != ids
        least = np.full(len(rows), -np.inf)
        for given, held in statistics:
            bound = given[rows] @ held.T  # (|q|² + |c|² - least distance²) / 2
            open_pairs &= bound >= least[:, None]
            if len(ids) > k:  # exact scores of the most promising give a score that the k best reach
                bound[~open_pairs] = -np.inf
                likely = np.argpartition(bound, -k, axis=1)[:, -k:]
                known = scores(np.repeat(rows, k), likely.ravel()).reshape(likely.shape).astype(float)
                known[np.take_along_axis(bound, likely, 1) == -np.inf] = -np.inf
                least = np.maximum(least, known.min(axis=1) - slack[rows])
        open_pairs &= bound >= least[:, None]
        left = np.flatnonzero(open_pairs.any(axis=0))
        exact = product(rows, left)
        exact[~open_pairs[:, left]] = lowest
        least = np.partition(exact, -k, axis=1)[:, -k:].min(axis=1) if len(left) > k else np.full(len(rows), lowest)
        q, c = np.nonzero((exact >= least[:, None]) & open_pairs[:, left])
        score, c = exact[q, c].astype(np.int64), left[c]
        turn = np.lexsort((c, -score, q))
        q, c, score = q[turn], c[turn], score[turn]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        for column, values in zip(found, (query_ids[rows[q]], ids[c], score), strict=True):
            column.append(values[rank < k])
    return tuple(np.concatenate(column) if column else np.zeros(0, np.int64) for column in found)


def top_matches(
    vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0, levels: Sequence[int] = (8, 32)
) -> DataFrame:
    """The k best matches of each query vector among all other vectors.

    Every component x becomes floor(scale * x); scores are inner products of those.
    Takes ``vec_id`` (a whole number) and ``embedding``; further columns are left
    out. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer than k others gets them all. Vectors
    that are null, or hold a null or a non-finite component, take no part, nor does a
    null ``vec_id``. A finite component over four million stops the search with an
    error, as its scores may not fit a long. Vectors only match those of their own
    length. Rows that share a ``vec_id`` are no matches for each other.
    """

    def whole(x: Column) -> Column:
        too_large = F.raise_error(F.lit(f"A component of an embedding is over {LARGEST:.0f}; its scores may not fit a long."))
        return F.when(F.abs(x) > LARGEST, too_large).otherwise(F.floor(F.lit(scale) * x.cast("double")).cast("int"))

    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", whole).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
    )
    n, n_queries = sound.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-n_queries // BLOCK) or 1

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    keys = [F.size("v").alias("length")]
    queries = sound.where("is_query").select("vec_id", "v", *keys, part(query_blocks).alias("q"), every(blocks).alias("c"))
    others = sound.select("vec_id", "v", *keys, part(blocks).alias("c"), every(query_blocks).alias("q"))

    def meet(asked: pa.Table, given: pa.Table) -> pa.Table:
        sides = []
        for side in (asked, given):
            side = side.combine_chunks()
            ids = side.column("vec_id").to_numpy()
            flat = side.column("v").combine_chunks().flatten().to_numpy() if len(ids) else np.zeros(0)
            sides += [ids, flat.reshape(len(ids), -1).astype(float) if len(flat) else np.zeros((len(ids), 1))]
        best = best_in_block(*sides, k, levels)
        return pa.table([pa.array(c, pa.int64()) for c in best], names=["query_id", "vec_id", "score"])

    meeting = ["length", "q", "c"]
    found = queries.groupBy(*meeting).cogroup(others.groupBy(*meeting)).applyInArrow(meet, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
