"""Hard negatives: vectors of other labels that score close to an anchor's positives.

Scores are exact inner products of whole numbers, found by table lookup. For each
eight components of an anchor, a table holds the sums of all their subsets. A
candidate's components are cut into bits; eight bits of one weight make up a byte,
which picks the sum that they add to the score. So a product of eight components
takes one lookup for each bit, and no multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import checkpointed

#: Anchors and candidates that meet in one block, and candidates scored at once.
ANCHORS, CANDIDATES, AT_ONCE = 1024, 16_384, 1024
#: Components and scores stay below this, so that a hundred times a score fits a long.
LARGEST = 2**56


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight components, the sums of all their subsets: groups x 256 x anchors."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    groups = padded.T.reshape(padded.shape[1] // 8, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i : 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """The vectors' bits in two's complement, highest first: bits x groups of eight components x vectors."""
    largest = int(max(vectors.max(initial=0), ~vectors.min(initial=0)))
    weights = range(largest.bit_length(), -1, -1)
    return np.stack([np.packbits((vectors >> w & 1).astype(np.uint8), axis=1, bitorder="little").T for w in weights])


def table_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all vectors with all anchors, by doubling and adding what the bytes pick."""
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for place, plane in enumerate(planes):
        total += total
        for table, picked in zip(sums, plane, strict=True):
            if place:
                total += table[picked]
            else:  # the highest bit is the sign
                total -= table[picked]
    return total


def whole_numbers(vectors: pa.ChunkedArray, scale: float) -> np.ndarray:
    """Each component x as floor(scale * x), one row for each vector."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    scaled = np.floor(flat * scale).reshape(len(vectors), -1 if len(vectors) else 0)
    if np.abs(scaled).max(initial=0) >= LARGEST:
        raise OverflowError("The components of an embedding are too large for whole-number scores.")
    return scaled.astype(np.int64)


def _first(k: int, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Places of the k highest scores of each group, ties to smaller ids."""
    turn = np.lexsort((ids, -score, group))
    ordered = group[turn]
    return turn[np.arange(len(turn)) - np.searchsorted(ordered, ordered) < k]


class _Meeting:
    """Anchors and candidates that meet in one task."""

    def __init__(self, anchors: pa.Table, others: pa.Table, scale: float):
        self.ids, self.other_ids = anchors["vec_id"].to_numpy(), others["vec_id"].to_numpy()
        labels = np.concatenate((anchors["label"].to_numpy(), others["label"].to_numpy()))
        self.labels, self.other_labels = labels[: len(anchors)], labels[len(anchors) :]
        given, self.others = whole_numbers(anchors["embedding"], scale), whole_numbers(others["embedding"], scale)
        # No score, nor any step towards it, is larger than this.
        most = int(np.abs(given).astype(object).sum(1).max(initial=0)) << int(np.abs(self.others).max(initial=0)).bit_length() + 1
        if most >= LARGEST:
            raise OverflowError("Scores of these embeddings don't fit a long.")
        self.sums = subset_sums(given.astype(np.int32 if most < 2**31 else np.int64))

    def scored(self, anchors: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Scores of some candidates with some anchors, for a few candidates at a time."""
        sums = np.ascontiguousarray(self.sums[:, :, anchors])
        for first in range(0, len(others) if len(anchors) else 0, AT_ONCE):
            some = others[first : first + AT_ONCE]
            yield some, table_scores(sums, bit_planes(self.others[some])).astype(np.int64)

    def positives(self, k: int) -> pa.Table:
        """For each anchor, the k other candidates of its own label that score highest."""
        found = []
        for label in np.unique(self.labels):
            own = np.flatnonzero(self.labels == label)
            for some, scores in self.scored(own, np.flatnonzero(self.other_labels == label)):
                c, a = np.nonzero(self.other_ids[some][:, None] != self.ids[own])
                found.append(self._best(k, own[a], some[c], scores[c, a]))
        a, c, score = self._best(k, *_joined(found))
        return pa.table({"anchor_id": self.ids[a], "positive_id": self.other_ids[c], "positive_score": score})

    def negatives(self, k: int, positives: pa.ChunkedArray, share: tuple[int, int]) -> pa.Table:
        """For each anchor and positive, the k candidates of other labels that score highest within the share."""
        lists = positives.combine_chunks()
        counts = np.diff(lists.offsets.to_numpy())
        anchor = np.repeat(np.arange(len(counts)), counts)
        ids, known = (lists.flatten().field(name).to_numpy() for name in ("positive_id", "positive_score"))
        least, most = -(-known * share[0] // 100), known * share[1] // 100
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        lowest, highest = np.full(len(counts), LARGEST), np.full(len(counts), -LARGEST)
        np.minimum.at(lowest, anchor, least)
        np.maximum.at(highest, anchor, most)
        found = []
        for some, scores in self.scored(np.arange(len(self.ids)), np.arange(len(self.other_ids))):
            other = self.other_labels[some][:, None] != self.labels
            c, a = np.nonzero(other & (scores >= lowest) & (scores <= highest))
            score = scores[c, a]
            for turn in range(counts.max(initial=0)):
                pair = np.full(len(counts), -1)
                pair[anchor[place == turn]] = np.flatnonzero(place == turn)
                pair = pair[a]
                fits = (pair >= 0) & (score >= least[pair]) & (score <= most[pair])
                found.append(self._best(k, pair[fits], some[c[fits]], score[fits]))
        pair, c, score = self._best(k, *_joined(found))
        return pa.table(
            {
                "anchor_id": self.ids[anchor[pair]],
                "positive_id": ids[pair],
                "negative_id": self.other_ids[c],
                "positive_score": known[pair],
                "negative_score": score,
            }
        )

    def _best(self, k: int, group: np.ndarray, c: np.ndarray, score: np.ndarray) -> tuple[np.ndarray, ...]:
        best = _first(k, group, score, self.other_ids[c])
        return group[best], c[best], score[best]


def _joined(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    scale: float = 256.0,
    share: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Vectors of other labels that score nearly as high as an anchor's positives.

    Every component x becomes floor(scale * x); scores are inner products of those, and
    ties go to the smaller ``vec_id``. An anchor's positives are the other vectors of
    its label that score highest. For each of them, the highest scores of other labels
    are returned that lie within ``share``, in percent of the positive's score.
    Takes ``vec_id``, ``embedding`` and ``label`` (whole numbers); further columns are left
    out. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; an anchor without positives, or a
    positive without such negatives, has no rows. Vectors with a null id, label or
    vector, without components, or with a null or non-finite one, take no part. Vectors only meet
    those of their own length. Of rows that share a ``vec_id``, the one with the
    smallest label and vector counts. Scores of 2^56 or more stop the search with an error.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    sound = sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                         F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("v"))
    sound = checkpointed(sound.groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("is_anchor").alias("is_anchor")))
    sound = sound.select("vec_id", "v.label", "v.embedding", F.size("v.embedding").alias("length"), "is_anchor")
    n, n_anchors = sound.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    blocks, anchor_blocks = -(-n // CANDIDATES) or 1, -(-n_anchors // ANCHORS) or 1

    def part(of: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    meeting = ["length", "a", "c"]
    anchors = sound.where("is_anchor").withColumn("a", part(anchor_blocks))
    others = sound.select(*(F.col(c).alias(c) for c in sound.columns), part(blocks).alias("c"), every(anchor_blocks).alias("a")).groupBy(*meeting)

    def nearest(asked: pa.Table, given: pa.Table) -> pa.Table:
        return _Meeting(asked, given, scale).positives(positives)

    def within_share(asked: pa.Table, given: pa.Table) -> pa.Table:
        return _Meeting(asked, given, scale).negatives(negatives, asked["positives"], share)

    near = anchors.withColumn("c", every(blocks)).groupBy(*meeting).cogroup(others)
    near = near.applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    found = anchors.join(near, "vec_id").withColumn("c", every(blocks)).groupBy(*meeting).cogroup(others)
    found = found.applyInArrow(
        within_share, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    best_first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
