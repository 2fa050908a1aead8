"""Removal of passages that repeat an earlier one, found by doubling window lengths.

A window of 20 words can only repeat if the windows of 5 words inside it do. So
each window is first stood for by one short window inside it, the one with the
smallest hash, which equal windows share. Windows whose short one occurs nowhere
else drop out; the rest are tried again at twice the length, until the length is
the full one. Only there is it settled which occurrence comes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import checkpointed, id_and, mixed, slices, window_hashes, word_hashes

TOP = np.iinfo(np.uint64).max


def _running(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` neighbours, with the results of half the width combined."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


class _Windows:
    """The full-length windows of a batch of texts, and the short windows that stand for them."""

    def __init__(self, texts: pa.StringArray, full: int):
        self.words, self.sizes = word_hashes(texts)
        self.full = full
        self.first = np.cumsum(self.sizes) - self.sizes
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        count = max(0, len(self.words) - full + 1)
        self.whole = self.text[:count] == self.text[full - 1 :][:count]

    def standing(self, length: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all windows of ``length`` words, and which of them stand for a window in ``among``."""
        short = window_hashes(self.words, length)
        if not len(self.whole):
            return short, np.zeros(len(short), bool)
        width = self.full - length + 1
        least = np.where(among, _running(short, width, np.minimum), 0)
        edge = np.zeros(width - 1, np.uint64)
        return short, _running(np.concatenate((edge, least, edge)), width, np.maximum) == short

    def still_in(self, length: int, places: np.ndarray) -> np.ndarray:
        """The full windows whose standing window of ``length`` words is at one of the places."""
        short = window_hashes(self.words, length)
        if not len(self.whole):
            return self.whole
        chosen = np.full(len(short), TOP)
        chosen[places] = short[places]
        width = self.full - length + 1
        return self.whole & (_running(chosen, width, np.minimum) == _running(short, width, np.minimum))

    def places(self, at: pa.ListArray) -> np.ndarray:
        """Places within each text as places in the whole batch."""
        inner = at.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.diff(at.offsets.to_numpy())
        return inner + np.repeat(self.first, sizes)


def _digests(texts: pa.StringArray, doc: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """96 bits for the words of each window, so that in effect only equal words share them."""
    found, words, current = [], [], -1
    for d, a in zip(doc.tolist(), at.tolist(), strict=True):
        if d != current:
            words, current = texts[d].as_py().encode().split(), d
        found.append(blake2b(b" ".join(words[a : a + length]), digest_size=12).digest())
    return np.frombuffer(b"".join(found), [("key", "<i8"), ("more", "<i4")])


def _rows_of(part: pa.RecordBatch, windows: _Windows, keys: np.ndarray, chosen: np.ndarray, last: bool) -> pa.RecordBatch:
    """One row per chosen window, save that copies within the batch are settled here.

    Only the first copy keeps its key. The others repeat for certain; they go
    by a key of their own, so no key has more rows than there are batches.
    """
    at = np.flatnonzero(chosen)
    doc = windows.text[at]
    inner = (at - windows.first[doc]).astype(np.int32)
    key, more = keys[at].view(np.int64), np.zeros(len(at), np.int32)
    if last:
        digests = _digests(part.column("text"), doc, inner, windows.full)
        key, more = digests["key"], digests["more"]
    turn = np.lexsort((more, key))
    same = np.zeros(len(at), bool)
    same[1:] = (key[turn][1:] == key[turn][:-1]) & (more[turn][1:] == more[turn][:-1])
    # A row that is given twice isn't later than itself.
    lead, ids = np.empty(len(at), int), part.column("doc_id").dictionary_encode().indices.to_numpy()[doc]
    lead[turn] = turn[np.maximum.accumulate(np.where(same, 0, np.arange(len(at))))]
    later = (lead != np.arange(len(at))) & ((ids != ids[lead]) | (inner != inner[lead]))
    settled = later.copy()
    if not last:
        leads = turn[:-1][same[1:]]
        settled[leads] = True
    own = mixed(key.view(np.uint64) + at.astype(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            part.column("doc_id").take(pa.array(doc)),
            pa.array(inner),
            pa.array(settled),
            pa.array(np.where(later, own, key)),
            pa.array(more),
        ],
        names=["doc_id", "at", "settled", "key", "more"],
    )


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.compute.sort_indices(batch.column("doc_id")))


def remove_repeats(docs: DataFrame, window: int = 20, shortest: int = 5) -> DataFrame:
    """Texts without the words of any window whose words also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the
    same one. Windows are judged on the given texts, not on what removal leaves.
    Takes ``doc_id`` and ``text``; further columns are left out. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space;
    one row for each given row. A null text counts as empty; texts shorter than a
    window stay whole. Rows that share ``doc_id`` and text count as one document. Where
    a ``doc_id`` has different texts, or is null, its texts are never earlier nor later than
    others, so they stay whole.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spread, apart = texts.where("doc_id is not null"), texts.where("doc_id is null")
    digest = F.md5("text")
    several = checkpointed(spread.groupBy("doc_id").agg((F.min(digest) < F.max(digest)).alias("differ")).where("differ").select("doc_id"))
    if not several.isEmpty():
        apart = apart.unionByName(spread.join(several, "doc_id", "left_semi"))
        spread = spread.join(several, "doc_id", "left_anti")
    # Copies of a whole text repeat its first one throughout; only first ones are searched.
    # All levels join the same rows, so the texts are shuffled once and read again.
    firsts = spread.groupBy(digest, F.length("text")).agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.lit(True).alias("first"))
    hit_schema = id_and(docs, "at int, settled boolean, key long, more int")

    def level(known: DataFrame, length: int, before: int | None) -> DataFrame:
        """Places of windows of ``length`` words that repeat, among the windows that survived ``before``."""

        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    part = _in_order(part)
                    windows = _Windows(part.column("text"), window)
                    among = windows.whole
                    if before:
                        among = windows.still_in(before, windows.places(part.column("at")))
                    keys, chosen = windows.standing(length, among)
                    yield _rows_of(part, windows, keys, chosen, length == window)

        rows = known.mapInArrow(emit, hit_schema)
        copies = Window.partitionBy("key", "more")
        if length < window:
            again = F.col("settled") | (F.count(F.lit(1)).over(copies) > 1)
        else:
            again = F.col("settled") | (F.struct("doc_id", "at") > F.min(F.struct("doc_id", "at")).over(copies))
        return (
            rows.withColumn("again", again)
            .where("again")
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_list("at")).alias("at"))
        )

    known, length, before = spread.join(firsts, "doc_id", "left_semi"), shortest, None
    while True:
        found = level(known, length, before)
        if length == window:
            break
        known = spread.join(found, "doc_id")
        before, length = length, min(2 * length, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, totals, removed = [], [], []
            for text, at, first in zip(*(batch.column(c).to_pylist() for c in ("text", "at", "first")), strict=True):
                words = text.encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                if not first and len(words) >= window:
                    gone[0] = 1
                elif at:
                    np.add.at(gone, at, 1)
                    np.add.at(gone, np.array(at) + window, -1)
                stays = np.cumsum(gone)[: len(words)] == 0
                left = [w for w, s in zip(words, stays.tolist(), strict=True) if s]
                kept.append(b" ".join(left).decode())
                totals.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    whole = spread.join(found, "doc_id", "left").join(firsts, "doc_id", "left")
    whole = whole.select("doc_id", "text", "at", F.col("first").isNotNull().alias("first"))
    apart = apart.select("doc_id", "text", F.lit(None).cast("array<int>").alias("at"), F.lit(True).alias("first"))
    return whole.unionByName(apart).mapInArrow(cut, id_and(docs, "n_words long, n_removed long, kept string"))
