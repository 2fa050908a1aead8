"""Helpers that several text operators share: words, window hashes, batches and checkpoints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import checkpoint_root

#: A word is any run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"

_STEP = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_STEP), -1, 2**64))
#: Longest words, in bytes, that are hashed as a polynomial. Long ones can be built to share its value.
_LONG = 64
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def word_count(text: str | Column) -> Column:
    """Words of a text as a long; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text) if isinstance(text, str) else text, F.lit(WORD)), F.lit(0)).cast("long")


def id_and(docs: DataFrame, columns: str) -> str:
    """The schema of ``doc_id``, as the documents have it, and further columns."""
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the cluster's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_few(rows: DataFrame, most: int = 10_000) -> DataFrame:
    """Marks rows to be sent to every task if they are counted and few, so that joins needn't shuffle."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about ``most`` bytes of text, so that memory doesn't follow the batch's size."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(first, last - first)
        first = last


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values spread evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash's base and of its inverse, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            cls.up = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, _STEP))), dtype=np.uint64)
            cls.down = np.cumprod(np.concatenate(([np.uint64(1)], np.full(size, _INVERSE))), dtype=np.uint64)
        return cls.up, cls.down


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of values[start:end], for all spans at once."""
    up, down = _Powers.reach(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of all texts in order, and the number of words of each text."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = ~_SPACES[raw]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(raw))]
    begins[edges], stops[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = span_hashes(raw.astype(np.uint64) + np.uint64(1), starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG).tolist():
        hashes[i] = int.from_bytes(blake2b(raw[starts[i] : ends[i]], digest_size=8).digest(), "little")
    return hashes, np.diff(np.searchsorted(starts, bounds))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for the ``length`` words that begin at each place; places too near the end are left out."""
    starts = np.arange(max(0, len(words) - length + 1))
    return span_hashes(words, starts, starts + length)
