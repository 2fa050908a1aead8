"""Byte-level BPE encoding and decoding by joining encoded halves.

A piece of text is encoded by encoding its halves and joining the results. Joining
only has to look at the tokens around the cut: those are encoded anew, in a window
that grows until its outermost tokens come out as they were. No merge then crosses
the window's edges, so all tokens beyond them stand as well. Joining is associative,
so long texts can be cut anywhere and put together in any order of neighbours.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import id_and, slices

#: What a token may span: contractions, words, numbers, signs and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern sees it. No piece reaches from another character into white space,
#: so a text can be cut in front of the white space before each word.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
#: Words whose ids a task remembers, and tokens that are decoded at once.
KNOWN_WORDS, BLOCK = 500_000, 1 << 16
#: Bytes of the longest halves and windows that a task remembers.
HALF, WINDOW = 8, 32


class BytePairs(dict):
    """The ranks of a byte-level vocabulary; as a dictionary, the ids of the words encoded so far."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        super().__init__()
        missing = [b for b in range(256) if bytes([b]) not in ranks]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} of the 256 single bytes")
        self.ranks = ranks
        self.pieces = regex.compile(pattern).findall
        self.surfaces = {rank: token for token, rank in ranks.items()}
        self.halves: dict[bytes, list[bytes]] = {}
        self.windows: dict[bytes, list[bytes]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KNOWN_WORDS:
            for store in (self, self.halves, self.windows):
                store.clear()
        self[word] = ids = tuple(self.ranks[t] for piece in self.pieces(word) for t in self.tokens(piece.encode()))
        return ids

    def tokens(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece; one that is in the vocabulary is a single token."""
        return [piece] if piece in self.ranks else self.halved(piece)

    def halved(self, data: bytes) -> list[bytes]:
        """The tokens of a piece, by encoding both halves and joining them; halves of many pieces are alike."""
        if data in self.halves:
            return self.halves[data]
        if len(data) < 2:
            return [data] if data else []
        middle = len(data) // 2
        tokens = self.joined(self.halved(data[:middle]), self.halved(data[middle:]))
        if len(data) <= HALF:
            self.halves[data] = tokens
        return tokens

    def joined(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The tokens of two neighbours together, given the tokens of each."""
        if not left or not right:
            return left or right
        before, after = 1, 1  # tokens of either side in the window
        while True:
            window = self.window(b"".join(left[-before:] + right[:after]))
            left_holds = before >= len(left) or window[0] == left[-before]
            right_holds = after >= len(right) or window[-1] == right[after - 1]
            if left_holds and right_holds:
                return [*left[:-before], *window, *right[after:]]
            before *= 1 if left_holds else 2
            after *= 1 if right_holds else 2

    def window(self, data: bytes) -> list[bytes]:
        """The tokens of a few neighbours taken together."""
        if len(data) > WINDOW:
            return self.merged(data)
        if data not in self.windows:
            self.windows[data] = self.merged_in_place(data)
        return self.windows[data]

    def merged_in_place(self, data: bytes) -> list[bytes]:
        """The tokens of a short window: its best ranked neighbours merge, leftmost first, until none has a rank."""
        rank, never = self.ranks.get, len(self.ranks) + 1
        tokens = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], never) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < never:
            i = pairs.index(best)
            tokens[i] += tokens.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(tokens[i - 1] + tokens[i], never)
            if i < len(pairs):
                pairs[i] = rank(tokens[i] + tokens[i + 1], never)
        return tokens

    def merged(self, data: bytes) -> list[bytes]:
        """The same for a window of any length, with its pairs in a heap."""
        rank, never = self.ranks.get, len(self.ranks) + 1
        ends = list(range(1, len(data) + 1))  # where the token that begins here ends; 0 if none does
        begins = list(range(-1, len(data)))  # where the token before the one that begins here begins
        heap = [(r, i) for i in range(len(data) - 1) if (r := rank(data[i : i + 2], never)) < never]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            middle = ends[i]
            if not middle or middle == len(data) or rank(data[i : ends[middle]], never) != r:
                continue  # one of the two has merged with another neighbour since
            end = ends[i] = ends[middle]
            ends[middle] = 0
            if end < len(data):
                begins[end] = i
                if (r := rank(data[i : ends[end]], never)) < never:
                    heapq.heappush(heap, (r, i))
            if i and (r := rank(data[begins[i] : end], never)) < never:
                heapq.heappush(heap, (r, begins[i]))
        tokens, i = [], 0
        while i < len(data):
            tokens.append(data[i : ends[i]])
            i = ends[i]
        return tokens

    def encode(self, text: str) -> list[int]:
        """The ids of a text: those of its words after each other."""
        return list(chain.from_iterable(map(self.__getitem__, WORDS.findall(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the ids stand for, those of both halves after each other."""
        if len(ids) > BLOCK:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        return b"".join(map(self.surfaces.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file with a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_and_decode(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every whole text, and the bytes that they decode to.

    Takes ``doc_id`` and ``text``; further columns are left out. Returns ``doc_id``,
    ``ids`` (array of int) and ``decoded`` (binary), one row for each given row. A null
    text counts as empty, and an empty text has no ids. Strings that look like special
    tokens are ordinary text. ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [pairs.encode(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.fromiter(chain.from_iterable(ids), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                        pa.array(map(pairs.decode, ids), pa.binary()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, id_and(docs, "ids array<int>, decoded binary"))
