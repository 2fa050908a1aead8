"""SentencePiece BPE encoding and decoding with numpy merge rounds.

A text becomes one flat array of symbols. In every round each word finds its best
ranked pair of neighbours, all words merge their leftmost such pairs at once, and
the array is compacted, until no word has a pair left to merge. Words are encoded
once per task and reused, since most words of a corpus are repeats.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import id_and, slices

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6
#: Words whose encodings a task keeps before it starts its store afresh.
KNOWN_WORDS = 1_000_000


class Subwords:
    """The tables of one BPE model, small enough to ship with a task."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(model_file, "rb") as f:
            model.ParseFromString(f.read())
        norm = model.normalizer_spec
        if (
            model.trainer_spec.model_type != proto.TrainerSpec.BPE
            or not model.trainer_spec.byte_fallback
            or norm.precompiled_charsmap
            or norm.remove_extra_whitespaces
            or not (norm.add_dummy_prefix and norm.escape_whitespaces)
            or any(p.type == USER_DEFINED or SPACE in p.piece.lstrip(SPACE) for p in model.pieces)
        ):
            raise ValueError(
                f"{model_file}: only BPE models with byte fallback, a word prefix and no normalisation are supported"
            )
        ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.byte_ids = np.zeros(256, np.int32)
        surfaces = []
        for i, p in enumerate(model.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                surfaces.append(bytes([int(p.piece[1:-1], 16)]))
            elif p.type == CONTROL:
                surfaces.append(b"")
            elif p.type == UNKNOWN:
                surfaces.append(model.trainer_spec.unk_surface.encode())
            else:
                surfaces.append(p.piece.replace(SPACE, " ").encode())
        self.begins_with_space = np.array([p.type == NORMAL and p.piece[0] == SPACE for p in model.pieces])
        self.is_control = np.array([p.type == CONTROL for p in model.pieces])
        self.surface_size = np.array([len(s) for s in surfaces], np.int64)
        self.surface_start = np.concatenate(([0], np.cumsum(self.surface_size)[:-1]))
        self.surface_bytes = np.frombuffer(b"".join(surfaces), np.uint8)

        # A symbol is a piece's id, or for a character outside the vocabulary its code point above all ids.
        self.size = len(model.pieces)
        chars = {ord(t): i for t, i in ids.items() if len(t) == 1}
        self.char_codes = np.array(sorted(chars), np.int64)
        self.char_ids = np.array([chars[c] for c in self.char_codes.tolist()], np.int64)

        pairs, neighbours, cautious = {}, set(), set()
        for text, i in ids.items():
            neighbours.update((ord(a) << 21) | ord(b) for a, b in zip(text, text[1:], strict=False))
            for k in range(1, len(text)):
                left, right = text[:k], text[k:]
                if left in ids and right in ids:
                    pairs[ids[left] * self.size + ids[right]] = (order[scores[text]], i)
                    # A merge may open a pair that ranks no worse; its other places must then wait a round.
                    cautious.update(ids[x] for x in (left, right) if scores[x] <= scores[text])
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k][0] for k in self.pair_keys.tolist()], np.int32)
        self.pair_ids = np.array([pairs[k][1] for k in self.pair_keys.tolist()], np.int64)
        self.neighbours = np.array(sorted(neighbours), np.int64)
        self.cautious = np.zeros(self.size, bool)
        self.cautious[list(cautious)] = True

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of ids of each word."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        if not len(codes):
            return np.zeros(0, np.int32), size
        at = np.searchsorted(self.char_codes, codes).clip(max=len(self.char_codes) - 1)
        symbols = np.where(self.char_codes[at] == codes, self.char_ids[at], self.size + codes)
        word = np.repeat(np.arange(len(words)), size)
        # No piece spans two characters that no piece holds side by side, so a word can be cut between them.
        seam = np.ones(len(codes), bool)
        beside = (codes[:-1] << 21) | codes[1:]
        near = np.searchsorted(self.neighbours, beside).clip(max=len(self.neighbours) - 1)
        seam[1:] = (word[1:] != word[:-1]) | (self.neighbours[near] != beside)
        stretch = np.cumsum(seam) - 1

        done_symbols, done_places = [], []
        place = np.arange(len(symbols))
        rank, merged = self._pairs(symbols, stretch, place)
        while len(symbols):
            first = np.concatenate(([True], stretch[1:] != stretch[:-1]))
            starts = np.flatnonzero(first)
            best = np.minimum.reduceat(rank, starts)[np.cumsum(first) - 1]
            ended = best == NEVER
            if ended.any():
                done_symbols.append(symbols[ended])
                done_places.append(place[ended])
            chosen = np.flatnonzero((rank == best) & ~ended)
            if not len(chosen):
                break
            # Leftmost first: in a run of overlapping pairs every other one merges.
            new_run = np.concatenate(([True], np.diff(chosen) != 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(chosen)), 0))
            leads = np.concatenate(([True], stretch[chosen[1:]] != stretch[chosen[:-1]]))
            one_only = np.logical_or.reduceat(self.cautious[merged[chosen]], np.flatnonzero(leads))
            one_only = one_only[np.cumsum(leads) - 1]
            chosen = chosen[np.where(one_only, leads, (np.arange(len(chosen)) - run_start) % 2 == 0)]

            symbols[chosen] = merged[chosen]
            keep = ~ended
            keep[chosen + 1] = False
            now = (np.cumsum(keep) - 1)[chosen]
            symbols, stretch, place = symbols[keep], stretch[keep], place[keep]
            rank, merged = rank[keep], merged[keep]
            changed = np.concatenate((now, now[now > 0] - 1))
            rank[changed], merged[changed] = self._pairs(symbols, stretch, changed)

        symbols, place = np.concatenate(done_symbols), np.concatenate(done_places)
        turn = np.argsort(place)
        return self._spell_out(symbols[turn], word[place[turn]], len(words))

    def _pairs(self, symbols: np.ndarray, stretch: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged id of the pairs that begin at these places; NEVER where nothing merges."""
        rank, merged = np.full(len(at), NEVER, np.int32), np.zeros(len(at), np.int64)
        after = np.minimum(at + 1, len(symbols) - 1)
        a, b = symbols[at], symbols[after]
        able = np.flatnonzero((stretch[at] == stretch[after]) & (after > at) & (a < self.size) & (b < self.size))
        key = a[able] * self.size + b[able]
        found = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
        hit = self.pair_keys[found] == key
        rank[able[hit]], merged[able[hit]] = self.pair_ranks[found[hit]], self.pair_ids[found[hit]]
        return rank, merged

    def _spell_out(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters outside the vocabulary as the ids of their UTF-8 bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            spelled = [chr(c).encode("utf-8", "replace") for c in (symbols[strange] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[strange] = [len(b) for b in spelled]
            begin = np.cumsum(times) - times
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            where = np.repeat(begin[strange], times[strange])
            inner = np.arange(len(where)) - np.repeat(np.cumsum(times[strange]) - times[strange], times[strange])
            symbols[where + inner] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbols.astype(np.int32), np.bincount(word, minlength=words)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The texts of consecutive id sequences; the space that encoding put in front is dropped."""
        times = self.surface_size[ids]
        end = np.cumsum(times)
        flat = np.arange(end[-1] if len(end) else 0) + np.repeat(self.surface_start[ids] - (end - times), times)
        data = self.surface_bytes[flat].tobytes()
        bounds = np.concatenate(([0], end))[np.concatenate(([0], np.cumsum(sizes)))]
        texts, first = [], 0
        for k, n in enumerate(sizes.tolist()):
            lead = first
            while lead < first + n and self.is_control[ids[lead]]:
                lead += 1
            skip = int(lead < first + n and self.begins_with_space[ids[lead]])
            texts.append(_text(data[bounds[k] + skip : bounds[k + 1]]))
            first += n
        return texts


def _text(data: bytes) -> str:
    """UTF-8 to text, with one replacement character for each byte that belongs to no character."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode("utf-8", "surrogateescape").translate({0xDC00 + b: 0xFFFD for b in range(128, 256)})


def words_of(text: str) -> list[str]:
    """The stretches that no piece crosses: each run of spaces with the word behind it."""
    if not text:
        return []
    parts = text.replace(SPACE, " ").split(" ")
    if "" not in parts:
        return parts
    words, run = [], 0
    for part in parts:
        if part:
            words.append(SPACE * run + part)
            run = 0
        else:
            run += 1
    return words + [SPACE * (run - 1)] * bool(run)


class _Encoder:
    """Encodes texts word by word, remembering the words of earlier batches."""

    def __init__(self, subwords: Subwords):
        self.subwords = subwords
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        split = [words_of(t) for t in texts]
        fresh = list(set().union(*split).difference(self.known))
        if fresh:
            ids, sizes = self.subwords.encode_words([SPACE + w for w in fresh])
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh)), strict=True))
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
        starts = np.cumsum(self.sizes) - self.sizes
        known = self.known
        word = np.fromiter((known[w] for words in split for w in words), np.int64)
        times = self.sizes[word]
        end = np.cumsum(times)
        flat = self.ids[np.arange(end[-1] if len(end) else 0) + np.repeat(starts[word] - (end - times), times)]
        upto = np.concatenate(([0], end))[np.concatenate(([0], np.cumsum([len(w) for w in split])))]
        return flat, np.diff(upto)


def encode_and_decode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Takes ``doc_id`` and ``text``; further columns are left out. Returns ``doc_id``,
    ``ids`` (array of int) and ``decoded``, one row for each given row. A null text
    counts as empty, and an empty text has no ids. ``model_file`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    subwords = Subwords(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast(subwords)
    schema = id_and(docs, "ids array<int>, decoded string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").to_pylist()
                ids, sizes = encoder.encode(texts)
                offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())),
                        pa.array(encoder.subwords.decode(ids, sizes), pa.string()),
                    ],
                    names=["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)
