"""Byte-level BPE equals the tiktoken library, and joined halves equal plain merging."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from shoplake.llm import byte_pairs
from shoplake.llm.byte_pairs import PATTERN, BytePairs, encode_and_decode, read_ranks

from .rows import ODD_TEXTS, documents


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _text(rng: random.Random) -> str:
    kinds = ["aeinrstTH", "abc", "a", " \n\t", "0129", "'sdtrevml", "éß漢字🎉", "!?.-_", " 　\x1c"]
    return "".join("".join(rng.choices(rng.choice(kinds), k=rng.choice((1, 2, 3, 9, 40)))) for _ in range(rng.randrange(12)))


def test_random_texts_get_the_library_s_ids(ranks, library):
    rng, pairs = random.Random(5), BytePairs(ranks)
    for _ in range(3000):
        text = _text(rng)
        ids = pairs.encode(text)
        assert ids == library.encode_ordinary(text), text
        assert pairs.decode(ids) == text.encode()


def test_joined_halves_equal_merging_the_whole(ranks):
    rng, pairs = random.Random(6), BytePairs(ranks)
    for _ in range(1500):
        data = "".join(rng.choices("aabeinrst \n'é=", k=rng.randrange(1, 60))).encode()
        cut = rng.randrange(len(data) + 1)
        whole = list(pairs.merged(data))
        assert pairs.halved(data) == whole
        assert pairs.joined(pairs.halved(data[:cut]), pairs.halved(data[cut:])) == whole


def test_long_texts_are_cut_without_a_trace(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "BLOCK", 7)
    monkeypatch.setattr(byte_pairs, "KNOWN_WORDS", 20)
    rng, pairs = random.Random(7), BytePairs(ranks)
    for text in ["x" * 5000, " " * 3000, "no-break " * 300, *(_text(rng) * 3 for _ in range(300))]:
        ids = pairs.encode(text)
        assert ids == library.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_whole_rows(spark, library):
    docs = documents(spark, [*ODD_TEXTS, "<|endoftext|> is text"])
    docs = docs.selectExpr("*", "1 as ids", "'x' as decoded")
    got = {r.doc_id: r for r in encode_and_decode(docs.unionByName(docs.limit(2))).collect()}
    for i, text in enumerate([*ODD_TEXTS, "<|endoftext|> is text"]):
        assert list(got[i].ids) == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert encode_and_decode(docs.where("false")).count() == 0


def test_a_vocabulary_needs_all_single_bytes():
    with pytest.raises(ValueError, match="single bytes"):
        BytePairs({b"a": 0})
