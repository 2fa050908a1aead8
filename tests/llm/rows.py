"""Rows that the tests of this folder build."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, texts, lang="en", source="a", schema: str = DOCUMENTS) -> DataFrame:
    """Documents numbered from 0; lang and source are one value for all, or a list."""
    n = len(texts)
    langs = lang if isinstance(lang, list) else [lang] * n
    sources = source if isinstance(source, list) else [source] * n
    rows = [(i, t, langs[i], sources[i], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> str:
    """Made-up words, so that texts share nothing by accident."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "one",
    "a b c \x1cd",
    "𝔘nicode 🎉 ﷽ text\x00 with nul",
    "same words " * 40,
    "x" * 30000,
    "long text of many words " * 9000,
]
