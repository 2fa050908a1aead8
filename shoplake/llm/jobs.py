"""The operators applied to the stored tables, with the settings used in production.

Each job takes the session and the folder of the tables, and returns one row for
each row of the table that it is about, with long results reduced to digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    boilerplate,
    byte_pairs,
    mixing,
    near_copies,
    neighbours,
    pages,
    quality,
    secrets,
    substrings,
    subwords,
    toxicity,
)
from shoplake.session import prepare
from shoplake.sources.tables import read_table


def subword_tokens(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, their number and digest, and the digest of the text they decode to."""
    encoded = subwords.encode_and_decode(read_table(prepare(spark), root, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_pair_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of every document, their number and digest, and the digest of the bytes they decode to."""
    encoded = byte_pairs.encode_and_decode(read_table(prepare(spark), root, "documents"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials found in every document: counts by pattern, and all spans with those of learned formats."""
    found = secrets.find_secrets(read_table(prepare(spark), root, "documents"))

    def spans(wanted) -> F.Column:
        return F.array_join(
            F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
            ",",
        )

    def number(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind in secrets.PATTERNS),
        F.sha2(spans(F.filter("spans", lambda s: s["kind"] != secrets.LEARNED)), 256).alias("base_sha256"),
        spans(F.col("spans")).alias("spans"),
        number(secrets.LEARNED),
    )


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words left of every document once passages of 20 words that occur earlier are removed."""
    kept = substrings.remove_repeats(read_table(prepare(spark), root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a training mix takes so that sources meet their target weights."""
    return mixing.mix_sources(read_table(prepare(spark), root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings with the highest inner products for every twentieth embedding."""
    return neighbours.top_matches(read_table(prepare(spark), root, "embeddings"), F.col("vec_id") % 20 == 0)


def near_copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies of every document, and whether it represents the class."""
    return near_copies.near_copy_classes(read_table(prepare(spark), root, "documents"))


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored web page and its length."""
    return pages.extract_text(read_table(prepare(spark), root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def boilerplate_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without lines that ten sources or more share, and how many lines went."""
    cleaned = boilerplate.remove_boilerplate(read_table(prepare(spark), root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether the quality rules keep it."""
    return quality.rate_documents(read_table(prepare(spark), root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, from a classifier trained on the labelled ones."""
    documents, labels = (read_table(prepare(spark), root, name) for name in ("documents", "labels"))
    return toxicity.score_documents(documents, labels).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic"
    )
