"""From raw documents to a tokenised training mix, in five stages.

Each stage takes the documents that the stage before has kept, and the folder of
the other tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.boilerplate import remove_boilerplate
from shoplake.llm.mixing import mix_sources
from shoplake.llm.near_copies import near_copy_classes
from shoplake.llm.subwords import encode_and_decode
from shoplake.llm.texts import checkpointed
from shoplake.llm.toxicity import drop_toxic
from shoplake.session import new_workspace, prepare
from shoplake.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return drop_toxic(docs, read_table(prepare(spark), sf_dir, "labels"))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sources share."""
    cleaned = remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies, and one of rows repeated under one ``doc_id``."""
    prepare(spark)
    ids = near_copy_classes(docs).where("doc_id is not null").groupBy("doc_id")
    ids = checkpointed(ids.agg(F.bool_or("representative").alias("stays"), F.count(F.lit(1)).alias("n")))
    single = docs.join(ids.where("not stays or n > 1"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("stays and n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix takes it, so that sources have their target weights.

    Documents that share a ``doc_id``, or have none, are all taken as often as the one taken most.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("n"))
    copies = copies.select("id", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("copy"))
    return docs.join(copies, docs["doc_id"].eqNullSafe(copies["id"])).select(*(docs[c] for c in docs.columns))


def tokenised(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix, and the text they decode to."""
    prepare(spark)
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_boilerplate),
    ("near dedup", without_near_copies),
    ("source mix", mixed),
    ("tokens", tokenised),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared folder and read again."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
