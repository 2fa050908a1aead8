"""Mixing sources to target weights by pivotal rounding of copy probabilities.

Each document of a source should be taken the same fractional number of times.
The whole part is taken outright; the fractions meet in pairs. In each pair, words
move from one document to the other, at random in a way that keeps every
document's expectation, until one of them is taken fully or not at all. The open
one meets the next document. What is left open in each bundle of documents goes up
a tree of ever fewer bundles, so a source ends at most one document off its target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.texts import broadcast_if_few, checkpointed, word_count

#: Documents that meet in one bundle.
BUNDLE = 1000


def settle(size: Sequence[float], share: Sequence[float], chance: Sequence[float]) -> np.ndarray:
    """Shares between 0 and 1 of documents of these sizes, all but one at most made 0 or 1.

    The sum of size times share stays the same. ``chance`` holds one number from
    0 to 1 for each document, which decides its meetings.
    """
    share = np.array(share, float)
    open_one = -1
    for i in np.flatnonzero((share > 0) & (share < 1)).tolist():
        if open_one < 0:
            open_one = i
            continue
        a, b = open_one, i
        words_a, words_b = size[a] * share[a], size[b] * share[b]
        to_a = min(size[a] - words_a, words_b)
        to_b = min(size[b] - words_b, words_a)
        moved = to_a if chance[i] * (to_a + to_b) < to_b else -to_b
        for k, words in ((a, words_a + moved), (b, words_b - moved)):
            share[k] = min(1.0, max(0.0, words / size[k]))
            if min(share[k], 1 - share[k]) * size[k] < 1e-6:
                share[k] = round(share[k])
        still = [k for k in (a, b) if 0 < share[k] < 1]
        open_one = still[0] if still else -1
    return share


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The words that each source should give: weight by weight, but never over ``most`` times its size.

    Takes one row for each source with ``source`` and ``source_size``. What a capped
    source can't give is shared again among the others, by weight.
    """
    # The n-th source by code point: ranked within ranges of names, after the sources of the ranges before.
    ranged = checkpointed(sizes.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), ((F.col("ahead") + within - 1) % len(weights) + 1).cast("int"))
    weighted = checkpointed(
        ranged.join(parts, "part").select("source", "source_size", weight.alias("weight"), (most * F.col("source_size")).alias("cap"))
    )
    total = share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:  # each pass caps at least one more source, or ends
        capped = F.col("weight") * rate > F.col("cap")
        given, free = weighted.agg(
            F.coalesce(F.sum(F.when(capped, F.col("cap"))), F.lit(0.0)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        new_rate = (total - given) / free if free else rate
        if new_rate <= rate:
            break
        rate = new_rate
    return weighted.select("source", "source_size", F.least("cap", F.col("weight") * rate).alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How many words a mix takes of each document.

    The mix holds ``share`` times the words of all documents. Sources in the order of
    their names' code points, null last, get the weights in turn, and give at most
    ``most`` times their size. Takes ``doc_id``, ``text`` and ``source``; further columns
    are left out. Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of
    the source), ``copies`` and ``taken`` (size times copies); one row for each given
    row. A null text has no words, and a document without words is taken in as many
    copies as its source's whole rate. The same documents and seed give the same mix.
    """
    sized = checkpointed(docs.select("doc_id", "source", word_count("text").alias("size")))
    sources = checkpointed(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs")))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    targets = sources.select("source", "docs").join(
        targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = checkpointed(targets.select("named", "docs", "source_size", "target", rate.alias("rate")))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    bundles = F.ceil(F.col("docs") / BUNDLE)
    rows = (
        sized.join(broadcast_if_few(targets), F.col("source").eqNullSafe(F.col("named")))
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            F.floor("rate").cast("int").alias("whole"),
            (F.col("rate") - F.floor("rate")).alias("share"),
            chance.alias("chance"),
            F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), bundles).alias("bundle"),
            bundles.alias("bundles"),
        )
    )

    def meet(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values(["size", "doc_id"], ascending=[False, True], kind="stable", ignore_index=True)
            share = settle(group["size"].tolist(), group["share"].where(group["size"] > 0, 0.0).tolist(), group["chance"].tolist())
            if last:
                share = np.where((share > 0) & (share < 1), share > group["chance"], share)
            return group.assign(share=share)

        return run

    settled = None
    width = int(sources.agg(F.max("docs")).first()[0] or 0)
    while True:
        last = width <= BUNDLE
        done = checkpointed(rows.groupBy("source", "bundle").applyInPandas(meet(last), rows.schema))
        closed = done.where("share = 0 or share = 1")
        settled = closed if settled is None else settled.unionByName(closed)
        if last:
            break
        width = -(-width // BUNDLE)  # bundles, each with one open document at most
        bundles = F.ceil(F.col("bundles") / BUNDLE)
        rows = done.where("share > 0 and share < 1").select(
            *(c for c in done.columns if c not in ("bundle", "bundles")),
            F.floor(F.col("bundle") / BUNDLE).alias("bundle"),
            bundles.alias("bundles"),
        )
    copies = (F.col("whole") + F.col("share")).cast("int")
    return settled.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies")
    )
