"""Removal of lines that appear on many sites, such as notices and licences.

A HyperLogLog sketch of the sites of each line is built and merged by aggregation.
Lines whose estimate is too near the threshold to tell are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import checkpointed, let

#: The sketches' precision, and their relative error at three standard deviations.
LOG_REGISTERS, ERROR = 10, 3 * 1.04 / 2**5


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with three words or more, by hash and place."""
    line = F.trim("line")
    return (
        docs.select("doc_id", "source", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.regexp_count(line, F.lit(r"\S+")) >= 3)
        .select("doc_id", "source", "at", F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
    )


def _without(lines: Column, gone: Column) -> Column:
    """The lines between the places in ``gone``, which are in ascending order."""
    edges = F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines)))
    return let(
        edges,
        lambda e: F.flatten(
            F.transform(
                F.slice(e, 2, F.size(e)), lambda end, k: F.slice(lines, e[k] + 2, end - e[k] - 1)
            )
        ),
    )


def remove_boilerplate(docs: DataFrame, least_sites: int = 10) -> DataFrame:
    """Texts without the lines that ``least_sites`` distinct sources or more have.

    The document with the smallest ``doc_id`` keeps such a line, so that the corpus
    loses no content. Lines are compared without blanks at their ends; those under
    three words stay. Takes ``doc_id``, ``text`` and ``source`` and returns all given
    columns with the new ``text``, and ``n_lines`` and ``n_removed``, which replace given
    columns of these names; one row for each given row. A null text stays null, with no lines. A null source counts as no
    site. Rows that share a ``doc_id`` are taken as copies of one document.
    """
    lines = _lines(docs)
    spread = lines.groupBy("a", "b").agg(
        F.hll_sketch_agg("source", F.lit(LOG_REGISTERS)).alias("sites"), F.min("doc_id").alias("owner")
    )
    sites = F.hll_sketch_estimate("sites")
    wide = checkpointed(
        spread.where(sites >= least_sites * (1 - ERROR)).select("a", "b", "owner", (sites > least_sites * (1 + ERROR)).alias("sure"))
    )
    near = wide.where("not sure").select("a", "b")
    exact = (
        lines.where("source is not null")
        .select("a", "b", "source")
        .distinct()  # before the join, so that a line has no more rows there than sites
        .join(near, ["a", "b"])
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_sites)
        .select("a", "b")
    )
    boilerplate = wide.where("sure").select("a", "b", "owner").unionByName(wide.join(exact, ["a", "b"]).select("a", "b", "owner"))
    gone = (
        lines.join(boilerplate, ["a", "b"])
        .where("doc_id <> owner")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("at")).alias("_gone"))
    )
    places = gone["_gone"]
    none = F.array().cast("array<int>")
    own_lines = F.split("text", "\n")
    kept = let(own_lines, lambda x: F.concat_ws("\n", _without(x, places)))
    new_text = F.when(places.isNotNull(), kept).otherwise(F.col("text")).alias("text")
    return docs.join(gone, "doc_id", "left").select(
        *(new_text if c == "text" else docs[c] for c in docs.columns if c not in ("n_lines", "n_removed")),
        F.coalesce(F.size(own_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.size(F.coalesce(places, none)).cast("long").alias("n_removed"),
    )
