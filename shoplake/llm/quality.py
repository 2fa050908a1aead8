"""Quality rules whose cutoffs adapt to each language and source.

Fixed rules drop texts that are too short or mostly repeat themselves. For the
rest, quantile sketches of a few rates are built per language and source, and a
document goes if it lies far outside what is usual there. Groups too small to tell
use the merged sketches of all sources of their language.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import broadcast_if_few, checkpointed, let

SPACE = r"[\x20\x09-\x0D]+"

#: Rates per document, each with the least distance from the median that counts as usual variation.
USUAL = {"word_length": 0.3, "symbol_rate": 0.03, "repeated_lines": 0.1, "repeated_words": 0.1}


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found at least twice in the array."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = let(
            ordered,
            lambda s: F.filter(
                F.transform(
                    s,
                    lambda x, j: F.when(
                        (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]), x["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )
        return F.size(F.array_distinct(F.flatten(F.transform(repeats, lambda i: F.array(i, i + 1, i + 2)))))

    def of_words(w: Column) -> Column:
        windows = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        )
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return let(words, of_words).cast("long")


def measures(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repeats of every whole text; 0 for null."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, " \t\x0b\f\r", "")) > 0)
    words = F.array_remove(F.split(text, SPACE), "")
    return docs.select(
        "doc_id",
        "lang",
        "source",
        let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("again"))).alias("w"),
        F.length(F.translate(text, " \n\t\x0b\f\r", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct((F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"), F.size(x).alias("n"))).alias("l"),
    ).select(
        "doc_id",
        "lang",
        "source",
        F.col("w.n").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.col("l.again").alias("n_dup_lines"),
        F.col("w.again").alias("n_repeat_words"),
        F.col("l.n").alias("n_lines"),
    )


def rate_documents(docs: DataFrame, fence: float = 5.0, least_documents: int = 100) -> DataFrame:
    """The counts of every document, and whether the rules keep it.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; further columns are left out.
    ``base_failed`` marks documents under 50 words, or with over half of their words
    in repeated windows of three. Of the others, ``kept`` is false for those with a rate
    over ``fence`` times as far from the median as the 90th percentile of their language
    and source is, or for word lengths the 10th on the lower side. Groups under
    ``least_documents`` use their language's sketches. A null text counts as empty;
    null languages and sources form groups of their own. One row for each given row.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = checkpointed(measures(docs).withColumn("base_failed", failed))
    rates = {
        "word_length": F.try_divide("word_chars", "n_words"),
        "symbol_rate": F.try_divide("n_symbols", "n_words"),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
    }
    sketched = checkpointed(
        counted.where(~F.col("base_failed"))
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(rate).alias(name) for name, rate in rates.items()))
    )
    by_language = sketched.groupBy(F.col("lang").alias("own_lang")).agg(
        *(F.kll_merge_agg_double(name).alias(f"all_{name}") for name in rates)
    )

    def bound(name: str, upper: bool) -> Column:
        sketch = F.when(F.col("n") >= least_documents, F.col(name)).otherwise(F.col(f"all_{name}"))
        middle, far = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.9 if upper else 0.1))
        usual = F.greatest(F.abs(far - middle), F.lit(USUAL[name]))
        return middle + fence * usual if upper else middle - fence * usual

    bounds = sketched.join(by_language, F.col("lang").eqNullSafe(F.col("own_lang"))).select(
        F.col("lang").alias("own_lang"),
        F.col("source").alias("own_source"),
        bound("word_length", False).alias("least_word_length"),
        *(bound(name, True).alias(f"most_{name}") for name in rates),
    )
    bounds = broadcast_if_few(checkpointed(bounds))
    own = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    usual = rates["word_length"] >= F.col("least_word_length")
    for name, rate in rates.items():
        usual = usual & (rate <= F.col(f"most_{name}"))
    return counted.join(bounds, own, "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
