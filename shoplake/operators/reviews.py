"""Review text analytics: term counts, repeated texts, unverified reviews, near duplicates.

Text handling uses Spark's built-in regular expressions and array functions,
so tokenising and shingling run inside the JVM on whole texts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.contracts import DAY
from shoplake.operators.metrics import is_event
from shoplake.operators.pairing import pairs_within
from shoplake.operators.rollups import rating_band
from shoplake.session import checkpoint_root

PRODUCT = "product_id"
USER = "user_id"

# A term: a run of Unicode letters and decimal digits; an apostrophe (' or ’) with a
# letter on each side stays inside the term.
TERM_PATTERN = r"(?:[\p{L}\p{Nd}]|(?<=\p{L})['’](?=\p{L}))+"
# Word separators for normalised text: anything that is not a letter or a digit.
NON_WORD_PATTERN = r"[^\p{L}\p{Nd}]+"


def terms(text: Column) -> Column:
    """Lower-cased terms of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def review_term_counts(reviews: DataFrame, k: int = 50, min_reviews: int = 2) -> DataFrame:
    """Most frequent terms per sentiment band: reviews containing each, and occurrences.

    Review texts repeat a lot, so each distinct (band, text) is tokenised once
    and its term counts are weighted by the number of reviews carrying it.
    """
    texts = reviews.where(F.col("review_text").isNotNull()).groupBy(
        rating_band(F.col("rating")).alias("band"), "review_text"
    ).agg(F.count("*").alias("_reviews"))
    per_text = texts.select(
        "band", "review_text", "_reviews", F.explode(terms(F.col("review_text"))).alias("term")
    ).groupBy("band", "review_text", "_reviews", "term").agg(F.count("*").alias("_n"))
    per_term = per_text.groupBy("band", "term").agg(
        F.sum("_reviews").alias("reviews"), F.sum(F.col("_n") * F.col("_reviews")).alias("occurrences")
    )
    window = Window.partitionBy("band").orderBy(F.col("reviews").desc(), F.col("term").asc())
    ranked = per_term.where(F.col("reviews") >= min_reviews).withColumn(
        "rank", F.row_number().over(window)
    )
    return ranked.where(F.col("rank") <= k).select("band", "rank", "term", "reviews", "occurrences")


def normalize_spacing(text: Column) -> Column:
    """Trimmed, inner white-space runs collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def duplicate_review_text(reviews: DataFrame, min_reviews: int = 3) -> DataFrame:
    """Users posting the same normalised text in at least ``min_reviews`` reviews."""
    rows = reviews.where(F.col(USER).isNotNull() & F.col("review_text").isNotNull()).select(
        USER, normalize_spacing(F.col("review_text")).alias("normalized"), PRODUCT, DAY
    ).where(F.col("normalized") != "")
    per_product = rows.groupBy(USER, "normalized", PRODUCT).agg(
        F.count("*").alias("_n"), F.min(DAY).alias("_first"), F.max(DAY).alias("_last")
    )
    g = per_product.groupBy(USER, "normalized").agg(
        F.sum("_n").alias("reviews"),
        F.count(PRODUCT).alias("products"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )
    return g.where(F.col("reviews") >= min_reviews)


def reviewer_without_purchase(reviews: DataFrame, events: DataFrame) -> DataFrame:
    """Reviews whose author had not bought the product by the time of the review.

    Purchases are first reduced to one row per (user, product) holding the
    earliest purchase instant and the earliest purchase days, so the join with
    reviews never pairs a review with every purchase.
    """
    purchases = events.where(
        is_event("purchase") & F.col(USER).isNotNull() & F.col(PRODUCT).isNotNull()
    ).groupBy(USER, PRODUCT).agg(
        F.min("event_ts_utc").alias("_first_ts"),
        F.min(DAY).alias("_first_day"),
        F.min(F.when(F.col("event_ts_utc").isNull(), F.col(DAY))).alias("_first_untimed_day"),
    )
    joined = reviews.join(purchases, [USER, PRODUCT], "left")
    ts = F.col("review_ts_utc")
    verified = F.when(
        ts.isNull(), F.col("_first_day") <= F.col(DAY)
    ).otherwise((F.col("_first_ts") <= ts) | (F.col("_first_untimed_day") <= F.col(DAY)))
    return joined.where(~F.coalesce(verified, F.lit(False))).select(
        DAY, "review_id", USER, PRODUCT, "rating"
    )


def normalized_words(text: Column) -> Column:
    """Lower-cased words of a text, split at every non-letter, non-digit character."""
    return F.filter(F.split(F.lower(text), NON_WORD_PATTERN), lambda w: w != "")


def word_shingles(words: Column, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive words; empty when there are fewer words.

    ``words`` should name an existing array column: an expression would be
    evaluated again for every word position.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    runs = F.array_distinct(
        F.transform(
            starts,
            lambda i: F.concat_ws(" ", *[F.try_element_at(words, i + j + 1) for j in range(width)]),
        )
    )
    # The guard keeps the expression safe wherever the optimizer evaluates it.
    return F.when(F.size(words) >= width, runs).otherwise(F.array().cast("array<string>"))


def near_duplicate_reviews(
    reviews: DataFrame,
    threshold: float = 0.8,
    bands: int = 20,
    rows_per_band: int = 8,
) -> DataFrame:
    """Pairs of distinct normalised review texts with shingle Jaccard similarity >= threshold.

    Texts with the same shingles, such as a passage repeated more or less often,
    are compared with others as one. Candidates come from MinHash banding: each
    set of shingles gets ``bands`` keys, each the hash of ``rows_per_band``
    min-hashes, and sets sharing a key are candidates. A pair with similarity s
    shares some key with probability 1 - (1 - s^r)^b, near 1 above 0.8 for the
    defaults. Every candidate's similarity is then computed exactly from the
    shingle sets, so no pair below the threshold is reported. Only nearly equal
    sets share a key, so a key's group is a cluster of near duplicates; large
    ones are paired in blocks, by many tasks.
    """
    # Distinct texts are far fewer than reviews. Checkpointing them (into the
    # session's checkpoint folder) lets the text functions below run once per
    # distinct text: otherwise the optimizer pushes them back below the
    # grouping, onto every review row, and repeats them for each branch.
    checkpoint_root(reviews.sparkSession)
    raw = (
        reviews.where(F.col("review_text").isNotNull())
        .groupBy("review_text")
        .agg(F.count("*").alias("_n"))
        .checkpoint()
    )
    words = raw.select(normalized_words(F.col("review_text")).alias("_words"), "_n").where(
        F.size("_words") >= 3
    )
    texts = (
        words.groupBy(F.array_join("_words", " ").alias("text"))
        .agg(F.sum("_n").alias("reviews"))
        .withColumn("_words", F.split("text", " "))
        .withColumn("shingles", F.sort_array(word_shingles(F.col("_words"))))
        .drop("_words")
        .withColumn("_set", F.sha2(F.array_join("shingles", "\n"), 256))
        .checkpoint()
    )
    sets = (
        texts.select("_set", "shingles")
        .dropDuplicates(["_set"])
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Min-hash signature: for each of bands * rows_per_band seeded hashes, the
    # smallest hash over the set's shingles, as plain aggregate columns.
    n_hashes = bands * rows_per_band
    per_shingle = sets.select("_id", F.explode("shingles").alias("_s"))
    signature = per_shingle.groupBy("_id").agg(
        *[F.min(F.xxhash64(F.lit(k), F.col("_s"))).alias(f"_h{k}") for k in range(n_hashes)]
    )
    band_keys = F.array(
        *[
            F.xxhash64(F.lit(b), *[F.col(f"_h{b * rows_per_band + j}") for j in range(rows_per_band)])
            for b in range(bands)
        ]
    )
    keys = signature.select("_id", band_keys.alias("_keys")).checkpoint()
    keyed = keys.select("_id", F.posexplode("_keys").alias("_band", "_key"))
    shared = keyed.groupBy("_band", "_key").agg(F.count("*").alias("_n")).where("_n > 1")
    similar = keyed.join(shared, ["_band", "_key"]).select("_id").distinct()
    # Each set brings its keys of earlier bands along. A pair counts only in the first
    # band that it shares, so the many pairs of a large cluster need no deduplication.
    members = keys.join(similar, "_id").select("_id", "_keys", F.posexplode("_keys").alias("_band", "_key")).select(
        "_band", "_key", F.struct("_id", F.slice("_keys", F.lit(1), F.col("_band")).alias("earlier")).alias("_member")
    )
    met_before = reduce(or_, [F.get("a.earlier", F.lit(b)) == F.get("b.earlier", F.lit(b)) for b in range(bands)])
    pairs = pairs_within(members, ["_band", "_key"], "_member").where(~F.coalesce(met_before, F.lit(False))).select(
        F.col("a._id").alias("_a"), F.col("b._id").alias("_b")
    )
    # Tasks hold their share of the sets or texts and let the pairs pass by: sorting the
    # pairs would take memory for the shingles or texts of every one.
    for side in ("_a", "_b"):
        content = F.col("_set").alias(f"{side}_set"), F.col("shingles").alias(f"{side}_shingles")
        pairs = pairs.join(sets.select(F.col("_id").alias(side), *content).hint("shuffle_hash"), side)
    similarity = F.size(F.array_intersect("_a_shingles", "_b_shingles")).cast("double") / F.size(
        F.array_union("_a_shingles", "_b_shingles")
    )
    scored = pairs.select("_a_set", "_b_set", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    named = texts.select("_set", F.struct("text", "reviews").alias("_text"))
    for side in ("_a", "_b"):
        members = named.select(F.col("_set").alias(f"{side}_set"), F.col("_text").alias(f"{side}_text"))
        scored = scored.join(members.hint("shuffle_hash"), f"{side}_set")
    different = scored.select(
        F.least("_a_text", "_b_text").alias("a"), F.greatest("_a_text", "_b_text").alias("b"), "similarity"
    )
    equal = pairs_within(named, ["_set"], "_text").select("a", "b", F.lit(1.0).alias("similarity"))
    return different.unionByName(equal).select(
        F.col("a.text").alias("text_a"),
        F.col("b.text").alias("text_b"),
        "similarity",
        F.col("a.reviews").alias("reviews_a"),
        F.col("b.reviews").alias("reviews_b"),
    )
