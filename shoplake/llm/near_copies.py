"""Near-duplicate texts by order-preserving MinHash and banded alignment.

A text is seen as its runs of five words, each labelled with how often it came
before. Each sketch takes the few runs with the smallest hashes and keeps them in
text order, so it only agrees for texts that share many runs in the same order.
Short texts have few runs, so they also get sets of three runs, chosen so that texts
with four fifths of their runs in common always have such a set in common.
Texts that agree in a sketch are aligned word by word, and linked if at least the
wanted part of the longer one's words is matched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.texts import checkpointed, id_and, mixed, slices, span_hashes, word_hashes
from shoplake.operators.graph import connected_components

RUN = 5
#: Smallest runs that make up a sketch, and sketches of each text. Each changed word breaks up
#: to five runs: of long texts with 5 words in 100 changed, hardly any pair is missed, with 8 about
#: one in ten, with 10 one in four.
KEPT, SKETCHES = 4, 40
#: Most runs of a text that gets sets of runs, and runs in such a set. No two of these texts with
#: four fifths of their runs in common miss each other.
FEW, SET = 19, 3
#: Texts compared with one representative in one task, and texts of one sketch compared with each other.
TOGETHER, MUTUAL = 256, 500


def labelled_runs(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, made distinct within a text, and their number in each text.

    A text of one to four words is one run; a text without words has none.
    """
    words, sizes = word_hashes(texts)
    first = np.cumsum(sizes) - sizes
    runs = np.where(sizes > 0, np.maximum(sizes - RUN + 1, 1), 0)
    text = np.repeat(np.arange(len(sizes)), runs)
    begin = np.repeat(first - (np.cumsum(runs) - runs), runs) + np.arange(len(text))
    hashes = span_hashes(words, begin, np.minimum(begin + RUN, (first + sizes)[text]))
    return made_distinct(hashes, text), runs


def made_distinct(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The hashes, changed where one comes again within a text, by how often it came before."""
    own = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    turn = np.argsort(own, kind="stable")
    same = own[turn][1:] == own[turn][:-1]
    if same.any():
        fresh = np.concatenate(([True], ~same))
        place = np.arange(len(turn))
        before = np.empty(len(turn), np.uint64)
        before[turn] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        hashes = np.where(before > 0, mixed(hashes + before), hashes)
    return hashes


def sketches(runs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row of sketch hashes for each text."""
    count, text = len(sizes), np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes
    # Only hashes below a limit can be among the smallest; about three times as many as needed are.
    limit = np.where(sizes > 3 * KEPT, 2.0**64 * 3 * KEPT / np.maximum(sizes, 1), 2.0**64 * 0.999999999)
    limit = np.repeat(np.minimum(limit, 1.8446744073709e19).astype(np.uint64), sizes)
    rng = np.random.default_rng(11)
    weights = rng.integers(0, 2**63, KEPT, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((count, SKETCHES), np.uint64)
    for s, factor in enumerate(rng.integers(0, 2**63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)):
        value = runs * factor
        at = np.flatnonzero(value < limit)
        short = np.flatnonzero(np.bincount(text[at], minlength=count) < np.minimum(sizes, KEPT))
        if len(short):
            at = np.union1d(at, np.concatenate([np.arange(first[t], first[t] + sizes[t]) for t in short]))
        at = at[np.lexsort((value[at], text[at]))]
        rank = np.arange(len(at)) - np.searchsorted(text[at], text[at])
        at = np.sort(at[rank < KEPT])
        rank = np.arange(len(at)) - np.searchsorted(text[at], text[at])
        chosen = np.zeros((count, KEPT), np.uint64)
        chosen[text[at], rank] = runs[at]
        out[:, s] = mixed((mixed(chosen + weights) * weights).sum(1, dtype=np.uint64) + factor)
    return out


def run_sets(runs: np.ndarray, least: float) -> np.ndarray:
    """A row of hashes of sets of runs for each text; all texts have as many runs, one row each.

    Of n runs, a near copy shares at least ``least`` times n, so the smallest shared ones are
    among the smallest of each text. All texts get the same few runs added as their largest,
    so that even texts that share a single run share a set.
    """
    added = np.broadcast_to(mixed(np.arange(1, SET + 1, dtype=np.uint64)), (len(runs), SET))
    shared = max(1, math.ceil(least * runs.shape[1] - 1e-9))
    ordered = np.hstack((np.sort(runs, axis=1), added))[:, : runs.shape[1] - shared + SET]
    total = np.uint64(0)
    for place, members in enumerate(np.array(list(combinations(range(ordered.shape[1]), SET))).T):
        total = total + mixed(ordered + np.uint64(place + 1))[:, members] * np.uint64(2 * place + 1)
    return mixed(total)


def all_sketches(runs: np.ndarray, sizes: np.ndarray, least: float) -> pa.ListArray:
    """The sketches of each text, and its sets of runs if it is short; none for a text without words."""
    first = np.cumsum(sizes) - sizes
    longer = np.flatnonzero(sizes > KEPT)  # with fewer runs, all sketches would be the same
    found = [(longer, sketches(runs, sizes)[longer])]
    for n in range(1, FEW + 1):
        texts = np.flatnonzero(sizes == n)
        if len(texts):
            found.append((texts, run_sets(runs[first[texts][:, None] + np.arange(n)], least)))
    text = np.concatenate([np.repeat(texts, rows.shape[1]) for texts, rows in found])
    values = np.concatenate([rows.ravel() for _, rows in found])[np.argsort(text, kind="stable")]
    ends = np.cumsum(np.bincount(text, minlength=len(sizes)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(values.view(np.int64)))


def are_alike(a: np.ndarray, b: np.ndarray, least: float) -> bool:
    """Whether an alignment matches at least ``least`` of the longer text's words, in their order.

    The texts are given as word hashes. Matches further from the diagonal than the words
    that may stay unmatched can't be part of such an alignment, so only a band is searched.
    """
    longest = max(len(a), len(b))
    needed = math.ceil(least * longest - 1e-9)  # for rounding
    band = longest - needed
    for _ in range(2):  # equal words at the start, then at the end
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        n = int(differ[0]) if len(differ) else n
        a, b, needed = a[n:][::-1], b[n:][::-1], needed - n
    if needed <= 0:
        return True
    (words, times), (others, other_times) = (np.unique(x, return_counts=True) for x in (a, b))
    _, at, other_at = np.intersect1d(words, others, assume_unique=True, return_indices=True)
    if np.minimum(times[at], other_times[other_at]).sum() < needed:
        return False
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    # The bits that are 0 in the end stand for the words of the longest common series.
    every = row = (1 << len(a)) - 1
    near = (1 << 2 * band + 1) - 1
    for j, word in enumerate(b.tolist()):
        matches = places.get(word, 0) & (near << j - band if j > band else near >> band - j) & row
        if matches:
            row = (row + matches | row - matches) & every
    return len(a) - row.bit_count() >= needed


def _verified(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Those pairs (src, dst) whose texts are alike enough; each ``dst`` meets its ``src`` in parts of bounded size."""
    parts = F.greatest(F.ceil(F.col("n") / TOGETHER), F.lit(1))
    sizes = checkpointed(pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).withColumn("parts", parts))
    meetings = (
        pairs.join(sizes, "dst")
        .select(F.col("src").alias("doc_id"), "dst", F.pmod(F.xxhash64("src"), F.col("parts")).alias("part"))
        .unionByName(
            sizes.select(F.col("dst").alias("doc_id"), "dst", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        )
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        words, sizes = word_hashes(group.column("text").combine_chunks())
        each = np.split(words, np.cumsum(sizes)[:-1])
        ids, head = group.column("doc_id").to_pylist(), group.column("dst")[0].as_py()
        lead = each[ids.index(head)]
        alike = [i for i, w in zip(ids, each, strict=True) if i != head and are_alike(w, lead, least)]
        return pa.table({"src": pa.array(alike, group.schema.field("doc_id").type), "dst": pa.array([head] * len(alike), group.schema.field("dst").type)})

    kind = pairs.schema["src"].dataType.simpleString()
    return texts.join(meetings, "doc_id").groupBy("dst", "part").applyInArrow(compare, f"src {kind}, dst {kind}")


def joining_pairs(words: list[np.ndarray], classes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of texts alike enough, just so many that they join all classes that any such pair joins."""
    sizes = np.array([len(w) for w in words])
    text = np.repeat(np.arange(len(words)), sizes)
    _, word, times = np.unique(made_distinct(np.concatenate(words), text), return_inverse=True, return_counts=True)
    number = np.cumsum(times > 1) - 1  # words of one text alone are in no pair
    text, word = text[times[word] > 1], number[word[times[word] > 1]]
    turn = np.argsort(word, kind="stable")
    text, word = text[turn], word[turn]
    common = np.zeros((len(words), len(words)), np.float32)
    for low in range(0, int(word[-1]) + 1 if len(word) else 0, 4096):
        first, last = np.searchsorted(word, (low, low + 4096))
        has = np.zeros((len(words), 4096), np.float32)
        has[text[first:last], word[first:last] - low] = 1
        common += has @ has.T
    a, b = np.nonzero(np.triu(common >= least * np.maximum(sizes[:, None], sizes) - 1e-3, 1))
    classes, found = np.unique(classes, return_inverse=True)[1], []
    while True:
        open_pairs = classes[a] != classes[b]
        a, b = a[open_pairs], b[open_pairs]
        if not len(a):
            return found
        if are_alike(words[a[0]], words[b[0]], least):
            found.append((int(a[0]), int(b[0])))
            classes[classes == classes[b[0]]] = classes[a[0]]
        a, b = a[1:], b[1:]


def _linked_within(texts: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links (src, dst) that join the classes within each group of texts with one sketch.

    Large groups are cut into parts, and each two parts meet in a task of their own.
    """
    parts = F.ceil(F.col("n") / MUTUAL)
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    meetings = (
        groups.withColumn("parts", parts)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or part <> other")  # two parts together also compare each with itself
        .select("doc_id", "component", "sketch", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        words, sizes = word_hashes(group.column("text").combine_chunks())
        ids = group.column("doc_id").combine_chunks()
        classes = np.unique(group.column("component").to_numpy(), return_inverse=True)[1]
        pairs = np.array(joining_pairs(np.split(words, np.cumsum(sizes)[:-1]), classes, least), int).reshape(-1, 2)
        return pa.table({"src": ids.take(pa.array(pairs[:, 0])), "dst": ids.take(pa.array(pairs[:, 1]))})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(meetings, "doc_id").groupBy("sketch", "i", "j").applyInArrow(compare, f"src {kind}, dst {kind}")


def near_copy_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The class of near copies that each document belongs to.

    Two texts are near copies if at least ``least`` of the longer one's words are also in the
    other one, in the same order; a class holds all that such links connect. Pairs with
    ``least`` of their runs of five words in common are found but for rare cases, others the
    more rarely the fewer runs they share. Takes ``doc_id`` and
    ``text``; further columns are left out. Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of the class) and ``representative`` (true for the document that has it),
    one row for each given row. A null text counts as empty. Texts without words
    are near copies only of equal texts, and texts of under five words of texts with
    the same words. Rows that share a ``doc_id`` count as one document; a null
    ``doc_id`` forms no class and represents itself.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=2_000_000):
                rows = all_sketches(*labelled_runs(part.column("text")), least)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("digest"), rows], names=["doc_id", "digest", "sketches"]
                )

    schema = id_and(docs, "digest string, sketches array<long>")
    sketched = checkpointed(texts.withColumn("digest", F.md5("text")).mapInArrow(sketch, schema))

    # Equal texts share one member, and only that one is compared with others.
    owners = checkpointed(sketched.groupBy("digest").agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("n")))
    single = sketched.join(owners.select(F.col("owner").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    found = single.select("doc_id", F.explode("sketches").alias("sketch"))
    shared = found.groupBy("sketch").agg(F.min("doc_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    agreed = checkpointed(found.join(shared.drop("n"), "sketch"))

    # First each text meets the one that heads most of its sketches.
    heads = agreed.where("doc_id <> head").groupBy("doc_id", "head").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by("head", F.struct("n", F.col("head")))
    first = checkpointed(heads.groupBy(F.col("doc_id").alias("src")).agg(best.alias("dst")))
    links = checkpointed(_verified(texts, first, least))
    classes = connected_components(links).withColumnRenamed("node", "doc_id")

    # Then all that agree in a sketch but are in different classes still.
    placed = agreed.join(classes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("sketch").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("n")
    )
    apart = placed.join(split.where("low < high").select("sketch", "n"), "sketch")
    links = links.unionByName(checkpointed(_linked_within(texts, apart, least)))
    classes = connected_components(links).select(F.col("node").alias("owner"), "component")
    placed = owners.join(classes, "owner", "left").select("digest", "n", F.coalesce("component", "owner").alias("class_id"))

    # At most a thousand texts can make up over a thousandth of all rows each. Their classes go to every
    # task, so that their copies stay where they are; all others meet their class in a task.
    frequent = F.col("n") * 1000 > sketched.count()
    known = F.broadcast(placed.where(frequent).select("digest", "class_id", F.lit(True).alias("known")))
    marked = sketched.select("doc_id", "digest").join(known, "digest", "left")
    others = marked.where("known is null").drop("class_id").join(placed.where(~frequent), "digest")
    every = others.select("doc_id", "class_id").unionByName(marked.where("known").select("doc_id", "class_id"))
    return every.withColumn("representative", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)))
