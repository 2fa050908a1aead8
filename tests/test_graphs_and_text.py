"""Graph and text jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict

import numpy as np
import regex

from shoplake.operators import graph, reviews
from shoplake.jobs import analytics
from shoplake.jobs.core import silver


def _events(spark, root):
    return silver(spark, root, "events").toPandas()


def test_pagerank_matches_power_iteration(spark, sf0001):
    ev = _events(spark, sf0001)
    views = ev[(ev.event_type == "view") & ev.user_id.notna() & ev.product_id.notna() & ev.event_ts_utc.notna()]
    views = views.sort_values(["user_id", "event_ts_utc", "ingest_date", "event_id"])
    weights: Counter = Counter()
    for _, group in views.groupby("user_id"):
        products = list(group.product_id)
        for a, b in zip(products, products[1:]):
            if a != b:
                weights[(a, b)] += 1
    nodes = sorted({p for edge in weights for p in edge})
    index = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for (a, _), w in weights.items():
        out[index[a]] += w
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        incoming = np.zeros(n)
        for (a, b), w in weights.items():
            incoming[index[b]] += rank[index[a]] * w / out[index[a]]
        new = 0.15 / n + 0.85 * (incoming + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.product_id: r.rank for r in analytics.product_pagerank(spark, sf0001).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert abs(got[p] - rank[index[p]]) <= 1e-4 * rank[index[p]]


def test_co_view_components_match_union_find(spark, sf0001):
    ev = _events(spark, sf0001)
    views = ev[(ev.event_type == "view") & ev.user_id.notna() & ev.product_id.notna()]
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in views.groupby(["ingest_date", "user_id"]):
        products = list(group.product_id)
        for p in products:
            find(p)
        for a, b in zip(products, products[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for p in list(parent):
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component, r.component_size) for r in analytics.product_co_view_components(spark, sf0001).collect()}
    assert got == expected


TERM = regex.compile(r"(?:[\p{L}\p{Nd}]|(?<=\p{L})['’](?=\p{L}))+")


def _band(rating):
    if rating is not None and rating == rating and rating >= 4:
        return "positive"
    if rating is not None and rating == rating and rating <= 2:
        return "negative"
    return "neutral"


def test_review_term_counts_match_python(spark, sf001):
    reviews = silver(spark, sf001, "reviews").toPandas()
    per_term: dict = defaultdict(lambda: [0, 0])
    for text, rating in zip(reviews.review_text, reviews.rating):
        if text is None:
            continue
        found = TERM.findall(text.lower())
        band = _band(rating)
        for term, count in Counter(found).items():
            per_term[(band, term)][0] += 1
            per_term[(band, term)][1] += count
    expected = []
    for band in ("negative", "neutral", "positive"):
        rows = [(t, v[0], v[1]) for (b, t), v in per_term.items() if b == band and v[0] >= 2]
        rows.sort(key=lambda r: (-r[1], r[0]))
        expected += [(band, i + 1, *r) for i, r in enumerate(rows[:50])]
    got = sorted(tuple(r) for r in analytics.review_term_counts(spark, sf001).collect())
    assert got == sorted(expected)


def test_duplicate_review_text_matches_python(spark, sf001):
    reviews = silver(spark, sf001, "reviews").toPandas()
    groups: dict = defaultdict(list)
    for r in reviews.itertuples():
        if r.user_id is None or r.review_text is None:
            continue
        norm = " ".join(r.review_text.split()).lower()
        if norm:
            groups[(r.user_id, norm)].append(r)
    expected = sorted(
        (u, t, len(rs), len({x.product_id for x in rs}), min(x.ingest_date for x in rs), max(x.ingest_date for x in rs))
        for (u, t), rs in groups.items()
        if len(rs) >= 3
    )
    got = sorted(tuple(r) for r in analytics.duplicate_review_text(spark, sf001).collect())
    assert got == expected


WORD_SPLIT = regex.compile(r"[^\p{L}\p{Nd}]+")


def test_near_duplicate_reviews_precision_and_recall(spark, sf001):
    reviews = silver(spark, sf001, "reviews").toPandas()
    counts: Counter = Counter()
    for text in reviews.review_text.dropna():
        words = [w for w in WORD_SPLIT.split(text.lower()) if w]
        if len(words) >= 3:
            counts[" ".join(words)] += 1
    shingles = {}
    for t in counts:
        w = t.split(" ")
        shingles[t] = {" ".join(w[i : i + 3]) for i in range(len(w) - 2)}

    def jaccard(a, b):
        return len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b])

    got = {(r.text_a, r.text_b): r for r in analytics.near_duplicate_reviews(spark, sf001).collect()}
    for (a, b), row in got.items():
        assert a < b
        exact = jaccard(a, b)
        assert exact >= 0.8 and abs(row.similarity - exact) < 1e-9
        assert (row.reviews_a, row.reviews_b) == (counts[a], counts[b])
    strong = [(a, b) for a, b in itertools.combinations(sorted(counts), 2) if jaccard(a, b) >= 0.9]
    if strong:
        assert sum(pair in got for pair in strong) >= 0.95 * len(strong)


def test_clusters_of_near_duplicate_reviews_pair_once_and_unsorted(spark):
    # Reviews made up for the test: passages told one to four times, with another last word each.
    passages = [[f"{topic}{i}" for i in range(30)] for topic in ("fit", "colour")]
    texts = [" ".join([*p * times, last]) for p in passages for times in range(1, 5) for last in ("good", "fine", "poor")]
    rows = [(t,) for t in texts] + [(texts[0].upper(),), ("too short",), (None,)]
    found = reviews.near_duplicate_reviews(spark.createDataFrame(rows, "review_text string"))

    def shingles(text):
        w = text.split(" ")
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)}

    expected = {}
    for a, b in itertools.combinations(sorted(texts), 2):
        similarity = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        if similarity >= 0.8:
            expected[a, b] = (similarity, 1 + (a == texts[0]), 1 + (b == texts[0]))
    assert 1.0 in {similarity for similarity, _, _ in expected.values()}
    assert sorted(tuple(r) for r in found.collect()) == sorted((*pair, *values) for pair, values in expected.items())
    # Sorting pairs would hold the texts of every pair in memory; hash joins hold each text once.
    assert found._jdf.queryExecution().executedPlan().toString().count("ShuffledHashJoin") >= 4


def test_components_of_long_chains_and_loops(spark):
    chain = [(f"p{i:03}", f"p{i + 1:03}") for i in range(130)]
    edges = spark.createDataFrame([*chain, ("x", "x"), ("z", "y"), ("y", "w")], "src string, dst string")
    found = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert found == {f"p{i:03}": "p000" for i in range(131)} | {"x": "x", "w": "w", "y": "w", "z": "w"}


def test_ranks_of_a_graph_without_edges(spark):
    assert graph.pagerank(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
