import random

from shoplake.llm.mixing import mix_sources, settle
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_pairs_keep_the_sum_and_leave_one_open():
    rng = random.Random(1)
    size = [rng.randint(1, 500) for _ in range(400)]
    share = settle(size, [0.3] * 400, [rng.random() for _ in size])
    assert abs(sum(s * x for s, x in zip(size, share, strict=True)) - 0.3 * sum(size)) < 1e-3
    assert sum(0 < x < 1 for x in share) <= 1


def test_sources_meet_their_targets(spark):
    rng = random.Random(4)
    sources = [rng.choice(["b", "b", "b", "b", "a", "c", "é", None]) for _ in range(6000)]
    docs = documents(spark, [prose(rng, rng.randint(0, 60)) for _ in sources], source=sources)
    rows = mix_sources(docs).collect()
    assert len(rows) == 6000
    sizes = {s: sum(r["size"] for r in rows if sources[r["doc_id"]] == s) for s in set(sources)}
    total, open_sources = 1.5 * sum(sizes.values()), dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2], strict=True))
    targets, left = {}, total
    while True:
        over = [s for s, w in open_sources.items() if left * w / sum(open_sources.values()) > 2 * sizes[s]]
        if not over:
            break
        for s in over:
            targets[s] = 2 * sizes[s]
        left = total - sum(targets.values())
        open_sources = {s: w for s, w in open_sources.items() if s not in over}
    targets |= {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
    for s, target in targets.items():
        own = [r for r in rows if sources[r["doc_id"]] == s]
        assert abs(own[0]["target"] - target) < 1e-6 * total and own[0]["source_size"] == sizes[s]
        assert abs(sum(r["taken"] for r in own) - target) <= 61
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in rows)
    again = {r["doc_id"]: r["taken"] for r in mix_sources(docs.repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}


def test_odd_rows(spark):
    rows = mix_sources(documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert mix_sources(documents(spark, [None, ""])).select("taken").collect() == [(0,), (0,)]
    assert mix_sources(documents(spark, [])).count() == 0
