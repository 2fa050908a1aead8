import random

from shoplake.llm.boilerplate import remove_boilerplate
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_equals_counting_the_sites_of_every_line(spark):
    rng = random.Random(1)
    notices = [f"notice number {i} on every page" for i in range(30)]
    sources = [rng.choice([f"s{k}" for k in range(25)] + [None]) for _ in range(600)]
    texts = [
        "\n".join(rng.sample([prose(rng, 5), prose(rng, 6), "", "Too short", *(n + " " * rng.randint(0, 2) for n in notices[: i // 20 + 1])], 4))
        for i in range(600)
    ]
    sites, owner = {}, {}
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(sources[i])
            owner.setdefault(line.strip(), i)
    rows = remove_boilerplate(documents(spark, texts, source=sources)).collect()
    assert len(rows) == 600 and sum(r["n_removed"] for r in rows) > 100
    for r in rows:
        lines = texts[r["doc_id"]].split("\n")
        stays = [
            x for x in lines
            if len(x.split()) < 3 or len(sites[x.strip()] - {None}) < 10 or owner[x.strip()] == r["doc_id"]
        ]
        assert r["text"] == "\n".join(stays)
        assert (r["n_lines"], r["n_removed"]) == (len(lines), len(lines) - len(stays))


def test_odd_rows_and_extra_columns(spark):
    docs = documents(spark, ODD_TEXTS).selectExpr("*", "1 as at", "2 as a", "3 as owner", "4 as n_lines", "5 as _gone")
    rows = {r["doc_id"]: r for r in remove_boilerplate(docs).collect()}
    assert len(rows) == len(ODD_TEXTS) and all(rows[i]["text"] == t for i, t in enumerate(ODD_TEXTS))
    assert rows[0]["n_lines"] == 0 and (rows[1]["owner"], rows[1]["_gone"]) == (3, 5)
    assert remove_boilerplate(documents(spark, [])).count() == 0
