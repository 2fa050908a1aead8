import random

from shoplake.llm.substrings import remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def expected(texts, window=20):
    """Every window compared with all earlier ones."""
    seen, out = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                gone[at : at + window] = [True] * window
            seen.add(key)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        out[i] = (len(words), len(words) - len(kept), b" ".join(kept).decode())
    return out


def removed(df):
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in df.collect()}


def test_equals_comparing_every_window(spark):
    rng = random.Random(2)
    passages = [prose(rng, n) for n in (19, 20, 21, 35, 60, 200)]
    texts = []
    for _ in range(300):
        parts = [prose(rng, rng.randint(0, 40)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts += texts[:20] + [f"{rng.choice('ab')} " * rng.randint(1, 90) for _ in range(30)]
    texts += [prose(rng, 50, vocabulary=2) for _ in range(50)] + ODD_TEXTS + ODD_TEXTS
    assert removed(remove_repeats(documents(spark, texts).repartition(7))) == expected(texts)


def test_no_rows_and_null_ids(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    text = prose(random.Random(1), 30)
    rows = remove_repeats(spark.createDataFrame([(None, text), (None, text)], "doc_id long, text string")).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_words_with_one_polynomial_hash_are_told_apart(spark):
    # Two words of 2048 letters whose polynomial hashes agree for every odd base, made up for the test.
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    words = ["".join("ab"[b ^ flip] for b in bits) for flip in (0, 1)]
    start = prose(random.Random(8), 19)
    texts = [f"{start} {w}" for w in words]
    assert removed(remove_repeats(documents(spark, texts))) == expected(texts)


def test_repeated_rows_and_ids(spark):
    rng = random.Random(9)
    one, other, third = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, one), (2, other), (2, third), (3, f"{one} {other}"), (4, other), (4, other)]
    for parts in (1, 5):
        df = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = sorted((r.doc_id, r.n_removed, r.n_words) for r in remove_repeats(df).collect())
        assert got == [(1, 0, 60), (1, 0, 60), (2, 0, 60), (2, 0, 60), (3, 60, 120), (4, 60, 60), (4, 60, 60)]
