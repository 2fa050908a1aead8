import random
import re
from collections import Counter

from shoplake.llm.quality import rate_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def counts(text):
    """The counts as stated, one window, line and character at a time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_counts_equal_the_plain_ones(spark):
    rng = random.Random(1)
    texts = ODD_TEXTS + [" a b\v", "\nx\n\nx\n x\nx", "a b c a b c", "a a a a", "#a $% &\t|<>*\x85b"]
    texts += ["\n".join(prose(rng, rng.randint(0, 9), 4) for _ in range(rng.randint(1, 9))) for _ in range(200)]
    rows = rate_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r["base_failed"] and r["kept"])


def test_outliers_of_their_own_source_go(spark):
    rng = random.Random(2)
    texts = [prose(rng, 100) for _ in range(300)] + [prose(rng, 100).replace(" ", "%% ") for _ in range(320)]
    sources = ["plain"] * 290 + ["few"] * 10 + ["plain"] * 20 + ["tables"] * 300
    kept = {r["doc_id"]: r["kept"] for r in rate_documents(documents(spark, texts, source=sources)).collect()}
    assert all(kept[i] for i in range(300)) and all(kept[i] for i in range(320, 620))
    assert not any(kept[i] for i in range(300, 320))


def test_null_groups_and_no_rows(spark):
    texts = [prose(random.Random(3), 80)] * 3
    docs = documents(spark, texts, lang=[None, None, "en"], source=[None, "a", None])
    assert [r["kept"] for r in rate_documents(docs).collect()] == [True] * 3
    assert rate_documents(documents(spark, [])).count() == 0
