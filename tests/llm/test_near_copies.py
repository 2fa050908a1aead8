import random
from functools import cache

import numpy as np
import pyarrow as pa

from shoplake.llm.near_copies import are_alike, joining_pairs, near_copy_classes
from shoplake.llm.texts import word_hashes
from tests.llm.rows import ODD_TEXTS, documents, prose


@cache
def runs(text):
    """Runs of five words, each with how often it came before."""
    words, seen, out = (text or "").encode().split(), {}, set()
    for i in range(max(len(words) - 4, min(len(words), 1))):
        key = tuple(words[i : i + 5])
        seen[key] = seen.get(key, 0) + 1
        out.add((key, seen[key]))
    return out


def share_runs(a, b, least=0.8):
    """Whether two texts have enough runs of five words in common."""
    a, b = runs(a), runs(b)
    common = len(a & b)
    return common > 0 and common >= least * (len(a) + len(b) - common)


def share_words(a, b, least=0.8):
    """Whether the longest common series of words, by the plain table, is long enough."""
    a, b = (a or "").encode().split(), (b or "").encode().split()
    if min(len(a), len(b)) < least * max(len(a), len(b)) or len(set(a) & set(b)) < 1:
        return False
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1] >= least * max(len(a), len(b))


def classes(texts, alike):
    """Union-find over all pairs."""
    head = list(range(len(texts)))

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if find(i) != find(j) and ((texts[i] or "") == (texts[j] or "") or alike(texts[i], texts[j])):
                a, b = sorted((find(i), find(j)))
                head[b] = a
    return {i: find(i) for i in range(len(texts))}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_hold_what_shares_runs_and_nothing_but_what_shares_words(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randint(3, 300)) for _ in range(60)]
    chain = prose(rng, 200)
    for _ in range(40):  # each like the one before, the ends unlike
        chain = edited(rng, chain, 1)
        texts.append(chain)
    base = prose(rng, 400)
    texts += [edited(rng, base, rng.randint(0, 12)) for _ in range(150)]
    passage = prose(rng, 60)
    texts += [f"{prose(rng, 80)} {passage} {prose(rng, 60)}" for _ in range(100)]
    for length in range(5, 24):  # short ones that differ by a word or two at the ends
        words = prose(rng, length + 1).split()
        texts += [" ".join(w) for w in (words, words[1:], ["new", *words[2:]], words[:-2])]
    texts += rng.sample(texts, 40) + ODD_TEXTS + ODD_TEXTS
    rng.shuffle(texts)
    rows = near_copy_classes(documents(spark, texts)).collect()
    got = {r["doc_id"]: r["class_id"] for r in rows}
    assert all(got[i] == got[head] for i, head in classes(texts, share_runs).items())
    for head in set(got.values()):  # each class hangs together by pairs that share enough words
        members = sorted({texts[i] or "" for i in got if got[i] == head})
        assert set(classes(members, near).values()) == {0}
    assert all(r["representative"] == (r["doc_id"] == r["class_id"]) for r in rows)


def test_short_texts_with_one_word_more(spark):
    rng = random.Random(8)
    texts = []
    for length in [8, 9, 10] * 40:
        words = prose(rng, length + 1, 10**9).split()
        texts += [" ".join(words), " ".join(words[1:] if rng.random() < 0.5 else words[:-1])]
    rows = near_copy_classes(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def near(a, b):
    return are_alike(*(word_hashes(pa.array([t or ""]))[0] for t in (a, b)), 0.8) if (a or "").split() and (b or "").split() else False


def test_banded_alignment_equals_the_plain_table():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))]
        other = list(words)
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(3)] = rng.choices("abcdefgh", k=rng.randrange(3))
        a, b = " ".join(words), " ".join(other or ["z"])
        assert near(a, b) == share_words(a, b), (a, b)
    first, second = prose(rng, 100), prose(rng, 100)
    assert not near(f"{first} {second}", f"{second} {first}")


def test_copies_with_a_few_words_in_a_hundred_changed(spark):
    rng, texts, changes = random.Random(3), [], []
    for n in range(3, 11):
        for _ in range(60):
            words = prose(rng, 100, 10**9).split()
            texts.append(" ".join(words))
            for at in rng.sample(range(100), n):
                words[at] = f"new{rng.randrange(10**9)}"
            texts.append(" ".join(words))
            changes.append(n)
    got = {r.doc_id: r.class_id for r in near_copy_classes(documents(spark, texts)).collect()}
    found = np.array([got[2 * i + 1] == 2 * i for i in range(len(changes))])
    assert all(got[2 * i] == 2 * i for i in range(len(changes)))
    assert found.mean() >= 0.9
    assert found[np.array(changes) <= 5].mean() >= 0.98


def test_joining_pairs_join_what_all_pairs_join():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 100, dtype=np.uint64)
    sets = [base[k : k + 60] for k in range(0, 40, 4)]
    assert len(joining_pairs(sets, np.arange(10), 0.8)) == 9
    assert joining_pairs(sets, np.zeros(10, int), 0.8) == []


def test_no_rows_and_null_ids(spark):
    assert near_copy_classes(documents(spark, [])).count() == 0
    rows = near_copy_classes(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c d")], "doc_id long, text string")).collect()
    assert len(rows) == 3 and all(r["representative"] for r in rows)
