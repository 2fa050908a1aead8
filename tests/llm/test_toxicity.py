import random

import numpy as np

from shoplake.llm.toxicity import drop_toxic, labelled_words, score_documents, threshold, train
from tests.llm.rows import ODD_TEXTS, documents, prose

LABELS = "doc_id long, quality int, toxic int"


def test_finds_toxic_documents_with_unseen_labels(spark):
    rng = random.Random(1)
    toxic = [int(rng.random() < 0.2) for _ in range(3000)]
    texts = []
    for t in toxic:  # the slurs are made-up words
        words = prose(rng, rng.randint(5, 200)).split()
        for _ in range(2 * t):
            words.insert(rng.randrange(len(words)), rng.choice(["Grobnik,", "zarfel", "MUPTOK!"]))
        texts.append(" ".join(words))
    docs = documents(spark, texts, lang=[rng.choice(["en", "de", None]) for _ in texts])
    labels = spark.createDataFrame([(i, 1, t) for i, t in enumerate(toxic)], LABELS)
    rows = [r for r in score_documents(docs, labels).collect() if r["held_out"]]
    assert 400 < len(rows) < 800
    assert sum((r["score"] >= 0.5) == toxic[r["doc_id"]] for r in rows) / len(rows) > 0.98
    assert sum(r["toxic"] == toxic[r["doc_id"]] for r in rows) / len(rows) > 0.98


def test_thresholds_part_the_labels():
    scores, labels = np.array([0.9] * 30 + [0.7] * 30 + [0.2] * 40), np.array([1] * 30 + [0] * 70)
    assert 0.7 < threshold(scores, labels) < 0.9
    assert threshold(scores[:40], labels[:40]) == 0.5


def test_odd_rows_and_no_labels(spark):
    docs, none = documents(spark, ODD_TEXTS), spark.createDataFrame([], LABELS)
    rows = score_documents(docs, none).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r["score"] < 0.5 and not r["toxic"] for r in rows)
    labels = spark.createDataFrame([(i, None if i % 3 else 0, [0, 1, None][i % 3]) for i in range(10)], LABELS)
    assert all(0 <= r["score"] <= 1 for r in score_documents(docs, labels).collect())
    assert score_documents(docs.limit(0), labels).count() == 0


def test_other_columns_pass_through_whatever_their_names(spark):
    docs = documents(spark, ["a b", None]).selectExpr("*", "1 as _words", "'x' as _score", "2 as score", "true as toxic", "3 as given", "4 as words")
    kept = drop_toxic(docs, spark.createDataFrame([], LABELS))
    assert kept.schema.names == docs.schema.names
    assert sorted(kept.collect()) == sorted(docs.collect())


def test_long_examples_stay_off_the_driver(spark):
    rng = random.Random(5)
    texts = [prose(rng, 20) + (" bad" if i % 2 else " good") for i in range(200)] + ["word " * 50_000]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(len(texts))], LABELS)
    model, cuts = train(documents(spark, texts), labels, most_words=3000)
    assert set(cuts) == {"en"} and model.table.any()


def test_learns_from_every_labelled_document(spark):
    texts = [f"{'bad' if i % 2 else 'good'} only{i} " + "word " * 20 for i in range(1000)]
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(len(texts))], LABELS)
    model, _ = train(documents(spark, texts), labels, most_words=3000)
    # Each text has a word of its own. A fifth is held out, and a fifth of the others sets the thresholds.
    assert 550 < np.count_nonzero(model.table[:-1, 0]) < 750


def test_copies_count_once_and_long_texts_stay_whole(spark):
    docs = documents(spark, ["word " * 60_000, "a b", "a  B!"])
    labels = spark.createDataFrame([(i, 1, i % 2) for i in range(3)], LABELS)
    rows = labelled_words(docs, labels).collect()
    assert sorted((len(r["words"]) // 4, r["label"]) for r in rows) == [(2, 1), (60_000, 0)]
