import random

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, prose


def test_stages_over_stored_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    given, ids = docs.columns, {r["doc_id"] for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert docs.columns == given
        assert 0 < docs.count()
    last = corpus_pipeline.run(spark, sf0001)
    assert last.count() == docs.count()
    assert {r["doc_id"] for r in last.select("doc_id").collect()} <= ids


def test_stages_take_odd_and_no_documents(spark, odd):
    for docs in (spark.read.parquet(f"{odd}/documents.parquet"), spark.createDataFrame([], DOCUMENTS)):
        for _, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, odd).checkpoint()


def test_repeated_rows_and_missing_ids(spark):
    rng = random.Random(2)
    texts = [prose(rng, 60) for _ in range(6)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[2]), (3, texts[1]), (None, texts[3]), (None, texts[4]), (4, texts[5])]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCUMENTS).selectExpr("*", "7 as copies", "8 as n", "9 as n_lines")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").checkpoint()
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    taken = corpus_pipeline.mixed(spark, kept, "")
    assert taken.columns == docs.columns
    assert {r["text"] for r in taken.collect()} == set(texts)
    assert 0.9 < taken.count() / (1.5 * len(texts)) < 1.4
    assert corpus_pipeline.without_boilerplate(spark, docs, "").columns == docs.columns
