"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_documents_without_any_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}
