"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay_without_a_language(spark):
    rows = [(1, "some words", None, "s", 10), (2, "12 !", None, "s", 4), (3, None, None, "s", None)]
    out = corpus_pipeline.identified_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert [tuple(r)[:5] for r in out] == rows[:1]
