"""The corpus pipeline from documents to sampled segmentations."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_clean_documents_and_copies_differ(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, known = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns[:len(columns)] == columns, name
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= known
        assert docs.count() > 0.4 * len(known), name
    drawn = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    copies = {r.doc_id for r in docs.where("`pass` = 2 AND length(text) > 400").collect()}
    assert copies
    for doc_id in copies:
        samples = [tuple(r.pieces) for r in drawn if r.doc_id == doc_id]
        assert len(set(samples)) == len(samples) == 4
