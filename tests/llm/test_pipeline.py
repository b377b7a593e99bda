"""The stages of the document pipeline, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from tally.llm.store import written


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns, name
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left < ids, name
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


def test_an_empty_table_passes_all_stages(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, base), "test-empty")
    assert docs.count() == 0
