"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import scale_dir


def test_stages_keep_columns_and_pack_what_is_left(spark):
    folder = scale_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_odd_rows_and_empty_tables(spark, docs, no_docs):
    folder = scale_dir("sf0.001")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() > 0 or stage is corpus_pipeline.keep_good
        assert stage(spark, no_docs, folder).count() == 0
