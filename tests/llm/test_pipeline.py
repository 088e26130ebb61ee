from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_they_get(spark, small_dir, odd_documents, no_documents, name, stage):
    kept = stage(spark, odd_documents, small_dir)
    assert kept.columns == odd_documents.columns and kept.dtypes == odd_documents.dtypes
    assert 25 <= kept.count() <= 2 * odd_documents.count()
    assert stage(spark, no_documents, small_dir).collect() == []


def test_pipeline_packs_what_the_stages_keep(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir)
    pieces = packed.select("doc_id", "start", "length", "sequence_id", "offset").collect()
    assert pieces
    fill = sum(p["length"] for p in pieces) / 2048 / len({p["sequence_id"] for p in pieces})
    assert fill > 0.97
