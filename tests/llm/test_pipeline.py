"""The corpus pipeline on the stored tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_keeps_columns_and_takes_effect(spark, sf001):
    docs = before = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.materialize(stage(spark, docs, sf001))
        assert after.columns == before.columns
        counts[name], docs = after.count(), after
    assert counts["quality"] < before.count()
    assert counts["repeated passages"] == counts["quality"]
    assert counts["near copies"] < counts["quality"]
    assert counts["benchmark leaks"] < counts["near copies"]
    assert docs.join(before, "doc_id", "left_anti").count() == 0
