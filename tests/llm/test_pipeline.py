"""The corpus pipeline on a small folder: every stage keeps the columns, and clean text survives."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, odd_dir):
    docs = original = spark.read.parquet(f"{odd_dir}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).checkpoint()
        assert docs.dtypes == original.dtypes
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0.6 * counts[0] < counts[-1] < counts[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == counts[-1]
