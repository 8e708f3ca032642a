"""The stages in a row: columns stay, clean documents stay, planted ones go."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


def test_stages_filter_and_keep_columns(spark, odd_dir, small_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer vocabularies")
    for folder in (small_dir, odd_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns, before = docs.columns, docs.count()
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder).persist()
            assert docs.columns == columns and before / 3 < docs.count() <= before
            before = docs.count()
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
        assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
