"""Every operator returns an empty table with its usual columns for an empty one."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from cumulus.llm import jobs

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}


@pytest.fixture(scope="module")
def empty(spark):
    from cumulus.session import fresh_folder

    folder = fresh_folder(spark, "empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", ["similar_vectors", "document_quality", "source_mix", "repeated_passages", "document_language", "nearest_vectors", "packed_documents", "near_duplicate_documents", "page_texts", "document_shards"])
def test_empty_tables(spark, empty, sf001, job, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ and job == "packed_documents":
        pytest.skip("needs the tokenizer files")
    found = getattr(jobs, job)(spark, empty)
    assert found.isEmpty() and found.columns == getattr(jobs, job)(spark, sf001).columns


def test_pipeline_of_nothing(spark, empty):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs the tokenizer files")
    assert corpus_pipeline.run(spark, empty).isEmpty()
