"""The corpus pipeline on tables with odd rows, stage by stage."""

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        kept = docs.count()
        assert 0.5 * rows < kept <= 2 * rows, name
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
        if name == "secret scans":
            assert kept == rows and not docs.where("text rlike 'token = \"[0-9a-f]{40}\"'").count()
        rows = kept
    assert docs.columns == [*[c for c in columns if c != "text"], "ids"]


def test_without_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, small), "stage")
    assert docs.count() == 0
