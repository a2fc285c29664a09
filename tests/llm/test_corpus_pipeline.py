"""The stages in turn over a small corpus, and over odd and empty tables."""

import corpus_pipeline
from storemix.llm.staging import staged
from tests.conftest import data_dir
from tests.llm.helpers import documents


def test_stages_keep_columns_and_clean_documents(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = staged(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert docs.count() > 0.6 * count
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert pieces.where("ids is null or length(ids) != 4 * length").count() == 0


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data_dir("odd")).count() == 0
