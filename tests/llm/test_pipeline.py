"""The whole pipeline over the smallest tables: every stage keeps the columns and drops what it should."""

import os

import corpus_pipeline


def test_stages_follow_each_other(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        n = docs.count()
        assert 0 < n <= left
        left = n
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == left
