"""All stages of the corpus pipeline over a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, odd)
    assert good.columns == docs.columns and 0 < good.count() < docs.count()
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == ["doc_id", "tokens"]
    assert 0 < out.count() <= 1.1 * good.count()
    assert out.where(F.size("tokens") == 0).isEmpty()
