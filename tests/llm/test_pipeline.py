import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_columns_and_act(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("score", F.lit("own"))
    odd = docs.limit(3).withColumn("doc_id", -F.col("doc_id") - 1).withColumn("text", F.lit(None).cast("string"))
    docs, texts = docs.unionByName(odd), None
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, small_dir)
        if stage is not corpus_pipeline.pack_sequences:
            assert docs.columns == before.columns, name
            assert 0 < docs.count() <= before.count(), name
            texts = docs
    assert texts.where("text rlike '[a-z0-9]@[a-z0-9]+[.]'").count() == 0
    assert docs.select("doc_id").distinct().count() == texts.count()
    assert corpus_pipeline.keep_one_of_near_duplicates(spark, texts.limit(0), small_dir).count() == 0
