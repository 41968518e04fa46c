"""A text corpus made ready for training, in stages that each keep or change documents.

Every stage's result is written as Parquet and read back as the next one's
documents. All but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.llm.batches import written
from anden.llm.decontamination import without_contaminated
from anden.llm.near_dedup import without_near_duplicates
from anden.llm.packing import pack
from anden.llm.pii import without_personal_data
from anden.llm.quality import good_documents, train_quality
from anden.llm.queries import training_labels
from anden.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    return good_documents(docs, train_quality(docs, training_labels(spark, sf_dir, "quality")), 0.3)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 0.8 or more of its five-word shingles."""
    return without_near_duplicates(docs, 5, 80)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents with a twentieth or more of their words in benchmark passages."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"), 13, 0.05)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and words that disclose it, by their kind; ``n_chars`` follows the text."""
    masked = without_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(masked.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of power-of-two length, none across documents."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
