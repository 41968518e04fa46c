"""The text operators over a folder of tables, each with its result as one flat table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.llm import pii, secrets
from anden.llm.decontamination import contamination
from anden.llm.language_id import predicted_languages, train_languages
from anden.llm.line_dedup import without_common_lines
from anden.llm.near_dedup import near_duplicates
from anden.llm.neighbours import nearest_vectors
from anden.llm.packing import pack
from anden.llm.quality import quality_scores, train_quality
from anden.llm.resampling import resampled
from anden.llm.sharding import balanced_shards
from anden.llm.spans import count_of, listed
from anden.llm.toxicity import toxicity_scores, train_toxicity
from anden.tables import read_table


def fold(folds: int) -> Column:
    """The part of the documents that a document's id belongs to."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def training_labels(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Labels of the four fifths of the documents that classifiers learn from."""
    return read_table(spark, sf_dir, "labels").where(fold(5) != 0).select("doc_id", F.col(name).alias("label"))


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as pieces of power-of-two length, with a checksum of each piece's ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being toxic, by a model that saw four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity_scores(docs, train_toxicity(docs, training_labels(spark, sf_dir, "toxic")), ["doc_id"])
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near equal bytes, equal texts together."""
    return balanced_shards(read_table(spark, sf_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being good text, by a model that saw four fifths of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    scored = quality_scores(docs, train_quality(docs, training_labels(spark, sf_dir, "quality")), ["doc_id"])
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def find_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates: four-word shingles, similarity of 0.8 or more."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), 4, 80)


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, counted by kind, with all spans."""
    marked = pii.personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] != "term")
    return marked.select("doc_id", *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.KINDS),
                         F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document lies in 13-word windows of the benchmark, and of which items."""
    marked = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), 13, ["doc_id"])
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                         ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, by a model that saw three quarters of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_languages(docs, docs.where(fold(4) != 2).select("doc_id", F.col("lang").alias("label")))
    return predicted_languages(docs, model, ["doc_id"]).select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, counted by kind, with all spans; equal texts are scanned once."""
    docs = read_table(spark, sf_dir, "documents")
    findings, _ = secrets.scan_versions(docs.select(F.col("doc_id").alias("path"), "text"))
    return findings.select(F.col("path").alias("doc_id"), *(count_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.KINDS),
                           F.sha2(listed(F.col("spans")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def find_nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), 20)


def drop_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, with a checksum of what is left."""
    return without_common_lines(read_table(spark, sf_dir, "documents"), 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def resample_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    drawn = resampled(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"), percent=25)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
