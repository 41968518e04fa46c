"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of about ``limit`` labelled documents, or of all if there are fewer.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are
    left out, and a document labelled twice counts once with its larger label.
    The sample depends on the ids alone.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    count = known.count()
    if count > limit:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * limit / count))
    return docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id")
