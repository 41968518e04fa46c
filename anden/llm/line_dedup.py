"""Lines that many documents share, counted batch by batch and dropped from every document.

What is known of earlier batches lies in sorted runs of line hashes with the
number of documents that hold each. A new batch leaves out the hashes that the
runs already know as common (an anti-join of sorted hashes), counts the rest
and adds them as a run of its own. When a level holds enough runs they are
merged into one of the next level, so their number grows with the logarithm of
the number of batches. All of it is column expressions and joins.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.llm.batches import written

HASH = ["high", "low"]
RUN = "high long, low long, documents long"
_SPACE = " \t\n\x0b\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Run(NamedTuple):
    """A table of line hashes in sorted files; level n holds the batches of several runs of level n - 1."""
    level: int
    counts: DataFrame


def text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``version``, ``place`` and 128-bit hash of every line that is not blank.

    Lines are compared without white space at their ends and with A-Z as a-z.
    ``version`` tells different texts of one id apart.
    """
    lines = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(text_lines(F.col("text"))).alias("place", "line"))
    key = F.translate(F.btrim("line", F.lit(_SPACE)), _UPPER, _LOWER)
    return lines.select("doc_id", "version", "place", key.alias("key")).where("key <> ''").select(
        "doc_id", "version", "place", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


def merged(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """All runs as one, each hash once."""
    counts = reduce(DataFrame.unionByName, (run.counts for run in runs), spark.createDataFrame([], RUN))
    return counts.groupBy(*HASH).agg(F.sum("documents").alias("documents"))


def common_hashes(spark: SparkSession, runs: list[Run], least: int) -> DataFrame:
    """Hashes of lines that at least ``least`` documents of all batches hold."""
    return merged(spark, runs).where(F.col("documents") >= least).select(*HASH)


def add_batch(runs: list[Run], lines: DataFrame, least: int, runs_per_level: int = 4) -> list[Run]:
    """The runs with a batch of :func:`hashed_lines` counted in.

    A document must be in one batch only. Hashes already known as common keep
    their count, which ``least`` no longer needs.
    """
    spark = lines.sparkSession
    counts = lines.select("doc_id", "version", *HASH).distinct().groupBy(*HASH).agg(F.count("*").alias("documents"))
    if runs:
        counts = counts.join(common_hashes(spark, runs, least).hint("merge"), HASH, "left_anti")
    added = [*runs, Run(0, _sorted_run(counts))]
    while len(full := [r for r in added if r.level == added[-1].level]) == runs_per_level:
        added = [*added[:-runs_per_level], Run(full[0].level + 1, _sorted_run(merged(spark, full)))]
    return added


def _sorted_run(counts: DataFrame) -> DataFrame:
    return written(counts.sortWithinPartitions(*HASH), "line_run")


def without_common_lines(docs: DataFrame, least: int = 10, batches: int = 4, runs_per_level: int = 2) -> DataFrame:
    """Every document without the lines that at least ``least`` documents hold: ``doc_id``, ``n_lines``, ``n_dropped`` and ``text``.

    Lines end at a line feed; the others stay as they are. Blank lines stay
    too. Null text is one empty line. A document that is there several times,
    id and text alike, counts once and comes back each time; null is an id like
    any other. Very long texts need memory for their own lines only. An empty
    table gives an empty one. The documents are counted in ``batches`` parts.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    batch = F.pmod(F.xxhash64("doc_id", "version"), F.lit(batches)).cast("int")
    lines = written(hashed_lines(docs).withColumn("batch", batch), "hashed_lines", "batch")
    runs: list[Run] = []
    for k in range(batches):
        runs = add_batch(runs, lines.where(F.col("batch") == k), least, runs_per_level)
    common = written(common_hashes(spark, runs, least), "common_lines")
    dropped = lines.join(common, HASH, "left_semi").groupBy("doc_id", "version").agg(F.collect_set("place").alias("dropped"))

    versions = docs.withColumn("version", F.xxhash64("text"))
    same = versions.doc_id.eqNullSafe(dropped.doc_id) & (versions.version == dropped.version)
    split = versions.join(dropped, same, "left").select(versions.doc_id, "text", text_lines(F.col("text")).alias("lines"), "dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.array_join(F.transform(kept, lambda place: F.get("lines", place)), "\n")
    return split.select("doc_id", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                        F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(text).alias("text"))
