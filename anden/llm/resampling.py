"""Draws documents whose words look like those of a target collection.

A document's features are its words and pairs of neighbouring words, hashed to
a fixed number of buckets. A bucket's gain says how much more often the target
holds it, and a document's weight is the mean gain of its features. The sum
behind it is taken over bit planes: plane j holds bit j of a document's count in
each bucket, and the gains lie in planes too, rises and falls apart. The ones in
the AND of two planes, times the two planes' powers of two, add up to the exact
sum in whole numbers. Random noise of Gumbel's distribution turns the highest
scores into a sample drawn by weight, without replacement.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anden.llm.batches import map_batches, text_column, text_slices, written

BUCKETS = 10_000
#: Documents whose bit planes are held at once: 1.3 MB a plane.
ROWS_AT_ONCE = 1024
#: Text whose words are held at once.
PIECE_BYTES = 1 << 20
_WORD, _BREAK = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
_PLANE_WORDS = -(-BUCKETS // 64)


def feature_hashes(text: bytes) -> tuple[int, list[np.ndarray]]:
    """The number of words, and the checksums of all words and of all pairs joined by a space."""
    text, start, n_words, last, found = text.lower(), 0, 0, None, []
    while start < len(text):
        cut = _BREAK.search(text, start + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        words = _WORD.findall(text, start, end)
        single = list(map(crc32, words))
        spaced = list(map(crc32, repeat(b" "), single))
        if words and last is not None:
            found.append(np.array([crc32(words[0], last)], np.int64))
        found += [np.array(single, np.int64), np.fromiter(map(crc32, words[1:], spaced), np.int64, max(0, len(words) - 1))]
        start, n_words, last = end, n_words + len(words), spaced[-1] if words else last
    return n_words, found


def bucket_counts(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``n_words``, ``n_features``, and the filled ``buckets`` with their ``counts``, beside each document's id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n_words, keys = [], [np.empty(0, np.int64)]
            for row, text in enumerate(text_column(part).cast(pa.large_binary()).to_pylist()):
                words, hashes = feature_hashes(text)
                n_words.append(words)
                keys += [row * BUCKETS + h % BUCKETS for h in hashes]
            filled, counts = np.unique(np.concatenate(keys), return_counts=True)
            offsets = np.searchsorted(filled, np.arange(part.num_rows + 1) * BUCKETS).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, x.astype(np.int32)) for x in (filled % BUCKETS, counts)]
            n_words = np.array(n_words, np.int64)
            yield pa.RecordBatch.from_arrays([part.column(id_column), pa.array(n_words), pa.array(np.maximum(2 * n_words - 1, 0)), *lists],
                                             [id_column, "n_words", "n_features", "buckets", "counts"])

    rows = docs.select(id_column, F.col("text").cast("string").alias("text"))
    id_type = rows.schema[id_column].dataType.simpleString()
    return map_batches(rows, run, f"`{id_column}` {id_type}, n_words long, n_features long, buckets array<int>, counts array<int>")


def bucket_totals(counted: DataFrame) -> np.ndarray:
    """How many features of all documents fall in each bucket; each task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            buckets, counts = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("buckets", "counts"))
            np.add.at(totals, buckets, counts)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(totals[filled])], ["bucket", "features"])

    totals = np.zeros(BUCKETS, np.int64)
    for row in map_batches(counted.select("buckets", "counts"), run, "bucket int, features long").groupBy("bucket").agg(F.sum("features")).collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier the target is to hold each bucket, in whole numbers."""
    s_all, t_all = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def planes(rows: np.ndarray, buckets: np.ndarray, n_rows: int) -> np.ndarray:
    """A bit for each (row, bucket) given, in that order; one line of 64-bit words per row."""
    held = np.zeros(n_rows * _PLANE_WORDS, np.uint64)
    if len(rows):
        words = rows * _PLANE_WORDS + (buckets >> 6)
        starts = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
        held[words[starts]] = np.add.reduceat(np.uint64(1) << (buckets & 63).astype(np.uint64), starts)
    return held.reshape(n_rows, _PLANE_WORDS)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Signed powers of two with the buckets whose gain has that bit."""
    found, every = [], np.arange(len(gains))
    for sign in (1, -1):
        size = np.maximum(sign * gains, 0)
        for k in range(int(size.max()).bit_length()):
            chosen = every[(size >> k) & 1 == 1]
            found.append((sign << k, planes(np.zeros_like(chosen), chosen, 1)[0]))
    return found


def summed_gains(offsets: np.ndarray, buckets: np.ndarray, counts: np.ndarray, gains: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """For each row, the sum of count times gain over its buckets."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    rows = np.repeat(np.arange(len(sums)), np.diff(offsets))
    for j in range(int(counts.max(initial=0)).bit_length()):
        chosen = (counts >> j) & 1 == 1
        some, at = np.unique(rows[chosen], return_inverse=True)
        plane = planes(at, buckets[chosen], len(some))
        for power, gain in gains:
            sums[some] += (power << j) * np.bitwise_count(plane & gain).sum(axis=1, dtype=np.int64)
    return sums


def weighted(counted: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``: the mean gain of the features, rounded down."""
    signed = gain_planes(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                offsets = np.r_[0, np.cumsum(pc.list_value_length(part.column("buckets")).to_numpy())]
                buckets, counts = (pc.list_flatten(part.column(c)).to_numpy().astype(np.int64) for c in ("buckets", "counts"))
                features = part.column("n_features").to_numpy()
                weight = summed_gains(offsets, buckets, counts, signed) // np.maximum(features, 1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(weight)], [*kept, "weight"])

    kept = ["doc_id", "n_words", "n_features"]
    schema = counted.select(*kept).schema.add("weight", "long")
    return map_batches(counted.select(*kept, "buckets", "counts"), run, schema)


def noise(seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, target_id: str = "item_id") -> DataFrame:
    """Every document with its weight, and the drawn ones ranked: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score``, ``rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, by highest score, ties to the smaller ``doc_id``; the
    others' ``rank`` is null. Null and empty texts have no features and weight 0.
    Repeated rows are documents of their own. Either table may be empty. Long
    texts are read in pieces, and a document never keeps more than one count per
    bucket.
    """
    spark = docs.sparkSession
    counted = written(bucket_counts(docs), "bucket_counts")
    gains = bucket_gains(bucket_totals(counted), bucket_totals(bucket_counts(target, target_id)))
    scored = written(weighted(counted, gains).withColumn("score", F.col("weight") + noise(seed)), "scores")

    able = F.col("n_words") >= least_words
    wanted = scored.where(able).count() * percent // 100
    # Scores are whole numbers within a fixed range, so their counts stay small however many documents there are.
    before, places = 0, []
    for row in scored.where(able).groupBy("score").count().orderBy(F.desc("score")).toLocalIterator():
        if before >= wanted:
            break
        places.append((row["score"], before))
        before += row["count"]
    starts = spark.createDataFrame(places, "score long, before long")
    placed = scored.join(F.broadcast(starts), "score", "left").withColumn("able", able & F.col("before").isNotNull())
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_first("doc_id")))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    ranked = placed.where("able").select(*columns, place.alias("rank"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(
        placed.where("not able").select(*columns, F.lit(None).cast("long").alias("rank")))
