"""Near-duplicate documents by b-bit MinHash.

A document is the set of its word shingles. From 128 hash functions each set
keeps the smallest value; groups of four values are band keys, and only
documents that share a band key are compared. Of every smallest value just
four bits are kept in a packed signature: the share of equal four-bit groups,
corrected for chance agreement, estimates the similarity of two sets. Pairs
above a deliberately low estimate hold documents together in candidate groups,
and inside a group links are confirmed on the full sets.

Work stays bounded for large groups: equal sets are one representative, band
keys and groups that many documents share are split into blocks, only documents
that their own block leaves unconnected meet the other blocks, and tasks return
links that connect documents instead of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import (
    hashed_words, keyed_runs, local_components, map_batches, mixed, text_bytes, text_column, text_slices, written,
)
from anden.llm.components import connected_components

HASHES, BAND_ROWS, BITS = 128, 4, 4
#: Slack below the wanted similarity: about five standard deviations of the estimate.
ESTIMATE_SLACK = 0.2
#: Most rows of one band key, and most shingles of one candidate group, that a block holds.
BLOCK_ROWS, BLOCK_SHINGLES = 4096, 8_000_000
#: Rows, on average, that all blocks of a group share.
GUIDES = 16

IS_WORD = np.ones(256, bool)
IS_WORD[[32, *range(9, 14)]] = False

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(1, 2**31, HASHES, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
_STEP = np.uint64(0x9FB21C651E98DF25)
_LANES = np.uint64(0x1111111111111111)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    words, first = hashed_words(*text_bytes(texts), IS_WORD)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = runs * _STEP + words[k : k + len(runs)]
    runs = mixed(runs)
    for low, high in zip(first[:-1], first[1:]):
        if high - low >= width:
            yield np.unique(runs[low : high - width + 1])
        elif high > low:
            whole = np.array([high - low], np.uint64)
            for word in words[low:high]:
                whole = mixed(whole * _STEP + word)
            yield whole
        else:
            yield np.empty(0, np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 4096):
        part = short[start : start + 4096]
        for k in range(0, HASHES, 16):
            values = part[None, :] * _FACTORS[k : k + 16]
            values ^= values >> np.uint32(15)
            np.minimum(least[k : k + 16], values.min(axis=1), out=least[k : k + 16])
    return least


def packed(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, sixteen to a 64-bit word."""
    low = (least & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return (low << np.arange(0, 64, BITS, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity of signature rows by bit counts, corrected for values that agree by chance."""
    differ = left ^ right
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    agree = 1 - np.bitwise_count(differ & _LANES).sum(axis=1) / HASHES
    chance = 1 / (1 << BITS)
    return (agree - chance) / (1 - chance)


def _sign(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sizes, ids, signatures, bands = [], [], [], []
            for shingles in shingle_sets(text_column(part), width):
                sizes.append(len(shingles))
                if not len(shingles):
                    ids.append(None), signatures.append(None), bands.append(None)
                    continue
                least = minima(shingles)
                ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(packed(least).tobytes())
                keys = np.arange(HASHES // BAND_ROWS, dtype=np.uint64)
                for value in least.reshape(-1, BAND_ROWS).T:
                    keys = mixed(keys * _STEP + value)
                bands.append(keys.view(np.int64))
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(ids, pa.binary()),
                "signature": pa.array(signatures, pa.binary()), "bands": pa.array(bands, pa.list_(pa.int64()))})
    return run


def _hold_together(threshold: float):
    """Links that join the documents of a band key whose estimated similarity reaches the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in keyed_runs(batches, "one", 65_536):
            keys = table.column("key").to_numpy()
            nodes = table.column("rid").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(keys), -1)
            label, pending, waiting = np.arange(len(keys)), [], 0
            at, step = np.arange(len(keys) - 1), 1
            while len(at := at[at < len(keys) - step]) and len(at := at[keys[at] == keys[at + step]]):
                other = at[label[at] != label[at + step]]
                near = other[estimated_similarity(signatures[other], signatures[other + step]) >= threshold]
                pending.append((near, near + step))
                waiting += len(near)
                if waiting > 2000 or step == 1:
                    label = local_components(len(keys), *(label[np.concatenate(x)] for x in zip(*pending)))[label]
                    pending, waiting = [], 0
                step += 1
            if pending:
                label = local_components(len(keys), *(label[np.concatenate(x)] for x in zip(*pending)))[label]
            moved = np.flatnonzero(label != np.arange(len(keys)))
            yield pa.record_batch({"a": pa.array(nodes[moved]), "b": pa.array(nodes[label[moved]])})
    return run


def linked_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first set of its component, linking sets at or above ``similarity`` (in hundredths).

    A set is compared with all others at once. Members of the component that
    grows largest need no comparison of their own: whatever they link to lies
    outside it and finds them from there.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    label, open_, found = np.arange(len(sets)), np.ones(len(sets), bool), np.zeros(codes.max() + 1, bool)

    def compare(i: int) -> None:
        nonlocal label
        own = codes[starts[i] : starts[i] + sizes[i]]
        found[own] = True
        shared = np.add.reduceat(found[codes], starts, dtype=np.int64)
        found[own] = False
        links = np.flatnonzero(100 * shared >= similarity * (sizes + sizes[i] - shared))
        touched = np.zeros(len(sets), bool)
        touched[label[links]] = True
        joined = touched[label]
        label = np.where(joined, label[joined].min(), label)
        open_[i] = False

    order = np.argsort(np.abs(sizes - np.median(sizes)), kind="stable")
    compare(order[0])
    while True:
        main = np.bincount(label).argmax()
        rest = order[open_[order] & (label[order] != main)]
        if not len(rest):
            return label
        compare(rest[0])


def _confirm(width: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in keyed_runs(batches, "n_shingles", 500_000):
            keys, nodes = table.column("key").to_numpy(), table.column("rid").to_numpy()
            sets = []
            for part in text_slices(iter(table.combine_chunks().to_batches())):
                sets.extend(shingle_sets(text_column(part), width))
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            members, firsts = [], []
            for low, high in zip(cuts[:-1], cuts[1:]):
                order = low + np.argsort(nodes[low:high], kind="stable")
                label = linked_sets([sets[i] for i in order], similarity)
                members.append(nodes[order]), firsts.append(nodes[order[label]])
            members, firsts = np.concatenate(members), np.concatenate(firsts)
            yield pa.record_batch({"a": pa.array(members[members != firsts]), "b": pa.array(firsts[members != firsts])})
    return run


def _components_within(rows: DataFrame, capacity: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Components (``node``, ``component``) of the links that ``compare`` finds between rows of one group.

    ``rows`` has ``group``, ``rid`` and ``size``; ``compare`` gets ``key`` and ``rid`` and
    links rows of equal keys. Groups above ``capacity`` are cut into blocks that
    share a few guides, which already connects most of a group of near copies.
    Only rows outside a group's largest component then meet all its blocks, as
    no comparison inside that component can change the result.
    """
    totals = rows.groupBy("group").agg(F.ceil(F.sum("size") / capacity).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    rows = written(rows.join(totals, "group"), "groups")
    block = F.pmod(F.xxhash64("rid"), F.col("blocks"))
    numbers = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    guides = F.pmod(F.xxhash64("rid", F.lit("guide")), F.col("members")) < GUIDES
    first = rows.select("rid", "group", F.explode(F.when(guides, numbers("blocks")).otherwise(F.array(block))).alias("block"))
    found = connected_components(compare(first.select(F.xxhash64("group", "block").alias("key"), "rid")))
    large = rows.where("blocks > 1")
    if large.isEmpty():
        return found

    large = written(large.join(found.withColumnRenamed("node", "rid"), "rid", "left").withColumn("component", F.coalesce("component", "rid")), "large_groups")
    largest = (large.groupBy("group", "component").agg(F.count("*").alias("n"))
               .groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest")))
    large = large.join(largest, "group").withColumn("apart", F.col("component") != F.col("largest"))
    parts = large.where("apart").groupBy("group").agg(F.ceil(F.sum("size") / capacity).alias("parts"))
    part = F.pmod(F.xxhash64("rid", F.lit("part")), F.col("parts"))
    cell = lambda i, j: F.xxhash64("group", i, j)
    met = F.transform(numbers("parts"), lambda i: cell(i, block))
    cells = F.when(F.col("apart"), F.array_union(met, F.transform(numbers("blocks"), lambda j: cell(part, j)))).otherwise(met)
    more = compare(large.join(parts, "group").select(F.explode(cells).alias("key"), "rid"))
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 80,
                    block_rows: int = BLOCK_ROWS, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of ``width``-word shingles share at
    least ``similarity`` hundredths of their union; ``component_id`` is the
    smallest ``doc_id`` reachable over links and ``kept`` marks that document.
    Null, empty and wordless texts have no shingles and link with nothing.
    Repeated rows each get a row with the same result; rows without ``doc_id``
    match nothing and have a null ``component_id``. Extra columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = written(map_batches(docs, _sign(width),
                                 "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"), "signatures")
    alone = signed.where("doc_id is not null and set_id is not null")
    representatives = alone.groupBy("set_id").agg(F.min("doc_id").alias("rid"))
    kept_sets = written(alone.join(representatives.select("rid").distinct(), F.col("doc_id") == F.col("rid"), "left_semi")
                        .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("rid"), "n_shingles", "signature", "bands"), "sets")

    def hold_together(keyed: DataFrame) -> DataFrame:
        compared = keyed.join(kept_sets.select("rid", "signature"), "rid").select("key", "rid", "signature", F.lit(1).alias("one"))
        return map_batches(compared.repartition("key").sortWithinPartitions("key"), _hold_together(similarity / 100 - ESTIMATE_SLACK), "a long, b long")

    def confirm(keyed: DataFrame) -> DataFrame:
        compared = keyed.join(kept_sets.select("rid", "n_shingles"), "rid").join(docs.withColumnRenamed("doc_id", "rid"), "rid")
        return map_batches(compared.select("key", "rid", "n_shingles", "text").repartition("key").sortWithinPartitions("key", "rid"),
                           _confirm(width, similarity), "a long, b long")

    keys = kept_sets.select("rid", F.explode("bands").alias("group"))
    groups = _components_within(keys.withColumn("size", F.lit(1)), block_rows, hold_together)
    sized = groups.join(kept_sets.select(F.col("rid").alias("node"), F.col("n_shingles").alias("size")), "node")
    found = _components_within(sized.select(F.col("component").alias("group"), F.col("node").alias("rid"), "size"), block_shingles, confirm)

    return (signed.select("doc_id", "n_shingles", "set_id").join(representatives, "set_id", "left")
            .join(found.withColumnRenamed("node", "rid"), "rid", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "rid", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 80) -> DataFrame:
    """The documents, with one left of every group of near duplicates.

    Keeps the smallest ``doc_id`` of each group, once if its row is repeated.
    Rows without ``doc_id`` stay.
    """
    gone = near_duplicates(docs, width, similarity).where("not kept").select("doc_id")
    rest = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return rest.select(docs.columns).unionByName(docs.where("doc_id is null"))
