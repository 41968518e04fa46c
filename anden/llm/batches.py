"""Shared helpers of the text operators: Arrow batches, hashed words and written intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anden.session import ship_package, work_dir

#: Text handled at once inside a task; a longer single text forms a slice of its own.
SLICE_BYTES = 1 << 20

#: Text hashed at once, small enough for the processor's cache.
BLOCK_BYTES = 1 << 17

_PRIME = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: One fixed random 64-bit code per byte value; upper-case ASCII letters share the lower-case codes.
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[str, np.ndarray] = {}


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with this package available to the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def annotated(df: DataFrame, function: Callable[[pa.Array], list[pa.Array]], fields: str, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all by default) and new ones that ``function`` derives from slices of the texts.

    ``fields`` declares the new columns as in a DDL schema; ``function`` gets a
    text column in which null is read as empty.
    """
    kept = df.columns if keep is None else keep
    schema = StructType([df.schema[c] for c in kept] + StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            arrays = function(text_column(part))
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *arrays], schema.names)

    needed = [c for c in df.columns if c in kept or c == "text"]
    return map_batches(df.select(*(F.col(f"`{c}`") for c in needed)), run, schema)


def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """The rows written as a table in the shared checkpoint folder and read back.

    Cuts the lineage without tying the data to one executor. ``folders`` names
    the last columns, by whose values later reads can choose files.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, name)
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_column(batch: pa.RecordBatch, name: str = "text") -> pa.Array:
    """A text column with null read as empty."""
    return pc.fill_null(batch.column(name).cast(pa.large_string()), "")


def text_slices(batches: Iterator[pa.RecordBatch], name: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in runs whose text in ``name`` holds at most ``limit`` bytes."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def keyed_runs(batches: Iterator[pa.RecordBatch], size: str, limit: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in runs of whole keys, cut where the sum of ``size`` reaches ``limit``."""
    held = None
    for batch in batches:
        table = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)]).combine_chunks()
        keys, amounts = table.column("key").to_numpy(), np.cumsum(table.column(size).to_numpy())
        ends, start = np.flatnonzero(keys[1:] != keys[:-1]) + 1, 0
        while True:
            reached = np.searchsorted(amounts[ends - 1], (amounts[start - 1] if start else 0) + limit)
            if reached == len(ends):
                break
            yield table.slice(start, ends[reached] - start)
            start, ends = ends[reached], ends[reached + 1 :]
        held = table.slice(start)
    if held is not None and held.num_rows:
        yield held


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a column without nulls, and where each text starts (one more entry than texts)."""
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads differences over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _MIX
    return values ^ (values >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers.get("up", ())) < n:
        for name, base in (("up", _PRIME), ("down", pow(_PRIME, -1, 1 << 64))):
            step = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            step[0] = 1
            _powers[name] = np.multiply.accumulate(step)
    return _powers["up"][:n], _powers["down"][:n]


def word_bounds(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word: the longest runs of bytes that ``is_word`` (256 flags) marks, within one text."""
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    inside[:-1] &= ~inside[1:] | begins[1:]
    return np.flatnonzero(begins), np.flatnonzero(inside) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, with A-Z read as a-z."""
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # blocks of whole words, so that very long texts need no arrays of their own size
        stop = max(done + 1, int(np.searchsorted(ends, starts[done] + BLOCK_BYTES, side="right")))
        low, high = starts[done], ends[stop - 1]
        up, down = powers(high - low)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_CODES[data[low:high]] * up, out=total[1:])
        hashes[done:stop] = (total[ends[done:stop] - low] - total[starts[done:stop] - low]) * down[starts[done:stop] - low]
        done = stop
    return mixed(hashes)


def hashed_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and each text's first word (one more entry than texts)."""
    starts, ends = word_bounds(data, offsets, is_word)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n nodes, the smallest node that the links reach from it."""
    label = np.arange(n)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        np.minimum.at(label, before, label)
        label = label[label]
        open_links = label[left] != label[right]
        left, right = left[open_links], right[open_links]
    while (label != label[label]).any():
        label = label[label]
    return label
