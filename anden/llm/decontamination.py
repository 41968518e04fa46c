"""Benchmark passages in documents, found with an FM-index over each shard of text.

A shard is the slice of documents that a task holds at once. Its words become
a sequence of codes for which a suffix array, its Burrows-Wheeler transform in
a wavelet matrix and a sample of suffix positions are kept. Every window of the
benchmark is searched backwards through the ranks of the wavelet matrix, the
occurrences are located from the sampled positions, and overlapping ones merge
into removal spans. Documents never leave their partition.

Words that no benchmark item holds cannot be part of an occurrence; in the
sequence they only separate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from anden.llm.batches import free_name, hashed_words, map_batches, text_bytes, text_column, text_slices, word_bounds, word_hashes, written

#: Words are ASCII letters and digits and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Distance between the suffix positions that are kept.
SAMPLED = 16


class Phrases:
    """The distinct windows of benchmark items over a sorted vocabulary of word hashes; code 0 is no benchmark word.

    The items of window k are ``names[item[first[k]:first[k + 1]]]``.
    """

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        words, starts = hashed_words(*text_bytes(pa.array([t or "" for _, t in items], pa.large_string())), IS_WORD)
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        self.names, name = np.unique(np.array([n for n, _ in items], object), return_inverse=True) if items else (np.empty(0, object), np.empty(0, np.int64))
        size = np.diff(starts)
        count = np.where(size > 0, np.maximum(size - width, 0) + 1, 0)
        owner = np.repeat(np.arange(len(items)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + starts[owner]
        padded = np.concatenate([codes + 1, np.zeros(width, np.int64)]).astype(np.int32)
        windows = padded[at[:, None] + np.arange(width)]
        windows[np.arange(width) >= np.minimum(size[owner], width)[:, None]] = 0
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        pairs = np.unique(np.column_stack([which.ravel(), name[owner]]), axis=0)
        self.item, self.first = pairs[:, 1], np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))
        self.lengths = (self.windows > 0).sum(axis=1)
        self.shortest = int(self.lengths.min(initial=width))

    def codes(self, words: np.ndarray) -> np.ndarray:
        if not len(self.vocabulary):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0)


class FMIndex:
    """A full-text index over codes from 1 up, with 0 between stretches; the last code is 0."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        suffixes = suffix_array(codes)
        self.last = codes[suffixes - 1]
        counts = np.bincount(codes)
        self.before = np.cumsum(counts) - counts
        self.levels, values = [], self.last
        for bit in range(int(codes.max()).bit_length() - 1, -1, -1):
            ones = (values >> bit) & 1
            self.levels.append((bit, n - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])
        self.is_sampled = (suffixes % SAMPLED == 0) | (self.last == 0)
        self.sample, self.sampled_before = suffixes[self.is_sampled], np.cumsum(self.is_sampled) - 1

    def step(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The row at which each code stands before the suffixes that sort before ``rows``."""
        start = np.zeros(len(rows), np.int64)
        for bit, zeros, ones in self.levels:
            one = (codes >> bit) & 1 == 1
            rows = np.where(one, zeros + ones[rows], rows - ones[rows])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return self.before[codes] + rows - start

    def search(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the windows: the number of the window and the position."""
        alive = np.flatnonzero((windows.max(axis=1, initial=0) < len(self.before)))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.last))
        found = []
        for back in range(1, windows.shape[1] + 1):
            codes = windows[alive, lengths[alive] - back]
            low, high = self.step(codes, low), self.step(codes, high)
            some, done = low < high, lengths[alive] == back
            found.append((alive[some & done], low[some & done], high[some & done]))
            alive, low, high = alive[some & ~done], low[some & ~done], high[some & ~done]
        which, low, high = (np.concatenate(x) for x in zip(*found))
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(which, times), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to the nearest kept position."""
        position, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            here = self.is_sampled[rows]
            position[walking[here]] = self.sample[self.sampled_before[rows[here]]] + steps
            walking, rows = walking[~here], rows[~here]
            rows = self.step(self.last[rows], rows)
            steps += 1
        return position


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, each separator 0 counting as a symbol of its own.

    Doubles the compared length until all ranks differ.
    """
    gaps = codes == 0
    rank = np.where(gaps, np.cumsum(gaps), codes + gaps.sum())
    length = 1
    while True:
        following = np.zeros(len(codes), np.int64)
        following[:-length] = rank[length:]
        pairs = rank * (rank.max() + 1) + following
        order = np.argsort(pairs, kind="stable")
        ordered = pairs[order]
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        if rank[order[-1]] == len(codes) or length * 2 >= len(codes):
            return order
        length *= 2


def occurrences(words: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Benchmark windows in a shard of texts: the number of the window and its first word."""
    none = np.empty(0, np.int64)
    codes = phrases.codes(words)
    edge = np.zeros(len(words) + 1, bool)  # stretches of benchmark words end at texts' ends
    edge[first] = True
    edge[:-1] |= codes == 0
    edge[1:] |= codes == 0
    cuts = np.flatnonzero(edge)
    long_enough = (np.diff(cuts) >= phrases.shortest) & (codes[cuts[:-1]] > 0) if len(words) else none
    if not len(phrases.lengths) or not np.any(long_enough):
        return none, none
    low, sizes = cuts[:-1][long_enough], np.diff(cuts)[long_enough] + 1
    at = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    sequence = codes[np.minimum(at, len(codes) - 1)]
    sequence[np.cumsum(sizes) - 1] = 0
    which, position = FMIndex(sequence).search(phrases.windows, phrases.lengths)
    return which, at[position]


def marked_texts(texts: pa.Array, phrases: Phrases, known: tuple[pa.Array, pa.Array] | None) -> list[pa.Array]:
    """Number of words, of hit words, items and spans of every text; ``known`` has the items and spans found before."""
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets, IS_WORD)
    first = np.searchsorted(starts, offsets)
    which, low = occurrences(word_hashes(data, starts, ends), first, phrases)
    owner, high = np.searchsorted(first, low, side="right") - 1, low + phrases.lengths[which]
    items = [set(x) for x in known[0].to_pylist()] if known else [set() for _ in range(len(texts))]
    for text, window in np.unique(np.column_stack([owner, which]), axis=0):
        items[text].update(phrases.names[phrases.item[phrases.first[window] : phrases.first[window + 1]]])
    if known:
        begin = offsets[np.repeat(np.arange(len(texts)), known[1].value_lengths().to_numpy(zero_copy_only=False))]
        before = known[1].flatten()
        low = np.concatenate([low, np.searchsorted(starts, begin + before.field("start").to_numpy())])
        high = np.concatenate([high, np.searchsorted(ends, begin + before.field("end").to_numpy()) + 1])
    change = np.bincount(low, minlength=len(starts) + 1) - np.bincount(high, minlength=len(starts) + 1)
    hit = np.cumsum(change)[:-1] > 0
    # A span is a run of hit words within one text.
    edge = np.zeros(len(starts) + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(hit & (edge[:-1] | ~np.r_[False, hit[:-1]])) if len(hit) else np.empty(0, np.int64)
    stops = np.flatnonzero(hit & (edge[1:] | ~np.r_[hit[1:], False])) if len(hit) else np.empty(0, np.int64)
    text = np.searchsorted(first, begins, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(starts[begins] - offsets[text]), pa.array(ends[stops] - offsets[text])], ["start", "end"])
    n_hit = np.diff(np.r_[0, np.cumsum(hit)][first])
    return [pa.array(np.diff(first)), pa.array(n_hit), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
            pa.ListArray.from_arrays(np.searchsorted(begins, first).astype(np.int32), spans)]


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, keep: list[str] | None = None, part_bytes: int = 1 << 24) -> DataFrame:
    """The documents' columns (or ``keep``) with the benchmark passages each text holds.

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of ``width``
    consecutive words of an item, or of a whole shorter item), ``items`` (ids as
    strings, sorted) and ``spans`` (runs of hit words, as start and end in UTF-8
    bytes). A name that is taken gets an underscore. Null and empty texts have no
    words; items without words or id are ignored. Repeated rows are each marked.
    A benchmark of more than ``part_bytes`` of text is searched for in parts of
    about that size, each sent to every task; what one part finds is merged with
    what was found before.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("item_id is not null")
    parts = max(1, -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes))
    names = [free_name(docs, n) if keep is None else n for n in ("n_words", "n_hit", "items", "spans")]
    kinds = ["long", "long", "array<string>", "array<struct<start: long, end: long>>"]
    kept = docs.columns if keep is None else keep
    marked = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c in kept or c == "text"))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    for k in range(parts):
        items = [tuple(r) for r in benchmark.where(part == k).collect()]
        marked = _marked(marked, docs.sparkSession.sparkContext.broadcast(Phrases(items, width)), names, kinds, k > 0)
        if k < parts - 1:
            marked = written(marked, "marked_documents")
    return marked.select(*(F.col(f"`{c}`") for c in [*kept, *names]))


def _marked(docs: DataFrame, shared: Broadcast, names: list[str], kinds: list[str], again: bool) -> DataFrame:
    columns = [c for c in docs.columns if c not in names] if again else docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            known = (part.column(names[2]), part.column(names[3])) if again else None
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in columns), *marked_texts(text_column(part), shared.value, known)], schema.names)

    schema = StructType([docs.schema[c] for c in columns] + StructType.fromDDL(", ".join(f"`{n}` {k}" for n, k in zip(names, kinds))).fields)
    return map_batches(docs, run, schema)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 13, share: float = 0.05) -> DataFrame:
    """The documents of whose words less than ``share`` lie in benchmark passages, unchanged."""
    marked = contamination(docs, benchmark, width)
    n_words, n_hit = (marked.columns[len(docs.columns) + k] for k in range(2))
    return marked.where(~((F.col(n_hit) > 0) & (F.col(n_hit) >= share * F.col(n_words)))).select(*(F.col(f"`{c}`") for c in docs.columns))
