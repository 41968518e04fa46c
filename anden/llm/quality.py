"""Text quality by gradient-boosted trees over document statistics.

Trees grow on histograms of binned statistics, all to one depth, and are kept
as flat arrays, so that a batch of documents walks every tree at once in numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import annotated, free_name, hashed_words, text_bytes
from anden.llm.training import labelled_texts

_SPACE = [32, *range(9, 14)]
_WORDS, _LINES = np.ones(256, bool), np.ones(256, bool)
_WORDS[_SPACE], _LINES[[10, 13]] = False, False
#: Byte classes whose shares of a text are statistics.
_CLASSES = np.zeros((256, 12))
for _k, _bytes in enumerate([
    range(65, 91), range(97, 123), range(48, 58), range(128, 256), _SPACE, [10], b".,;:?", b"!", b"#$%&*", b"|_=+~^", b"<>{}[]()\\/", b"@'\"-",
]):
    _CLASSES[list(_bytes), _k] = 1


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: length, byte-class shares, word lengths and repetition of words and lines."""
    data, offsets = text_bytes(texts)
    words, first = hashed_words(data, offsets, _WORDS)
    lines, first_line = hashed_words(data, offsets, _LINES)
    repeats = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[: len(words)])])
    rows = np.zeros((len(texts), _CLASSES.shape[1] + 7))
    for k in range(len(texts)):
        size, n, n_lines = offsets[k + 1] - offsets[k], first[k + 1] - first[k], first_line[k + 1] - first_line[k]
        if not n:
            continue
        counts = np.bincount(data[offsets[k] : offsets[k + 1]], minlength=256)
        own, times = np.unique(words[first[k] : first[k + 1]], return_counts=True)
        shares = counts @ _CLASSES / size
        pairs = words[first[k] : first[k + 1] - 1] ^ (words[first[k] + 1 : first[k + 1]] << np.uint64(1))
        rows[k] = [*shares, np.log1p(size), size / n, (repeats[first[k + 1]] - repeats[first[k] + 1]) / n, len(own) / n, times.max() / n,
                   len(np.unique(pairs)) / n, len(np.unique(lines[first_line[k] : first_line[k + 1]])) / n_lines]
    return rows


@dataclass
class Trees:
    """Trees of one depth in flat arrays: node k of a tree has the children 2k+1 and 2k+2."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        row = np.arange(len(rows))[:, None]
        while inner and node[0, 0] < inner if len(rows) else False:
            right = rows[row, self.feature[trees, node]] > self.threshold[trees, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-(self.start + self.leaf[trees, node - inner].sum(axis=1))))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1,
              bins: int = 64, ridge: float = 1.0, least: float = 2.0) -> Trees:
    """Boosts trees on the logistic loss; each level's splits come from one histogram per statistic.

    A split needs a loss curvature of ``least`` on both sides.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    start, inner = float(np.log(share / (1 - share))), 2**depth - 1
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T] if len(rows) else []
    binned = [np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)]
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, margin = np.zeros((trees, inner + 1)), np.full(len(rows), start)
    for tree in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            base, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            for k, column in enumerate(binned):
                cell = (node - base) * bins + column
                g, h = (np.cumsum(np.bincount(cell, x, width * bins).reshape(width, bins), axis=1) for x in (slope, curve))
                total_g, total_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + ridge) + (total_g - g) ** 2 / (total_h - h + ridge) - total_g**2 / (total_h + ridge)
                gain[(h < least) | (total_h - h < least)] = 0
                gain[:, len(edges[k]) :] = 0
                at = gain.argmax(axis=1)
                for n in np.flatnonzero(gain[np.arange(width), at] > best):
                    best[n], cut[n] = gain[n, at[n]], at[n]
                    feature[tree, base + n], threshold[tree, base + n] = k, edges[k][at[n]]
            chosen = rows[np.arange(len(rows)), feature[tree, node]]
            node = 2 * node + 1 + (chosen > threshold[tree, node])
        g, h = (np.bincount(node - inner, x, inner + 1) for x in (slope, curve))
        leaf[tree] = rate * g / (h + ridge)
        margin += leaf[tree, node - inner]
    return Trees(start, feature, threshold, leaf)


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> Trees:
    """Fits on at most about ``limit`` documents of ``labels`` (``doc_id``, ``label`` 0 or 1); without any, every score is a half."""
    width = _CLASSES.shape[1] + 7
    sample = annotated(labelled_texts(docs, labels, limit), lambda texts: [pa.array(list(statistics(texts)), pa.list_(pa.float64()))],
                       "statistics array<double>", ["doc_id", "label"]).toPandas().sort_values("doc_id")
    return fit_trees(np.array(sample["statistics"].tolist()).reshape(-1, width), sample["label"].to_numpy(float))


def quality_scores(docs: DataFrame, model: Trees, keep: list[str] | None = None) -> DataFrame:
    """The documents' columns (or ``keep``) and ``score``, the probability of good quality of the whole text.

    A taken name gets an underscore. Null, empty and blank texts share one
    score, learned from such texts if the sample had any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = free_name(docs, "score") if keep is None else "score"
    return annotated(docs, lambda texts: [pa.array(shared.value.score(statistics(texts)))], f"`{name}` double", keep)


def good_documents(docs: DataFrame, model: Trees, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, unchanged."""
    scored = quality_scores(docs, model)
    return scored.where(F.col(scored.columns[-1]) >= threshold).select(*(F.col(f"`{c}`") for c in docs.columns))
