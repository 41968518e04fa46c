"""Toxicity of texts by a word classifier that does not hold group names against a text.

Fitting a plain classifier on labelled comments teaches it that texts which
name a group are toxic, because abuse names groups more often than neutral
prose does. Here every labelled text that names a group also appears with that
name swapped for others, and score changes between the versions are penalised.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import annotated, free_name, hashed_words, text_bytes, word_hashes, written
from anden.llm.training import labelled_texts

#: Words that name groups of people; each list is swapped within itself.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "catholic", "atheist", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "catholics", "atheists", "sikhs"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("old", "young", "elderly", "teenage"),
    ("blind", "deaf", "disabled", "autistic"),
)
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class WordModel:
    """Weights of the presence of words; ``words`` holds their hashes in order."""

    bias: float
    words: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        words, first = hashed_words(*text_bytes(texts), _LETTERS)
        margin = np.full(len(texts), self.bias)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            held = np.flatnonzero(self.words[at] == words)
            pairs = np.unique((np.searchsorted(first, held, side="right") - 1) * len(self.words) + at[held])
            np.add.at(margin, pairs // len(self.words), self.weights[pairs % len(self.words)])
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def hashes_of(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words, pa.large_string()))
    return word_hashes(data, offsets[:-1], offsets[1:])


def swapped(presence: np.ndarray, groups: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Rows that name a group, and the same rows with the name swapped for each other one of its list or left out."""
    rows, versions = [], []
    for group in groups:
        for column in group:
            named = np.flatnonzero(presence[:, column])
            for other in [None, *(c for c in group if c != column)]:
                changed = presence[named].copy()
                changed[:, column] = 0
                if other is not None:
                    changed[:, other] = 1
                rows.append(named), versions.append(changed)
    if not rows:
        return np.empty(0, np.int64), presence[:0]
    return np.concatenate(rows), np.concatenate(versions)


def fit_words(presence: np.ndarray, labels: np.ndarray, groups: list[list[int]], fairness: float = 5.0,
              shrink: float = 0.002, steps: int = 400) -> tuple[float, np.ndarray]:
    """Bias and weights: logistic loss, small weights, and ``fairness`` times the squared margin change under swaps.

    Both labels weigh half of the loss. Uses accelerated gradient steps.
    """
    if not len(labels):
        return 0.0, np.zeros(presence.shape[1])
    presence = presence.astype(np.float32, copy=False)
    named, versions = swapped(presence, groups)
    change = presence[named] - versions
    positive = labels == 1
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    smooth = 0.25 * float(share @ (1 + presence.sum(axis=1))) + shrink + 2 * fairness * float((change**2).sum(axis=1).max(initial=0))
    weights = ahead = np.zeros(presence.shape[1] + 1, np.float32)  # the bias is last
    for step in range(steps):
        off = share * (1 / (1 + np.exp(-(presence @ ahead[:-1] + ahead[-1]))) - labels.astype(np.float32))
        slope = np.append(off @ presence + shrink * ahead[:-1], off.sum())
        if len(named):
            slope[:-1] += 2 * fairness * ((change @ ahead[:-1]) @ change) / len(named)
        following = ahead - slope / smooth
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return float(weights[-1]), weights[:-1].astype(float)


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = 20_000, vocabulary: int = 2000, fairness: float = 5.0,
                   identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> WordModel:
    """Fits on at most about ``limit`` documents of ``labels`` (``doc_id``, ``label`` 1 for toxic).

    Considers the ``vocabulary`` words whose share among toxic texts differs
    most from that among others, measured in standard errors, and all identity
    terms. Without labelled documents every score is a half.
    """
    def distinct_words(texts: pa.Array) -> list[pa.Array]:
        words, first = hashed_words(*text_bytes(texts), _LETTERS)
        return [pa.array([np.unique(words[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])], pa.list_(pa.int64()))]

    sample = written(annotated(labelled_texts(docs, labels, limit), distinct_words, "words array<long>", ["doc_id", "label"]), "labelled_words")
    toxic, clean = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    counts = sample.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.sum("label").alias("t"), F.count("*").alias("n"))
    share, both = F.col("t") / max(toxic, 1), F.col("n") / max(toxic + clean, 1)
    contrast = F.abs(share - (F.col("n") - F.col("t")) / max(clean, 1)) / F.sqrt(both * (1 - both) + 1 / max(toxic + clean, 1))
    telling = [r.word for r in counts.orderBy(contrast.desc(), "word").limit(vocabulary).collect()]
    named = [hashes_of(list(g)) for g in identity_terms]
    words = np.unique(np.concatenate([np.array(telling, np.int64).view(np.uint64), *named]))

    terms = sample.sparkSession.createDataFrame([(int(w), k) for k, w in enumerate(words.view(np.int64))], "word long, place int")
    held = (sample.select("doc_id", "label", F.explode_outer("words").alias("word")).join(F.broadcast(terms), "word", "left")
            .groupBy("doc_id", "label").agg(F.collect_set("place").alias("places")).toPandas().sort_values("doc_id"))
    presence = np.zeros((len(held), len(words)), np.float32)
    for row, places in enumerate(held["places"]):
        presence[row, list(places)] = 1
    groups = [[int(np.searchsorted(words, h)) for h in g] for g in named]
    bias, weights = fit_words(presence, held["label"].to_numpy(float), groups, fairness)
    return WordModel(bias, words, weights)


def toxicity_scores(docs: DataFrame, model: WordModel, keep: list[str] | None = None) -> DataFrame:
    """The documents' columns (or ``keep``) and ``score``, the probability that the whole text is toxic.

    A taken name gets an underscore. Null, empty and wordless texts get the
    score of a text without known words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    name = free_name(docs, "score") if keep is None else "score"
    return annotated(docs, lambda texts: [pa.array(shared.value.score(texts))], f"`{name}` double", keep)
