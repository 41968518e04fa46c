"""Language of texts in two steps: the family first, then the language within it.

Texts become normalised counts of hashed byte triples. One linear support
vector machine per family picks the family; within it one machine per pair of
languages votes, which separates close relatives better than one decision over
all languages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import annotated, free_name, text_bytes
from anden.llm.training import labelled_texts

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "celtic": ("ga", "gd", "cy", "br"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "pa", "gu", "ne"),
    "semitic": ("ar", "he", "mt", "am"),
}
UNDETERMINED = "und"
BUCKETS = 2048
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[[b for b in range(128) if not chr(b).isalpha()]] = 32


def triple_counts(texts: pa.Array) -> np.ndarray:
    """Unit rows of the square roots of hashed byte-triple counts; case and everything but letters is set aside."""
    data, offsets = text_bytes(texts)
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        for start in range(low, high, 1 << 20):  # a very long text in pieces that overlap by two bytes
            own = np.concatenate([[np.uint32(32)], _FOLDED[data[start : min(start + (1 << 20) + 2, high)]], [np.uint32(32)]]).astype(np.uint32)
            code = (own[:-2] << np.uint32(16) | own[1:-1] << np.uint32(8) | own[2:]) * np.uint32(0x9E3779B1)
            rows[k] += np.bincount(code >> np.uint32(21), minlength=BUCKETS)
    np.sqrt(rows, out=rows)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_machine(rows: np.ndarray, positive: np.ndarray, shrink: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights and, last, the bias of a linear machine under squared hinge loss; both sides weigh the same."""
    sign = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1] + 1, np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (rows @ ahead[:-1] + ahead[-1])) * share * sign
        slope = np.append(shrink * ahead[:-1] - 2 * (rows.T @ short), -2 * short.sum())
        following = ahead - slope / (4 + shrink)
        ahead = following + step / (step + 3) * (following - weights)
        weights = following
    return weights


@dataclass
class LanguageModel:
    families: list[list[str]] = field(default_factory=list)
    family_weights: np.ndarray | None = None
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language, and a confidence from 0 to 1 that falls with the closest call on the way."""
        found, certain = np.full(len(rows), UNDETERMINED, object), np.zeros(len(rows))
        if not self.families:
            return found, certain
        margins = rows @ self.family_weights[:, :-1].T + self.family_weights[:, -1]
        family = margins.argmax(axis=1)
        if len(self.families) > 1:
            ordered = np.sort(margins, axis=1)
            closest = (ordered[:, -1] - ordered[:, -2]) / 2
        else:
            closest = np.full(len(rows), 4.0)
        for k, languages in enumerate(self.families):
            own = np.flatnonzero(family == k)
            votes, least = np.zeros((len(own), len(languages))), np.full((len(own), len(languages)), np.inf)
            for a, b in combinations(range(len(languages)), 2):
                weights = self.pairs[languages[a], languages[b]]
                margin = rows[own] @ weights[:-1] + weights[-1]
                for side, m in ((a, margin), (b, -margin)):
                    votes[:, side] += (m > 0) + 0.01 * np.tanh(m)
                    least[:, side] = np.minimum(least[:, side], m)
            best = votes.argmax(axis=1)
            found[own] = np.array(languages, object)[best]
            closest[own] = np.minimum(closest[own], least[np.arange(len(own)), best])
        return found, 1 / (1 + np.exp(-3 * np.clip(closest, -10, 10)))


def fit_languages(rows: np.ndarray, languages: np.ndarray) -> LanguageModel:
    """Fits the family machines and the pair machines of every family with several languages."""
    family_of = {code: name for name, codes in FAMILIES.items() for code in codes}
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(family_of.get(language, language), []).append(language)
    members = list(families.values())
    model = LanguageModel(members)
    if members:
        model.family_weights = np.array([fit_machine(rows, np.isin(languages, own)) for own in members])
    for own in members:
        for a, b in combinations(own, 2):
            either = np.isin(languages, [a, b])
            model.pairs[a, b] = fit_machine(rows[either], languages[either] == a)
    return model


def train_languages(docs: DataFrame, labels: DataFrame, limit: int = 6000) -> LanguageModel:
    """Fits on at most about ``limit`` documents of ``labels`` (``doc_id``, ``label`` a language code)."""
    sample = annotated(labelled_texts(docs, labels, limit), lambda texts: [pa.array([r.tobytes() for r in triple_counts(texts)], pa.binary())],
                       "counts binary", ["doc_id", "label"]).toPandas().sort_values("doc_id")
    rows = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, BUCKETS)
    return fit_languages(rows, sample["label"].to_numpy(object))


def predicted_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The documents' columns (or ``keep``), ``lang_pred`` and ``score``, a confidence from 0 to 1.

    Reads whole texts. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if nothing was learned. A taken name gets an
    underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [free_name(docs, n) if keep is None else n for n in ("lang_pred", "score")]

    def run(texts: pa.Array) -> list[pa.Array]:
        found, certain = shared.value.predict(triple_counts(texts))
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
        return [pa.array(np.where(lettered, found, UNDETERMINED), pa.string()), pa.array(np.where(lettered, certain, 0.0).astype(float))]

    return annotated(docs, run, f"`{names[0]}` string, `{names[1]}` double", keep)
