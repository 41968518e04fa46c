"""Held-out accuracy of the classifiers, and texts and tables at the edges."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from anden.llm.language_id import fit_languages, predicted_languages, train_languages
from anden.llm.quality import fit_trees, good_documents, quality_scores, train_quality
from anden.llm.toxicity import fit_words, toxicity_scores, train_toxicity

ODD = [(-1, None), (-2, ""), (-3, " \n"), (-4, "123 ..."), (-5, "é"), (-6, "word " * 300_000), (None, "no id")]


def held_out(doc_id, folds=5, fold=0):
    return zlib.crc32(str(doc_id).encode()) % folds == fold


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def learned(labels, column, folds=5, fold=0):
    return labels.where(f"pmod(crc32(cast(doc_id as string)), {folds}) <> {fold}").selectExpr("doc_id", f"{column} as label")


def check_odd(spark, score):
    rows = spark.createDataFrame(ODD, "doc_id long, text string").selectExpr("*", "'kept' as score")
    scored = score(rows)
    assert scored.columns[:3] == rows.columns and "score_" in scored.columns and scored.count() == len(ODD)
    assert all(0 <= r["score_"] <= 1 and r["score"] == "kept" for r in scored.collect())
    assert score(rows.limit(0)).count() == 0


def test_quality(spark, tables):
    docs, labels = tables
    model = train_quality(docs, learned(labels, "quality"))
    known = {r.doc_id: r.quality for r in labels.collect()}
    scores = {r.doc_id: r.score for r in quality_scores(docs, model, ["doc_id"]).collect()}
    own = [(scores[i], q) for i, q in known.items() if held_out(i)]
    assert np.mean([(s >= 0.3) == q for s, q in own]) > 0.95
    assert good_documents(docs, model).columns == docs.columns
    check_odd(spark, lambda rows: quality_scores(rows, model))
    check_odd(spark, lambda rows: quality_scores(rows, train_quality(docs, learned(labels, "quality").limit(0))))


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    rows = rng.random((3000, 4))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)).astype(float)
    model = fit_trees(rows[:2000], labels[:2000])
    assert ((model.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_toxicity(spark, tables):
    docs, labels = tables
    model = train_toxicity(docs, learned(labels, "toxic"))
    known = {r.doc_id: r.toxic for r in labels.collect()}
    scores = {r.doc_id: r.score for r in toxicity_scores(docs, model, ["doc_id"]).collect()}
    own = [(scores[i], t) for i, t in known.items() if held_out(i)]
    assert np.mean([(s >= 0.5) == t for s, t in own]) > 0.9
    check_odd(spark, lambda rows: toxicity_scores(rows, model))
    check_odd(spark, lambda rows: toxicity_scores(rows, train_toxicity(docs, learned(labels, "toxic").limit(0))))


def test_penalty_clears_neutral_mentions():
    """Made-up rows: column 0 is an insult, columns 1 and 2 name groups; abuse mostly names the first."""
    rng = np.random.default_rng(1)
    labels = (rng.random(2000) < 0.3).astype(float)
    insult = ((labels == 1) & (rng.random(2000) < 0.7)) | (rng.random(2000) < 0.01)
    first, second = rng.random(2000) < 0.02 + 0.5 * labels, rng.random(2000) < 0.1
    rows = np.column_stack([insult, first, second]).astype(np.float32)
    plain, fair = (fit_words(rows, labels, [[1, 2]], fairness)[1] for fairness in (0.0, 50.0))
    assert plain[1] > 1 and abs(fair[1]) < 0.1 and abs(fair[2]) < 0.1 and fair[0] > 1


def test_languages(spark, tables):
    docs, _ = tables
    model = train_languages(docs, learned(docs, "lang", 4, 2))
    rows = predicted_languages(docs, model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows if held_out(r.doc_id, 4, 2)]) > 0.97
    check_odd(spark, lambda rows: predicted_languages(rows, model))
    odd = predicted_languages(spark.createDataFrame(ODD, "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {-1, -2, -3, -4}
    nothing = train_languages(docs, learned(docs, "lang").limit(0))
    assert {r.lang_pred for r in predicted_languages(docs, nothing).collect()} == {"und"}


def test_single_language_and_single_family():
    rows = np.eye(4, 2048, dtype=np.float32)
    assert set(fit_languages(rows, np.array(["en"] * 4, object)).predict(rows)[0]) == {"en"}
    assert list(fit_languages(rows, np.array(["en", "de", "nl", "xx"], object)).predict(rows)[0]) == ["en", "de", "nl", "xx"]
