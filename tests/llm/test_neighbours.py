import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from anden.llm.neighbours import nearest_vectors


def exact(vectors, query, k):
    scores = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return scores[:k]


@pytest.mark.parametrize("length", ["equal", "mixed"])
def test_recall_against_all_vectors(spark, length):
    rng = np.random.default_rng(7)
    made = rng.standard_normal((3000, 24)).astype(np.float32)
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    if length == "mixed":
        made *= rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    made[100:400] = made[100]
    vectors = {i: v.astype(float) for i, v in enumerate(made)}
    rows = [(i, [float(x) for x in v], "own") for i, v in vectors.items()]
    odd = [(9000, None, "a"), (9020, [0.0] * 24, "a"), (9040, [None] + [1.0] * 23, "a"), (9060, [float("nan")] * 24, "a"),
           (9080, [float("inf")] * 24, "a"), (None, [1.0] * 24, "a"), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    got = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r)
    assert set(got) == {i for i in vectors if i % 20 == 0}
    hits = []
    for query, found in got.items():
        best = exact(vectors, query, 20)
        assert [r.rank for r in found] == list(range(1, 21))
        assert [(-r.score, r.vec_id) for r in found] == sorted((-r.score, r.vec_id) for r in found)
        assert all(abs(r.score - vectors[query] @ vectors[r.vec_id]) < 1e-9 for r in found)
        hits.append(np.mean([r.score >= -best[-1][0] - 1e-9 for r in found]))
    assert np.mean(hits) > 0.9
    assert [r.vec_id for r in got[200]] == list(range(100, 120))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, table.where("vec_id = 0"), 20).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in rows] == [(1, 0.5), (2, -1.0)]
    assert nearest_vectors(table.limit(0), table, 20).count() == 0
    assert nearest_vectors(table.limit(1), table, 20).count() == 0


def assert_exact(spark, made, queries):
    """Each query gets the 20 best of all other vectors."""
    made = made.astype(np.float32).astype(float)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(len(made)), "embedding": made.tolist()}), "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, table.where(F.col("vec_id").isin(queries)), 20).toPandas().sort_values(["query_id", "rank"])
    assert rows.groupby("query_id").size().to_dict() == dict.fromkeys(queries, 20)
    for query, found in rows.groupby("query_id"):
        scores = made @ made[query]
        scores[query] = -np.inf
        np.testing.assert_allclose(found["score"], np.sort(scores)[:-21:-1], rtol=0, atol=1e-9)


def test_neighbours_within_one_tight_cluster(spark):
    rng = np.random.default_rng(3)
    made = rng.standard_normal((15000, 32))
    made[:9000] = made[0] + 0.01 * made[:9000]
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    assert_exact(spark, made, list(range(0, 9000, 90)))


def test_neighbours_among_many_evenly_spread_vectors(spark):
    made = np.random.default_rng(4).standard_normal((20000, 64))
    assert_exact(spark, made / np.linalg.norm(made, axis=1, keepdims=True), list(range(0, 20000, 200)))


def test_one_vector_much_longer_than_the_others(spark):
    made = np.random.default_rng(5).standard_normal((3000, 24))
    made /= np.linalg.norm(made, axis=1, keepdims=True)
    made[7] *= 100
    assert_exact(spark, made, list(range(0, 3000, 20)))
