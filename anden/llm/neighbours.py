"""Nearest neighbours by largest inner product, found by comparing every query with every vector.

Queries and vectors are cut into blocks that fit a task's memory, and each
pair of blocks is compared by matrix products. No vector is left out, whatever
the lengths and however tightly vectors cluster; the work is the number of
queries times the number of distinct vectors. Equal vectors are compared once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anden.llm.batches import written
from anden.session import ship_package

#: Bytes of a block's components.
BLOCK_BYTES = 1 << 26
#: Blocks that the vectors of a small table are cut into, so that several tasks share them.
LEAST_BLOCKS = 16
#: Inner products held at once.
PRODUCTS = 1 << 22


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and inner product of each query's k best vectors; of equal products the smaller ids count.

    Matrix products round differently from place to place. They only choose
    the candidates, with room for their error; those are summed in order.
    """
    count, width = vectors.shape
    room = 4 * width * np.finfo(float).eps * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    deep = max(1, count // (32 * k))
    columns = count // deep
    step, found = max(1, PRODUCTS // count), []
    for start in range(0, len(queries), step):
        asked = queries[start : start + step]
        products = asked @ vectors.T
        if columns > k:  # the k-th largest of the columns' maxima is no larger than the k-th largest product
            tops = products[:, : deep * columns].reshape(len(asked), deep, columns).max(axis=1)
            least = np.partition(tops, columns - k, axis=1)[:, columns - k] - room[start : start + step]
            rows, places = np.nonzero(products >= least[:, None])
        else:
            rows, places = (x.ravel() for x in np.indices(products.shape))
        scores = np.zeros(len(rows))
        for i in range(width):
            scores += asked[rows, i] * vectors[places, i]
        order = np.lexsort((ids[places], -scores, rows))
        rows = rows[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        found.append((rows[first] + start, ids[places[order][first]], scores[order][first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _best_nodes(nodes: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """``node``, ``other`` and ``score`` of the k best of ``nodes`` for each of ``asked``; both have ``node`` and ``embedding``."""
    ship_package(nodes.sparkSession)
    count, width = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    rows = max(1, BLOCK_BYTES // (8 * (width or 1)))
    across, down = max(LEAST_BLOCKS, -(-count // rows)), max(1, -(-asked.count() // rows))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        own_block = F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int")  # cogroup matches keys of the same type only
        return df.withColumn(own, own_block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compared(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        if queries.num_rows and vectors.num_rows:
            found = best_products(matrix(queries.column("embedding")), matrix(vectors.column("embedding")), vectors.column("node").to_numpy(), k)
        return pa.table({"node": queries.column("node").to_numpy()[found[0]], "other": found[1], "score": found[2]})

    pairs = dealt(asked, "down", down, "across", across).groupBy("down", "across").cogroup(
        dealt(nodes, "across", across, "down", down).groupBy("down", "across"))
    found = pairs.applyInArrow(compared, "node long, other long, score double")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "other"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the k largest inner products of each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` holds the ``vec_id`` of
    the rows to search for, each against all others. Scores are in double
    precision; equal ones are ranked by the smaller ``vec_id``. The search is
    exact. Vectors that are null, zero, or hold null or non-finite components
    take no part, nor do rows without ``vec_id``; a repeated ``vec_id`` counts
    once. All vectors have the same number of components.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).dropDuplicates(["vec_id"])
    usable = written(usable, "vectors")
    # A node is a distinct vector, named by its smallest vec_id: the k + 1 best nodes then hold the k + 1 best rows.
    groups = written(usable.groupBy("embedding").agg(F.min("vec_id").alias("node")), "distinct_vectors")
    members = written(usable.join(groups, "embedding").select("vec_id", "node"), "members")
    salted = Window.partitionBy("node", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    firsts = members.withColumn("place", F.row_number().over(salted)).where(F.col("place") <= k + 1)
    firsts = firsts.withColumn("place", F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))).where(F.col("place") <= k + 1)

    wanted = written(members.join(queries.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"), "queries")
    asked = written(groups.join(wanted.select("node").distinct(), "node", "left_semi").select("embedding", "node"), "asked")
    best = _best_nodes(groups, asked, k + 1).join(firsts.select(F.col("node").alias("other"), "vec_id"), "other")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("score"), "vec_id"))
    best = best.withColumn("place", place).where(F.col("place") <= k + 1).select("node", "vec_id", "score")
    results = wanted.withColumnRenamed("vec_id", "query_id").join(best, "node").where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
