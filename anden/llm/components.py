"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import written


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    ``links`` has long columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Alternates two steps until nothing changes: every node
    hangs its larger neighbours, then its smaller ones, under its smallest
    neighbour. The number of rounds grows with the logarithm of the longest
    chain, and no node's neighbours are ever gathered in one place. Links with
    a null end are ignored; an empty table gives an empty result.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a is not null and b is not null and a <> b").distinct(), "links")
    state = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        edges = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(least.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = written(
            edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(least.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
    raise RuntimeError(f"links did not settle in {max_rounds} rounds")
