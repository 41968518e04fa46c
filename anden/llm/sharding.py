"""Shards of near equal size in which equal texts stay together.

Groups of equal texts are placed by longest-processing-time scheduling: largest
first, each into the shard that holds least so far. Only groups above a
thousandth of a shard are placed one by one; smaller ones are first bundled by
hash, so that the driver places a fixed number of items whatever the input.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from anden.llm.batches import written

#: Items of an average shard that the driver places; there are at most twice as many in all.
ITEMS_PER_SHARD = 1000
#: Rows that one task numbers within a shard.
ROWS_PER_RUN = 1_000_000


def longest_first(items: Iterable[tuple[str, int]], shards: int) -> dict[str, int]:
    """Each item's shard: the least loaded one, items taken from the largest down."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for name, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed[name] = shard
    return placed


def balanced_shards(docs: DataFrame, shards: int = 40, row_bytes: int = 16) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``; null counts as the
    empty text. Shards are numbered from 0, slots from 0 without gaps in each
    shard. Repeated rows each take a slot of the same shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = written(docs.select("doc_id", (F.octet_length(text) + row_bytes).cast("long").alias("size"),
                               F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "sizes")
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * ITEMS_PER_SHARD)).cast("string")
    large = written(groups.where(F.col("size") * shards * ITEMS_PER_SHARD >= total), "large_groups")
    small = groups.where(F.col("size") * shards * ITEMS_PER_SHARD < total).groupBy(bundle.alias("item")).agg(F.sum("size").alias("size"))
    items = large.select(F.col("group").alias("item"), "size").unionByName(small)
    placed = longest_first(((r.item, r.size) for r in items.collect()), shards)
    places = docs.sparkSession.createDataFrame(list(placed.items()), "item string, shard int")

    own = large.select(F.col("group"), F.col("group").alias("own"))
    run = F.pmod(F.xxhash64("doc_id"), F.lit(count // (shards * ROWS_PER_RUN) + 1))
    dealt = (rows.join(F.broadcast(own), "group", "left").withColumn("item", F.coalesce("own", bundle))
             .join(F.broadcast(places), "item").select("doc_id", "size", "text_crc32", "shard", run.alias("run")))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "run").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32"))
    return (dealt.withColumn("place", place).join(F.broadcast(starts.drop("n")), ["shard", "run"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot")))
