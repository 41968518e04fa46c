import zlib
from collections import defaultdict

from anden.llm.sharding import balanced_shards, longest_first


def test_largest_goes_to_the_least_loaded():
    assert longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3), ("e", 1)], 2) == {"a": 0, "b": 1, "c": 1, "d": 0, "e": 1}


def test_equal_texts_share_a_shard_and_sizes_are_near(spark):
    texts = [f"text {k} " * (k % 37 + 1) for k in range(3000)] + ["copy"] * 500 + [None, "", "é" * 7000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "copy"), (1, "text 1 text 1 ")], "doc_id long, text string").selectExpr("*", "'x' as shard")
    rows = balanced_shards(docs, 7).collect()
    assert len(rows) == len(texts) + 2
    where, slots, loads = defaultdict(set), defaultdict(list), defaultdict(int)
    for r in rows:
        text = "copy" if r.doc_id is None else texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        where[text].add(r.shard), slots[r.shard].append(r.slot)
        loads[r.shard] += r.size
    assert all(len(x) == 1 for x in where.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(loads.values()) - min(loads.values()) < 0.001 * sum(loads.values())
    assert balanced_shards(docs.limit(0), 7).count() == 0
