import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from anden.llm import resampling
from anden.llm.resampling import gain_planes, resampled, summed_gains


def features(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, Counter(crc32(f.encode()) % 10_000 for f in words + [" ".join(p) for p in zip(words, words[1:])])


def expected(docs, target, percent, least_words):
    own, aim = [features(t) for _, t in docs], Counter()
    for text in target:
        aim += features(text)[1]
    all_own = sum((c for _, c in own), Counter())
    s_all, t_all = sum(all_own.values()), sum(aim.values())
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10_000) / ((all_own[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    rows = []
    for (doc_id, _), (words, counts) in zip(docs, own):
        weight = sum(n * gain[b] for b, n in counts.items()) // max(1, sum(counts.values()))
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), sum(counts.values()), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return sorted((*r, ranks.get(r[0])) for r in rows)


def made_up_texts(n):
    rng = random.Random(8)
    words = ["river", "Bank", "the", "ÉCOLE", "42", "of", "a", "snow", "über", "naïve"] + [f"w{k}" for k in range(300)]
    return [rng.choice([" ", ", ", "\n", "-"]).join(rng.choice(words[: rng.choice([5, 300])]) for _ in range(rng.randrange(0, 90))) for _ in range(n)]


def test_ranks_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PIECE_BYTES", 50)
    docs = list(enumerate([*made_up_texts(400), None, "", "...", "the " * 30_000, "one", "x" * 5000]))
    target = ["the river bank of snow", None, "A river, a bank."]
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as score", "1 as buckets")
    aim = spark.createDataFrame([(str(k), t) for k, t in enumerate(target)], "item_id string, text string")
    assert sorted(tuple(r) for r in resampled(frame, aim).collect()) == expected(docs, target, 25, 20)


def test_odd_tables(spark):
    text = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    none = docs.limit(0).selectExpr("doc_id as item_id", "text")
    rows = resampled(docs, none, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0, 1, 2, 3]
    assert resampled(docs.limit(0), none).count() == 0


def test_bit_planes_give_exact_sums():
    rng = np.random.default_rng(1)
    gains = rng.integers(-9000, 9000, 10_000)
    buckets = [np.sort(rng.choice(10_000, n, replace=False)) for n in (0, 1, 700, 10_000, 0, 64)]
    counts = [rng.integers(1, 1 << rng.integers(1, 30), len(b)) for b in buckets]
    got = summed_gains(np.r_[0, np.cumsum([len(b) for b in buckets])], np.concatenate(buckets), np.concatenate(counts), gain_planes(gains))
    assert got.tolist() == [int((gains[b] * c).sum()) for b, c in zip(buckets, counts)]
