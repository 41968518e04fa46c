import random
import re

import numpy as np

from anden.llm.decontamination import FMIndex, contamination, suffix_array, without_contaminated


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, width):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        for k in range(max(len(item) - width, 0) + 1 if item else 0):
            window = item[k : k + width]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_equals_comparison_of_all_windows(spark):
    rng = random.Random(1)
    vocabulary = ["the", "of", "é", "ß1", "x9", "and", "ñu", "in"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, say(rng.randrange(1, 12))) for k in range(12)] + [(99, None), (98, " -- "), (None, "the"), (5, "of and of"), (97, say(3).upper())]
    texts = [say(rng.randrange(0, 60)) + rng.choice(["", " unseen ", "--", ".\n"]) + say(9) for _ in range(120)]
    texts += [None, "", "...", "the", items[3][1], items[3][1] * 3, say(4000)]
    rows = [(k, t, "own") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [i for i in items if i[0] is not None]
    marked = contamination(docs, benchmark, width=4)
    assert marked.columns == ["doc_id", "text", "items", "n_words", "n_hit", "items_", "spans"]
    for row in marked.collect():
        assert (row.n_words, row.n_hit, row.items_) == expected(row.text, named, 4), row.text
        covered = b" ".join((row.text or "").encode()[s.start : s.end] for s in row.spans).decode()
        assert len(words(covered)) == row.n_hit
    in_parts = contamination(docs, benchmark, width=4, part_bytes=150)
    assert sorted(map(str, in_parts.collect())) == sorted(map(str, marked.collect()))
    assert contamination(docs, benchmark, 4, ["doc_id"], 150).columns == ["doc_id", "n_words", "n_hit", "items", "spans"]
    kept = {r.doc_id for r in without_contaminated(docs, benchmark, 4).collect()}
    assert kept == {k for k, t, _ in rows for n, h, _ in [expected(t, named, 4)] if not h or h < 0.05 * n}
    assert contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(docs.limit(0), benchmark).count() == 0


def test_index_over_random_sequences():
    rng = np.random.default_rng(2)
    for size in (1, 2, 30, 500):
        codes = np.append(rng.integers(0, 4, size), 0)
        order = suffix_array(codes)
        assert sorted(order) == list(range(size + 1))
        windows = rng.integers(1, 5, (20, 3))
        which, at = FMIndex(codes).search(windows, np.full(20, 3))
        found = sorted(zip(which.tolist(), at.tolist()))
        assert found == sorted((k, i) for k, w in enumerate(windows) for i in range(size - 1) if list(codes[i : i + 3]) == list(w))
