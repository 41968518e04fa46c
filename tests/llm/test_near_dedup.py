import random

import pytest

from anden.llm.components import connected_components
from anden.llm.near_dedup import near_duplicates, without_near_duplicates


def shingles(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected(rows, width, similarity):
    sets = {i: shingles(t, width) for i, t in rows}
    least = {i: i for i in sets}

    def top(i):
        while least[i] != i:
            i = least[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                least[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: a large group of near copies, small groups, a passage that many share, and odd texts."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    base, passage = [word() for _ in range(120)], " ".join(word() for _ in range(40))
    texts = [edited(rng, base, rng.randrange(0, 9)) for _ in range(150)]
    for _ in range(40):
        own = [word() for _ in range(rng.randrange(6, 90))]
        texts += [" ".join(own), edited(rng, own, 1), " ".join(own).upper()]
    texts += [passage + " " + " ".join(word() for _ in range(rng.randrange(20, 60))) for _ in range(60)]
    texts += [None, "", "  \t\n", "one", "ONE", "one two", "one\ttwo", "é É", "é é", "a " * 5000, "a " * 5001]
    rng.shuffle(texts)
    return [(7 * i + 3, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 20, "block_shingles": 3000}])
def test_components_equal_all_pairs(spark, rows, blocks):
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as component_id", "'x' as n_shingles")
    got = {r[0]: tuple(r[1:]) for r in near_duplicates(docs, 4, 80, **blocks).collect()}
    assert got == expected(rows, 4, 80)


def test_repeated_rows_and_missing_ids(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "b"), (None, text, "c"), (None, None, None)],
                                 "doc_id long, text string, band string")
    assert sorted(map(str, without_near_duplicates(docs).collect())) == sorted(
        map(str, docs.distinct().where("doc_id is null or doc_id = 1").collect()))
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (None, 3), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}
