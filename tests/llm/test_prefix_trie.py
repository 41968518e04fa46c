import random
from collections import defaultdict
from hashlib import sha256

import pytest

from anden.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """Node by node: {conv_id: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(x) == len(m) + 1 and x[:-1] == m for x in below)]
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(m) == len(node) + 1 for m in below),
                     len(leaves), saved, sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats: shared openings, a group of copies, one long chat, odd turns and one chat without turns."""
    rng = random.Random(2)
    say = lambda kinds: (rng.choice(["user", "assistant", None]), rng.choice(["Hi", "Où ça ?", "", None, "ok " * 9][:kinds]))
    chats = {7 * i + 2: [say(rng.choice([1, 5])) for _ in range(rng.randrange(1, 6))] for i in range(120)}
    chats |= {70_000 * i: [("system", "Answer."), ("user", "Hello"), ("assistant", "Hello!")] for i in range(1, 30)}
    chats |= {5: [("system", "Answer."), ("user", "Hello")], 6: [("system", "Answer."), ("user", "Hello"), ("assistant", "Hello!"), ("user", "Bye")],
              -4: [("user", f"{k}") for k in range(60)], 9: []}
    return chats


@pytest.mark.parametrize("container_rows", [10_000, 20, 1])
def test_nodes_equal_a_plain_trie(spark, conversations, container_rows):
    rows = [(c, turn if turn else None, role, text) for c, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "'x' as path")
    assert sorted((tuple(r) for r in conversation_trie(turns, members, container_rows).collect()), key=str) == expected(conversations)


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_order_of_equal_turns_does_not_depend_on_rows(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "a")]
    nodes = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in nodes) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (1, 3, 2)]
