import random
from collections import defaultdict

from anden.llm.line_dedup import add_batch, common_hashes, hashed_lines, without_common_lines

SPACE = " \t\n\v\f\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows, least):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(holders[key(x)]) < least]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_rows():
    """Made-up documents: lines shared by few and by many, and odd texts."""
    rng = random.Random(5)
    rows = []
    for i in range(300):
        lines = [rng.choice(["Home | About", "  home | ABOUT\t", "École", "école", " pad", f"often {rng.randrange(60)}", f"own {i} {k}", "", " \r"])
                 for k in range(rng.randrange(1, 12))]
        rows.append((i, "\n".join(lines)))
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "home | about"), (1004, "\n".join(["x" * 50] * 20_000)), (1005, "a\n\nb\n")]
    rows += [(2000, "sent twice")] * 12 + [(None, "no id"), (None, "no id"), (None, "home | about"), (1, "another text of the same id\nHome | About")]
    return rows


def test_lines_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place", "'x' as version", "2 as high")
    for least, options in ((10, {"batches": 3}), (1, {"batches": 1})):
        got = [tuple(r) for r in without_common_lines(docs, least, **options).collect()]
        assert sorted(got, key=str) == sorted(expected(rows, least), key=str), least
    assert without_common_lines(docs.limit(0)).count() == 0


def test_runs_are_merged_and_keep_their_counts(spark):
    runs, seen = [], []
    for batch in range(5):
        docs = spark.createDataFrame([(100 * batch + i, f"line {i % 4}\nonly {batch} {i}") for i in range(batch + 1)], "doc_id long, text string")
        seen.append(docs)
        runs = add_batch(runs, hashed_lines(docs), 2, 2)
        assert len({r.level for r in runs}) == len(runs) <= 3
    assert [r.level for r in runs] == [2, 0]
    common = {tuple(r) for r in common_hashes(spark, runs, 2).collect()}
    whole = {tuple(r)[-2:] for d in seen for r in hashed_lines(d).where("place = 0").collect()}
    assert common == whole
