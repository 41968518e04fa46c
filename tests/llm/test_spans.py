"""Personal data and secrets against plain pattern search. All values are made up for the tests."""

import random
import re

from anden.llm.pii import personal_data, without_personal_data
from anden.llm.secrets import scan_versions

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP, CARD, PHONE = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def digits(m):
    return re.sub("[^0-9]", "", m[0])


def luhn(m):
    own = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits(m)))]
    return 16 <= len(own) <= 19 and sum(d - 9 * (d > 9) for d in own) % 10 == 0


PERSONAL = [("email", EMAIL, lambda m: True), ("ip", IP, lambda m: all(int(p) < 256 for p in m[0].split("."))), ("card", CARD, luhn),
            ("phone", PHONE, lambda m: 8 <= len(digits(m)) <= 15)]
SECRETS = [("assign", ASSIGN, lambda m: len(m[2]) >= 6), ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]


def found(text, kinds):
    return [(kind, m.start(), m.end(), m[0]) for kind, pattern, valid in kinds for m in re.finditer(pattern, text or "") if valid(m)]


def mixed_texts(parts, n, seed):
    rng = random.Random(seed)
    return [None, "", "é" * 50, *("".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(n))]


def test_protected_values(spark):
    parts = ["a.b%c", "@", "x-1.example", ".com", "_", " ", "10.0.0.1", ".", "256", "4041894974608795", "4041 8949-7460 8795", "-", "+1 (386) 555-3733",
             "+", "(", "7", "12345678", "é𝄞", "\n", "user@mail.example.org", "0000000000000000", "000255.1.2.3"]
    texts = mixed_texts(parts, 1500, 4) + ["9" * 60_000, "a" * 60_000 + "@", "+1" + " " * 20_000, "1 " * 10_000, "10.0.0.1 a@b.cd é " * 10_000]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)] + [(None, "a@b.cd", "x")], "doc_id long, text string, spans string")
    marked = personal_data(docs)
    assert marked.columns == ["doc_id", "text", "spans", "spans_"]
    for row in marked.collect():
        assert [tuple(s) for s in row.spans_ if s.kind != "term"] == found(row.text, PERSONAL), row.text
    assert personal_data(docs.limit(0)).count() == 0


def test_words_that_disclose_a_value_are_masked(spark):
    rng = random.Random(2)
    filler = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(n))
    texts = [f"{filler(9)} Wolfi {filler(2)} wolf@mail.example.org {filler(9)}" for _ in range(8)]
    texts += [f"{filler(5)} regards {filler(3)} u{k}@mail.example.org" for k in range(40)] + [f"{filler(20)}" for _ in range(200)]
    copy = f"{filler(5)} copied {filler(5)} twin@mail.example.org"
    texts += [copy] * 6 + ["only wolfi here, wolfish not", "no mail"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert {r.doc_id: r.text for r in without_personal_data(docs.unionByName(docs)).collect()} == kept
    assert kept[0] == texts[0].replace("Wolfi", "[TERM]").replace("wolf@mail.example.org", "[EMAIL]")
    assert kept[len(texts) - 2] == "only [TERM] here, wolfish not" and kept[len(texts) - 1] == "no mail"
    assert kept[8] == texts[8].replace("u0@mail.example.org", "[EMAIL]") and "copied" in kept[len(texts) - 3]


def test_short_and_cut_words_near_a_value(spark):
    rng = random.Random(3)
    filler = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(n))
    texts = [f"{filler(9)} Li {filler(2)} office@mail.example.org {filler(9)}" for _ in range(8)]
    texts += [f"{filler(4)} Seefink {filler(18)} -- desk@mail.example.org" for _ in range(8)]  # "fink" begins 80 letters before the address
    texts += [f"{filler(20)}" for _ in range(200)] + ["Only Li here, lit not", "a fink sings"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert kept[0] == texts[0].replace("Li", "[TERM]").replace("office@mail.example.org", "[EMAIL]")
    assert kept[len(texts) - 2] == "Only [TERM] here, lit not" and kept[len(texts) - 1] == "a fink sings"


def test_secrets_once_per_content(spark):
    parts = ["password", "PassWd", "token", "api_key", "apikey", "'", '"', " ", ":", "=", "abc", "abcdef", "/x", "AKIA", "ABCD1234", "0123456789abcdef", "é", "secret: ", "\n"]
    texts = mixed_texts(parts, 1500, 6)
    texts.append("0123456789abcdef01234567 secret: abcdef " * 10_000)
    versions = spark.createDataFrame([(f"f{k % 400}", t) for k, t in enumerate(texts)] + [(None, "token=abcdef")], "path string, text string")
    first = versions.where("path < 'f3'")
    _, ledger = scan_versions(first)
    findings, new = scan_versions(versions, ledger)
    contents = {t or "" for t in texts} | {"token=abcdef"}
    seen = {r.text or "" for r in first.collect()}
    assert ledger.count() == len(seen) and new.count() == len(contents - seen)
    order = ["assign", "access", "hex"]
    expected = sorted((f"f{k % 400}", str(sorted(found(t, SECRETS), key=lambda s: (s[1], order.index(s[0]))))) for k, t in enumerate(texts))
    assert sorted((r.path, str([tuple(s) for s in r.spans])) for r in findings.where("path is not null").collect()) == expected
    assert findings.where("path is null").first().spans[0].match == "token=abcdef"
    assert scan_versions(versions, ledger, rule_version=2)[1].count() == len(contents)
    assert scan_versions(versions.limit(0))[0].count() == 0


def test_a_text_of_many_matches_is_masked(spark):
    docs = spark.createDataFrame([(1, "é a@b.cd\n10.0.0.1@mail.example.org " * 4_000)], "doc_id long, text string")
    assert without_personal_data(docs).first().text == "é [EMAIL]\n[IP] " * 4_000
