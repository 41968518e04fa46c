"""Personal data in texts, and the words that give it away.

Addresses and numbers are found by pattern. A word can reveal their owner just
as well: a nickname that stands beside one e-mail address again and again, and
hardly anywhere else. For every word near a protected value the corpus tells
how many of the bits needed to single that value out the word supplies; words
above a threshold are masked wherever they occur. All of it is column
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import free_name, written
from anden.llm.spans import between, matches, none_found, once, replaced, text_blocks

KINDS = ("email", "ip", "card", "phone")
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Letters on either side of a protected value in which its words are sought; they count if they lie whole within.
WINDOW = 80


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """16 to 19 digits whose check sum, with every second digit from the right doubled, ends in 0."""
    digits = F.reverse(_digits(match))

    def value(k: Column) -> Column:
        digit = F.substring(digits, k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, k: s + value(k))
    return F.when(F.length(digits).between(16, 19), total % 10 == 0).otherwise(False)


def protected_values(text: Column) -> Column:
    """Spans of e-mail addresses, IP addresses, card numbers and phone numbers, by kind in this order, then start.

    The patterns take whole runs of characters and never give any back, so
    long runs without a match cost no more than their length.
    """
    email = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ip = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
    card = r"[0-9]++(?:[\x20-][0-9]++)*+"
    return F.concat(
        matches(text, "email", email, hint=F.contains(text, F.lit("@"))),
        matches(text, "ip", ip, lambda m: F.rlike(m, F.lit(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))),
        matches(text, "card", card, _luhn, hint=F.rlike(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){15}"))),
        matches(text, "phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), hint=F.contains(text, F.lit("+"))),
    )


def _words(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def disclosing_words(docs: DataFrame, found: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``doc_id`` and ``words``: the words of each document that disclose a protected value.

    ``found`` has ``doc_id``, ``text`` and ``values``, the protected spans of
    documents that hold any. A word supplies log P(value | word) - log P(value)
    of the -log P(value) bits that single a value out; P counts documents, each id once. It
    discloses from a share of ``threshold`` on, if it stood near the value
    between at least ``support`` different pairs of neighbours, so that copies
    of one passage are no evidence.
    """
    around = lambda blocks: F.transform("values", lambda v: F.struct(
        F.lower(v["match"]).alias("value"), between(blocks, F.greatest(v["start"] - WINDOW - 1, F.lit(0)), v["start"]).alias("before"),
        between(blocks, v["end"], v["end"] + WINDOW + 1).alias("after")))
    near = found.select("doc_id", F.explode(once(text_blocks(F.col("text")), around)).alias("v")).select("doc_id", "v.*")
    # Where text goes on past the window, the outermost word may be cut: it is a neighbour only.
    cut_before, cut_after = ((F.length(side) > WINDOW).cast("int") for side in ("before", "after"))
    words = near.withColumn("w", _words(F.concat_ws(" # ", "before", "after"))).select(
        "doc_id", "value", F.explode(F.slice(F.transform(F.sequence(F.lit(1), F.size("w")), lambda k: F.struct(
            F.get("w", k - 1).alias("word"), F.xxhash64(F.get("w", k - 2), F.get("w", k)).alias("beside"))),
            cut_before + 1, F.size("w") - cut_before - cut_after)).alias("x"))
    words = words.where("x.word <> ''").select("doc_id", "value", F.col("x.word").alias("word"), "x.beside")
    mentions = found.select("doc_id", F.explode(F.array_distinct(F.transform("values", lambda v: F.lower(v["match"])))).alias("value"))
    mentions = mentions.groupBy("value").agg(F.count_distinct("doc_id").alias("mentions"))
    bits = -F.log(F.col("mentions") / F.lit(float(max(docs.select("doc_id").distinct().count(), 1))))
    told = lambda documents: (bits > 0) & ((F.log(F.col("both") / F.col(documents)) + bits) / bits >= threshold)

    # A word is in at least the documents where it stands near any value: most common words fail on that already.
    near_any = words.groupBy("word").agg(F.count_distinct("doc_id").alias("near"))
    together = (words.groupBy("value", "word").agg(F.count_distinct("beside").alias("ways"), F.count_distinct("doc_id").alias("both"))
                .where(F.col("ways") >= support).join(mentions, "value").join(near_any, "word").where(told("near")))
    together = written(together, "words_near_values")
    held = docs.select("doc_id", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).join(together.select("word").distinct(), "word")
    held = written(held, "documents_with_words")
    spread = held.groupBy("word").agg(F.count_distinct("doc_id").alias("documents"))
    disclosing = together.join(spread, "word").where(told("documents")).select("word").distinct()
    return held.join(disclosing, "word").groupBy("doc_id").agg(F.collect_set("word").alias("words"))


def personal_data(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """The documents' columns and ``spans``: protected values by kind and start, then disclosing words by start.

    Spans have ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``match``. Whole texts are read; null and empty texts have no spans. Rows
    without ``doc_id`` are searched for values only. A taken name gets an
    underscore.
    """
    name = free_name(docs, "spans")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", text.alias("text"))
    found = written(plain.where("doc_id is not null").withColumn("values", protected_values(F.col("text"))).where("size(values) > 0"), "protected_values")
    words = written(disclosing_words(plain.where("doc_id is not null"), found, threshold, support), "disclosing_words")
    told = free_name(docs, "disclosing_words")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.col(told), "|"), F.lit(r")(?!\p{L})"))
    added = F.when(F.col(told).isNotNull(), matches(text, "term", pattern)).otherwise(none_found())
    return (docs.join(words.withColumnRenamed("words", told), "doc_id", "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.concat(protected_values(text), added).alias(name)))


def without_personal_data(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """The documents with protected values and disclosing words generalised to their kind, such as ``[EMAIL]``."""
    marked = personal_data(docs, threshold, support)
    spans = F.col(marked.columns[-1])
    return marked.withColumn("text", replaced(F.col("text"), spans)).select(*(F.col(f"`{c}`") for c in docs.columns))
