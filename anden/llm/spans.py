"""Positions of pattern matches as column expressions, and texts rebuilt without them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that a list gathers before the next list begins.
CHUNK = 256
#: Code points of a text that are searched for a place.
BLOCK = 1024
SPAN = "struct<kind: string, start: long, end: long, match: string>"


def none_found() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_blocks(text: Column) -> Column:
    """A text in blocks. Finding a place in a text means counting from its start, which is short in a block."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def between(blocks: Column, low: Column, high: Column) -> Column:
    """The text from one code point to another, not included."""
    first = F.floor(low / BLOCK)
    near = F.slice(blocks, (first + 1).cast("int"), (F.floor(high / BLOCK) - first + 1).cast("int"))
    return F.substring(F.array_join(near, ""), (low - first * BLOCK + 1).cast("int"), (high - low).cast("int"))


def walked(items: Column, element: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Goes through ``items`` with a position that begins at 0; each step gives the next position and an ``element`` or null.

    Appending to a list copies it. So elements gather in lists of ``CHUNK``, and
    twice the items take about twice the time.
    """
    at = F.lit(0).cast("long")

    def one(state: Column, item: Column) -> Column:
        return once(F.struct(*(c.alias(n) for c, n in zip(step(state["at"], item), ("at", "new")))), lambda s: F.struct(
            s["at"].alias("at"), F.when(s["new"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(s["new"]))).alias("out")))

    def chunk(state: Column, part: Column) -> Column:
        inner = F.aggregate(part, F.struct(state["at"].alias("at"), F.array().cast(f"array<{element}>").alias("out")), one)
        return once(inner, lambda s: F.struct(s["at"].alias("at"), F.concat(state["out"], F.array(s["out"])).alias("out")))

    chunks = once(items, lambda x: F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / CHUNK).cast("int")), lambda k: F.slice(x, k * CHUNK + 1, F.lit(CHUNK))))
    return F.aggregate(chunks, F.struct(at.alias("at"), F.array().cast(f"array<array<{element}>>").alias("out")), chunk, lambda s: F.flatten(s["out"]))


def matches(text: Column, kind: str, pattern: str | Column, valid: Callable[[Column], Column] | None = None, hint: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` that are ``valid``, with code-point positions, end exclusive.

    What lies between the matches gives their positions. ``hint`` is a cheaper
    condition that holds for every text with a match.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        low = at + F.length(pair["between"])
        high = low + F.length(pair["found"])
        span = F.struct(F.lit(kind).alias("kind"), low.alias("start"), high.alias("end"), pair["found"].alias("match"))
        return high, span if valid is None else F.when(valid(pair["found"]), span)

    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(gaps.alias("between"), found.alias("found"))  # the last has no match
    spans = F.when(F.size(found) > 0, walked(F.slice(pairs, F.lit(1), F.size(found)), SPAN, step)).otherwise(none_found())
    return F.when(F.coalesce(F.rlike(text, pattern) if hint is None else hint, F.lit(False)), spans).otherwise(none_found())


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def replaced(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by the first one's kind in brackets."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    gap = "struct<low: long, high: long, kind: string>"

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        kept = F.struct(at.alias("low"), s["start"].alias("high"), s["kind"].alias("kind"))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, kept)

    def rebuilt(blocks: Column) -> Column:
        pieces = F.transform(walked(ordered, gap, step), lambda g: F.concat(between(blocks, g["low"], g["high"]), F.lit("["), F.upper(g["kind"]), F.lit("]")))
        return F.concat(F.array_join(pieces, ""), between(blocks, F.array_max(F.transform(spans, lambda s: s["end"])), F.length(text)))

    return F.when(F.size(spans) > 0, once(text_blocks(text), rebuilt)).otherwise(text)
