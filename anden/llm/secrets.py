"""Secrets in every version of every file, each content scanned once per rule set.

Contents are addressed by their SHA-256. A ledger records which content was
scanned under which rule version and what was found; a run scans only pairs
that the ledger lacks and joins the findings back to every path that has, or
once had, the content. All of it is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anden.llm.batches import written
from anden.llm.spans import SPAN, matches

KINDS = ("assign", "access", "hex")
#: Raise this with every change of the patterns: contents are then scanned anew.
RULE_VERSION = 1
_ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
_VALUE = r"""^(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
LEDGER = f"blob_id string, rule_version int, spans array<{SPAN}>"


def secret_spans(text: Column) -> Column:
    """Assigned passwords and keys, access-key ids and long hexadecimal strings, by start, then by kind in this order."""
    found = F.concat(
        matches(text, "assign", _ASSIGN, lambda m: F.rlike(m, F.lit(_VALUE))),
        matches(text, "access", r"AKIA[A-Z0-9]{16,}", hint=F.contains(text, F.lit("AKIA"))),
        matches(text, "hex", r"[0-9a-f]{24,}"),
    )
    place = lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("place"), s.alias("span"))
    return F.transform(F.array_sort(F.transform(found, place)), lambda s: s["span"])


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rule_version: int = RULE_VERSION) -> tuple[DataFrame, DataFrame]:
    """Findings for each row of ``versions`` and the ledger's new rows.

    ``versions`` has ``path`` and ``text``, one row per version of a path. The
    first result has ``path``, ``blob_id`` and ``spans`` for every row, empty
    where nothing was found; null text counts as empty. The second has
    ``blob_id``, ``rule_version`` and ``spans`` for the contents scanned now; append
    it to the ledger given to the next run.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    paths = written(versions.select(F.col("path"), F.sha2(text.cast("binary"), 256).alias("blob_id")), "paths")
    unseen = paths.groupBy("blob_id").agg(F.min("path").alias("path"))
    if ledger is not None:
        unseen = unseen.join(ledger.where(F.col("rule_version") == rule_version).select("blob_id"), "blob_id", "left_anti")
    contents = versions.select("path", text.alias("text"))
    scanned = written(
        contents.join(unseen, F.coalesce(contents.path.cast("string"), F.lit("")) == F.coalesce(unseen.path.cast("string"), F.lit("")))
        .where(F.sha2(F.col("text").cast("binary"), 256) == F.col("blob_id"))
        .select("blob_id", F.lit(rule_version).alias("rule_version"), secret_spans(F.col("text")).alias("spans")).dropDuplicates(["blob_id"]), "scanned")
    known = scanned if ledger is None else scanned.unionByName(ledger.where(F.col("rule_version") == rule_version))
    findings = known.where(F.size("spans") > 0).select("blob_id", "spans")
    return paths.join(findings, "blob_id", "left").select("path", "blob_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")), scanned
