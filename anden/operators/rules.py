"""Hand-written timetable edits, applied as data.

Rules come in one table with a ``rule_kind`` (``drop``, ``drop_like``,
``truncate``, ``skip``, ``renumber``, ``headsign``) and act only within their
feed. Exact-id rules are equi-joins on ``(feed_id, trip_id)``. LIKE rules have
no full key, so they are joined to the distinct trip ids on the fixed
characters of their longest part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.text import ascii_lower, like_ascii_ci
from anden.operators.timetable import TRIP_KEY, with_trip_number, within_trip

PARAMETER_COLUMNS = ["last_sequence", "from_sequence", "to_sequence", "old_sequence", "new_sequence", "headsign"]


def rules_of_kind(rules: DataFrame, *kinds: str) -> DataFrame:
    return rules.where(F.col("rule_kind").isin(*kinds))


def _longest_part(pattern: F.Column) -> F.Column:
    """The stretch between two ``%`` with the most fixed characters: its text, whether it opens or ends the pattern."""
    parts = F.split(pattern, "%")
    return F.array_max(F.transform(parts, lambda part, i: F.struct(
        F.length(F.replace(part, F.lit("_"), F.lit(""))).alias("n_fixed"), (i == 0).alias("opens"),
        (i == F.size(parts) - 1).alias("ends"), part.alias("text"))))


def like_matches(trip_keys: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(feed_id, trip_id, trip_ref)`` for every trip id matching a pattern of its feed.

    ``patterns`` has ``feed_id`` and ``trip_ref``. A pattern meets only the trip ids that hold the fixed
    characters of its longest part in the right places. Many patterns share those places (their layout),
    so each trip id is read once per layout, and the characters found there are looked up.
    """
    layout = ["_opens", "_ends", "_length", "_places"]
    part = F.col("_part.text")
    pats = (
        patterns.select("feed_id", F.col("trip_ref").alias("_pattern")).where("_pattern is not null").distinct()
        .withColumn("_part", _longest_part(ascii_lower("_pattern")))
        .select("feed_id", "_pattern", F.col("_part.opens").alias("_opens"), F.col("_part.ends").alias("_ends"),
                F.length(part).alias("_length"), F.regexp_replace(part, "(?s)[^_]", "x").alias("_places"),
                F.replace(part, F.lit("_"), F.lit("")).alias("_fixed"))
    )
    layouts = pats.select("feed_id", *layout).distinct().withColumn("_at", F.filter(
        F.sequence(F.lit(0), F.col("_length")), lambda i: F.substring("_places", i + 1, F.lit(1)) == "x"))
    last = F.length("trip_id") - F.col("_length")
    starts = F.sequence(F.when(F.col("_ends") & ~F.col("_opens"), last).otherwise(0), F.when(F.col("_opens"), 0).otherwise(last))
    found = F.transform(starts, lambda start: F.array_join(
        F.transform("_at", lambda i: F.substring("trip_id", start + i + 1, F.lit(1))), ""))
    return (
        trip_keys.select(*TRIP_KEY).distinct()
        .join(F.broadcast(layouts), "feed_id").where(last >= 0)
        .select(*TRIP_KEY, *layout, F.explode(F.array_distinct(F.transform(found, ascii_lower))).alias("_fixed"))
        .join(pats, ["feed_id", *layout, "_fixed"])
        .where(like_ascii_ci(F.col("trip_id"), F.col("_pattern")))
        .select(*TRIP_KEY, F.col("_pattern").alias("trip_ref"))
    )


def dropped_trip_keys(trip_keys: DataFrame, rules: DataFrame) -> DataFrame:
    """``(feed_id, trip_id)`` removed by ``drop`` (exact id) and ``drop_like`` rules."""
    exact = rules_of_kind(rules, "drop").select("feed_id", F.col("trip_ref").alias("trip_id"))
    like = like_matches(trip_keys, rules_of_kind(rules, "drop_like")).select(*TRIP_KEY)
    return exact.unionByName(like).distinct()


def drop_trips(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Trips rows not named by a drop rule of their feed; repeats are kept."""
    return trips.join(dropped_trip_keys(trips, rules), TRIP_KEY, "left_anti").select(*trips.columns)


def drop_trip_stop_times(rows: DataFrame, rules: DataFrame, trip_keys: DataFrame | None = None) -> DataFrame:
    """Stop times of trips not named by a drop rule of their feed.

    ``trip_keys`` (for example the seeds the rows were expanded from) lets the
    LIKE rules be matched against far fewer rows than the stop times. Seeds may
    also stand for the stop times themselves, before these are made.
    """
    keys = dropped_trip_keys(trip_keys if trip_keys is not None else rows, rules)
    return rows.join(keys, TRIP_KEY, "left_anti").select(*rows.columns)


def truncate_trips(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Removes stops above a trip's smallest ``last_sequence``."""
    limits = (
        rules_of_kind(rules, "truncate").where(F.col("last_sequence").isNotNull())
        .groupBy("feed_id", "trip_ref").agg(F.min("last_sequence").alias("_last"))
    )
    r, lim = rows.alias("r"), limits.alias("l")
    cond = (
        (F.col("r.feed_id") == F.col("l.feed_id")) & (F.col("r.trip_id") == F.col("l.trip_ref"))
        & (F.col("r.stop_sequence") > F.col("l._last"))
    )
    return r.join(lim, cond, "left_anti")


def skip_stops(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Removes stops inside any ``[from_sequence, to_sequence]`` range of their trip."""
    ranges = (
        rules_of_kind(rules, "skip").where(F.col("from_sequence").isNotNull())
        .select("feed_id", "trip_ref", F.col("from_sequence").alias("_from"),
                F.coalesce("to_sequence", "from_sequence").alias("_to"))
        .distinct()
    )
    r, rg = rows.alias("r"), ranges.alias("g")
    cond = (
        (F.col("r.feed_id") == F.col("g.feed_id")) & (F.col("r.trip_id") == F.col("g.trip_ref"))
        & F.col("r.stop_sequence").between(F.col("g._from"), F.col("g._to"))
    )
    return r.join(rg, cond, "left_anti")


def renumber_stops(rows: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Applies per-trip sequence maps at once, then numbers each trip's stops 1..n.

    For one (trip, old_sequence) the rule with the greatest ``rule_id`` wins.
    Rows are numbered in order of mapped number, then original sequence, then
    stop id. Without rules this only closes gaps.
    """
    mapped = F.col("stop_sequence")
    if rules is not None:
        maps = (
            rules_of_kind(rules, "renumber").where(F.col("old_sequence").isNotNull())
            .groupBy("feed_id", F.col("trip_ref").alias("trip_id"), F.col("old_sequence").alias("stop_sequence"))
            .agg(F.max_by("new_sequence", "rule_id").alias("_new"))
        )
        rows = rows.join(maps, [*TRIP_KEY, "stop_sequence"], "left")
        mapped = F.coalesce(F.col("_new"), F.col("stop_sequence"))
    rows = with_trip_number(rows.withColumn("_mapped", mapped))
    tiebreak = [c for c in ("arrival_s", "departure_s", "is_seed", "stop_headsign", "pickup_type",
                            "drop_off_type", "pattern_id") if c in rows.columns]
    order = within_trip().orderBy("_mapped", "stop_sequence", "stop_id", *tiebreak)
    return rows.withColumn("stop_sequence", F.row_number().over(order).cast("int")).drop("_trip", "_mapped", "_new")


def override_headsigns(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Replaces the headsign of trips named by a headsign rule; the greatest rule id wins."""
    signs = (
        rules_of_kind(rules, "headsign")
        .groupBy("feed_id", F.col("trip_ref").alias("trip_id"))
        .agg(F.max_by("headsign", "rule_id").alias("_headsign"), F.lit(True).alias("_matched"))
    )
    cols = trips.columns
    out = trips.join(signs, TRIP_KEY, "left").withColumn(
        "trip_headsign", F.when(F.col("_matched"), F.col("_headsign")).otherwise(F.col("trip_headsign"))
    )
    return out.select(*cols)


def timetable_rule_check(rules: DataFrame, trips: DataFrame) -> DataFrame:
    """Rules that match no trip, repeat an earlier rule, or conflict with another.

    Returns ``(rule_id, feed_id, rule_kind, trip_ref, problem)``; nulls compare equal.
    """
    base = rules.select("rule_id", "feed_id", "rule_kind", "trip_ref", *PARAMETER_COLUMNS)
    exact = rules.where(F.col("rule_kind") != "drop_like").join(
        trips.select("feed_id", F.col("trip_id").alias("trip_ref")).distinct(), ["feed_id", "trip_ref"], "left_semi"
    ).select("rule_id")
    like = rules_of_kind(rules, "drop_like")
    like_hit = like.join(
        like_matches(trips, like).select("feed_id", "trip_ref").distinct(), ["feed_id", "trip_ref"], "left_semi"
    ).select("rule_id")
    unmatched = base.join(exact.unionByName(like_hit), "rule_id", "left_anti").withColumn("problem", F.lit("unmatched"))

    same = Window.partitionBy("feed_id", "rule_kind", "trip_ref", *PARAMETER_COLUMNS).orderBy("rule_id")
    repeated = (
        base.withColumn("_rank", F.row_number().over(same)).where(F.col("_rank") > 1)
        .drop("_rank").withColumn("problem", F.lit("repeated"))
    )

    def differing(kind: str, value: str, extra: list[str]) -> DataFrame:
        g = Window.partitionBy("feed_id", "trip_ref", *extra)
        v = F.col(value)
        subset = base.where(F.col("rule_kind") == kind)
        flagged = (
            subset.withColumn("_lo", F.min(v).over(g)).withColumn("_hi", F.max(v).over(g))
            .withColumn("_nulls", F.sum(v.isNull().cast("int")).over(g))
            .withColumn("_values", F.count(v).over(g))
        )
        clash = (F.col("_lo") != F.col("_hi")) | ((F.col("_nulls") > 0) & (F.col("_values") > 0))
        return flagged.where(clash).select(*base.columns)

    conflicting = differing("headsign", "headsign", []).unionByName(
        differing("renumber", "new_sequence", ["old_sequence"])
    ).withColumn("problem", F.lit("conflicting"))

    out = unmatched.unionByName(repeated).unionByName(conflicting)
    return out.select("rule_id", "feed_id", "rule_kind", "trip_ref", "problem").distinct()
