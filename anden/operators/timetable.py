"""Timetable expansion: from one first-stop seed per trip to every stop time.

A seed names a travel-time pattern (ordered stops with the time since the
first stop). Expanding joins seeds to patterns; the per-trip steps after it
(seed-wins dedupe, tie spreading, midnight roll, renumbering) all run on one
hash partitioning by ``(feed_id, trip_id)`` so they add no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from anden.functions.times import SECONDS_PER_DAY, add_service_time, format_service_time, parse_service_time

TRIP_KEY = ["feed_id", "trip_id"]


def with_trip_number(rows: DataFrame) -> DataFrame:
    """Adds ``_trip``, a number made from the trip, for :func:`within_trip`."""
    return rows.withColumn("_trip", F.xxhash64(*TRIP_KEY))


def within_trip(*columns: str) -> WindowSpec:
    """Rows of one trip, and of equal ``columns`` if given.

    The trip's number stands before its ids: sorting then compares long texts,
    which often begin alike, only between rows of one trip.
    """
    return Window.partitionBy("_trip", *TRIP_KEY, *columns)


EXPANDED_COLUMNS = [
    "feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s",
    "stop_headsign", "pickup_type", "drop_off_type", "pattern_id", "is_seed",
]

PUBLISHED_STOP_TIMES_COLUMNS = [
    "trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
    "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled",
]

# Sort order that makes ties within a trip deterministic.
_ROW_ORDER = ["stop_sequence", "stop_id", "arrival_s", "departure_s", "is_seed",
              "stop_headsign", "pickup_type", "drop_off_type", "pattern_id"]


def zero_first_offset(patterns: DataFrame) -> DataFrame:
    """Parses offsets to seconds and forces a non-zero offset at stop 1 to zero.

    Later offsets are not rebased. Returns one row per distinct output row, with
    ``repaired`` true where stop 1 was changed.
    """
    offset = parse_service_time("offset_time")
    repaired = (F.col("stop_sequence") == 1) & offset.isNotNull() & (offset != 0)
    return patterns.select(
        "feed_id", "pattern_id", "line", "stop_sequence", "stop_id",
        F.when(repaired, F.lit(0)).otherwise(offset).alias("offset_s"),
        F.coalesce(repaired, F.lit(False)).alias("repaired"),
    ).distinct()


def parsed_seeds(seeds: DataFrame) -> DataFrame:
    """Seed rows with parsed times, in the expanded layout."""
    return seeds.select(
        "feed_id", "trip_id", "stop_sequence", "stop_id",
        parse_service_time("arrival_time").alias("arrival_s"),
        parse_service_time("departure_time").alias("departure_s"),
        "stop_headsign", "pickup_type", "drop_off_type", "pattern_id",
        F.lit(True).alias("is_seed"),
    )


def _generated(seed_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """One row per seed and stop of its pattern; ``_is_its_seed`` where it equals the seed it came from."""
    stops = (
        offsets.where(F.col("offset_s").isNotNull())
        .select("feed_id", "pattern_id",
                F.col("stop_sequence").alias("_p_sequence"), F.col("stop_id").alias("_p_stop"), "offset_s")
        .distinct()
    )
    arrival, departure = add_service_time("arrival_s", "offset_s"), add_service_time("departure_s", "offset_s")
    return seed_rows.join(stops, ["feed_id", "pattern_id"]).select(
        "feed_id", "trip_id",
        F.col("_p_sequence").alias("stop_sequence"), F.col("_p_stop").alias("stop_id"),
        arrival.alias("arrival_s"), departure.alias("departure_s"),
        F.lit(None).cast("string").alias("stop_headsign"),
        F.lit(None).cast("string").alias("pickup_type"),
        F.lit(None).cast("string").alias("drop_off_type"),
        "pattern_id", F.lit(False).alias("is_seed"),
        F.struct("_p_sequence", "_p_stop", arrival, departure).eqNullSafe(
            F.struct("stop_sequence", "stop_id", "arrival_s", "departure_s")).alias("_is_its_seed"),
    )


def expand_stop_times(seeds: DataFrame, offsets: DataFrame) -> DataFrame:
    """Every seed plus one generated row per stop of its pattern.

    ``offsets`` is :func:`zero_first_offset` output. Generated times are the seed's
    times plus the stop's offset and never wrap at 24 h. A generated row equal to
    a seed of its trip on (arrival, departure, stop, sequence) is dropped, so the
    seed wins; nulls compare equal there. The result has one row per distinct
    output row and is hash-partitioned by trip.
    """
    return _expanded(parsed_seeds(seeds), offsets).repartition(*TRIP_KEY).transform(_seed_wins)


def expand_single_seeds(seeds: DataFrame, offsets: DataFrame) -> DataFrame:
    """:func:`expand_stop_times` for trips with one seed row each.

    Their generated rows can only repeat that one seed, which shows before the
    rows of a trip meet. Only seeds without a trip or a time need the comparison
    of all rows. The ids stand in another order than in the joins below, so that
    Spark always deals the made rows anew: it may otherwise take the union for
    dealt by trip while the sides of a later join have unequal numbers of partitions.
    """
    seed_rows = parsed_seeds(seeds)
    whole = F.concat("feed_id", "trip_id").isNotNull() & (F.col("arrival_s") + F.col("departure_s").cast("long")).isNotNull()
    rest = _expanded(seed_rows.where(~whole), offsets).repartition(*TRIP_KEY).transform(_seed_wins)
    n_partitions = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # not merged: few input rows make many
    return _expanded(seed_rows.where(whole), offsets).unionByName(rest).repartition(n_partitions, *reversed(TRIP_KEY))


def _expanded(seed_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    generated = _generated(seed_rows, offsets).where(~F.col("_is_its_seed")).drop("_is_its_seed")
    return seed_rows.unionByName(generated).select(*EXPANDED_COLUMNS)


def _seed_wins(rows: DataFrame) -> DataFrame:
    """Distinct rows without generated ones that equal a seed of their trip."""
    rest = ["is_seed", "stop_headsign", "pickup_type", "drop_off_type", "pattern_id"]
    same_stop_time = within_trip("arrival_s", "departure_s", "stop_id", "stop_sequence").orderBy(*rest)
    has_seed = F.max("is_seed").over(same_stop_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (
        with_trip_number(rows).withColumn("_has_seed", has_seed).withColumn("_before", F.lag(F.struct(*rest)).over(same_stop_time))
        .where((F.col("is_seed") | ~F.col("_has_seed")) & ~F.col("_before").eqNullSafe(F.struct(*rest)))
        .select(*EXPANDED_COLUMNS)
    )


def duplicate_seeds(seeds: DataFrame) -> DataFrame:
    """Trips with two or more seed rows, exact repeats counted: ``(feed_id, trip_id, n)``."""
    return (
        seeds.groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def tied_arrivals(rows: DataFrame) -> DataFrame:
    """Groups of stops in one trip sharing an arrival time."""
    return (
        rows.where(F.col("arrival_s").isNotNull())
        .groupBy(*TRIP_KEY, "arrival_s")
        .agg(F.count(F.lit(1)).alias("n"), F.min("stop_sequence").alias("first_sequence"))
        .where(F.col("n") >= 2)
    )


def spread_tied_times(rows: DataFrame, mode: str = "progressive") -> DataFrame:
    """Spreads stops of a trip that share one arrival so arrivals increase within the minute.

    In a group of n >= 2 rows ordered by sequence then stop, the k-th row (from 0)
    moves ``k * (59 div n)`` seconds later and departs no earlier than it arrives.
    ``mode='flat'`` moves every row but the first by ``59 div n`` and sets its
    departure to the new arrival. Adds ``shifted``; nothing wraps.
    """
    if mode not in ("progressive", "flat"):
        raise ValueError(f"unknown mode {mode!r}")
    ordered = within_trip("arrival_s").orderBy(*[c for c in _ROW_ORDER if c in rows.columns])
    n = F.count(F.lit(1)).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    k = F.row_number().over(ordered) - 1
    tied = F.col("arrival_s").isNotNull() & (F.col("_n") >= 2)
    step = F.floor(F.lit(59) / F.col("_n")).cast("int")
    if mode == "progressive":
        new_arrival = F.col("arrival_s") + F.col("_k") * step
        new_departure = F.greatest(F.col("departure_s"), new_arrival)
    else:
        new_arrival = F.col("arrival_s") + F.when(F.col("_k") > 0, step).otherwise(0)
        new_departure = F.when(F.col("_k") > 0, new_arrival).otherwise(F.col("departure_s"))
    return (
        with_trip_number(rows).withColumn("_n", n).withColumn("_k", k)
        .withColumn("departure_s", F.when(tied, new_departure).otherwise(F.col("departure_s")))
        .withColumn("arrival_s", F.when(tied, new_arrival).otherwise(F.col("arrival_s")))
        .withColumn("shifted", F.coalesce(tied & (F.col("_k") > 0), F.lit(False)))
        .drop("_trip", "_n", "_k")
    )


def to_clock_time(rows: DataFrame) -> DataFrame:
    """Folds arrival and departure into one clock day (seconds modulo 86400)."""
    return rows.withColumn("arrival_s", F.pmod("arrival_s", F.lit(SECONDS_PER_DAY))).withColumn(
        "departure_s", F.pmod("departure_s", F.lit(SECONDS_PER_DAY))
    )


def roll_past_midnight(rows: DataFrame, cutoff_s: int = 6 * 3600) -> DataFrame:
    """Turns clock times of trips crossing midnight into service time past 24:00.

    A trip starts at night when its sequence-1 row arrives before the cutoff. In
    other trips a later row arriving before the cutoff gains 24 h. A departure
    gains 24 h at most once: with its arrival, or when it is before its row's
    original arrival. Adds ``rolled``.
    """
    trip = within_trip()
    night_first = F.coalesce((F.col("stop_sequence") == 1) & (F.col("arrival_s") < cutoff_s), F.lit(False))
    starts_at_night = F.max(night_first).over(trip)
    shift_arrival = F.coalesce(
        ~F.col("_night") & (F.col("stop_sequence") > 1) & (F.col("arrival_s") < cutoff_s), F.lit(False)
    )
    shift_departure = F.coalesce(
        F.col("departure_s").isNotNull() & (F.col("_sa") | (F.col("departure_s") < F.col("arrival_s"))),
        F.lit(False),
    )
    return (
        with_trip_number(rows).withColumn("_night", starts_at_night)
        .withColumn("_sa", shift_arrival)
        .withColumn("_sd", shift_departure)
        .withColumn("arrival_s", F.when(F.col("_sa"), F.col("arrival_s") + SECONDS_PER_DAY).otherwise(F.col("arrival_s")))
        .withColumn("departure_s", F.when(F.col("_sd"), F.col("departure_s") + SECONDS_PER_DAY).otherwise(F.col("departure_s")))
        .withColumn("rolled", F.col("_sa") | F.col("_sd"))
        .drop("_trip", "_night", "_sa", "_sd")
    )


def malformed_service_times(patterns: DataFrame, seeds: DataFrame) -> DataFrame:
    """Non-null service-time texts that do not parse, with where they were found."""
    def bad(df: DataFrame, source: str, ref: str, column: str) -> DataFrame:
        return df.where(F.col(column).isNotNull() & parse_service_time(column).isNull()).select(
            F.lit(source).alias("source"), "feed_id", F.col(ref).alias("ref"), "stop_sequence",
            F.lit(column).alias("column_name"), F.col(column).alias("raw_value"),
        )

    return (
        bad(patterns, "patterns", "pattern_id", "offset_time")
        .unionByName(bad(seeds, "first_stop_times", "trip_id", "arrival_time"))
        .unionByName(bad(seeds, "first_stop_times", "trip_id", "departure_time"))
        .distinct()
    )


def publish_stop_times(rows: DataFrame) -> DataFrame:
    """The nine published stop_times columns plus ``feed_id``, times as text."""
    return rows.select(
        "feed_id", "trip_id",
        format_service_time("arrival_s").alias("arrival_time"),
        format_service_time("departure_s").alias("departure_time"),
        "stop_id", "stop_sequence", "stop_headsign", "pickup_type", "drop_off_type",
        F.lit(None).cast("string").alias("shape_dist_traveled"),
    )
