"""Fleet data: type landed snapshots, set bad rows aside, match positions to trips.

Positions are the largest input (a long history of snapshots) and one vehicle
may send a large share of the rows, so nothing here windows over a vehicle or
a duty: newest samples are an aggregate with map-side combine, and trip
matching is an interval join against a small event timeline, which AQE's skew
join can split on hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.instants import parse_instant, second_of_day, utc_date, weekday
from anden.functions.times import SECONDS_PER_DAY

TRIP_START_CODES = (3, 11)
NIGHT_CUTOFF_S = 6 * 3600

POSITION_COLUMNS = [
    "feed_id", "snapshot_id", "snapshot_ts", "vehicle_id", "sample_index", "line", "vehicle_label",
    "duty_id", "lat", "lon", "status", "observed_at", "speed_kmh",
]
ESTIMATE_COLUMNS = [
    "feed_id", "snapshot_id", "snapshot_ts", "estimate_id", "line_label", "estimated_at",
    "eta1_s", "stop_code", "destination1", "eta2_s", "destination2",
]
LATEST_COLUMNS = [
    "feed_id", "snapshot_id", "snapshot_ts", "vehicle_id", "sample_index", "line", "vehicle_label",
    "duty_id", "lat", "lon", "observed_at", "speed_kmh",
]
QUARANTINE_COLUMNS = ["dataset", "feed_id", "snapshot_id", "uri", "raw_time", "reason"]


def parse_duty(text) -> F.Column:
    """Duty text trimmed and read as a base-10 integer (``007`` is 7), else null."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def typed_positions(raw: DataFrame) -> DataFrame:
    """Landed position rows with parsed instant and duty, and a reject reason.

    Parsed columns depend only on the landed ones, so dropping exact repeats
    can wait until the rows are split into valid and rejected.
    """
    observed = parse_instant("observed_at")
    reason = (
        F.when(F.col("vehicle_id").isNull(), F.lit("no_id"))
        .when(observed.isNull(), F.lit("no_time"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_coordinate"))
    )
    return raw.withColumn("_observed", observed).withColumn("_duty", parse_duty("duty_id")).withColumn("_reason", reason)


def typed_estimates(raw: DataFrame) -> DataFrame:
    """Landed estimate rows with parsed instant and a reject reason."""
    estimated = parse_instant("estimated_at")
    reason = (
        F.when(F.col("estimate_id").isNull() | F.col("line_label").isNull(), F.lit("no_id"))
        .when(estimated.isNull(), F.lit("no_time"))
    )
    return raw.withColumn("_estimated", estimated).withColumn("_reason", reason)


def valid_positions(typed: DataFrame, distinct: bool = True) -> DataFrame:
    """Usable rows; ``distinct=False`` keeps exact repeats for callers that aggregate anyway."""
    valid = typed.where(F.col("_reason").isNull())
    if distinct:
        valid = valid.distinct()
    return valid.select(
        *[F.col("_duty").alias("duty_id") if c == "duty_id"
          else F.col("_observed").alias("observed_at") if c == "observed_at" else F.col(c)
          for c in POSITION_COLUMNS]
    )


def valid_estimates(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("_reason").isNull()).distinct().select(
        *[F.col("_estimated").alias("estimated_at") if c == "estimated_at" else F.col(c) for c in ESTIMATE_COLUMNS]
    )


def ingest_vehicle_positions(raw: DataFrame) -> DataFrame:
    """Typed, distinct, usable positions; see :func:`quarantine_fleet_rows` for the rest."""
    return valid_positions(typed_positions(raw))


def ingest_arrival_estimates(raw: DataFrame) -> DataFrame:
    """Typed, distinct, usable arrival estimates."""
    return valid_estimates(typed_estimates(raw))


def quarantined_positions(typed: DataFrame, carry=()) -> DataFrame:
    """Rejected rows with their reason; ``carry`` names extra landed columns to keep."""
    return typed.where(F.col("_reason").isNotNull()).distinct().select(
        F.lit("positions").alias("dataset"), "feed_id", "snapshot_id", "uri",
        F.col("observed_at").alias("raw_time"), F.col("_reason").alias("reason"), *carry,
    )


def quarantined_estimates(typed: DataFrame, carry=()) -> DataFrame:
    """Rejected rows with their reason; ``carry`` names extra landed columns to keep."""
    return typed.where(F.col("_reason").isNotNull()).distinct().select(
        F.lit("estimates").alias("dataset"), "feed_id", "snapshot_id", "uri",
        F.col("estimated_at").alias("raw_time"), F.col("_reason").alias("reason"), *carry,
    )


def quarantine_fleet_rows(positions_raw: DataFrame | None, estimates_raw: DataFrame | None) -> DataFrame:
    """Distinct landed rows that cannot be used, with the reason, from either dataset."""
    parts = []
    if positions_raw is not None:
        parts.append(quarantined_positions(typed_positions(positions_raw)))
    if estimates_raw is not None:
        parts.append(quarantined_estimates(typed_estimates(estimates_raw)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_vehicle_samples(positions: DataFrame) -> DataFrame:
    """Each vehicle's newest sample per snapshot.

    Smallest ``sample_index`` first, then latest ``observed_at``, then greatest
    lat, lon and speed (nulls lowest). One aggregate with partial aggregation,
    so a vehicle that resends its whole buffer collapses before the shuffle;
    exact repeats cannot change the result, so the input need not be distinct.
    """
    rank = F.struct(
        (-F.col("sample_index")).alias("neg_index"), "observed_at", "lat", "lon", "speed_kmh",
        "line", "vehicle_label", "duty_id", "snapshot_ts",
    )
    best = positions.groupBy("feed_id", "snapshot_id", "vehicle_id").agg(F.max(rank).alias("_b"))
    return best.select(
        "feed_id", "snapshot_id", F.col("_b.snapshot_ts").alias("snapshot_ts"), "vehicle_id",
        (-F.col("_b.neg_index")).alias("sample_index"), "_b.line", "_b.vehicle_label", "_b.duty_id",
        "_b.lat", "_b.lon", "_b.observed_at", "_b.speed_kmh",
    ).select(*LATEST_COLUMNS)


def schedule_weekday(schedule: DataFrame, tz: str = "UTC") -> DataFrame:
    """Distinct schedule rows with the service weekday of each event (Sunday 0).

    The weekday is that of ``modified``; events at or after second 86400 belong
    to the previous day's service.
    """
    wd = weekday(parse_instant("modified"), tz)
    night = F.col("event_s") >= SECONDS_PER_DAY
    return schedule.distinct().select(
        "schedule_id", "feed_id", "duty_id", "line", "event_code", "event_s",
        F.when(night, F.pmod(wd - 1, F.lit(7))).otherwise(wd).cast("int").alias("weekday"),
    )


def _trip_starts(schedule_wd: DataFrame, event_codes=TRIP_START_CODES) -> DataFrame:
    return schedule_wd.where(
        F.col("event_code").isin(*event_codes) & F.col("weekday").isNotNull() & F.col("duty_id").isNotNull()
    )


def _position_keys(positions: DataFrame, tz: str = "UTC") -> DataFrame:
    return positions.withColumn("_wd", weekday("observed_at", tz)).withColumn("_p", second_of_day("observed_at", tz))


def match_positions_all(positions: DataFrame, schedule_wd: DataFrame, event_codes=TRIP_START_CODES,
                        tz: str = "UTC") -> DataFrame:
    """Every newest sample paired with every earlier trip start of its duty that weekday.

    This is the legacy matching: a position gets one row per earlier event.
    """
    pos = _position_keys(positions.where(F.col("sample_index") == 0).distinct(), tz).where(F.col("duty_id").isNotNull())
    ev = _trip_starts(schedule_wd, event_codes).select(
        F.col("feed_id").alias("_feed"), F.col("duty_id").cast("bigint").alias("_duty"),
        F.col("weekday").alias("_ewd"), "schedule_id", "event_s", "event_code",
    )
    cond = (
        (F.col("feed_id") == F.col("_feed")) & (F.col("duty_id") == F.col("_duty"))
        & (F.col("_wd") == F.col("_ewd")) & (F.col("_p") >= F.col("event_s"))
    )
    return pos.join(ev, cond).select(
        "feed_id", "snapshot_id", "vehicle_id", "observed_at", "duty_id",
        F.col("schedule_id").alias("trip_id"), "event_s", "event_code",
    )


def trip_start_intervals(schedule_wd: DataFrame, event_codes=TRIP_START_CODES,
                         night_cutoff_s: int = NIGHT_CUTOFF_S) -> DataFrame:
    """Per ``(feed, duty, weekday, band)`` the latest trip start in force over ``[t, next_t)``.

    Weekdays and seconds of day are wall-clock values in the operator's time
    zone (``tz`` of the matching functions, default UTC). Band ``day`` serves
    positions from the cutoff on and holds that weekday's events. Band ``early`` serves positions before the cutoff and also holds the
    previous service day's night events (``event_s >= 86400``) shifted back by
    24 h. Equal times keep the greatest schedule id. Built from the schedule
    alone, so it is small.
    """
    ev = _trip_starts(schedule_wd, event_codes).select(
        "feed_id", F.col("duty_id").cast("bigint").alias("duty_id"), "weekday", "schedule_id", "event_s"
    )
    same_day = ev.select("feed_id", "duty_id", "weekday", F.col("event_s").alias("t"), "schedule_id", "event_s")
    night = ev.where(F.col("event_s") >= SECONDS_PER_DAY).select(
        "feed_id", "duty_id", F.pmod(F.col("weekday") + 1, F.lit(7)).cast("int").alias("weekday"),
        (F.col("event_s") - SECONDS_PER_DAY).alias("t"), "schedule_id", "event_s",
    )
    timeline = same_day.withColumn("band", F.lit("day")).unionByName(
        same_day.unionByName(night).withColumn("band", F.lit("early"))
    )
    if night_cutoff_s <= 0:
        timeline = timeline.where(F.col("band") == "day")
    key = ["feed_id", "duty_id", "weekday", "band"]
    best = timeline.groupBy(*key, "t").agg(F.max(F.struct("schedule_id", "event_s")).alias("_e"))
    nxt = F.lead("t").over(Window.partitionBy(*key).orderBy("t"))
    return best.select(*key, "t", nxt.alias("next_t"), F.col("_e.schedule_id").alias("trip_id"), F.col("_e.event_s").alias("event_s"))


def _interval_join(positions: DataFrame, intervals: DataFrame, how: str, night_cutoff_s: int,
                   extra=None, tz: str = "UTC") -> DataFrame:
    pos = _position_keys(positions, tz).withColumn(
        "_band", F.when(F.col("_p") < night_cutoff_s, F.lit("early")).otherwise(F.lit("day"))
    )
    iv = intervals.select(
        F.col("feed_id").alias("_feed"), F.col("duty_id").alias("_duty"), F.col("weekday").alias("_iwd"),
        F.col("band").alias("_iband"), "t", "next_t", "trip_id", "event_s",
    )
    cond = (
        (F.col("feed_id") == F.col("_feed")) & (F.col("duty_id") == F.col("_duty"))
        & (F.col("_wd") == F.col("_iwd")) & (F.col("_band") == F.col("_iband"))
        & (F.col("t") <= F.col("_p")) & (F.col("next_t").isNull() | (F.col("_p") < F.col("next_t")))
    )
    if extra is not None:
        cond = cond & extra
    return pos.join(iv, cond, how).withColumn("elapsed_s", (F.col("_p") - F.col("t")).cast("int"))


def match_positions_asof(positions: DataFrame, schedule_wd: DataFrame, event_codes=TRIP_START_CODES,
                         night_cutoff_s: int = NIGHT_CUTOFF_S, tz: str = "UTC") -> DataFrame:
    """Each newest sample with the trip of the latest trip start of its duty, night duties included.

    A position before the cutoff may also match the previous service day's
    events past 24:00; the smaller elapsed time wins, ties to the greatest
    schedule id. One interval join, no pair explosion.
    """
    pos = positions.where((F.col("sample_index") == 0) & F.col("duty_id").isNotNull()).distinct()
    intervals = trip_start_intervals(schedule_wd, event_codes, night_cutoff_s)
    return _interval_join(pos, intervals, "inner", night_cutoff_s, tz=tz).select(
        "feed_id", "snapshot_id", "vehicle_id", "observed_at", "duty_id", "trip_id",
        F.col("event_s").cast("int").alias("event_s"), "elapsed_s",
    )


def match_vehicle_trips(latest: DataFrame, schedule_wd: DataFrame, event_codes=TRIP_START_CODES,
                        night_cutoff_s: int = NIGHT_CUTOFF_S, tz: str = "UTC", carry=()) -> DataFrame:
    """Newest samples with their matched trip; null trip when unmatched or not sample 0.

    ``carry`` names extra columns of ``latest`` (such as ``snapshot_ts``) to keep.
    """
    intervals = trip_start_intervals(schedule_wd, event_codes, night_cutoff_s)
    joined = _interval_join(latest, intervals, "left", night_cutoff_s, extra=F.col("sample_index") == 0, tz=tz)
    return joined.select(
        "feed_id", "snapshot_id", "vehicle_id", "sample_index", "vehicle_label", "line", "duty_id",
        "lat", "lon", "speed_kmh", "observed_at", "trip_id", F.col("event_s").cast("int").alias("event_s"), *carry,
    )


def trip_match_coverage(matched: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per feed and day of observation: newest samples, how many have a trip, and the share.

    A drop in the share flags a schedule that no longer fits the fleet.
    """
    day = utc_date("observed_at", tz)
    return (
        matched.groupBy("feed_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_samples"), F.count("trip_id").alias("n_matched"))
        .withColumn("matched_share", F.round(F.col("n_matched") / F.col("n_samples"), 6))
    )
