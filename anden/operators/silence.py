"""Vehicles that have fallen silent.

All that matters of a vehicle's past is when it was being heard: from the first
to the last of observations that follow one another closely. Such stretches can
be joined in any order, so observations that land late need no history, and a
vehicle that sends every few seconds takes a row for each silence only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.operators.fleet import typed_positions

VEHICLE = ["feed_id", "vehicle_id"]
HEARD = "feed_id string, vehicle_id long, first_heard timestamp, last_heard timestamp"
CLOCK = "feed_id string, newest_snapshot timestamp"
ALERTS = ["feed_id", "vehicle_id", "last_seen", "alert_at", "heard_again_at"]


def later(moment: str, seconds: int) -> F.Column:
    return F.timestamp_micros(F.unix_micros(moment) + seconds * 1_000_000)


def heard(positions_raw: DataFrame, silence_s: int) -> DataFrame:
    """Landed positions by vehicle and span of ``silence_s``, with the newest snapshot; rejected rows under a null vehicle."""
    typed = typed_positions(positions_raw)
    usable = F.col("_reason").isNull()
    seen = F.when(usable, F.col("_observed"))
    span = F.floor(F.unix_micros(seen) / (silence_s * 1_000_000))
    return typed.groupBy("feed_id", F.when(usable, F.col("vehicle_id")).alias("vehicle_id"), span.alias("span")).agg(
        F.min(seen).alias("first_heard"), F.max(seen).alias("last_heard"), F.max("snapshot_ts").alias("newest_snapshot")).drop("span")


def joined_stretches(stretches: DataFrame, silence_s: int) -> DataFrame:
    """Stretches of one vehicle that are at most ``silence_s`` apart, made one."""
    order = Window.partitionBy(*VEHICLE).orderBy("first_heard", "last_heard")
    begins = F.coalesce(F.col("first_heard") > later("_until", silence_s), F.lit(False)).cast("int")
    return (stretches.withColumn("_until", F.max("last_heard").over(order.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_stretch", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*VEHICLE, "_stretch").agg(F.min("first_heard").alias("first_heard"), F.max("last_heard").alias("last_heard")).drop("_stretch"))


def silences(stretches: DataFrame, clocks: DataFrame, silence_s: int) -> DataFrame:
    """The silences between joined stretches, and after the last one if the feed's newest snapshot is late enough."""
    again = F.lead("first_heard").over(Window.partitionBy(*VEHICLE).orderBy("first_heard"))
    gaps = stretches.withColumn("heard_again_at", again).withColumn("alert_at", later("last_heard", silence_s)).join(clocks, "feed_id")
    return gaps.where("heard_again_at is not null or newest_snapshot > alert_at").withColumnRenamed("last_heard", "last_seen").select(*ALERTS)


def silent_vehicles(positions_raw: DataFrame, silence_s: int = 1800) -> DataFrame:
    """Every time that a vehicle was not heard for more than ``silence_s``; the last may still go on.

    It lasts if the feed's newest snapshot, rejected rows included, is more than
    ``silence_s`` later than the vehicle's last observation.
    """
    rows = heard(positions_raw, silence_s)
    clocks = rows.groupBy("feed_id").agg(F.max("newest_snapshot").alias("newest_snapshot"))
    return silences(joined_stretches(rows.where("vehicle_id is not null"), silence_s), clocks, silence_s)
