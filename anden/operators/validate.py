"""Checks on a published static feed: keys, references, order, coordinates, trip length.

Stop-time checks run in one pass over a full outer join of stop times with the
trip keys, which also finds trips with under two stops. Trips meet only the
distinct ids of shapes, so a shape that many trips use is no burden. Findings
are one row per ``(feed_id, table_name, check_name, ref)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.times import parse_service_time

_FINDING = "struct<table_name:string,check_name:string,ref:string>"


def _finding(cond, table: str, check: str, ref) -> F.Column:
    return F.when(F.coalesce(cond, F.lit(False)),
                  F.struct(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), ref.alias("ref")))


def _explode_findings(df: DataFrame, findings: list) -> DataFrame:
    return (
        df.select("feed_id", F.explode(F.filter(F.array(*findings), lambda f: f.isNotNull())).alias("f"))
        .select("feed_id", "f.table_name", "f.check_name", "f.ref")
    )


def _row_ref(id_col: str, seq_col: str) -> F.Column:
    return F.concat(F.col(id_col), F.lit(":"), F.col(seq_col).cast("string"))


def _stop_findings(stops: DataFrame) -> DataFrame:
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    n = F.count(F.lit(1)).over(Window.partitionBy("feed_id", "stop_id"))
    bad = lat.isNull() | lon.isNull() | (F.abs(lat) > 90) | (F.abs(lon) > 180) | ((lat == 0) & (lon == 0))
    return _explode_findings(stops.withColumn("_n", n), [
        _finding(F.col("_n") > 1, "stops", "duplicate_key", F.col("stop_id")),
        _finding(bad, "stops", "coordinates", F.col("stop_id")),
    ])


def _stop_time_findings(stops: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    trip_rows = trips.groupBy("feed_id", "trip_id").agg(F.count(F.lit(1)).alias("_trip_rows"))
    stop_keys = stops.select("feed_id", "stop_id").distinct().withColumn("_known_stop", F.lit(True))
    st = stop_times.select(
        "feed_id", "trip_id", "stop_sequence", "stop_id", F.lit(True).alias("_is_stop_time"),
        parse_service_time("arrival_time").alias("_arr"), parse_service_time("departure_time").alias("_dep"),
    ).join(stop_keys, ["feed_id", "stop_id"], "left")
    rows = st.join(trip_rows, ["feed_id", "trip_id"], "full")
    trip = Window.partitionBy("feed_id", "trip_id")
    ordered = trip.orderBy("stop_sequence")
    rows = (
        rows.withColumn("_n_stops", F.count("_is_stop_time").over(trip))
        .withColumn("_prev_dep", F.lag("_dep").over(ordered))
        .withColumn("_first", F.row_number().over(ordered) == 1)
    )
    is_st = F.col("_is_stop_time").isNotNull()
    has_trip = F.col("_trip_rows").isNotNull()
    return _explode_findings(rows, [
        _finding(has_trip & F.col("_first") & (F.col("_trip_rows") > 1), "trips", "duplicate_key", F.col("trip_id")),
        _finding(has_trip & F.col("_first") & (F.col("_n_stops") < 2), "trips", "short_trip", F.col("trip_id")),
        _finding(is_st & ~has_trip, "stop_times", "orphan", _row_ref("trip_id", "stop_sequence")),
        _finding(is_st & F.col("_known_stop").isNull(), "stop_times", "orphan", _row_ref("trip_id", "stop_sequence")),
        _finding(is_st & ((F.col("_dep") < F.col("_arr")) | (F.col("_arr") < F.col("_prev_dep"))),
                 "stop_times", "time_order", _row_ref("trip_id", "stop_sequence")),
    ])


def _shape_findings(trips: DataFrame, shapes: DataFrame) -> DataFrame:
    shape = ["feed_id", "shape_id"]
    orphans = trips.where(F.col("shape_id").isNotNull()).join(shapes.select(*shape).distinct(), shape, "left_anti").select(
        "feed_id", F.lit("trips").alias("table_name"), F.lit("orphan").alias("check_name"), F.col("trip_id").alias("ref"))
    order = Window.partitionBy(*shape).orderBy(F.col("shape_pt_sequence").asc_nulls_first(), "shape_dist_traveled", "shape_pt_lat", "shape_pt_lon")
    points = shapes.withColumn("_prev", F.lag("shape_dist_traveled").over(order))
    return orphans.unionByName(_explode_findings(points, [
        _finding(F.col("shape_dist_traveled") < F.col("_prev"), "shapes", "distance_order", _row_ref("shape_id", "shape_pt_sequence"))]))


def validate_feed(stops: DataFrame, trips: DataFrame, stop_times: DataFrame, shapes: DataFrame) -> DataFrame:
    """``stop_times`` are published (times as text); ``trips`` in the published columns."""
    parts = [_stop_findings(stops), _stop_time_findings(stops, trips, stop_times), _shape_findings(trips, shapes)]
    return reduce(DataFrame.unionByName, parts).distinct()
