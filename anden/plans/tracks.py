"""Jobs on vehicles tracked along their routes, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anden.operators import tracks
from anden.plans import shapes
from anden.tables import read_table


def _published_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shapes.shapes(read_table(spark, tables_dir, "route_relations"), read_table(spark, tables_dir, "osm_elements"))


def match_vehicle_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where along its route each vehicle was at every tracked position, judged from the whole journey."""
    matched = tracks.matched_tracks(read_table(spark, tables_dir, "vehicle_tracks"), _published_shapes(spark, tables_dir))
    return tracks.match_vehicle_paths(matched)


def observed_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle really passed each stop of its route."""
    lines = _published_shapes(spark, tables_dir)
    matched = tracks.matched_tracks(read_table(spark, tables_dir, "vehicle_tracks"), lines)
    return tracks.observed_stop_times(matched, read_table(spark, tables_dir, "shape_stops"), lines)


def measure_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typical time between neighbouring stops of each route, from all observed journeys."""
    return tracks.measure_travel_times(observed_stop_times(spark, tables_dir), read_table(spark, tables_dir, "shape_stops"))
