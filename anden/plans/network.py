"""Jobs on the published timetable as riders and dispatchers use it, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anden.operators import network
from anden.plans import timetable
from anden.tables import read_table


def _stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timetable.timetable(*(read_table(spark, tables_dir, n) for n in ("first_stop_times", "patterns", "timetable_rules")))


def earliest_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest time each stop can be reached from a network's busiest stop after 08:00, with changes."""
    return network.earliest_arrivals(_stop_times(spark, tables_dir), timetable.publish_trips(spark, tables_dir))


def plan_vehicle_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fewest vehicles that can run each timetable, and which trips each drives in turn."""
    return network.plan_vehicle_blocks(_stop_times(spark, tables_dir), timetable.publish_trips(spark, tables_dir))


def derive_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel-time patterns recovered from complete stop times."""
    return network.derive_patterns(_stop_times(spark, tables_dir))


# Reference SQL (DuckDB dialect) for these jobs, over the input tables as views.

DERIVE_PATTERNS_SQL = f"""WITH stop_times AS ({timetable.BUILD_TIMETABLE_SQL}),
calls AS (SELECT feed_id, trip_id, stop_sequence, stop_id, {timetable._parse_sql('arrival_time')} AS a, {timetable._parse_sql('departure_time')} AS d FROM stop_times),
starts AS (SELECT feed_id, trip_id, arg_min(a, stop_sequence) AS t FROM calls GROUP BY ALL HAVING count(*) = count(a)),
profiles AS (
  SELECT feed_id, trip_id, list({{'stop_id': stop_id, 'a': a - t, 'd': d - t}} ORDER BY stop_sequence, stop_id, a, d) AS profile
  FROM calls JOIN starts USING (feed_id, trip_id) GROUP BY ALL),
found AS (SELECT feed_id, profile, min(trip_id) AS pattern_id, count(*) AS n_trips FROM profiles GROUP BY ALL),
places AS (SELECT *, unnest(range(1, len(profile) + 1)) AS k FROM found)
SELECT feed_id, pattern_id, CAST(k AS INTEGER) AS stop_sequence, profile[k].stop_id AS stop_id, CAST(profile[k].a AS INTEGER) AS arrival_offset_s,
  CAST(profile[k].d AS INTEGER) AS departure_offset_s, n_trips FROM places"""
