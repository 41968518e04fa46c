"""The static feed job: shapes and timetables of every feed, written as GTFS CSV
files per feed and packaged as one zip per feed, optionally validated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.operators import timetable as tt
from anden.operators.validate import validate_feed as _validate
from anden.plans import shapes as shape_plan
from anden.plans import timetable as timetable_plan
from anden.session import work_dir
from anden.sinks import feed_files as ff
from anden.tables import read_table, stored

# Files written for every feed; the travel-time patterns are an input only and never published.
MEMBERS = ("shapes.txt", "stop_times.txt", "stops.txt", "trips.txt")

INPUTS = ("stops", "patterns", "trips", "first_stop_times", "timetable_rules", "route_relations", "osm_elements")


class FeedBuild:
    """The published frames of one static build, computed lazily from the input tables.

    ``tables`` is a folder of tables, or the tables by name, as read from landed
    CSV files or workbooks. ``return_ids`` (``feed_id``, ``shape_id``) names the
    shapes that also get a return shape.
    ``extra_tables`` (name -> DataFrame with ``feed_id``) are other feed tables,
    such as agency, calendar or routes, published unchanged as ``<name>.txt``.
    """

    def __init__(self, spark: SparkSession, tables: str | dict[str, DataFrame], extra_tables: dict[str, DataFrame] | None = None,
                 return_ids: DataFrame | None = None):
        t = {n: read_table(spark, tables, n) if isinstance(tables, str) else tables[n] for n in INPUTS}
        self.tables = t
        self.stops = t["stops"]
        self.trips = timetable_plan.published_trips(t["trips"], t["timetable_rules"])
        self.stop_times = timetable_plan.timetable(t["first_stop_times"], t["patterns"], t["timetable_rules"])
        self.shapes = shape_plan.shapes(t["route_relations"], t["osm_elements"], return_ids)
        self.duplicate_seeds = tt.duplicate_seeds(t["first_stop_times"])
        self.extra = {f"{name}.txt": df for name, df in (extra_tables or {}).items()}

    def prepared(self) -> FeedBuild:
        """The same build with its timetable and shapes computed once and stored, for steps that read them again."""
        self.stop_times, self.shapes = stored(self.stop_times, "feed_stop_times"), stored(self.shapes, "feed_shapes")
        return self

    def feeds(self) -> DataFrame:
        """Every feed present in stops, trips, first-stop rows or the other feed tables."""
        frames = [*(self.tables[n] for n in ("stops", "trips", "first_stop_times")), *self.extra.values()]
        return reduce(DataFrame.unionByName, [df.select("feed_id") for df in frames]).distinct()

    def lines(self, members=None) -> DataFrame:
        frames = {"stops.txt": self.stops, "trips.txt": self.trips,
                  "stop_times.txt": self.stop_times, "shapes.txt": self.shapes, **self.extra}
        feeds = self.feeds()
        names = members or (*MEMBERS, *sorted(self.extra))

        def columns(name: str):
            return [c for c in frames[name].columns if c != "feed_id"] if name in self.extra else None

        return reduce(DataFrame.unionByName, [ff.csv_lines(frames[m], m, feeds, columns(m)) for m in names])

    def findings(self) -> DataFrame:
        return _validate(self.stops, self.trips, self.stop_times, self.shapes)


def write_feed_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes shapes, stop_times and trips per feed as CSV text and returns their lines.

    One folder per feed; shapes ordered by shape and sequence, stop times by
    trip and sequence, each file starting with its header. The lines are
    stored in the shared checkpoint folder first, so writing them and
    returning them do not build the feed twice.
    """
    out = (out_dir or work_dir(spark, "feed_tables")).rstrip("/")
    lines = stored(FeedBuild(spark, tables_dir).lines(("shapes.txt", "stop_times.txt", "trips.txt")), "feed_lines")
    ff.write_lines(lines, out)
    return lines.select("feed_id", "file_name", "line")


def build_static_feed(spark: SparkSession, tables: str | dict[str, DataFrame], out_dir: str | None = None, validate: bool = False,
                      extra_tables: dict[str, DataFrame] | None = None, return_ids: DataFrame | None = None) -> DataFrame:
    """Builds, writes and packages every feed; returns the manifest ``(feed_id, member, n_rows)``.

    See :class:`FeedBuild` for the inputs.

    Under ``out_dir``: ``reports/duplicate_seeds`` (trips left out of the
    timetable), ``text/`` (CSV per feed), ``zip/<feed>.zip`` and, with
    ``validate``, ``reports/validation``. The manifest counts the written files.
    """
    out = (out_dir or work_dir(spark, "static_feed")).rstrip("/")
    build = FeedBuild(spark, tables, extra_tables, return_ids).prepared()
    build.duplicate_seeds.write.mode("errorifexists").parquet(f"{out}/reports/duplicate_seeds")
    ff.write_lines(build.lines(), f"{out}/text")
    ff.package_feeds(spark, f"{out}/text", f"{out}/zip").write.mode("errorifexists").parquet(f"{out}/reports/packages")
    if validate:
        build.findings().write.mode("errorifexists").parquet(f"{out}/reports/validation")
    counts = ff.record_counts(spark, f"{out}/text")
    return counts.select("feed_id", F.col("file_name").alias("member"), F.col("n_records").alias("n_rows"))


def published_records(spark: SparkSession, out_dir: str, members: list[str]) -> DataFrame:
    """The records of the named files, read back from the archives of a finished :func:`build_static_feed` run."""
    out = out_dir.rstrip("/")
    return ff.archive_records(spark.read.parquet(f"{out}/reports/packages"), f"{out}/zip", members)


def published_stop_times(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stop times of a finished :func:`build_static_feed` run, read back from its archives."""
    out = out_dir.rstrip("/")
    rows = ff.read_archives(spark.read.parquet(f"{out}/reports/packages"), f"{out}/zip", "stop_times.txt")
    return rows.withColumn("stop_sequence", F.col("stop_sequence").cast("int"))


def package_feeds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every feed's files and one zip per feed; returns ``(feed_id, path, members)``."""
    out = (out_dir or work_dir(spark, "feed_packages")).rstrip("/")
    ff.write_lines(FeedBuild(spark, tables_dir).prepared().lines(), f"{out}/text")
    ff.package_feeds(spark, f"{out}/text", f"{out}/zip").write.mode("errorifexists").parquet(f"{out}/packages")
    return spark.read.parquet(f"{out}/packages")


def validate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeedBuild(spark, tables_dir).prepared().findings()


# Reference SQL (DuckDB dialect) for these jobs, composed from the timetable and shape SQL.

def _published_feed_ctes() -> str:
    from anden.plans import shapes as s
    from anden.plans import timetable as t

    shape_ctes = ", ".join([s._CURRENT, s._WAYS, s._MEMBERS, s._ORIENTED, s._points_sql(True),
                            s._segments_sql("haversine"), s._ASSIGNED])
    timetable_ctes = t.BUILD_TIMETABLE_SQL.split("WITH ", 1)[1].rsplit("\nSELECT feed_id, trip_id,", 1)[0]
    published = t._published_sql("spread")
    trips_sql = t.PUBLISH_TRIPS_SQL.replace("dropped", "trip_dropped").replace("signs", "trip_signs")
    trips_ctes, trips_select = trips_sql.split("WITH ", 1)[1].split("\nSELECT t.feed_id", 1)
    return (f"WITH RECURSIVE {shape_ctes}, {timetable_ctes}, st_pub AS ({published}), {trips_ctes}, "
            f"trips_pub AS (SELECT t.feed_id{trips_select})")


def _validate_sql() -> str:
    from anden.plans.timetable import _parse_sql

    return f"""{_published_feed_ctes()},
st_times AS (
  SELECT *, {_parse_sql('arrival_time')} AS arr, {_parse_sql('departure_time')} AS dep FROM st_pub),
st_lag AS (
  SELECT *, lag(dep) OVER (PARTITION BY feed_id, trip_id ORDER BY stop_sequence) AS prev_dep FROM st_times),
shape_lag AS (
  SELECT *, lag(shape_dist_traveled) OVER (PARTITION BY feed_id, shape_id ORDER BY shape_pt_sequence,
    shape_dist_traveled, shape_pt_lat, shape_pt_lon) AS prev FROM shapes),
findings AS (
  SELECT feed_id, 'stops' AS table_name, 'duplicate_key' AS check_name, stop_id AS ref FROM stops
  GROUP BY feed_id, stop_id HAVING count(*) > 1
  UNION ALL
  SELECT feed_id, 'trips', 'duplicate_key', trip_id FROM trips_pub GROUP BY feed_id, trip_id HAVING count(*) > 1
  UNION ALL
  SELECT s.feed_id, 'stop_times', 'orphan', s.trip_id || ':' || CAST(s.stop_sequence AS VARCHAR) FROM st_pub s
  WHERE NOT EXISTS (SELECT 1 FROM trips_pub t WHERE t.feed_id = s.feed_id AND t.trip_id = s.trip_id)
     OR NOT EXISTS (SELECT 1 FROM stops p WHERE p.feed_id = s.feed_id AND p.stop_id = s.stop_id)
  UNION ALL
  SELECT t.feed_id, 'trips', 'orphan', t.trip_id FROM trips_pub t WHERE t.shape_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shapes h WHERE h.feed_id = t.feed_id AND h.shape_id = t.shape_id)
  UNION ALL
  SELECT feed_id, 'stop_times', 'time_order', trip_id || ':' || CAST(stop_sequence AS VARCHAR) FROM st_lag
  WHERE dep < arr OR arr < prev_dep
  UNION ALL
  SELECT feed_id, 'shapes', 'distance_order', shape_id || ':' || CAST(shape_pt_sequence AS VARCHAR) FROM shape_lag
  WHERE shape_dist_traveled < prev
  UNION ALL
  SELECT feed_id, 'stops', 'coordinates', stop_id FROM stops
  WHERE stop_lat IS NULL OR stop_lon IS NULL OR abs(stop_lat) > 90 OR abs(stop_lon) > 180
     OR (stop_lat = 0 AND stop_lon = 0)
  UNION ALL
  SELECT t.feed_id, 'trips', 'short_trip', t.trip_id FROM (SELECT DISTINCT feed_id, trip_id FROM trips_pub) t
  WHERE (SELECT count(*) FROM st_pub s WHERE s.feed_id = t.feed_id AND s.trip_id = t.trip_id) < 2)
SELECT DISTINCT * FROM findings"""


def _manifest_sql() -> str:
    return f"""{_published_feed_ctes()},
feeds AS (SELECT feed_id FROM stops UNION SELECT feed_id FROM trips UNION SELECT feed_id FROM first_stop_times),
counts AS (
  SELECT feed_id, 'stops.txt' AS member, count(*) AS n FROM stops GROUP BY feed_id
  UNION ALL SELECT feed_id, 'trips.txt', count(*) FROM trips_pub GROUP BY feed_id
  UNION ALL SELECT feed_id, 'stop_times.txt', count(*) FROM st_pub GROUP BY feed_id
  UNION ALL SELECT feed_id, 'shapes.txt', count(*) FROM shapes GROUP BY feed_id),
manifest AS (
  SELECT feed_id, 'shapes.txt' AS member FROM feeds UNION ALL SELECT feed_id, 'stop_times.txt' FROM feeds
  UNION ALL SELECT feed_id, 'stops.txt' FROM feeds UNION ALL SELECT feed_id, 'trips.txt' FROM feeds)
SELECT m.feed_id, m.member, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM manifest m LEFT JOIN counts c ON c.feed_id = m.feed_id AND c.member = m.member"""


VALIDATE_FEED_SQL = _validate_sql()
BUILD_STATIC_FEED_SQL = _manifest_sql()


def _csv_field_sql(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return (f"CASE WHEN {text} IS NULL THEN '' WHEN regexp_matches({text}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END")


def _lines_sql(source: str, file_name: str) -> str:
    cols = ff.FILE_COLUMNS[file_name]
    line = " || ',' || ".join(_csv_field_sql(c) for c in cols)
    return (f"SELECT feed_id, '{file_name}' AS file_name, {line} AS line FROM {source}\n"
            f"  UNION ALL SELECT feed_id, '{file_name}', '{','.join(cols)}' FROM feeds")


WRITE_FEED_TABLES_SQL = f"""{_published_feed_ctes()},
feeds AS (SELECT feed_id FROM stops UNION SELECT feed_id FROM trips UNION SELECT feed_id FROM first_stop_times)
{_lines_sql('shapes', 'shapes.txt')}
UNION ALL {_lines_sql('st_pub', 'stop_times.txt')}
UNION ALL {_lines_sql('trips_pub', 'trips.txt')}"""
