"""Timetable jobs: expand first-stop seeds over travel-time patterns, apply the
exception rules, spread tied times and publish GTFS ``stop_times`` and ``trips``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anden.operators import rules as rl
from anden.operators import timetable as tt
from anden.session import work_dir
from anden.tables import read_partitioned, read_table, stored

PUBLISHED_TRIPS_COLUMNS = [
    "feed_id", "route_id", "service_id", "trip_id", "trip_headsign", "direction_id",
    "block_id", "shape_id", "wheelchair_accessible",
]


def expanded_rows(seeds: DataFrame, patterns: DataFrame) -> DataFrame:
    """Seeds expanded over patterns whose first offset was repaired."""
    return tt.expand_stop_times(seeds, tt.zero_first_offset(patterns))


def edited_rows(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Truncate, skip and renumber rules, in that order."""
    rows = rl.truncate_trips(rows, rules)
    rows = rl.skip_stops(rows, rules)
    return rl.renumber_stops(rows, rules)


def timetable(seeds: DataFrame, patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Published stop times: expansion without multi-seed trips, rules, tie spreading.

    Trips that are left out go before their stops are made.
    """
    single = seeds.join(tt.duplicate_seeds(seeds).select(*tt.TRIP_KEY), tt.TRIP_KEY, "left_anti")
    rows = tt.expand_single_seeds(rl.drop_trip_stop_times(single, rules, seeds), tt.zero_first_offset(patterns))
    return tt.publish_stop_times(tt.spread_tied_times(edited_rows(rows, rules)))


def published_trips(trips: DataFrame, rules: DataFrame) -> DataFrame:
    """Trips after drop rules and headsign overrides, in the eight GTFS columns."""
    return rl.override_headsigns(rl.drop_trips(trips, rules), rules).select(*PUBLISHED_TRIPS_COLUMNS)


def timetable_reference(seeds: DataFrame, patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Stop times as published before rules were applied after expansion.

    Only trip drops act; multi-seed trips are kept; times are folded to clock
    time and rolled past midnight; ties are spread flat.
    """
    rows = expanded_rows(rl.drop_trip_stop_times(seeds, rules), patterns)
    rows = tt.roll_past_midnight(tt.to_clock_time(rows))
    rows = tt.spread_tied_times(rows, mode="flat")
    return tt.publish_stop_times(rows)


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# Jobs over a folder of tables.

def zero_first_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    (patterns,) = _inputs(spark, tables_dir, "patterns")
    return tt.zero_first_offset(patterns)


def expand_stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeds, patterns = _inputs(spark, tables_dir, "first_stop_times", "patterns")
    return expanded_rows(seeds, patterns)


def duplicate_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    (seeds,) = _inputs(spark, tables_dir, "first_stop_times")
    return tt.duplicate_seeds(seeds)


def tied_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tt.tied_arrivals(expand_stop_times(spark, tables_dir))


def spread_tied_times(spark: SparkSession, tables_dir: str, mode: str = "progressive") -> DataFrame:
    rows = tt.spread_tied_times(expand_stop_times(spark, tables_dir), mode=mode)
    return rows.select("feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_s", "departure_s", "shifted")


def malformed_service_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    patterns, seeds = _inputs(spark, tables_dir, "patterns", "first_stop_times")
    return tt.malformed_service_times(patterns, seeds)


def stop_arrival_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded, repaired and tie-spread times of every trip at every stop, as text."""
    rows = tt.spread_tied_times(expand_stop_times(spark, tables_dir))
    return tt.publish_stop_times(rows).select(
        "feed_id", "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time"
    )


def _rule_job(spark: SparkSession, tables_dir: str, step) -> DataFrame:
    seeds, patterns, rules = _inputs(spark, tables_dir, "first_stop_times", "patterns", "timetable_rules")
    return step(expanded_rows(seeds, patterns), rules).select(*tt.EXPANDED_COLUMNS)


def truncate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_job(spark, tables_dir, rl.truncate_trips)


def skip_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_job(spark, tables_dir, rl.skip_stops)


def renumber_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rule_job(spark, tables_dir, rl.renumber_stops)


def drop_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, rules = _inputs(spark, tables_dir, "trips", "timetable_rules")
    return rl.drop_trips(trips, rules)


def override_headsigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, rules = _inputs(spark, tables_dir, "trips", "timetable_rules")
    return rl.override_headsigns(trips, rules)


def timetable_rule_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, trips = _inputs(spark, tables_dir, "timetable_rules", "trips")
    return rl.timetable_rule_check(rules, trips)


def publish_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips, rules = _inputs(spark, tables_dir, "trips", "timetable_rules")
    return published_trips(trips, rules)


def build_timetable(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The timetable job: writes what :func:`write_timetable` lists and returns the stop times as written."""
    seeds, patterns, rules = _inputs(spark, tables_dir, "first_stop_times", "patterns", "timetable_rules")
    schema = timetable(seeds, patterns, rules).schema
    paths = write_timetable(spark, tables_dir, out_dir or work_dir(spark, "timetable"))
    return read_partitioned(spark, paths["stop_times"], schema=schema).select(schema.names)


def build_timetable_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    seeds, patterns, rules = _inputs(spark, tables_dir, "first_stop_times", "patterns", "timetable_rules")
    return timetable_reference(seeds, patterns, rules)


def write_timetable(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Writes the multi-seed report, edited trips and stop times, per feed.

    Stop times are ordered by trip and sequence within each feed's folder. They
    are stored before, since finding the bounds of ordered files reads them twice.
    """
    seeds, patterns, trips, rules = _inputs(
        spark, tables_dir, "first_stop_times", "patterns", "trips", "timetable_rules"
    )
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("duplicate_seeds", "trips", "stop_times")}
    tt.duplicate_seeds(seeds).write.mode("errorifexists").parquet(paths["duplicate_seeds"])
    published_trips(trips, rules).write.mode("errorifexists").partitionBy("feed_id").parquet(paths["trips"])
    (
        stored(timetable(seeds, patterns, rules), "timetable_rows")
        .repartitionByRange("feed_id", "trip_id", "stop_sequence")
        .sortWithinPartitions("feed_id", "trip_id", "stop_sequence")
        .write.mode("errorifexists").partitionBy("feed_id").parquet(paths["stop_times"])
    )
    return paths


# Reference SQL (DuckDB dialect) for these jobs, over the input tables as views.

def _parse_sql(col: str) -> str:
    t = f"trim({col}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+:[0-5][0-9]:[0-5][0-9]') THEN TRY_CAST("
        f"TRY_CAST(split_part({t}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({t}, ':', 2) AS BIGINT) * 60"
        f" + CAST(split_part({t}, ':', 3) AS BIGINT) AS INTEGER) END"
    )


def _format_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NOT NULL THEN printf('%02d:%02d:%02d', {col} // 3600, ({col} // 60) % 60, {col} % 60) END"


_LOWER_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

_OFFSETS_CTE = f"""
p0 AS (SELECT feed_id, pattern_id, line, stop_sequence, stop_id, {_parse_sql('offset_time')} AS off FROM patterns),
offsets AS (
  SELECT DISTINCT feed_id, pattern_id, line, stop_sequence, stop_id,
    CASE WHEN stop_sequence = 1 AND off IS NOT NULL AND off <> 0 THEN 0 ELSE off END AS offset_s,
    COALESCE(stop_sequence = 1 AND off IS NOT NULL AND off <> 0, false) AS repaired
  FROM p0)"""

_EXPANDED_CTE = _OFFSETS_CTE + f""",
seeds AS (
  SELECT feed_id, trip_id, stop_sequence, stop_id, {_parse_sql('arrival_time')} AS arrival_s,
    {_parse_sql('departure_time')} AS departure_s, stop_headsign, pickup_type, drop_off_type, pattern_id,
    true AS is_seed
  FROM first_stop_times),
generated AS (
  SELECT DISTINCT s.feed_id, s.trip_id, o.stop_sequence, o.stop_id, s.arrival_s + o.offset_s AS arrival_s,
    s.departure_s + o.offset_s AS departure_s, NULL::VARCHAR AS stop_headsign, NULL::VARCHAR AS pickup_type,
    NULL::VARCHAR AS drop_off_type, s.pattern_id, false AS is_seed
  FROM seeds s JOIN offsets o ON s.feed_id = o.feed_id AND s.pattern_id = o.pattern_id
  WHERE o.offset_s IS NOT NULL),
expanded AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM seeds
    UNION ALL
    SELECT * FROM generated g WHERE NOT EXISTS (
      SELECT 1 FROM seeds s WHERE s.feed_id = g.feed_id AND s.trip_id = g.trip_id
        AND s.arrival_s IS NOT DISTINCT FROM g.arrival_s AND s.departure_s IS NOT DISTINCT FROM g.departure_s
        AND s.stop_id IS NOT DISTINCT FROM g.stop_id AND s.stop_sequence IS NOT DISTINCT FROM g.stop_sequence)))"""

_TIE_ORDER = ("stop_sequence NULLS FIRST, stop_id NULLS FIRST, arrival_s NULLS FIRST, departure_s NULLS FIRST, "
              "is_seed NULLS FIRST, stop_headsign NULLS FIRST, pickup_type NULLS FIRST, drop_off_type NULLS FIRST, "
              "pattern_id NULLS FIRST")


def _spread_sql(source: str, flat: bool = False) -> str:
    grp = "PARTITION BY feed_id, trip_id, arrival_s"
    tied = "arrival_s IS NOT NULL AND n >= 2"
    if flat:
        arr = f"CASE WHEN {tied} AND k > 0 THEN arrival_s + 59 // n ELSE arrival_s END"
        dep = f"CASE WHEN {tied} AND k > 0 THEN arrival_s + 59 // n ELSE departure_s END"
    else:
        arr = f"CASE WHEN {tied} THEN arrival_s + k * (59 // n) ELSE arrival_s END"
        dep = f"CASE WHEN {tied} THEN greatest(departure_s, arrival_s + k * (59 // n)) ELSE departure_s END"
    return f"""
  SELECT feed_id, trip_id, stop_sequence, stop_id, {arr} AS arrival_s, {dep} AS departure_s,
    stop_headsign, pickup_type, drop_off_type, pattern_id, is_seed, COALESCE({tied} AND k > 0, false) AS shifted
  FROM (SELECT *, count(*) OVER ({grp}) AS n, row_number() OVER ({grp} ORDER BY {_TIE_ORDER}) - 1 AS k FROM {source})"""


def _published_sql(source: str) -> str:
    return f"""
SELECT feed_id, trip_id, {_format_sql('arrival_s')} AS arrival_time, {_format_sql('departure_s')} AS departure_time,
  stop_id, stop_sequence, stop_headsign, pickup_type, drop_off_type, NULL::VARCHAR AS shape_dist_traveled
FROM {source}"""


_DROP_CTE = f"""
dropped AS (
  SELECT DISTINCT t.feed_id, t.trip_id FROM (SELECT DISTINCT feed_id, trip_id FROM {{keys}}) t
  JOIN timetable_rules r ON r.feed_id = t.feed_id
  WHERE (r.rule_kind = 'drop' AND r.trip_ref = t.trip_id)
     OR (r.rule_kind = 'drop_like' AND translate(t.trip_id, {_LOWER_ASCII}) LIKE translate(r.trip_ref, {_LOWER_ASCII})))"""

def _truncate_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM {source} x WHERE NOT EXISTS (
    SELECT 1 FROM timetable_rules r WHERE r.rule_kind = 'truncate' AND r.last_sequence IS NOT NULL
      AND r.feed_id = x.feed_id AND r.trip_ref = x.trip_id AND x.stop_sequence > r.last_sequence))"""


def _skip_cte(name: str, source: str) -> str:
    return f"""
{name} AS (
  SELECT * FROM {source} x WHERE NOT EXISTS (
    SELECT 1 FROM timetable_rules r WHERE r.rule_kind = 'skip' AND r.feed_id = x.feed_id AND r.trip_ref = x.trip_id
      AND x.stop_sequence BETWEEN r.from_sequence AND COALESCE(r.to_sequence, r.from_sequence)))"""


def _renumber_cte(name: str, source: str) -> str:
    return f"""
maps AS (
  SELECT feed_id, trip_ref, old_sequence, arg_max(new_sequence, rule_id) AS new_sequence
  FROM timetable_rules WHERE rule_kind = 'renumber' AND old_sequence IS NOT NULL
  GROUP BY feed_id, trip_ref, old_sequence),
{name} AS (
  SELECT x.feed_id, x.trip_id, CAST(row_number() OVER (PARTITION BY x.feed_id, x.trip_id ORDER BY
      COALESCE(m.new_sequence, x.stop_sequence) NULLS FIRST, x.stop_sequence NULLS FIRST, x.stop_id NULLS FIRST,
      x.arrival_s NULLS FIRST, x.departure_s NULLS FIRST, x.is_seed NULLS FIRST, x.stop_headsign NULLS FIRST,
      x.pickup_type NULLS FIRST, x.drop_off_type NULLS FIRST, x.pattern_id NULLS FIRST) AS INTEGER) AS stop_sequence,
    x.stop_id, x.arrival_s, x.departure_s, x.stop_headsign, x.pickup_type, x.drop_off_type, x.pattern_id, x.is_seed
  FROM {source} x LEFT JOIN maps m
    ON m.feed_id = x.feed_id AND m.trip_ref = x.trip_id AND m.old_sequence = x.stop_sequence)"""


_EXPANDED_COLS = ("feed_id, trip_id, stop_sequence, stop_id, arrival_s, departure_s, stop_headsign, pickup_type, "
                  "drop_off_type, pattern_id, is_seed")

ZERO_FIRST_OFFSET_SQL = f"WITH {_OFFSETS_CTE}\nSELECT * FROM offsets"

EXPAND_STOP_TIMES_SQL = f"WITH {_EXPANDED_CTE}\nSELECT {_EXPANDED_COLS} FROM expanded"

DUPLICATE_SEEDS_SQL = """
SELECT feed_id, trip_id, count(*) AS n FROM first_stop_times GROUP BY feed_id, trip_id HAVING count(*) >= 2"""

TIED_ARRIVALS_SQL = f"""WITH {_EXPANDED_CTE}
SELECT feed_id, trip_id, arrival_s, count(*) AS n, min(stop_sequence) AS first_sequence
FROM expanded WHERE arrival_s IS NOT NULL GROUP BY feed_id, trip_id, arrival_s HAVING count(*) >= 2"""

SPREAD_TIED_TIMES_SQL = f"""WITH {_EXPANDED_CTE}, spread AS ({_spread_sql('expanded')})
SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_s, departure_s, shifted FROM spread"""

STOP_ARRIVAL_BOARD_SQL = f"""WITH {_EXPANDED_CTE}, spread AS ({_spread_sql('expanded')}), pub AS ({_published_sql('spread')})
SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_time, departure_time FROM pub"""

MALFORMED_SERVICE_TIMES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT 'patterns' AS source, feed_id, pattern_id AS ref, stop_sequence, 'offset_time' AS column_name,
    offset_time AS raw_value FROM patterns WHERE offset_time IS NOT NULL AND {_parse_sql('offset_time')} IS NULL
  UNION ALL
  SELECT 'first_stop_times', feed_id, trip_id, stop_sequence, 'arrival_time', arrival_time
  FROM first_stop_times WHERE arrival_time IS NOT NULL AND {_parse_sql('arrival_time')} IS NULL
  UNION ALL
  SELECT 'first_stop_times', feed_id, trip_id, stop_sequence, 'departure_time', departure_time
  FROM first_stop_times WHERE departure_time IS NOT NULL AND {_parse_sql('departure_time')} IS NULL)"""

TRUNCATE_TRIPS_SQL = f"""WITH {_EXPANDED_CTE}, {_truncate_cte('edited', 'expanded')}
SELECT {_EXPANDED_COLS} FROM edited"""

SKIP_STOPS_SQL = f"""WITH {_EXPANDED_CTE}, {_skip_cte('edited', 'expanded')}
SELECT {_EXPANDED_COLS} FROM edited"""

RENUMBER_STOPS_SQL = f"""WITH {_EXPANDED_CTE}, {_renumber_cte('edited', 'expanded')}
SELECT {_EXPANDED_COLS} FROM edited"""

DROP_TRIPS_SQL = f"""WITH {_DROP_CTE.format(keys='trips')}
SELECT t.* FROM trips t WHERE NOT EXISTS (
  SELECT 1 FROM dropped d WHERE d.feed_id = t.feed_id AND d.trip_id = t.trip_id)"""

OVERRIDE_HEADSIGNS_SQL = """
WITH signs AS (
  SELECT feed_id, trip_ref, arg_max(headsign, rule_id) AS headsign FROM timetable_rules
  WHERE rule_kind = 'headsign' GROUP BY feed_id, trip_ref)
SELECT t.feed_id, t.route_id, t.service_id, t.trip_id,
  CASE WHEN s.trip_ref IS NOT NULL THEN s.headsign ELSE t.trip_headsign END AS trip_headsign,
  t.direction_id, t.block_id, t.shape_id, t.wheelchair_accessible, t.timetable_name
FROM trips t LEFT JOIN signs s ON s.feed_id = t.feed_id AND s.trip_ref = t.trip_id"""

PUBLISH_TRIPS_SQL = f"""WITH {_DROP_CTE.format(keys='trips')},
signs AS (
  SELECT feed_id, trip_ref, arg_max(headsign, rule_id) AS headsign FROM timetable_rules
  WHERE rule_kind = 'headsign' GROUP BY feed_id, trip_ref)
SELECT t.feed_id, t.route_id, t.service_id, t.trip_id,
  CASE WHEN s.trip_ref IS NOT NULL THEN s.headsign ELSE t.trip_headsign END AS trip_headsign,
  t.direction_id, t.block_id, t.shape_id, t.wheelchair_accessible
FROM trips t LEFT JOIN signs s ON s.feed_id = t.feed_id AND s.trip_ref = t.trip_id
WHERE NOT EXISTS (SELECT 1 FROM dropped d WHERE d.feed_id = t.feed_id AND d.trip_id = t.trip_id)"""

BUILD_TIMETABLE_SQL = f"""WITH {_EXPANDED_CTE},
multi AS (SELECT feed_id, trip_id FROM first_stop_times GROUP BY feed_id, trip_id HAVING count(*) >= 2),
single AS (SELECT e.* FROM expanded e WHERE NOT EXISTS (
  SELECT 1 FROM multi m WHERE m.feed_id = e.feed_id AND m.trip_id = e.trip_id)),
{_DROP_CTE.format(keys='single')},
d1 AS (SELECT s.* FROM single s WHERE NOT EXISTS (
  SELECT 1 FROM dropped d WHERE d.feed_id = s.feed_id AND d.trip_id = s.trip_id)),
{_truncate_cte('truncated', 'd1')}, {_skip_cte('skipped', 'truncated')}, {_renumber_cte('renumbered', 'skipped')},
spread AS ({_spread_sql('renumbered')})
{_published_sql('spread')}"""

ROLL_SQL_TEMPLATE = """
  SELECT feed_id, trip_id, stop_sequence, stop_id,
    CASE WHEN sa THEN arrival_s + 86400 ELSE arrival_s END AS arrival_s,
    CASE WHEN sd THEN departure_s + 86400 ELSE departure_s END AS departure_s,
    stop_headsign, pickup_type, drop_off_type, pattern_id, is_seed, sa OR sd AS rolled
  FROM (
    SELECT *, COALESCE(departure_s IS NOT NULL AND (sa OR departure_s < arrival_s), false) AS sd FROM (
      SELECT *, COALESCE(NOT night AND stop_sequence > 1 AND arrival_s < 21600, false) AS sa FROM (
        SELECT *, bool_or(COALESCE(stop_sequence = 1 AND arrival_s < 21600, false))
          OVER (PARTITION BY feed_id, trip_id) AS night
        FROM {source})))"""

BUILD_TIMETABLE_REFERENCE_SQL = f"""WITH {_EXPANDED_CTE},
{_DROP_CTE.format(keys='expanded')},
d1 AS (SELECT e.* FROM expanded e WHERE NOT EXISTS (
  SELECT 1 FROM dropped d WHERE d.feed_id = e.feed_id AND d.trip_id = e.trip_id)),
clock AS (SELECT feed_id, trip_id, stop_sequence, stop_id, arrival_s % 86400 AS arrival_s,
  departure_s % 86400 AS departure_s, stop_headsign, pickup_type, drop_off_type, pattern_id, is_seed FROM d1),
rolled AS ({ROLL_SQL_TEMPLATE.format(source='clock')}),
spread AS ({_spread_sql('rolled', flat=True)})
{_published_sql('spread')}"""

_RULE_PARAMS = ("last_sequence", "from_sequence", "to_sequence", "old_sequence", "new_sequence", "headsign")

TIMETABLE_RULE_CHECK_SQL = f"""
WITH matched AS (
  SELECT r.rule_id FROM timetable_rules r WHERE r.rule_kind <> 'drop_like' AND EXISTS (
    SELECT 1 FROM trips t WHERE t.feed_id = r.feed_id AND t.trip_id = r.trip_ref)
  UNION
  SELECT r.rule_id FROM timetable_rules r WHERE r.rule_kind = 'drop_like' AND EXISTS (
    SELECT 1 FROM trips t WHERE t.feed_id = r.feed_id
      AND translate(t.trip_id, {_LOWER_ASCII}) LIKE translate(r.trip_ref, {_LOWER_ASCII}))),
problems AS (
  SELECT rule_id, feed_id, rule_kind, trip_ref, 'unmatched' AS problem FROM timetable_rules
  WHERE rule_id NOT IN (SELECT rule_id FROM matched)
  UNION ALL
  SELECT a.rule_id, a.feed_id, a.rule_kind, a.trip_ref, 'repeated' FROM timetable_rules a WHERE EXISTS (
    SELECT 1 FROM timetable_rules b WHERE b.feed_id = a.feed_id AND b.rule_kind = a.rule_kind
      AND b.trip_ref IS NOT DISTINCT FROM a.trip_ref AND b.rule_id < a.rule_id
      AND {' AND '.join(f'b.{c} IS NOT DISTINCT FROM a.{c}' for c in _RULE_PARAMS)})
  UNION ALL
  SELECT a.rule_id, a.feed_id, a.rule_kind, a.trip_ref, 'conflicting' FROM timetable_rules a WHERE EXISTS (
    SELECT 1 FROM timetable_rules b WHERE b.feed_id = a.feed_id AND b.trip_ref = a.trip_ref AND b.rule_id <> a.rule_id
      AND ((a.rule_kind = 'headsign' AND b.rule_kind = 'headsign' AND a.headsign IS DISTINCT FROM b.headsign)
        OR (a.rule_kind = 'renumber' AND b.rule_kind = 'renumber' AND a.old_sequence IS NOT DISTINCT FROM b.old_sequence
            AND a.new_sequence IS DISTINCT FROM b.new_sequence))))
SELECT DISTINCT * FROM problems"""
