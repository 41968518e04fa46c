"""Jobs on how the network runs, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from anden.operators import fleet, service
from anden.plans import realtime, timetable
from anden.session import work_dir
from anden.tables import read_table


def service_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each route serves each stop in every hour of the published timetable."""
    stop_times = timetable.timetable(*(read_table(spark, tables_dir, n) for n in ("first_stop_times", "patterns", "timetable_rules")))
    return service.service_frequency(stop_times, timetable.publish_trips(spark, tables_dir))


def vehicle_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each vehicle ran, how far and its longest silence, from the whole position history."""
    typed = fleet.typed_positions(read_table(spark, tables_dir, "vehicle_positions"))
    return service.vehicle_days(fleet.valid_positions(typed, distinct=False))


def scheduled_trips_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which scheduled trips were seen on the road on every service day, so that missed trips stand out."""
    return service.scheduled_trips_run(realtime.match_positions_asof(spark, tables_dir), realtime.schedule_weekday(spark, tables_dir))


def stop_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops within 500 m of each other, for journeys that combine lines and operators."""
    return service.stop_transfers(read_table(spark, tables_dir, "stops"))


def daily_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many departures each route has on every calendar date, with holidays and repeating trips."""
    stop_times = timetable.timetable(*(read_table(spark, tables_dir, n) for n in ("first_stop_times", "patterns", "timetable_rules")))
    records = read_table(spark, tables_dir, "master_files")
    master = (records.where(f"file_name = '{name}.txt'") for name in ("calendar", "calendar_dates", "frequencies"))
    return service.daily_service(stop_times, timetable.publish_trips(spark, tables_dir), *master)


def plan_duty_cards(spark: SparkSession, cards: DataFrame, calendar: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Duty cards by day from the publisher's exports; rows without a readable day are written to ``out_dir/set_aside``."""
    service.rows_without_day(cards, calendar).write.parquet(f"{(out_dir or work_dir(spark, 'duty_cards')).rstrip('/')}/set_aside")
    return service.duty_cards_by_day(cards, calendar)


# Reference SQL (DuckDB dialect) for these jobs, over the input tables as views.

SCHEDULED_TRIPS_RUN_SQL = f"""{realtime.MATCH_POSITIONS_ASOF_SQL.rsplit("SELECT feed_id, snapshot_id", 1)[0].rstrip()},
seen AS (
  SELECT feed_id, CAST(observed_at AS DATE) - CAST(event_s >= 86400 AS INTEGER) AS service_date, duty_id, schedule_id AS trip_id, event_s,
    count(DISTINCT vehicle_id) AS n, min(observed_at) AS first_seen, max(observed_at) AS last_seen FROM best GROUP BY ALL),
days AS (
  SELECT feed_id, CAST(unnest(generate_series(min(service_date), max(service_date), INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM seen GROUP BY feed_id),
trip_starts AS (SELECT DISTINCT feed_id, duty_id, schedule_id, event_s, weekday FROM sched WHERE event_code IN (3, 11) AND weekday IS NOT NULL)
SELECT d.feed_id, d.service_date, CAST(t.duty_id AS BIGINT) AS duty_id, t.schedule_id AS trip_id, t.event_s, coalesce(s.n, 0) AS n_vehicles,
  s.first_seen, s.last_seen
FROM days d JOIN trip_starts t ON t.feed_id = d.feed_id AND t.weekday = dayofweek(d.service_date)
LEFT JOIN seen s ON s.feed_id = d.feed_id AND s.service_date = d.service_date AND s.duty_id = t.duty_id
  AND s.trip_id = t.schedule_id AND s.event_s = t.event_s"""

STOP_TRANSFERS_SQL = """WITH usable AS (
  SELECT DISTINCT feed_id, stop_id, stop_lat, stop_lon FROM stops
  WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180 AND NOT (stop_lat = 0 AND stop_lon = 0)),
pairs AS (
  SELECT a.feed_id AS from_feed_id, a.stop_id AS from_stop_id, b.feed_id AS to_feed_id, b.stop_id AS to_stop_id,
    2 * 6371008.8 * asin(sqrt(pow(sin(radians(b.stop_lat - a.stop_lat) / 2), 2)
      + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat)) * pow(sin(radians(b.stop_lon - a.stop_lon) / 2), 2))) AS d
  FROM usable a JOIN usable b ON a.feed_id <> b.feed_id OR a.stop_id <> b.stop_id)
SELECT from_feed_id, from_stop_id, to_feed_id, to_stop_id, min(d) AS distance_m
FROM pairs WHERE d <= 500 GROUP BY ALL"""


_SERVICE_DATE = "CAST(try_strptime(CAST({} AS VARCHAR), '%Y%m%d') AS DATE)"

DAILY_SERVICE_SQL = f"""WITH stop_times AS ({timetable.BUILD_TIMETABLE_SQL}), published AS ({timetable.PUBLISH_TRIPS_SQL}),
periods AS (SELECT *, {_SERVICE_DATE.format("start_date")} AS a, {_SERVICE_DATE.format("end_date")} AS b FROM master_files WHERE file_name = 'calendar.txt'),
days AS (SELECT *, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS service_date FROM periods WHERE a <= b),
exceptions AS (SELECT feed_id, service_id, {_SERVICE_DATE.format("date")} AS service_date, exception_type AS kind FROM master_files WHERE file_name = 'calendar_dates.txt'),
running AS (
  (SELECT feed_id, service_id, service_date FROM days WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
   UNION SELECT feed_id, service_id, service_date FROM exceptions WHERE kind = 1 AND service_date IS NOT NULL)
  EXCEPT SELECT feed_id, service_id, service_date FROM exceptions WHERE kind = 2),
repeats AS (
  SELECT feed_id, trip_id, {timetable._parse_sql("start_time")} AS a, {timetable._parse_sql("end_time")} AS b, TRY_CAST(trim(headway_secs) AS INTEGER) AS h
  FROM master_files WHERE file_name = 'frequencies.txt' AND regexp_full_match(trim(headway_secs), '[0-9]+')),
usable AS (SELECT * FROM repeats WHERE a IS NOT NULL AND b IS NOT NULL AND h > 0),
timetabled AS (SELECT feed_id, trip_id, arg_min_null(departure_time, stop_sequence) AS d FROM stop_times GROUP BY ALL),
starts AS (
  SELECT feed_id, trip_id, {timetable._parse_sql("d")} AS s FROM timetabled ANTI JOIN usable USING (feed_id, trip_id)
  UNION SELECT feed_id, trip_id, unnest(range(a, b, h)) FROM usable SEMI JOIN timetabled USING (feed_id, trip_id)),
departures AS (
  SELECT DISTINCT feed_id, service_date, route_id, trip_id, s FROM starts JOIN published USING (feed_id, trip_id) JOIN running USING (feed_id, service_id)
  WHERE s IS NOT NULL)
SELECT feed_id, service_date, route_id, count(*) AS n_departures, {timetable._format_sql("min(s)")} AS first_departure, {timetable._format_sql("max(s)")} AS last_departure
FROM departures GROUP BY feed_id, service_date, route_id"""
