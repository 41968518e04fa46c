"""Realtime jobs: land fleet snapshots, match trips, build, assemble and encode feeds."""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from anden.functions.instants import utc_date
from anden.operators import fleet as fl
from anden.operators import realtime as rt
from anden.sinks import gtfs_realtime as pb
from anden.session import work_dir
from anden.tables import read_partitioned, read_table


def matched_positions(positions_raw: DataFrame, schedule: DataFrame | None) -> DataFrame:
    """Newest usable sample per vehicle and snapshot, with its matched trip (null without a schedule)."""
    latest = fl.latest_vehicle_samples(fl.valid_positions(fl.typed_positions(positions_raw), distinct=False))
    if schedule is None:
        return latest.select(
            "feed_id", "snapshot_id", "vehicle_id", "sample_index", "vehicle_label", "line", "duty_id", "lat", "lon",
            "speed_kmh", "observed_at", F.lit(None).cast("string").alias("trip_id"), F.lit(None).cast("int").alias("event_s"))
    return fl.match_vehicle_trips(latest, fl.schedule_weekday(schedule))


def vehicle_feed(snapshots: DataFrame, positions_raw: DataFrame, schedule: DataFrame | None,
                 prefix: str = "X-") -> DataFrame:
    entities = rt.vehicle_position_entities(matched_positions(positions_raw, schedule), prefix)
    return pb.encode_feed(snapshots.where(F.col("dataset") == "positions"), entities, None)


def trip_update_feed(snapshots: DataFrame, estimates_raw: DataFrame, prefix: str = "X-") -> DataFrame:
    entities = rt.trip_update_entities(fl.ingest_arrival_estimates(estimates_raw), prefix)
    return pb.encode_feed(snapshots.where(F.col("dataset") == "estimates"), None, entities)


MATCHED_COLUMNS = ("feed_id", "snapshot_id", "vehicle_id", "sample_index", "vehicle_label", "line", "duty_id", "lat", "lon",
                   "speed_kmh", "observed_at", "trip_id", "event_s")
OUTPUT_COLUMNS = ("feed_id", "snapshot_id", "dataset", "n_entities", "payload")


def _read_output(spark: SparkSession, out: str, table: str, *parts: str) -> DataFrame:
    columns = spark.read.parquet(f"{out}/columns/{table}").schema
    return read_partitioned(spark, f"{out}/{table}", *parts, schema=StructType([*columns, StructField("run_id", StringType())]))


class RunOutput:
    """The tables that one run of a publishing job writes, in folders of its own under ``out_dir``.

    No run touches what another wrote. A table of the run's snapshots is
    written last; it tells readers which run holds the newest version of each.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.out = spark, out_dir.rstrip("/")
        self.run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, table: str, ts_col="snapshot_ts") -> None:
        """Rows by feed and UTC day of ``ts_col``; a large feed-day is split over several tasks.

        A write without rows leaves no file in such folders, so the columns are kept beside them.
        """
        rows = df.withColumn("snapshot_date", utc_date(ts_col))
        rows.limit(0).write.mode("append").parquet(f"{self.out}/columns/{table}")
        (rows.hint("rebalance", "feed_id", "snapshot_date").write.mode("errorifexists")
         .partitionBy("feed_id", "snapshot_date").parquet(f"{self.out}/{table}/run_id={self.run_id}"))

    def read(self, table: str) -> DataFrame:
        return _read_output(self.spark, self.out, table, f"run_id={self.run_id}")

    def finish(self, snapshots: DataFrame) -> None:
        keys = snapshots.select("feed_id", "snapshot_id").distinct()
        keys.write.mode("errorifexists").parquet(f"{self.out}/snapshots/run_id={self.run_id}")


def read_published(spark: SparkSession, out_dir: str, table: str = "payloads") -> DataFrame:
    """The newest version of every published snapshot's rows in ``payloads``, ``matched_positions`` or ``quarantine``.

    The newest run of each snapshot is found on keys alone, before any payload is read.
    """
    runs = read_partitioned(spark, f"{out_dir.rstrip('/')}/snapshots")
    newest = runs.groupBy("feed_id", "snapshot_id").agg(F.max("run_id").alias("run_id"))
    rows = _read_output(spark, out_dir.rstrip("/"), table)
    return rows.join(newest, ["feed_id", "snapshot_id", "run_id"], "left_semi").select(rows.columns)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Jobs over a folder of tables.

def ingest_vehicle_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.ingest_vehicle_positions(_t(spark, tables_dir, "vehicle_positions"))


def ingest_arrival_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.ingest_arrival_estimates(_t(spark, tables_dir, "arrival_estimates"))


def quarantine_fleet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.quarantine_fleet_rows(_t(spark, tables_dir, "vehicle_positions"), _t(spark, tables_dir, "arrival_estimates"))


def latest_vehicle_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = fl.typed_positions(_t(spark, tables_dir, "vehicle_positions"))
    return fl.latest_vehicle_samples(fl.valid_positions(typed, distinct=False))


def schedule_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.schedule_weekday(_t(spark, tables_dir, "duty_schedule"))


def match_positions_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.match_positions_all(ingest_vehicle_positions(spark, tables_dir), schedule_weekday(spark, tables_dir))


def match_positions_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.match_positions_asof(ingest_vehicle_positions(spark, tables_dir), schedule_weekday(spark, tables_dir))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched positions without writing them, for jobs that go on from there."""
    return matched_positions(_t(spark, tables_dir, "vehicle_positions"), _t(spark, tables_dir, "duty_schedule"))


def land_matched_positions(run: RunOutput, positions_raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """Writes the quarantined rows and every newest sample with its matched trip; returns the latter as written."""
    typed = fl.typed_positions(positions_raw)
    run.write(fl.quarantined_positions(typed, carry=("snapshot_ts",)), "quarantine")
    latest = fl.latest_vehicle_samples(fl.valid_positions(typed, distinct=False))
    run.write(fl.match_vehicle_trips(latest, fl.schedule_weekday(schedule), carry=("snapshot_ts",)), "matched_positions")
    return run.read("matched_positions")


def match_vehicle_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The fleet job: see :func:`match_fleet`."""
    return match_fleet(spark, _t(spark, tables_dir, "vehicle_positions"), _t(spark, tables_dir, "duty_schedule"), out_dir)


def match_fleet(spark: SparkSession, positions_raw: DataFrame, schedule: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Writes rejected rows and matched positions as a new version of their snapshots; returns the matches as written.

    ``read_published`` reads the newest version of every snapshot, so reruns are harmless.
    """
    run = RunOutput(spark, out_dir or work_dir(spark, "matched_fleet"))
    matched = land_matched_positions(run, positions_raw, schedule)
    run.finish(positions_raw)
    return matched.select(*MATCHED_COLUMNS)


def snapshot_landing_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.snapshot_landing_delay(_t(spark, tables_dir, "fleet_snapshots"))


def trip_match_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fl.trip_match_coverage(vehicle_trips(spark, tables_dir))


def resolve_route_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.resolve_route_id(ingest_arrival_estimates(spark, tables_dir))


def estimate_service_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.estimate_service_date(ingest_arrival_estimates(spark, tables_dir))


def vehicle_position_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.vehicle_position_entities(vehicle_trips(spark, tables_dir))


def vehicle_position_entities_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.vehicle_position_entities_direct(_t(spark, tables_dir, "vehicle_positions"))


def trip_update_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.trip_update_entities(ingest_arrival_estimates(spark, tables_dir))


def assemble_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rt.assemble_feed(
        _t(spark, tables_dir, "fleet_snapshots"),
        vehicle_position_entities(spark, tables_dir), trip_update_entities(spark, tables_dir),
    )


def encode_realtime_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pb.encode_feed(
        _t(spark, tables_dir, "fleet_snapshots"),
        vehicle_position_entities(spark, tables_dir), trip_update_entities(spark, tables_dir),
    )


def render_feed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pb.render_feed_text(encode_realtime_feed(spark, tables_dir))


def publish_vehicle_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The vehicle-positions feed job.

    Writes the quarantined rows, the matched positions and one payload per
    positions snapshot under ``out_dir``, as a new version of these snapshots
    that leaves all others in place, and returns the run's payloads as written.
    """
    run = RunOutput(spark, out_dir or work_dir(spark, "vehicle_positions_feed"))
    snapshots, positions, schedule = (_t(spark, tables_dir, n) for n in ("fleet_snapshots", "vehicle_positions", "duty_schedule"))
    snapshots = snapshots.where(F.col("dataset") == "positions")
    matched = land_matched_positions(run, positions, schedule)
    payloads = pb.encode_feed(snapshots, rt.vehicle_position_entities(matched), None, keep_header_timestamp=True)
    run.write(payloads, "payloads", F.timestamp_seconds("header_timestamp"))
    run.finish(snapshots)
    return run.read("payloads").select(*OUTPUT_COLUMNS)


def publish_trip_updates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The trip-updates feed job: quarantine, then one payload per estimates snapshot, as a new version of these snapshots."""
    run = RunOutput(spark, out_dir or work_dir(spark, "trip_updates_feed"))
    snapshots, estimates = (_t(spark, tables_dir, n) for n in ("fleet_snapshots", "arrival_estimates"))
    snapshots = snapshots.where(F.col("dataset") == "estimates")
    typed = fl.typed_estimates(estimates)
    run.write(fl.quarantined_estimates(typed, carry=("snapshot_ts",)), "quarantine")
    payloads = pb.encode_feed(snapshots, None, rt.trip_update_entities(fl.valid_estimates(typed)), keep_header_timestamp=True)
    run.write(payloads, "payloads", F.timestamp_seconds("header_timestamp"))
    run.finish(snapshots)
    return run.read("payloads").select(*OUTPUT_COLUMNS)


@dataclass(frozen=True)
class Network:
    """How one network names its routes, and the clock that its weekdays, days and cutoffs follow."""
    prefix: str = "X-"
    time_zone: str = "UTC"
    branch_rules: tuple[rt.BranchRule, ...] = ()


def publish_networks(spark: SparkSession, tables_dir: str, networks: dict[str, Network], other: Network = Network(),
                     out_dir: str | None = None) -> DataFrame:
    """Publishes both realtime feeds of several networks in one run; returns the trips that the written messages report on.

    ``networks`` gives the settings by feed id, ``other`` those of all other
    feeds. Writes rejected rows and one message per snapshot, as a new version
    of these snapshots. Feeds with equal settings share one plan.
    """
    run = RunOutput(spark, out_dir or work_dir(spark, "network_feeds"))
    snapshots, positions, estimates, schedule = (
        _t(spark, tables_dir, n) for n in ("fleet_snapshots", "vehicle_positions", "arrival_estimates", "duty_schedule"))
    positions, estimates = fl.typed_positions(positions), fl.typed_estimates(estimates)
    run.write(fl.quarantined_positions(positions, carry=("snapshot_ts",)).unionByName(
        fl.quarantined_estimates(estimates, carry=("snapshot_ts",))), "quarantine")
    latest, estimates = fl.latest_vehicle_samples(fl.valid_positions(positions, distinct=False)), fl.valid_estimates(estimates)

    vehicles, updates = [], []
    for network in {other, *networks.values()}:
        if network == other:
            own = F.coalesce(~F.col("feed_id").isin([feed for feed, its in networks.items() if its != other]), F.lit(True))
        else:
            own = F.col("feed_id").isin([feed for feed, its in networks.items() if its == network])
        weekdays = fl.schedule_weekday(schedule.where(own), network.time_zone)
        vehicles.append(rt.vehicle_position_entities(fl.match_vehicle_trips(latest.where(own), weekdays, tz=network.time_zone), network.prefix))
        updates.append(rt.trip_update_entities(estimates.where(own), network.prefix, network.branch_rules, tz=network.time_zone))
    payloads = pb.encode_feed(snapshots, reduce(DataFrame.unionByName, vehicles), reduce(DataFrame.unionByName, updates), keep_header_timestamp=True)
    run.write(payloads, "payloads", F.timestamp_seconds("header_timestamp"))
    run.finish(snapshots)
    return pb.message_trips(run.read("payloads"))


# Reference SQL (DuckDB dialect) for these jobs, over the input tables as views.

def _instant_sql(col: str) -> str:
    base = f"try_strptime(substr({col}, 1, 10) || ' ' || substr({col}, 12, 8), '%Y-%m-%d %H:%M:%S')"
    frac = f"CAST(rpad(substr(regexp_extract({col}, '\\.([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)"
    iso = f"regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?Z?')"
    naive = f"regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
    offset = f"regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\+[0-9]{{2}}:[0-9]{{2}}')"
    return (
        f"CASE WHEN {iso} THEN {base} + to_microseconds(CASE WHEN regexp_matches({col}, '\\.') THEN {frac} ELSE 0 END)"
        f" WHEN {naive} THEN {base}"
        f" WHEN {offset} THEN {base} - to_hours(CAST(substr({col}, 21, 2) AS BIGINT))"
        f" - to_minutes(CAST(substr({col}, 24, 2) AS BIGINT)) END"
    )


def _sod_sql(ts: str) -> str:
    return f"CAST(hour({ts}) * 3600 + minute({ts}) * 60 + second({ts}) AS INTEGER)"


_DUTY_SQL = ("CASE WHEN regexp_full_match(trim(duty_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(duty_id) AS BIGINT) END")

_TYPED_POSITIONS = f"""
pos_landed AS (SELECT DISTINCT * FROM vehicle_positions),
pos_typed AS (
  SELECT *, {_instant_sql('observed_at')} AS obs_ts, {_DUTY_SQL} AS duty,
    CASE WHEN vehicle_id IS NULL THEN 'no_id' WHEN {_instant_sql('observed_at')} IS NULL THEN 'no_time'
         WHEN lat IS NULL OR lon IS NULL THEN 'no_coordinate' END AS reason
  FROM pos_landed),
positions AS (
  SELECT feed_id, snapshot_id, CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts, vehicle_id, sample_index, line,
    vehicle_label, duty AS duty_id, lat, lon, status, obs_ts AS observed_at, speed_kmh
  FROM pos_typed WHERE reason IS NULL)"""

_TYPED_ESTIMATES = f"""
est_landed AS (SELECT DISTINCT * FROM arrival_estimates),
est_typed AS (
  SELECT *, {_instant_sql('estimated_at')} AS est_ts,
    CASE WHEN estimate_id IS NULL OR line_label IS NULL THEN 'no_id'
         WHEN {_instant_sql('estimated_at')} IS NULL THEN 'no_time' END AS reason
  FROM est_landed),
estimates AS (
  SELECT feed_id, snapshot_id, CAST(snapshot_ts AS TIMESTAMP) AS snapshot_ts, estimate_id, line_label,
    est_ts AS estimated_at, eta1_s, stop_code, destination1, eta2_s, destination2
  FROM est_typed WHERE reason IS NULL)"""

_SCHEDULE = f"""
sched AS (
  SELECT schedule_id, feed_id, duty_id, line, event_code, event_s,
    CAST(CASE WHEN event_s >= 86400 THEN (dayofweek({_instant_sql('modified')}) + 6) % 7
         ELSE dayofweek({_instant_sql('modified')}) END AS INTEGER) AS weekday
  FROM (SELECT DISTINCT * FROM duty_schedule))"""

_LATEST = """
latest AS (
  SELECT feed_id, snapshot_id, snapshot_ts, vehicle_id, sample_index, line, vehicle_label, duty_id, lat, lon,
    observed_at, speed_kmh
  FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, snapshot_id, vehicle_id ORDER BY sample_index,
      observed_at DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, speed_kmh DESC NULLS LAST,
      line DESC NULLS LAST, vehicle_label DESC NULLS LAST, duty_id DESC NULLS LAST) AS rk FROM positions)
  WHERE rk = 1)"""


def _candidates_sql(source: str) -> str:
    """All trip-start candidates of the sample-0 rows of ``source``, same day and night."""
    return f"""
p0 AS (SELECT *, row_number() OVER () AS pid FROM (
         SELECT DISTINCT *, CAST(dayofweek(observed_at) AS INTEGER) AS wd, {_sod_sql('observed_at')} AS p
         FROM {source} WHERE sample_index = 0 AND duty_id IS NOT NULL)),
starts AS (SELECT * FROM sched WHERE event_code IN (3, 11) AND weekday IS NOT NULL AND duty_id IS NOT NULL),
cand AS (
  SELECT p0.*, s.schedule_id, s.event_s, s.event_code, p0.p - s.event_s AS elapsed
  FROM p0 JOIN starts s ON s.feed_id = p0.feed_id AND s.duty_id = p0.duty_id AND s.weekday = p0.wd AND p0.p >= s.event_s
  UNION ALL
  SELECT p0.*, s.schedule_id, s.event_s, s.event_code, p0.p + 86400 - s.event_s AS elapsed
  FROM p0 JOIN starts s ON s.feed_id = p0.feed_id AND s.duty_id = p0.duty_id AND s.weekday = (p0.wd + 6) % 7
  WHERE p0.p < 21600 AND s.event_s >= 86400 AND s.event_s <= p0.p + 86400)"""


_BEST = """
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY elapsed, schedule_id DESC) AS rk2
                 FROM cand) WHERE rk2 = 1)"""

INGEST_VEHICLE_POSITIONS_SQL = f"WITH {_TYPED_POSITIONS}\nSELECT * FROM positions"

INGEST_ARRIVAL_ESTIMATES_SQL = f"WITH {_TYPED_ESTIMATES}\nSELECT * FROM estimates"

QUARANTINE_FLEET_ROWS_SQL = f"""WITH {_TYPED_POSITIONS}, {_TYPED_ESTIMATES}
SELECT 'positions' AS dataset, feed_id, snapshot_id, uri, observed_at AS raw_time, reason FROM pos_typed WHERE reason IS NOT NULL
UNION ALL
SELECT 'estimates', feed_id, snapshot_id, uri, estimated_at, reason FROM est_typed WHERE reason IS NOT NULL"""

LATEST_VEHICLE_SAMPLES_SQL = f"WITH {_TYPED_POSITIONS}, {_LATEST}\nSELECT * FROM latest"

SCHEDULE_WEEKDAY_SQL = f"WITH {_SCHEDULE}\nSELECT * FROM sched"

MATCH_POSITIONS_ALL_SQL = f"""WITH {_TYPED_POSITIONS}, {_SCHEDULE},
p0 AS (SELECT DISTINCT *, CAST(dayofweek(observed_at) AS INTEGER) AS wd, {_sod_sql('observed_at')} AS p
       FROM positions WHERE sample_index = 0 AND duty_id IS NOT NULL)
SELECT p0.feed_id, p0.snapshot_id, p0.vehicle_id, p0.observed_at, p0.duty_id, s.schedule_id AS trip_id, s.event_s, s.event_code
FROM p0 JOIN sched s ON s.feed_id = p0.feed_id AND s.duty_id = p0.duty_id AND s.weekday = p0.wd AND p0.p >= s.event_s
WHERE s.event_code IN (3, 11)"""

MATCH_POSITIONS_ASOF_SQL = f"""WITH {_TYPED_POSITIONS}, {_SCHEDULE}, {_candidates_sql('positions')}, {_BEST}
SELECT feed_id, snapshot_id, vehicle_id, observed_at, duty_id, schedule_id AS trip_id, event_s,
  CAST(elapsed AS INTEGER) AS elapsed_s FROM best"""

MATCH_VEHICLE_TRIPS_SQL = f"""WITH {_TYPED_POSITIONS}, {_SCHEDULE}, {_LATEST}, {_candidates_sql('latest')}, {_BEST}
SELECT l.feed_id, l.snapshot_id, l.vehicle_id, l.sample_index, l.vehicle_label, l.line, l.duty_id, l.lat, l.lon,
  l.speed_kmh, l.observed_at, b.schedule_id AS trip_id, b.event_s
FROM latest l LEFT JOIN best b ON b.feed_id = l.feed_id AND b.snapshot_id = l.snapshot_id AND b.vehicle_id = l.vehicle_id"""


def _route_sql(prefix: str = "X-") -> str:
    dest = "coalesce(contains(lower(destination1), '{needle}'), false)"
    return (
        f"'{prefix}' || line_label || CASE"
        f" WHEN line_label = '17' THEN CASE WHEN {dest.format(needle='bº la torre')} THEN '-2' ELSE '-1' END"
        f" WHEN line_label = '18' THEN CASE WHEN {dest.format(needle='por corbanera')} THEN '-1' ELSE '-2' END"
        " ELSE '' END"
    )


_START_DATE_SQL = ("strftime(CAST(estimated_at AS DATE) - CAST(CASE WHEN "
                   + _sod_sql("estimated_at") + " < 21600 THEN 1 ELSE 0 END AS INTEGER), '%Y%m%d')")

RESOLVE_ROUTE_ID_SQL = f"""WITH {_TYPED_ESTIMATES}
SELECT feed_id, snapshot_id, estimate_id, line_label, destination1, {_route_sql()} AS route_id FROM estimates"""

ESTIMATE_SERVICE_DATE_SQL = f"""WITH {_TYPED_ESTIMATES}
SELECT feed_id, snapshot_id, estimate_id, estimated_at, {_START_DATE_SQL} AS start_date FROM estimates"""

_TRIP_UPDATES = f"""
trip_updates AS (
  SELECT feed_id, snapshot_id, 'trip_update_' || line_label || '_' || CAST(estimate_id AS VARCHAR) AS entity_id,
    {_route_sql()} AS route_id, {_START_DATE_SQL} AS start_date, CAST(stop_code AS VARCHAR) AS stop_id,
    CAST(floor(epoch(estimated_at)) AS BIGINT) + eta1_s AS arrival_time, line_label AS vehicle_label
  FROM estimates)"""


def _vehicle_entity_sql(source: str, trip: str, ts: str) -> str:
    return f"""
  SELECT feed_id, snapshot_id, 'vehicle_position_' || CAST(vehicle_id AS VARCHAR) AS entity_id, {trip} AS trip_id,
    'X-' || CAST(line AS VARCHAR) AS route_id, 0 AS schedule_relationship,
    CAST(floor(epoch({ts})) AS BIGINT) AS vehicle_timestamp, CAST(vehicle_id AS VARCHAR) AS vehicle_id,
    CAST(vehicle_label AS VARCHAR) AS vehicle_label, CAST(lat AS FLOAT) AS latitude, CAST(lon AS FLOAT) AS longitude,
    CAST(speed_kmh * 1000.0 / 3600.0 AS FLOAT) AS speed, 0 AS congestion_level, 2 AS current_status
  FROM {source}"""


TRIP_UPDATE_ENTITIES_SQL = f"WITH {_TYPED_ESTIMATES}, {_TRIP_UPDATES}\nSELECT * FROM trip_updates"

_MATCHED = MATCH_VEHICLE_TRIPS_SQL.replace("WITH ", "WITH ", 1).split("\nSELECT l.feed_id", 1)[0]

_VEHICLES = f"""{_MATCHED},
matched AS (
  SELECT l.*, b.schedule_id AS trip_id FROM latest l
  LEFT JOIN best b ON b.feed_id = l.feed_id AND b.snapshot_id = l.snapshot_id AND b.vehicle_id = l.vehicle_id),
vehicles AS ({_vehicle_entity_sql('matched', 'trip_id', 'observed_at')})"""

VEHICLE_POSITION_ENTITIES_SQL = f"{_VEHICLES}\nSELECT * FROM vehicles"

VEHICLE_POSITION_ENTITIES_DIRECT_SQL = f"""WITH direct AS (
  SELECT *, {_instant_sql('observed_at')} AS obs_ts FROM vehicle_positions)
{_vehicle_entity_sql("(SELECT * FROM direct WHERE obs_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL)", 'duty_id', 'obs_ts')}"""

ASSEMBLE_FEED_SQL = f"""{_VEHICLES}, {_TYPED_ESTIMATES}, {_TRIP_UPDATES},
ids AS (
  SELECT feed_id, snapshot_id, 'positions' AS dataset, entity_id FROM vehicles
  UNION ALL SELECT feed_id, snapshot_id, 'estimates', entity_id FROM trip_updates),
grouped AS (SELECT feed_id, snapshot_id, dataset, list(entity_id ORDER BY entity_id) AS entity_ids
            FROM ids GROUP BY feed_id, snapshot_id, dataset)
SELECT s.feed_id, s.snapshot_id, s.dataset, '1.0' AS gtfs_realtime_version, 0 AS incrementality,
  CAST(floor(epoch(s.snapshot_ts)) AS BIGINT) AS header_timestamp,
  coalesce(g.entity_ids, CAST([] AS VARCHAR[])) AS entity_ids
FROM fleet_snapshots s LEFT JOIN grouped g
  ON g.feed_id = s.feed_id AND g.snapshot_id = s.snapshot_id AND g.dataset = s.dataset"""

TRIP_MATCH_COVERAGE_SQL = f"""{_MATCHED},
matched AS (
  SELECT l.*, b.schedule_id AS trip_id FROM latest l
  LEFT JOIN best b ON b.feed_id = l.feed_id AND b.snapshot_id = l.snapshot_id AND b.vehicle_id = l.vehicle_id)
SELECT feed_id, CAST(observed_at AS DATE) AS day, count(*) AS n_samples, count(trip_id) AS n_matched,
  round(count(trip_id) / count(*), 6) AS matched_share
FROM matched GROUP BY feed_id, CAST(observed_at AS DATE)"""

SNAPSHOT_LANDING_DELAY_SQL = """
SELECT feed_id, dataset, count(*) AS n_snapshots,
  sum(CAST(floor(epoch(landed_at)) - floor(epoch(snapshot_ts)) > 300 AS BIGINT)) AS n_late,
  CAST(max(floor(epoch(landed_at)) - floor(epoch(snapshot_ts))) AS BIGINT) AS max_delay_s
FROM fleet_snapshots GROUP BY feed_id, dataset"""
