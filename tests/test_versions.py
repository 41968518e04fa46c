"""Reruns keep what earlier runs published, and feed names stay text. Snapshots and exports are made up for the tests."""

import json

from pyspark.sql import functions as F

from anden.plans.realtime import publish_vehicle_positions, read_published
from anden.sinks.feed_files import package_feeds, write_lines
from anden.sources.fleet import read_fleet_csv, read_fleet_json
from anden.tables import read_table


def test_rerun_replaces_only_its_own_snapshots(spark, small_dir, tmp_path):
    snapshots = read_table(spark, small_dir, "fleet_snapshots").where("dataset = 'positions'").orderBy("snapshot_id")
    one, two = (r.snapshot_id for r in snapshots.limit(2).collect())
    positions = read_table(spark, small_dir, "vehicle_positions").withColumn("feed_id", F.lit("007"))

    def publish(snapshot, name, rows=positions):
        folder = tmp_path / name
        snapshots.where(F.col("snapshot_id") == snapshot).withColumn("feed_id", F.lit("007")).write.parquet(str(folder / "fleet_snapshots.parquet"))
        rows.where(F.col("snapshot_id") == snapshot).write.parquet(str(folder / "vehicle_positions.parquet"))
        read_table(spark, small_dir, "duty_schedule").write.parquet(str(folder / "duty_schedule.parquet"))
        return publish_vehicle_positions(spark, str(folder), str(tmp_path / "out")).collect()

    read = lambda: {r.snapshot_id: (r.feed_id, bytes(r.payload)) for r in read_published(spark, str(tmp_path / "out")).collect()}
    first = publish(one, "a")
    assert [r.snapshot_id for r in first] == [one]
    publish(two, "b")
    both = read()
    assert set(both) == {one, two} and both[one] == ("007", bytes(first[0].payload))
    publish(one, "c", positions.limit(0))
    assert read()[two] == both[two] and read()[one] != both[one]
    assert read_published(spark, str(tmp_path / "out"), "matched_positions").where(F.col("snapshot_id") == one).count() == 0


def test_feed_names_stay_text(spark, tmp_path):
    lines = spark.createDataFrame([(feed, "stops.txt", "stop_id", 0, None, None) for feed in ("007", "mi bus", "a+b%")],
                                  "feed_id string, file_name string, line string, _k0 int, _k1 string, _k2 long")
    write_lines(lines, str(tmp_path / "text"))
    packed = package_feeds(spark, str(tmp_path / "text"), str(tmp_path / "zip")).collect()
    assert {r.feed_id: r.members for r in packed} == {feed: ["stops.txt"] for feed in ("007", "mi bus", "a+b%")}


def test_values_of_another_type_read_as_null(spark, tmp_path):
    folder = tmp_path / "mi bus+1"
    folder.mkdir()
    element = {"vehicle_id": "12", "sample_index": 3, "lat": 43, "lon": -3.5, "uri": 5, "duty_id": "007", "line": 1.5}
    (folder / "12.json").write_text(json.dumps({"resources": [element, {"vehicle_id": 9}]}))
    first, second = sorted(read_fleet_json(spark, str(folder)).collect(), key=lambda r: r.vehicle_id or 0)
    assert (first.feed_id, first.snapshot_id, first.vehicle_id, first.sample_index, first.lat, first.lon) == ("mi bus+1", 12, None, 3, 43.0, -3.5)
    assert (first.uri, first.duty_id, first.line, second.vehicle_id, second.uri) == (None, "007", None, 9, None)


def test_schedule_exports(spark, tmp_path):
    folder = tmp_path / "007"
    folder.mkdir()
    (folder / "schedule.csv").write_text('a,b,c,d,e,f,g,h,i,j,k,l,m\n1,2026-03-02,L,17,12,1,0,44,"Stop, one",3,start,29000,\n2,,,x,12,1,0,44,,5,,29100,u\n')
    first, second = sorted(read_fleet_csv(spark, str(folder), "schedule").collect(), key=lambda r: r.schedule_id)
    assert (first.feed_id, first.line, first.duty_id, first.stop_name, first.event_s, first.uri) == ("007", 17, 12, "Stop, one", 29000, None)
    assert (second.line, second.modified, second.event_code) == (None, None, 5)
