"""The physical plans keep their intended shape: few shuffles of the large inputs."""

import re

import pytest

from anden.operators import network
from anden.operators.rules import like_matches
from anden.plans import realtime, service, shapes, static_feed, timetable
from anden.sinks import feed_files
from anden.tables import read_table
from tests import helpers as h


@pytest.fixture()
def static_planning(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _shuffle_keys(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys) for keys in
            re.findall(r"Exchange (?:hashpartitioning|rangepartitioning)\(([^)]*)\)", plan)]


def test_timetable_shuffles_stop_times_once(static_planning, small_dir):
    keys = _shuffle_keys(timetable.stop_arrival_board(static_planning, small_dir))
    trip_shuffles = [k for k in keys if k.startswith("feed_id, trip_id,")]
    assert len(trip_shuffles) == 1
    assert all(k.startswith("feed_id, trip_id,") or "pattern_id" in k for k in keys)


def test_published_stop_times_are_sorted_only_to_number_and_to_spread_them(static_planning, small_dir):
    inputs = (read_table(static_planning, small_dir, n) for n in ("first_stop_times", "patterns", "timetable_rules"))
    plan = timetable.timetable(*inputs)._jdf.queryExecution().executedPlan().toString()
    stop_times = plan.split("Union", 1)[0]  # above the union of seeds and generated rows
    assert re.findall(r" Sort \[([a-z_]+)", stop_times) == ["_trip", "_trip"]
    assert "Aggregate(keys=[feed_id" not in stop_times


def test_made_stop_times_are_dealt_anew_by_trip(static_planning, small_dir):
    static_planning.conf.set("spark.sql.autoBroadcastJoinThreshold", "200k")  # patterns are broadcast, seeds are not
    try:
        inputs = (read_table(static_planning, small_dir, n) for n in ("first_stop_times", "patterns", "timetable_rules"))
        plan = timetable.timetable(*inputs)._jdf.queryExecution().executedPlan().toString()
    finally:
        static_planning.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"Exchange hashpartitioning\(trip_id#\d+, feed_id#\d+", plan.split("Union", 1)[0])


def test_daily_service_makes_the_timetable_once(static_planning, small_dir):
    departures = service.daily_service(static_planning, small_dir)
    assert not any("first_stop_times" in file for file in departures.inputFiles())


def test_journeys_keep_the_timetable_dealt_by_trip_between_rides(static_planning, monkeypatch):
    plans, stored = [], network.stored

    def watched(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, name)

    monkeypatch.setattr(network, "stored", watched)
    static_planning.conf.set("spark.sql.autoBroadcastJoinThreshold", "5k")  # reached stops are broadcast, the timetable is not
    try:
        stop_times = static_planning.createDataFrame(
            [("f", f"trip {n}", k, stop, time, time) for n in range(2000) for k, (stop, time) in enumerate([("a", "08:10:00"), ("b", "08:20:00")])],
            "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string")
        trips = static_planning.createDataFrame([("f", f"trip {n}", "s") for n in range(2000)], "feed_id string, trip_id string, service_id string")
        found = network.earliest_arrivals(stop_times, trips)
        assert {(r.stop_id, r.arrival_time, r.n_rides) for r in found.collect()} == {("a", "08:00:00", 0), ("b", "08:20:00", 1)}
    finally:
        static_planning.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    rides = [plan for plan in plans if "boarded_at" in plan]
    dealt_anew = r"hashpartitioning\(feed_id#\d+, service_id#\d+, trip_id#\d+, \d+\), ENSURE_REQUIREMENTS"
    assert rides and not any(re.search(dealt_anew, plan) for plan in rides)


def test_written_feed_lines_are_read_back_as_stored(static_planning, small_dir):
    lines = static_feed.write_feed_tables(static_planning, small_dir)
    assert lines.inputFiles() and all("feed_lines" in file for file in lines.inputFiles())


def test_lines_are_quoted_without_regular_expressions(static_planning):
    rows = static_planning.createDataFrame([("f", "a,b", 1)], "feed_id string, shape_id string, n int")
    lines = feed_files.csv_lines(rows, "other.txt", rows.select("feed_id"), ["shape_id", "n"])
    assert sorted(r.line for r in lines.collect()) == ['"a,b",1', "shape_id,n"]
    assert "RLIKE" not in lines._jdf.queryExecution().executedPlan().toString()


def test_position_matching_shuffles_positions_once(static_planning, small_dir):
    keys = _shuffle_keys(realtime.vehicle_trips(static_planning, small_dir))
    position_shuffles = [k for k in keys if "vehicle_id" in k or "snapshot_id" in k]
    assert position_shuffles == [k for k in keys if k.startswith("feed_id, snapshot_id, vehicle_id,")]
    assert len(position_shuffles) == 1


def test_shape_points_need_no_shuffle_after_the_fold(static_planning, small_dir):
    plan = shapes.cumulative_distance(static_planning, small_dir)._jdf.queryExecution().executedPlan().toString()
    above_fold = plan.split("collect_list", 1)[0]
    assert "Exchange" not in above_fold


def test_trip_patterns_are_compared_only_where_their_fixed_characters_stand(static_planning):
    trips = h.trips(static_planning, [("f", "3-LAB-0837-10", None)])
    patterns = static_planning.createDataFrame([("f", "%-lab-08__-1_")], "feed_id string, trip_ref string")
    plan = like_matches(trips, patterns)._jdf.queryExecution().executedPlan().toString()
    comparing = [line for line in plan.splitlines() if "Join" in line and " LIKE " in line]
    assert comparing and all("_fixed" in line.split(" LIKE ")[0] for line in comparing)
