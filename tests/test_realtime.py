from anden.operators import fleet as fl

POSITION_SCHEMA = ("feed_id string, snapshot_id long, snapshot_ts timestamp, vehicle_id long, sample_index int, "
                   "line int, vehicle_label int, duty_id string, coord_x double, coord_y double, lat double, "
                   "lon double, status int, observed_at string, speed_kmh double, modified string, uri string")
SCHEDULE_SCHEMA = ("schedule_id string, modified string, day_type string, feed_id string, line int, duty_id int, "
                   "trip_no int, stop_type int, stop_id int, stop_name string, event_code int, event_desc string, "
                   "event_s int, uri string")
ESTIMATE_SCHEMA = ("feed_id string, snapshot_id long, snapshot_ts timestamp, estimate_id long, line_label string, "
                   "estimated_at string, eta1_s int, distance1_m int, stop_code int, destination1 string, eta2_s int, "
                   "distance2_m int, destination2 string, modified string, uri string")


def _schedule(spark):
    monday, sunday = "2024-01-08T10:00:00.000Z", "2024-01-07 10:00:00"
    rows = [("a", monday, 28800, 3), ("x", monday, 29000, 5), ("b", monday, 30600, 11), ("c", monday, 32400, 3),
            ("n", sunday, 87000, 3)]
    return spark.createDataFrame(
        [(i, m, "LAB", "f", 1, 7, 1, 1, 1, "S", code, "", s, "u") for i, m, s, code in rows], SCHEDULE_SCHEMA)


def _positions(spark, rows):
    """rows: (snapshot, vehicle, sample_index, duty, observed_at)."""
    return spark.createDataFrame(
        [("f", snap, None, veh, idx, 3, 100 + veh, duty, 0.0, 0.0, 43.46, -3.8, 2, obs, 36.0, None, "u")
         for snap, veh, idx, duty, obs in rows], POSITION_SCHEMA)


def test_trip_matching_all_and_asof(spark):
    positions = _positions(spark, [
        (1, 1, 0, "007", "2024-01-08T08:40:00Z"), (2, 2, 0, "7", "2024-01-08T08:00:00Z"),
        (3, 3, 0, " 7", "2024-01-08T07:59:59Z"), (4, 4, 1, "7", "2024-01-08T08:40:00Z"),
        (5, 5, 0, "7", "2024-01-07T00:20:00Z"), (6, 6, 0, "7", "2024-01-07T08:00:00Z"),
        (7, 7, 0, "RESERVA", "2024-01-08T08:40:00Z")])
    valid = fl.ingest_vehicle_positions(positions)
    sched = fl.schedule_weekday(_schedule(spark))
    assert {r.schedule_id: r.weekday for r in sched.collect()} == {"a": 1, "x": 1, "b": 1, "c": 1, "n": 6}
    every = {}
    for r in fl.match_positions_all(valid, sched).collect():
        every.setdefault(r.vehicle_id, set()).add(r.trip_id)
    assert every == {1: {"a", "b"}, 2: {"a"}}
    latest = {r.vehicle_id: r.trip_id for r in fl.match_positions_asof(valid, sched).collect()}
    assert latest == {1: "b", 2: "a", 5: "n"}
    matched = {r.vehicle_id: (r.trip_id, r.event_s) for r in
               fl.match_vehicle_trips(fl.latest_vehicle_samples(valid), sched).collect()}
    assert matched[1] == ("b", 30600) and matched[5] == ("n", 87000) and matched[4] == (None, None)
    assert matched[7] == (None, None)


def test_latest_sample_and_quarantine(spark):
    positions = _positions(spark, [
        (1, 9001, 2, "1", "2024-01-08T08:40:02Z"), (1, 9001, 0, "1", "2024-01-08T08:40:00Z"),
        (1, 9001, 0, "1", "2024-01-08T08:40:01Z"), (1, 9001, 0, "1", "2024-01-08T08:40:01Z"),
        (1, 8, 0, "1", "N/D"), (1, 9, 0, "1", None)])
    latest = fl.latest_vehicle_samples(fl.ingest_vehicle_positions(positions)).collect()
    assert [(r.vehicle_id, r.sample_index, str(r.observed_at)) for r in latest] == [(9001, 0, "2024-01-08 08:40:01")]
    reasons = {(r.raw_time, r.reason) for r in fl.quarantine_fleet_rows(positions, None).collect()}
    assert reasons == {(None, "no_time"), ("N/D", "no_time")}
