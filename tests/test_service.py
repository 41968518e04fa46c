"""How the network runs, on rows whose results are written out by hand."""

from datetime import date, datetime

from anden.functions.geo import EARTH_RADIUS_M
from anden.operators.service import scheduled_trips_run, service_frequency, stop_transfers, vehicle_days


def test_departures_and_waits(spark):
    times = [("f", "a", 1, "S1", "08:00:00"), ("f", "a", 2, "S2", "08:10:00"), ("f", "a", 3, "S3", "08:20:00"),
             ("f", "b", 1, "S1", "08:50:00"), ("f", "b", 2, "S2", None), ("f", "b", 3, "S3", "09:10:00"),
             ("f", "c", 1, "S1", "24:05:00"), ("f", "c", 2, "S2", "24:15:00"), ("f", "lost", 1, "S1", "08:01:00"), ("f", "lost", 2, "S2", "08:02:00")]
    trips = [("f", t, "R", None, "WK") for t in "abc"] + [("f", "a", "R", None, "WK")]
    got = service_frequency(spark.createDataFrame(times, "feed_id string, trip_id string, stop_sequence int, stop_id string, departure_time string"),
                            spark.createDataFrame(trips, "feed_id string, trip_id string, route_id string, direction_id int, service_id string"))
    assert sorted((r.stop_id, r.hour, r.n_departures, r.longest_wait_s) for r in got.collect()) == [
        ("S1", 8, 2, 3000), ("S1", 24, 1, 54900), ("S2", 8, 1, None)]


def test_vehicle_day(spark):
    at = lambda day, hour, minute, second=0, micro=0: datetime(2026, 3, day, hour, minute, second, micro)
    rows = [("f", 1, at(2, 7, 0), 43.0, -3.0), ("f", 1, at(2, 7, 0), 42.0, -1.0), ("f", 1, at(2, 7, 0), 43.0, -3.0),
            ("f", 1, at(2, 7, 10, 0, 900_000), 44.0, -3.0), ("f", 1, at(3, 5, 59), 44.0, -3.0), ("f", 1, at(3, 6, 0), 44.0, -3.0), ("f", 1, at(2, 8, 0), 0.0, 0.0)]
    frame = spark.createDataFrame(rows, "feed_id string, vehicle_id long, observed_at timestamp, lat double, lon double")
    first, second = sorted(vehicle_days(frame).collect(), key=lambda r: r.service_date)
    assert (first.service_date, first.n_observations, first.longest_gap_s) == (date(2026, 3, 2), 3, 22 * 3600 + 48 * 60 + 59)
    assert abs(first.distance_m - EARTH_RADIUS_M * 3.141592653589793 / 180) < 0.01
    assert (second.service_date, second.n_observations, second.distance_m, second.longest_gap_s) == (date(2026, 3, 3), 1, 0.0, 0)


def test_missed_trips_stand_out(spark):
    matches = [("f", 7, datetime(2026, 3, 2, 8, 5), 12, "a", 28800), ("f", 7, datetime(2026, 3, 2, 8, 9), 12, "a", 28800),
               ("f", 8, datetime(2026, 3, 4, 0, 30), 12, "n", 87000)]
    schedule = [("a", "f", 12, 3, 28800, 1), ("a", "f", 12, 3, 28800, 1), ("b", "f", 13, 11, 30000, 1), ("n", "f", 12, 3, 87000, 2),
                ("x", "f", 12, 5, 100, 1), ("w", "f", 12, 3, 100, 3), ("g", "other", 12, 3, 100, 1)]
    got = scheduled_trips_run(spark.createDataFrame(matches, "feed_id string, vehicle_id long, observed_at timestamp, duty_id long, trip_id string, event_s int"),
                              spark.createDataFrame(schedule, "schedule_id string, feed_id string, duty_id int, event_code int, event_s int, weekday int"))
    assert sorted((r.service_date.day, r.trip_id, r.n_vehicles, r.last_seen) for r in got.collect()) == [
        (2, "a", 1, datetime(2026, 3, 2, 8, 9)), (2, "b", 0, None), (3, "n", 1, datetime(2026, 3, 4, 0, 30))]


def test_transfers_across_feeds_and_the_meridian(spark):
    stops = [("f", "a", 43.0, -3.0), ("f", "b", 43.004, -3.0), ("g", "a", 43.0, -3.0), ("f", "far", 43.01, -3.0), ("f", "far", 43.008, -3.0),
             ("f", "east", 10.0, 179.999), ("f", "west", 10.0, -179.999), ("f", "zero", 0.0, 0.0), ("g", "zero", 0.0, 0.0),
             ("f", "nan", float("nan"), 1.0), ("g", "null", None, 1.0), ("f", "pole", 90.0, 10.0), ("g", "pole", 89.999, -170.0)]
    got = {(r[0] + r[1], r[2] + r[3]): r[4] for r in stop_transfers(spark.createDataFrame(
        stops, "feed_id string, stop_id string, stop_lat double, stop_lon double")).collect()}
    one_way = {("fa", "fb"), ("fa", "ga"), ("fb", "ga"), ("fb", "ffar"), ("feast", "fwest"), ("fpole", "gpole")}
    assert set(got) == one_way | {(b, a) for a, b in one_way}
    assert got["fa", "ga"] == 0 and got["fb", "ffar"] == got["ffar", "fb"] and abs(got["fb", "ffar"] - 444.78) < 0.1
