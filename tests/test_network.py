"""Journeys and vehicle plans against plain step-by-step versions."""

from collections import defaultdict

from anden.operators.network import earliest_arrivals, plan_vehicle_blocks
from anden.plans import timetable

CALLS = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string"
TRIPS = "feed_id string, trip_id string, service_id string"


def seconds(text):
    return None if text is None else sum(int(x) * k for x, k in zip(text.split(":"), (3600, 60, 1)))


def networks(stop_times, trips):
    """{network: {trip: [(sequence, stop, arrival, departure)]}}"""
    rows = defaultdict(list)
    for r in stop_times.collect():
        rows[r.feed_id, r.trip_id].append((r.stop_sequence, r.stop_id, seconds(r.arrival_time), seconds(r.departure_time)))
    out = defaultdict(dict)
    for feed, trip, service in {(r.feed_id, r.trip_id, r.service_id) for r in trips.collect()}:
        if (feed, trip) in rows:
            out[feed, service][trip] = sorted(rows[feed, trip], key=lambda c: c[0])
    return out


def plain_arrivals(stop_times, trips):
    found = {}
    for network, runs in networks(stop_times, trips).items():
        calls = defaultdict(int)
        for run in runs.values():
            for _, stop, _, _ in run:
                calls[stop] += stop is not None
        best = {min((-n, s) for s, n in calls.items() if s is not None)[1]: (8 * 3600, 0)}
        while True:
            new = dict(best)
            for run in runs.values():
                for q, stop, _, left in run:
                    if stop not in best or left is None or left < best[stop][0]:
                        continue
                    for later, to, reached, _ in run:
                        if later > q and to is not None and reached is not None and reached >= left:
                            new[to] = min(new.get(to, (1e9, 0)), (reached, best[stop][1] + 1))
            if new == best:
                break
            best = new
        found |= {(*network, s): (f"{t // 3600:02d}:{t // 60 % 60:02d}:{t % 60:02d}", n) for s, (t, n) in best.items()}
    return found


def plain_blocks(stop_times, trips):
    found = {}
    for network, runs in networks(stop_times, trips).items():
        ends, starts = defaultdict(list), []
        for trip, run in runs.items():
            (_, a, _, start), (_, b, end, _) = run[0], run[-1]
            if None not in (a, b, start, end) and end > start:
                starts.append((start, trip, a))
                ends[b].append((end, trip))
        waiting = {stop: sorted(trips) for stop, trips in ends.items()}
        for start, trip, stop in sorted(starts):
            queue = waiting.get(stop, [])
            last = queue.pop(0)[1] if queue and queue[0][0] <= start else None
            block, number = found.get((*network, last), (trip, 0))
            found[(*network, trip)] = (block, number + 1)
    return found


def test_tables_match_plain_versions(spark, odd_dir):
    read = lambda name: spark.read.parquet(f"{odd_dir}/{name}.parquet")
    stop_times = timetable.build_timetable(spark, odd_dir)
    trips = timetable.publish_trips(spark, odd_dir)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in earliest_arrivals(stop_times, trips).collect()} == plain_arrivals(stop_times, trips)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in plan_vehicle_blocks(stop_times, trips).collect()} == plain_blocks(stop_times, trips)


def test_changes_past_midnight_and_faulty_times(spark):
    run = lambda trip, *calls: [("f", trip, q + 1, stop, a, d) for q, (stop, a, d) in enumerate(calls)]
    times = (run("slow", ("A", "08:00:00", "08:00:00"), ("B", "09:00:00", "09:00:00"), ("C", "23:50:00", "23:50:00"))
             + run("hop1", ("A", "08:10:00", "08:10:00"), ("D", "08:30:00", "08:30:00")) + run("hop2", ("D", "08:30:00", "08:30:00"), ("B", "09:00:00", None))
             + run("night", ("C", "24:10:00", "24:10:00"), ("E", "25:00:00", "25:00:00")) + run("early", ("A", "07:59:59", "07:59:59"), ("X", "08:30:00", "08:30:00"))
             + run("back", ("A", "12:00:00", "12:00:00"), ("F", "11:00:00", "08:05:00"), ("G", "11:30:00", "11:30:00")) + run("lost", ("A", None, None), ("Y", "10:00:00", None)))
    trips = [("f", t, "WK") for t in ("slow", "hop1", "hop2", "night", "early", "back", "lost", "slow")] + [("f", "slow", "SAT"), ("g", "slow", "WK")]
    frames = spark.createDataFrame(times, CALLS), spark.createDataFrame(trips, TRIPS)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in earliest_arrivals(*frames).collect()}
    assert got == {("WK", "A"): ("08:00:00", 0), ("WK", "B"): ("09:00:00", 1), ("WK", "C"): ("23:50:00", 1), ("WK", "D"): ("08:30:00", 1), ("WK", "E"): ("25:00:00", 2),
                   ("SAT", "A"): ("08:00:00", 0), ("SAT", "B"): ("09:00:00", 1), ("SAT", "C"): ("23:50:00", 1)}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in plan_vehicle_blocks(*frames).collect()} == plain_blocks(*frames)


def test_vehicles_wait_in_line(spark):
    leg = lambda trip, a, start, b, end: [("f", trip, 1, a, start, start), ("f", trip, 5, b, end, end)]
    times = (leg("a", "N", "06:00:00", "S", "07:00:00") + leg("b", "N", "06:05:00", "S", "06:50:00") + leg("c", "S", "07:00:00", "N", "08:00:00")
             + leg("d", "S", "07:00:00", "N", "08:00:00") + leg("e", "S", "07:00:00", "N", "08:00:00") + leg("f", "N", "08:00:00", "N", "08:30:00")
             + leg("g", "N", "08:30:00", "S", "09:00:00") + leg("still", "N", "09:00:00", "N", "09:00:00"))
    trips = spark.createDataFrame([("f", r[1], "WK") for r in times], TRIPS)
    got = {r.trip_id: (r.block_id, r.trip_number) for r in plan_vehicle_blocks(spark.createDataFrame(times, CALLS), trips).collect()}
    assert got == {"a": ("a", 1), "b": ("b", 1), "c": ("b", 2), "d": ("a", 2), "e": ("e", 1), "f": ("b", 3), "g": ("a", 3)}
