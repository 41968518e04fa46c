"""Tracked journeys against plain step-by-step versions that know no grid and no cuts."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from anden.functions.geo import EARTH_RADIUS_M as R
from anden.operators.common import grouped_median
from anden.operators.tracks import match_vehicle_paths, matched_tracks, observed_stop_times
from anden.plans import shapes as shape_jobs
from anden.plans import tracks as jobs

usable = lambda lat, lon: lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180 and (lat, lon) != (0, 0)


def great_circle(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(h))


def lines(shapes):
    points = defaultdict(list)
    for r in shapes:
        points[r["feed_id"], r["shape_id"]].append((r["shape_pt_sequence"], (r["shape_pt_lat"], r["shape_pt_lon"])))
    return {k: [p for _, p in sorted(v)] for k, v in points.items() if len({s for s, _ in v}) == len(v)}


def places(at, line):
    """(offset, distance from the start) of the nearest place of every segment within 50 m."""
    found, start = set(), 0.0
    for a, b in zip(line, line[1:]):
        if None in a + b:
            continue
        flat = lambda p: (R * math.cos(math.radians(at[0])) * math.radians(p[1] - at[1]), R * math.radians(p[0] - at[0]))
        (x1, y1), (x2, y2) = flat(a), flat(b)
        dx, dy = x2 - x1, y2 - y1
        share = min(1, max(0, -(x1 * dx + y1 * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        offset = round(math.hypot(x1 + share * dx, y1 + share * dy), 3)
        if offset <= 50:
            found.add((offset, round(start + share * great_circle(a, b), 3)))
        start += great_circle(a, b)
    return found


def plain_matches(tracks, line_of):
    traces = defaultdict(dict)
    for r in tracks:
        if usable(r["lat"], r["lon"]):
            trace, at = traces[r["feed_id"], r["run_id"], r["shape_id"]], (r["lat"], r["lon"])
            trace[r["observed_at"]] = min(at, trace.get(r["observed_at"], at))
    out = {}
    for trace, seen in traces.items():
        paths, last = None, None
        for moment, at in sorted(seen.items()):
            options = places(at, line_of.get((trace[0], trace[2]), []))
            if not options:
                continue
            grown = []
            for offset, dist in options:
                if paths is None:
                    grown.append((round(offset**2 / 200, 9), (dist, ()), (moment, dist, offset, None)))
                    continue
                driven = great_circle(last, at)
                grown.append(min((round(cost + offset**2 / 200 + abs(dist - back[0] - driven) / 30, 9), (dist, back), (moment, dist, offset, step))
                                 for cost, back, step in paths))
            paths, last = grown, at
        step = min(paths)[2] if paths else None
        while step:
            out[trace], step = [step[:3], *out.get(trace, [])], step[3]
    return out


def plain_passings(matches, stops, line_of):
    passed = {}
    for s in {(r["feed_id"], r["shape_id"], r["stop_sequence"], r["stop_id"], r["stop_lat"], r["stop_lon"]) for r in stops}:
        near = places(s[4:], line_of.get(s[:2], [])) if usable(*s[4:]) else None
        for trace, steps in matches.items() if near else ():
            if (trace[0], trace[2]) != s[:2]:
                continue
            at = min(near)[1]
            for (t1, d1, _), (t2, d2, _) in zip(steps, steps[1:]):
                if min(d1, d2) <= at <= max(d1, d2):
                    moment = t1.timestamp() + ((at - d1) / (d2 - d1) if d1 != d2 else 0) * (t2 - t1).total_seconds()
                    key = (*trace, s[2], s[3])
                    passed[key] = min(moment, passed.get(key, moment))
                    break
    return passed


def check(matched, shapes, tracks, stops):
    line_of = lines([r.asDict() for r in shapes.collect()])
    expected = plain_matches([r.asDict() for r in tracks.collect()], line_of)
    got = defaultdict(list)
    for r in match_vehicle_paths(matched).orderBy("observed_at").collect():
        got[r.feed_id, r.run_id, r.shape_id].append((r.observed_at, r.dist_m, r.offset_m))
    assert got.keys() == expected.keys()
    for trace, steps in expected.items():
        assert [s[0] for s in got[trace]] == [s[0] for s in steps]
        assert all(abs(a - b) < 0.0021 for x, y in zip(got[trace], steps) for a, b in zip(x[1:], y[1:])), trace
    passed = {tuple(r)[:5]: r[5] for r in observed_stop_times(matched, stops, shapes).collect()}
    wanted = plain_passings(expected, [r.asDict() for r in stops.collect()], line_of)
    assert passed.keys() == wanted.keys() and all(abs(passed[k] - wanted[k]) < 0.01 for k in wanted)
    return expected, passed


@pytest.mark.parametrize("folder", ["odd_dir"])
def test_tables_match_a_plain_version(spark, request, folder):
    tables = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    shapes, tracks = shape_jobs.build_shapes(spark, tables), read("vehicle_tracks")
    _, passed = check(matched_tracks(tracks, shapes), shapes, tracks, read("shape_stops"))
    following = defaultdict(list)
    for r in read("shape_stops").select("feed_id", "shape_id", "stop_sequence").distinct().orderBy("stop_sequence").collect():
        following[r.feed_id, r.shape_id].append(r.stop_sequence)
    rides = defaultdict(list)
    for (feed, run, shape, sequence, stop), left in passed.items():
        later = [q for q in following[feed, shape] if q > sequence][:1]
        for key, reached in passed.items():
            if key[:3] == (feed, run, shape) and [key[3]] == later and reached > left:
                rides[feed, shape, sequence, stop, key[3], key[4]].append(reached - left)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.measure_travel_times(spark, tables).collect()}
    assert got == {k: (len(v), pytest.approx(median(v)), pytest.approx(max(v))) for k, v in rides.items()}


def test_there_and_back_and_round_again(spark):
    """A made-up route that runs along a street, back on it, and twice around a block."""
    step = 0.0009
    corners = [(0, 0), (0, 5), (0, 0), (0, 5), (3, 5), (3, 8), (0, 8), (0, 5), (3, 5), (3, 8), (0, 8), (0, 5), (0, 12)]
    line = [(43 + step * y, -3 + step * x) for y, x in corners]
    shapes = spark.createDataFrame([("f", s, lat, lon, k + 1, 0) for s in ("a", "twice") for k, (lat, lon) in enumerate(line)] + [("f", "twice", 43.0, -3.0, 1, 0)],
                                   "feed_id string, shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int, shape_dist_traveled int")
    rng, start, rows = random.Random(4), datetime(2026, 3, 2, 7, tzinfo=timezone.utc), []
    for run in range(6):
        k, moment = rng.choice([0, 2, 5]), start + timedelta(hours=run)
        for a, b in list(zip(line, line[1:]))[k:]:
            for share in (0.1, 0.45, 0.8):
                moment += timedelta(seconds=rng.choice([20, 20, 900]))
                if rng.random() < 0.8:
                    rows.append(("f", run, rng.choice(["a", "a", "twice"]) if run == 5 else "a", moment.replace(tzinfo=None),
                                 a[0] + share * (b[0] - a[0]) + rng.gauss(0, 1e-4), a[1] + share * (b[1] - a[1]) + rng.gauss(0, 1e-4)))
    rows += rows[:9] + [("f", 1, "a", start.replace(tzinfo=None), 0.0, 0.0), ("f", 1, "a", start.replace(tzinfo=None), None, 1.0), ("f", 77, "none", start.replace(tzinfo=None), 43.0, -3.0)]
    tracks = spark.createDataFrame(rows, "feed_id string, run_id long, shape_id string, observed_at timestamp, lat double, lon double")
    stops = spark.createDataFrame([("f", "a", 1, "s", 43.0, -3.0 + 2 * step), ("f", "a", 1, "s", 43.0002, -3.0 + 4 * step), ("f", "a", 2, "t", 43 + 3 * step, -3.0 + 6 * step),
                                   ("f", "a", 3, "u", 43.0, -3.0 + 11 * step), ("f", "a", 4, "far", 44.0, -3.0), ("f", "a", 5, "null", None, None)],
                                  "feed_id string, shape_id string, stop_sequence int, stop_id string, stop_lat double, stop_lon double")
    for piece_seconds in (1, 10**6):
        expected, passed = check(matched_tracks(tracks, shapes, piece_seconds), shapes, tracks, stops)
    assert {t[2] for t in expected} == {"a"} and len(passed) == 6
    assert match_vehicle_paths(matched_tracks(tracks.limit(0), shapes)).count() == 0


def test_median_of_large_and_small_groups(spark):
    rng = random.Random(3)
    groups = {"one": [4.5], "two": [1.0, 9.0], "even": [1.2, 1.4, 1.4, 1.9], "many": [rng.choice([7.25, rng.random() * 30]) for _ in range(501)]}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "name string, seconds double")
    got = {r["name"]: (r.n, r["median"], r.largest) for r in grouped_median(rows, ["name"], "seconds").collect()}
    assert got == {k: (len(v), pytest.approx(median(v)), max(v)) for k, v in groups.items()}
