from pyspark.sql import functions as F

from anden.functions.text import like_ascii_ci
from anden.operators import rules as rl
from anden.operators import timetable as tt
from anden.plans.timetable import expanded_rows, published_trips, timetable, timetable_reference
from tests import helpers as h

OFFSETS = ["00:01:00", "00:05:00", "00:05:00", "00:05:00", "00:20:00"]


def _pattern(spark):
    return h.patterns(spark, [("f", "P", i + 1, f"S{i + 1}", o) for i, o in enumerate(OFFSETS)])


def _arrivals(df, trip):
    rows = df.where(F.col("trip_id") == trip).orderBy("stop_sequence").collect()
    return [r.arrival_time for r in rows], [r.departure_time for r in rows]


def test_first_offset_repaired_and_flagged(spark):
    rows = tt.zero_first_offset(_pattern(spark)).orderBy("stop_sequence").collect()
    assert [r.offset_s for r in rows] == [0, 300, 300, 300, 1200]
    assert [r.repaired for r in rows] == [True, False, False, False, False]


def test_expansion_and_progressive_ties(spark):
    seeds = h.seeds(spark, [("f", "T08", "08:00:00", "08:00:00", "S1", 1, "Centro", "P"),
                            ("f", "T23", "23:50:00", "23:50:00", "S1", 1, None, "P"),
                            ("f", "T00", "00:30:00", "00:30:00", "S1", 1, None, "P"),
                            ("f", "TX", "09:00:00", "09:00:00", "S9", 1, None, "UNKNOWN")])
    board = tt.publish_stop_times(tt.spread_tied_times(expanded_rows(seeds, _pattern(spark))))
    assert _arrivals(board, "T08")[0] == ["08:00:00", "08:05:00", "08:05:19", "08:05:38", "08:20:00"]
    assert _arrivals(board, "T23")[0] == ["23:50:00", "23:55:00", "23:55:19", "23:55:38", "24:10:00"]
    assert _arrivals(board, "T00")[0] == ["00:30:00", "00:35:00", "00:35:19", "00:35:38", "00:50:00"]
    assert _arrivals(board, "TX")[0] == ["09:00:00"]
    heads = board.where(F.col("trip_id") == "T08").orderBy("stop_sequence").select("stop_headsign").collect()
    assert [r[0] for r in heads] == ["Centro", None, None, None, None]


def test_single_seeds_expand_like_any_others(spark):
    seeds = h.seeds(spark, [("f", "T08", "08:00:00", "08:00:00", "S1", 1, "Centro", "P"),
                            ("f", "T09", "09:00:00", "09:00:00", "S3", 3, None, "P"),
                            ("f", "T10", "8:5", None, "S2", 2, None, "P"),
                            ("f", "T11", "08:00:00", None, "S1", 1, None, "P"),
                            ("f", None, "08:00:00", "08:00:00", "S1", 1, None, "P"),
                            ("f", None, "08:00:00", "08:00:00", "S1", 1, None, "P")])
    again = h.patterns(spark, [("f", "P", 2, "S2", "00:09:00")])  # a stop with two offsets
    offsets = tt.zero_first_offset(_pattern(spark).unionByName(again))
    single, all_rows = (sorted(map(repr, f(seeds, offsets).collect())) for f in (tt.expand_single_seeds, tt.expand_stop_times))
    assert single == all_rows and len(single) == len(set(single))


def test_flat_ties(spark):
    seeds = h.seeds(spark, [("f", "T08", "08:00:00", "08:00:00", "S1", 1, None, "P")])
    board = tt.publish_stop_times(tt.spread_tied_times(expanded_rows(seeds, _pattern(spark)), mode="flat"))
    assert _arrivals(board, "T08")[0] == ["08:00:00", "08:05:00", "08:05:19", "08:05:19", "08:20:00"]


def test_duplicate_seeds_reported_and_left_out(spark):
    seeds = h.seeds(spark, [("f", "T1", "08:00:00", "08:00:00", "S1", 1, None, "P"),
                            ("f", "T1", "09:00:00", "09:00:00", "S1", 1, None, "P"),
                            ("g", "T1", "09:00:00", "09:00:00", "S1", 1, None, "P")])
    assert [(r.feed_id, r.trip_id, r.n) for r in tt.duplicate_seeds(seeds).collect()] == [("f", "T1", 2)]
    pats = h.patterns(spark, [(f, "P", 1, "S1", "00:00:00") for f in ("f", "g")])
    out = timetable(seeds, pats, h.rules(spark, [])).collect()
    assert {(r.feed_id, r.trip_id) for r in out} == {("g", "T1")}


def _clock_rows(spark, rows):
    schema = "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_s int, departure_s int"
    return spark.createDataFrame(rows, schema)


def test_roll_past_midnight(spark):
    def hms(t):
        return int(t[:2]) * 3600 + int(t[3:5]) * 60 + int(t[6:])

    cases = [("23:50:00", "00:10:00", "00:11:00", "24:10:00", "24:11:00"),
             ("00:30:00", "00:50:00", "00:50:00", "00:50:00", "00:50:00"),
             ("23:50:00", "05:59:59", "05:59:59", "29:59:59", "29:59:59"),
             ("23:50:00", "06:00:00", "06:00:00", "06:00:00", "06:00:00"),
             ("23:50:00", "23:59:30", "00:00:10", "23:59:30", "24:00:10")]
    rows = []
    for i, (first, arr, dep, _, _) in enumerate(cases):
        rows += [("f", f"T{i}", 1, "A", hms(first), hms(first)), ("f", f"T{i}", 2, "B", hms(arr), hms(dep))]
    out = tt.publish_stop_times(tt.roll_past_midnight(_clock_rows(spark, rows)).withColumn("stop_headsign", F.lit(None))
                                .withColumn("pickup_type", F.lit(None)).withColumn("drop_off_type", F.lit(None)))
    got = {r.trip_id: (r.arrival_time, r.departure_time) for r in out.where("stop_sequence = 2").collect()}
    for i, case in enumerate(cases):
        assert got[f"T{i}"] == case[3:], case


def _trip_rows(spark, trip="R1-WK-0800"):
    schema = ("feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_s int, departure_s int, "
              "stop_headsign string, pickup_type string, drop_off_type string, pattern_id string, is_seed boolean")
    return spark.createDataFrame(
        [("f", trip, i, f"S{i}", 28800 + 60 * i, 28800 + 60 * i, None, None, None, "P", i == 1) for i in range(1, 9)]
        + [("g", trip, 1, "S1", 0, 0, None, None, None, "P", True)], schema)


def _stops(df, feed="f"):
    return [(r.stop_id, r.stop_sequence) for r in df.where(F.col("feed_id") == feed).orderBy("stop_sequence").collect()]


def test_rules_stop_level(spark):
    rows = _trip_rows(spark)
    truncate = h.rules(spark, [(1, "f", "truncate", "R1-WK-0800", 5, None, None, None, None, None)])
    assert _stops(rl.truncate_trips(rows, truncate)) == [(f"S{i}", i) for i in range(1, 6)]
    assert _stops(rl.truncate_trips(rows, truncate), "g") == [("S1", 1)]
    skip = h.rules(spark, [(1, "f", "skip", "R1-WK-0800", None, 3, 4, None, None, None)])
    assert _stops(rl.renumber_stops(rl.skip_stops(rows, skip))) == [
        ("S1", 1), ("S2", 2), ("S5", 3), ("S6", 4), ("S7", 5), ("S8", 6)]
    mixed = h.rules(spark, [(1, "f", "skip", "R1-WK-0800", None, 2, 3, None, None, None),
                            (2, "f", "skip", "R1-WK-0800", None, 6, None, None, None, None),
                            (3, "f", "renumber", "R1-WK-0800", None, None, None, 7, 2, None),
                            (4, "f", "renumber", "R1-WK-0800", None, None, None, 8, 3, None)])
    edited = rl.renumber_stops(rl.skip_stops(rows, mixed), mixed)
    assert _stops(edited) == [("S1", 1), ("S7", 2), ("S8", 3), ("S4", 4), ("S5", 5)]


def test_rules_trip_level(spark):
    trips = h.trips(spark, [("f", "R1-WK-0800", "Old"), ("f", "R2-WK-0800", "Keep"), ("g", "R1-WK-0800", "Other")])
    rules = h.rules(spark, [
        (1, "f", "drop_like", "r1%0800", None, None, None, None, None, None),
        (2, "f", "headsign", "R2-WK-0800", None, None, None, None, None, "Peña → Río"),
        (3, "f", "drop_like", "r1%0800", None, None, None, None, None, None),
        (4, "f", "drop", "NOPE", None, None, None, None, None, None),
        (5, "f", "headsign", "R2-WK-0800", None, None, None, None, None, "Otra"),
    ])
    out = {(r.feed_id, r.trip_id): r.trip_headsign for r in published_trips(trips, rules).collect()}
    assert out == {("f", "R2-WK-0800"): "Otra", ("g", "R1-WK-0800"): "Other"}
    checks = {(r.rule_id, r.problem) for r in rl.timetable_rule_check(rules, trips).collect()}
    assert checks == {(3, "repeated"), (4, "unmatched"), (2, "conflicting"), (5, "conflicting")}
    rows = _trip_rows(spark)
    assert rl.drop_trip_stop_times(rows, rules).where("feed_id = 'f'").count() == 0
    assert rl.drop_trip_stop_times(rows, rules).where("feed_id = 'g'").count() == 1


def test_like_patterns_with_and_without_a_literal_start(spark):
    trips = h.trips(spark, [("f", "L1-A", None), ("f", "l2-B", None), ("f", "N1-A", None), ("g", "L1-A", None)])
    pats = h.rules(spark, [(i, "f", "drop_like", p, None, None, None, None, None, None) for i, p in enumerate(["l1%", "%-a", "_2%", "x%", ""])])
    assert sorted(tuple(r) for r in rl.like_matches(trips, pats).collect()) == [
        ("f", "L1-A", "%-a"), ("f", "L1-A", "l1%"), ("f", "N1-A", "%-a"), ("f", "l2-B", "_2%")]


def test_reference_timetable_keeps_multi_seed_trips(spark):
    seeds = h.seeds(spark, [("f", "T1", "23:50:00", "23:50:00", "S1", 1, None, "P"),
                            ("f", "T1", "23:55:00", "23:55:00", "S1", 1, None, "P")])
    pats = h.patterns(spark, [("f", "P", 1, "S1", "00:00:00"), ("f", "P", 2, "S2", "00:20:00")])
    out = timetable_reference(seeds, pats, h.rules(spark, [])).collect()
    assert sorted((r.stop_sequence, r.arrival_time) for r in out) == [
        (1, "23:50:00"), (1, "23:55:00"), (2, "24:10:00"), (2, "24:15:00")]


def test_trip_patterns_match_as_like_wherever_their_wildcards_stand(spark):
    ids = ["3-LAB-0837-10", "3-lab-0837-1", "13-LAB-0837-10", "", "a", "aa", "aXa", "Ñb", "ñb", "x_y%z\\"]
    refs = ["%-lab-08__-1_", "3%10", "3-LAB-0837-10", "%", "", "_", "__", "a%a", "a_a", "%a%", "ñ%", "%_b", "%\\", "%y%%z_", "%_3_%-%"]
    trips = h.trips(spark, [("f", t, None) for t in ids] + [("g", "a", None)])
    patterns = spark.createDataFrame([("f", p) for p in refs], "feed_id string, trip_ref string")
    plain = trips.join(patterns, "feed_id").where(like_ascii_ci(F.col("trip_id"), F.col("trip_ref")))
    matches = sorted(tuple(r) for r in rl.like_matches(trips, patterns).collect())
    assert matches == sorted(tuple(r) for r in plain.select("feed_id", "trip_id", "trip_ref").collect())
    assert ("f", "3-LAB-0837-10", "%-lab-08__-1_") in matches and ("f", "3-lab-0837-1", "%-lab-08__-1_") not in matches
