
from anden.functions.geo import haversine_m, mercator_swapped_m
from anden.functions.instants import epoch_seconds, parse_instant, second_of_day, service_date, weekday, yyyymmdd
from anden.functions.text import like_ascii_ci, plain_decimal
from anden.functions.times import format_service_time, parse_service_time


def _one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_parse_service_time(spark):
    cases = {"08:05:00": 29100, " 25:50:00": 93000, "100:00:01": 360001, "8:05": None, "08:60:00": None,
             "N/D": None, None: None, "\t07:00:00\r\n": 25200, "7:30:00": 27000, "": None}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select("v", parse_service_time("v").alias("s")).collect()
    assert {r.v: r.s for r in rows} == cases


def test_format_service_time(spark):
    rows = spark.createDataFrame([(0,), (87000,), (None,), (360001,)], "v int") \
        .select("v", format_service_time("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == {0: "00:00:00", 87000: "24:10:00", None: None, 360001: "100:00:01"}


def test_parse_instant_forms(spark):
    values = ["2024-01-08T08:40:00.9Z", "2024-01-08T08:40:00Z", "2024-01-08 08:40:00", "2024-01-08T09:40:00+01:00",
              "2024-01-08T08:40:00", "2024-02-30T08:00:00Z", "0000-00-00T00:00:00Z", "N/D", None, "2024-01-08T08:40"]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", epoch_seconds(parse_instant("v")).alias("e"))
    got = {r.v: r.e for r in df.collect()}
    assert got["2024-01-08T08:40:00.9Z"] == 1704703200
    assert got["2024-01-08T08:40:00Z"] == 1704703200
    assert got["2024-01-08 08:40:00"] == 1704703200
    assert got["2024-01-08T09:40:00+01:00"] == 1704703200
    assert got["2024-01-08T08:40:00"] == 1704703200
    for bad in ("2024-02-30T08:00:00Z", "0000-00-00T00:00:00Z", "N/D", None, "2024-01-08T08:40"):
        assert got[bad] is None


def test_calendar_fields(spark):
    df = spark.createDataFrame([("2024-01-07T00:20:00Z",), ("2024-01-08T05:59:59Z",), ("2024-01-08T06:00:00Z",)], "v string")
    ts = parse_instant("v")
    rows = df.select("v", weekday(ts).alias("wd"), second_of_day(ts).alias("sod"),
                     yyyymmdd(service_date(ts)).alias("d")).collect()
    got = {r.v: (r.wd, r.sod, r.d) for r in rows}
    assert got["2024-01-07T00:20:00Z"] == (0, 1200, "20240106")
    assert got["2024-01-08T05:59:59Z"] == (1, 21599, "20240107")
    assert got["2024-01-08T06:00:00Z"] == (1, 21600, "20240108")


def test_like_is_ascii_case_insensitive_without_escape(spark):
    df = spark.createDataFrame(
        [("R1-WK-0800", "r1%0800", True), ("R1-WK-0801", "r1%0800", False), ("ÁB-1", "áb%", False),
         ("ab-1", "AB_1", True), ("a\\b", "a\\b", True), ("a_b", "a\\_b", False)],
        "t string, p string, want boolean")
    for r in df.select(like_ascii_ci("t", "p").alias("got"), "want").collect():
        assert r.got == r.want


def test_distances(spark):
    df = spark.createDataFrame([(43.46, -3.80, 43.46, -3.79)], "a double, b double, c double, d double")
    r = df.select(haversine_m("a", "b", "c", "d").alias("h"), mercator_swapped_m("a", "b", "c", "d").alias("m")).first()
    assert 806 < r.h < 807.5
    assert 1115 < r.m < 1116


def test_line_merge_drops_repeated_joints(spark):
    from anden.functions.geo import line_merge

    df = spark.createDataFrame([([[(0.0, 0.0), (1.0, 0.0)], [(1.0, 0.0), (2.0, 0.0)], [(5.0, 5.0), (6.0, 6.0)]],)],
                               "parts array<array<struct<lon:double,lat:double>>>")
    merged = df.select(line_merge("parts").alias("m")).first().m
    assert [(p.lon, p.lat) for p in merged] == [(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (5.0, 5.0), (6.0, 6.0)]


def test_dedupe_keep_first(spark):
    from anden.operators.common import dedupe_keep_first

    df = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y"), ("a", 1, "z"), ("b", 5, None)], "k string, v int, w string")
    got = {(r.k, r.v, r.w) for r in dedupe_keep_first(df, ["k"], ["v"]).collect()}
    assert got == {("a", 1, "y"), ("b", 5, None)}


def test_calendar_fields_in_a_time_zone(spark):
    df = spark.createDataFrame([("2024-01-07T23:30:00Z",)], "v string")
    ts = parse_instant("v")
    r = df.select(weekday(ts, "Europe/Madrid").alias("wd"), second_of_day(ts, "Europe/Madrid").alias("sod"),
                  yyyymmdd(service_date(ts, tz="Europe/Madrid")).alias("d"), weekday(ts).alias("utc_wd")).first()
    assert (r.wd, r.sod, r.d, r.utc_wd) == (1, 1800, "20240107", 0)


def test_plain_decimals_read_back(spark):
    values = {0.0005: "0.0005", -0.00012345: "-0.00012345", 43.25: "43.25", 0.0: "0.0", 12345678.9: "12345678.9", -1e7: "-10000000.0", 1.5e-7: "0.00000015", None: None}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == values and all(r.t is None or float(r.t) == r.v for r in rows)
