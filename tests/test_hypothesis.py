"""Generated inputs for the scalar functions, checked against plain Python."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from anden.functions.instants import epoch_seconds, parse_instant
from anden.functions.times import format_service_time, parse_service_time


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=400 * 3600), min_size=1, max_size=50))
def test_service_time_round_trip(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s int")
    rows = df.select("s", format_service_time("s").alias("t")).select(
        "s", "t", parse_service_time("t").alias("back")).collect()
    for r in rows:
        h, rest = divmod(r.s, 3600)
        assert r.t == f"{h:02d}:{rest // 60:02d}:{rest % 60:02d}"
        assert r.back == r.s


@settings(max_examples=15, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31)),
                min_size=1, max_size=30),
       st.integers(min_value=-12, max_value=14))
def test_instant_forms_agree(spark, instants, offset_h):
    texts = []
    for t in instants:
        t = t.replace(microsecond=(t.microsecond // 1000) * 1000)
        shifted = t + dt.timedelta(hours=offset_h)
        sign = "+" if offset_h >= 0 else "-"
        texts.append((t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", t.strftime("%Y-%m-%d %H:%M:%S"),
                      shifted.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(offset_h):02d}:00",
                      int(t.replace(tzinfo=dt.timezone.utc).timestamp())))
    df = spark.createDataFrame(texts, "iso string, naive string, offset string, want long")
    rows = df.select(epoch_seconds(parse_instant("iso")).alias("a"), epoch_seconds(parse_instant("naive")).alias("b"),
                     epoch_seconds(parse_instant("offset")).alias("c"), "want", "offset").collect()
    for r in rows:
        assert r.a == r.want and r.b == r.want
        assert r.c == (r.want if r.offset[19] == "+" else None)
