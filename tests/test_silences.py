"""Silent vehicles: the stream, stopped and restarted, against a plain walk through every vehicle's observations."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from anden.operators.silence import silent_vehicles
from anden.streaming.silences import read_silences, stream_silent_vehicles

POSITIONS = "feed_id string, snapshot_ts timestamp, vehicle_id long, observed_at string, lat double, lon double, duty_id string"
START, HALF_HOUR = datetime(2026, 3, 2), timedelta(minutes=30)


def expected(rows):
    seen, clock = defaultdict(set), {}
    for feed, snapshot, vehicle, observed, lat, _, _ in rows:
        clock[feed] = max(snapshot, clock.get(feed, snapshot))
        if observed != "N/D" and lat is not None:
            seen[feed, vehicle].add(datetime.fromisoformat(observed))
    out = set()
    for (feed, vehicle), moments in seen.items():
        moments = sorted(moments)
        for a, b in zip(moments, [*moments[1:], None]):
            if (b or clock[feed]) - a > HALF_HOUR:
                out.add((feed, vehicle, a, a + HALF_HOUR, b))
    return out


def row(feed, minute, vehicle, observed=None, lat=43.0):
    return feed, START + timedelta(minutes=minute), vehicle, observed or (START + timedelta(minutes=minute)).isoformat(), lat, -3.0, "7"


def test_stream_equals_a_plain_walk(spark, tmp_path):
    """Made-up positions in any order: late ones, rejected ones, gaps of exactly half an hour, and a vehicle that is never heard again."""
    rng = random.Random(9)
    rows = [row(rng.choice("fg"), minute, rng.randrange(6)) for minute in range(0, 3000, 7) if minute % 600 < 400]
    rows += [row("f", m, 77) for m in (0, 30, 61)] + [row("f", 5000, 1, "N/D"), row("g", 4000, 2, lat=None)]
    rows += rows[:30]
    rng.shuffle(rows)
    landed, out, seen = str(tmp_path / "landed"), str(tmp_path / "out"), []
    for part in range(5):
        seen += rows[part::5]
        spark.createDataFrame(rows[part::5], POSITIONS).coalesce(1).write.mode("append").parquet(landed)
        query = stream_silent_vehicles(spark, landed, spark.read.parquet(landed).schema, out, str(tmp_path / "checkpoint"), max_files_per_trigger=1)
        query.awaitTermination()
        assert {tuple(r) for r in read_silences(spark, out).collect()} == expected(seen)
    assert {tuple(r) for r in silent_vehicles(spark.createDataFrame(rows, POSITIONS)).collect()} == expected(rows)
    alerts = spark.read.parquet(f"{out}/alerts")
    kept = defaultdict(dict)
    for r in alerts.orderBy("batch_id", (alerts.change == "withdrawn").desc()).collect():
        kept[r.feed_id, r.vehicle_id, r.last_seen] = r
    standing = {tuple(r)[:5] for r in kept.values() if r.change != "withdrawn"}
    assert standing == expected(rows)


def test_alert_needs_no_new_position_of_its_vehicle(spark, tmp_path):
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    changes = []
    for batch in ([row("f", 0, 1), row("f", 0, 2)], [row("f", 20, 2)], [row("f", 31, 2)], [row("f", 40, 1)], [row("f", 41, 1, (START + timedelta(minutes=12)).isoformat())]):
        spark.createDataFrame(batch, POSITIONS).coalesce(1).write.mode("append").parquet(landed)
        stream_silent_vehicles(spark, landed, spark.read.parquet(landed).schema, out, str(tmp_path / "checkpoint")).awaitTermination()
        newest = spark.read.parquet(f"{out}/alerts")
        changes.append([(r.vehicle_id, r.change) for r in newest.where(f"batch_id = {len(changes)}").collect()])
    assert changes == [[], [], [(1, "open")], [(1, "closed")], [(1, "withdrawn")]]
