import csv
import io
import os
import zipfile

import pandas as pd
from pyspark.sql import functions as F

from anden.plans import static_feed
from anden.plans.editions import publish_edition
from anden.session import work_dir
from anden.sinks import feed_files as ff
from anden.sources.feed_csv import read_feed_table
from anden.tables import read_table


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_static_feed_written_zipped_and_counted(spark, small_dir):
    out = work_dir(spark, "test_static_feed")
    manifest = {(r.feed_id, r.member): r.n_rows for r in static_feed.build_static_feed(spark, small_dir, out, validate=True).collect()}
    build = static_feed.FeedBuild(spark, small_dir)
    feeds = {r.feed_id for r in build.feeds().collect()}
    assert {f for f, _ in manifest} == feeds
    assert {m for _, m in manifest} == {"shapes.txt", "stop_times.txt", "stops.txt", "trips.txt"}
    counts = {(r.feed_id, r.member): r.n for r in build.stop_times.groupBy("feed_id").count()
              .select("feed_id", F.lit("stop_times.txt").alias("member"), F.col("count").alias("n")).collect()}
    for key, n in counts.items():
        assert manifest[key] == n
    packages = spark.read.parquet(f"{out}/reports/packages").collect()
    assert {p.feed_id for p in packages} == feeds
    lines = build.lines().select("feed_id", "file_name", "line", "_k0", "_k1", "_k2")
    for p in packages:
        assert p.members == ["shapes.txt", "stop_times.txt", "stops.txt", "trips.txt"]
        with zipfile.ZipFile(_local(p.path)) as zf:
            text = zf.read("stop_times.txt").decode("utf-8")
            want = [r.line for r in lines.where((F.col("feed_id") == p.feed_id) & (F.col("file_name") == "stop_times.txt"))
                    .orderBy("_k0", "_k1", "_k2", "line").collect()]
            assert text == "\n".join(want)
            rows = list(csv.reader(io.StringIO(zf.read("trips.txt").decode("utf-8"))))
            assert rows[0] == ff.FILE_COLUMNS["trips.txt"]
    assert spark.read.parquet(f"{out}/reports/validation").count() > 0
    assert spark.read.parquet(f"{out}/reports/duplicate_seeds").columns == ["feed_id", "trip_id", "n"]


def test_csv_quoting_round_trip(spark):
    # Made-up headsigns exercising commas, quotes, line breaks, accents and spaces.
    texts = ['Peña, "Río"', "line\nbreak", "  spaces  ", "", None, "Camino ⇄ Río"]
    trips = spark.createDataFrame(
        [("f", "R", "S", f"T{i}", t, 0, None, None, 1) for i, t in enumerate(texts)],
        "feed_id string, route_id string, service_id string, trip_id string, trip_headsign string, direction_id int, "
        "block_id string, shape_id string, wheelchair_accessible int")
    feeds = spark.createDataFrame([("f",)], "feed_id string")
    root = work_dir(spark, "test_csv")
    ff.write_lines(ff.csv_lines(trips, "trips.txt", feeds), root)
    path = f"{root}/feed_id=f/file_name=trips.txt/*"
    back = read_feed_table(spark, path, "trips", feed_pattern=r"feed_id=([^/]+)/")
    got = {r.trip_id: r.trip_headsign for r in back.collect()}
    assert got == {f"T{i}": (t if t else None) for i, t in enumerate(texts)}
    assert [r.n_records for r in ff.record_counts(spark, root).collect()] == [len(texts)]


def test_validation_checks(spark):
    stops = spark.createDataFrame(
        [("f", "A", 0.0, 0.0), ("f", "A", 43.0, -3.0), ("f", "B", 95.0, -3.0), ("f", "C", 43.0, None)],
        "feed_id string, stop_id string, stop_lat double, stop_lon double")
    trips = spark.createDataFrame([("f", "T1", "SH"), ("f", "T2", None)], "feed_id string, trip_id string, shape_id string")
    stop_times = spark.createDataFrame(
        [("f", "T1", 1, "A", "08:00:00", "07:59:00"), ("f", "T1", 2, "Z", "07:58:00", "07:58:00"),
         ("f", "T9", 1, "A", "08:00:00", "08:00:00")],
        "feed_id string, trip_id string, stop_sequence int, stop_id string, arrival_time string, departure_time string")
    shapes = spark.createDataFrame([("f", "SH2", 43.0, -3.0, 1, 5), ("f", "SH2", 43.1, -3.0, 2, 3)],
                                   "feed_id string, shape_id string, shape_pt_lat double, shape_pt_lon double, "
                                   "shape_pt_sequence int, shape_dist_traveled int")
    from anden.operators.validate import validate_feed
    got = {(r.table_name, r.check_name, r.ref) for r in validate_feed(stops, trips, stop_times, shapes).collect()}
    assert got == {
        ("stops", "duplicate_key", "A"), ("stops", "coordinates", "A"), ("stops", "coordinates", "B"),
        ("stops", "coordinates", "C"), ("stop_times", "orphan", "T1:2"), ("stop_times", "orphan", "T9:1"),
        ("trips", "orphan", "T1"), ("stop_times", "time_order", "T1:1"), ("stop_times", "time_order", "T1:2"),
        ("shapes", "distance_order", "SH2:2"), ("trips", "short_trip", "T2"),
    }


def test_feed_csv_reader_types_and_nulls(spark, small_dir):
    stops = read_table(spark, small_dir, "stops")
    root = work_dir(spark, "test_stops_csv")
    (stops.repartition("feed_id").write.options(header="true", quote='"', escape='"', emptyValue="",
                                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .partitionBy("feed_id").csv(root))
    back = read_feed_table(spark, f"{root}/*/*.csv", "stops", feed_pattern=r"feed_id=([^/]+)/")
    expected = stops.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                              for c, t in stops.dtypes])
    assert back.exceptAll(expected.select(*back.columns)).count() == 0
    assert expected.select(*back.columns).exceptAll(back).count() == 0
    assert os.path.isdir(_local(root))


def test_timetable_and_shape_writers(spark, small_dir):
    from anden.plans.shapes import write_shapes
    from anden.plans.timetable import write_timetable

    out = work_dir(spark, "test_writers")
    paths = write_timetable(spark, small_dir, out)
    stop_times = spark.read.parquet(paths["stop_times"])
    assert stop_times.count() == static_feed.FeedBuild(spark, small_dir).stop_times.count()
    assert spark.read.parquet(paths["duplicate_seeds"]).count() >= 0
    shape_paths = write_shapes(spark, small_dir, out)
    report = spark.read.parquet(shape_paths["shape_orientation_report"])
    assert report.columns == ["relation_id", "n_members", "n_missing", "n_ways", "n_reversed", "n_gaps"]
    written = spark.read.parquet(shape_paths["shapes"])
    for feed in [r.feed_id for r in written.select("feed_id").distinct().collect()]:
        rows = [(r.shape_id, r.shape_pt_sequence) for r in
                spark.read.parquet(f"{shape_paths['shapes']}/feed_id={feed}").collect()]
        assert rows == sorted(rows)


def test_other_tables_pass_through(spark, small_dir):
    # A made-up agency table per feed, published unchanged next to the built files.
    feeds = [r.feed_id for r in read_table(spark, small_dir, "stops").select("feed_id").distinct().collect()]
    agency = spark.createDataFrame([(f, f"A-{f}", "Transportes, S.A.", "https://x.invalid", "Europe/Madrid") for f in feeds],
                                   "feed_id string, agency_id string, agency_name string, agency_url string, agency_timezone string")
    out = work_dir(spark, "test_pass_through")
    manifest = {(r.feed_id, r.member): r.n_rows for r in
                static_feed.build_static_feed(spark, small_dir, out, extra_tables={"agency": agency}).collect()}
    for f in feeds:
        assert manifest[(f, "agency.txt")] == 1
    package = [p for p in spark.read.parquet(f"{out}/reports/packages").collect() if p.feed_id == feeds[0]][0]
    with zipfile.ZipFile(_local(package.path)) as zf:
        assert zf.read("agency.txt").decode("utf-8") == (
            "agency_id,agency_name,agency_url,agency_timezone\n"
            f'A-{feeds[0]},"Transportes, S.A.",https://x.invalid,Europe/Madrid')


def test_archives_hold_large_files_and_plain_coordinates(spark, monkeypatch):
    """A file past the size that archives hold in their short form, which the test lowers."""
    stops = spark.createDataFrame([("f", f"S{k}", k, "n", None, 0.0005, -0.00002, "z", "", 0, None, 1) for k in range(500)],
                                  "feed_id string, stop_id string, stop_code int, stop_name string, stop_desc string, stop_lat double, stop_lon double, "
                                  "zone_id string, stop_url string, location_type int, parent_station string, wheelchair_boarding int")
    root = work_dir(spark, "test_large")
    ff.write_lines(ff.csv_lines(stops, "stops.txt", stops.select("feed_id").distinct()), f"{root}/text")
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1000)
    (result,) = ff._zip_feeds(_local(f"{root}/text"), _local(f"{root}/zip"))([pd.DataFrame({"feed_id": ["f"]})])
    with zipfile.ZipFile(result["path"][0]) as zf:
        rows = list(csv.DictReader(io.TextIOWrapper(zf.open("stops.txt"), "utf-8")))
    assert len(rows) == 500 and {(r["stop_lat"], r["stop_lon"]) for r in rows} == {("0.0005", "-0.00002")}
    assert os.listdir(_local(f"{root}/zip")) == ["f.zip"]


def test_only_changed_feeds_are_rewritten(spark, small_dir):
    tables, out = {name: read_table(spark, small_dir, name) for name in static_feed.INPUTS}, work_dir(spark, "test_editions")
    archives = lambda: {f: os.stat(os.path.join(_local(out), "zip", f)).st_mtime_ns for f in os.listdir(os.path.join(_local(out), "zip"))}
    first = publish_edition(spark, tables, out).collect()
    assert all(r.rewritten and r.lines_removed == 0 for r in first) and len(first) == 4 * len(archives())
    before, feed = archives(), tables["stops"].first().feed_id
    stops = tables["stops"].where(F.col("feed_id") == feed).limit(1)
    more = publish_edition(spark, {**tables, "stops": tables["stops"].unionByName(stops).unionByName(stops.withColumn("stop_id", F.lit("new")))}, out)
    assert {(r.feed_id, r.member): (r.lines_added, r.lines_removed) for r in more.collect() if r.lines_added or r.lines_removed} == {(feed, "stops.txt"): (2, 0)}
    assert {r.feed_id for r in more.where("rewritten").collect()} == {feed}
    assert {f for f, t in archives().items() if before[f] != t} == {f"{feed}.zip"}
    again = publish_edition(spark, tables, out).where("rewritten").collect()
    assert {(r.feed_id, r.member, r.lines_added, r.lines_removed) for r in again if r.lines_removed} == {(feed, "stops.txt", 0, 2)}
    before = archives()
    assert publish_edition(spark, tables, out).where("rewritten or lines_added + lines_removed > 0").count() == 0 and archives() == before
