"""Properties over the given tables: subset and uniqueness of matches, monotone distances,
independence from partitioning, and feeds that never mix."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from anden.plans import realtime, shapes, timetable
from anden.tables import read_table


def test_asof_is_unique_and_within_all_pairs(spark, odd_dir):
    asof = realtime.match_positions_asof(spark, odd_dir)
    key = ["feed_id", "snapshot_id", "vehicle_id", "observed_at", "duty_id"]
    # Rows of one sample that differ only in unreported columns must get the same trip.
    assert asof.groupBy(*key).agg(F.countDistinct("trip_id", "event_s").alias("n")).where("n > 1").count() == 0
    same_day = asof.where(F.col("elapsed_s") == F.hour("observed_at") * 3600 + F.minute("observed_at") * 60
                          + F.second("observed_at") - F.col("event_s"))
    pairs = realtime.match_positions_all(spark, odd_dir).select(*key, "trip_id", "event_s")
    assert same_day.select(*key, "trip_id", "event_s").exceptAll(pairs).count() == 0
    assert asof.where("elapsed_s < 0").count() == 0


def test_distances_never_decrease_and_return_shapes_mirror(spark, odd_dir):
    built = shapes.build_shapes(spark, odd_dir)
    prev = F.lag("shape_dist_traveled").over(Window.partitionBy("feed_id", "shape_id").orderBy("shape_pt_sequence"))
    assert built.withColumn("_p", prev).where(F.col("shape_dist_traveled") < F.col("_p")).count() == 0
    fwd = built.where(~F.col("shape_id").endswith("-V")).where(F.col("feed_id") == "ria_tram")
    back = built.where(F.col("shape_id").endswith("-V")).withColumn("shape_id", F.expr("substring(shape_id, 1, length(shape_id) - 2)"))
    n = fwd.groupBy("feed_id", "shape_id").agg(F.max("shape_pt_sequence").alias("n"), F.max("shape_dist_traveled").alias("d"))
    twice = back.join(n, ["feed_id", "shape_id"]).select(
        "feed_id", "shape_id", "shape_pt_lat", "shape_pt_lon",
        (F.col("n") + 1 - F.col("shape_pt_sequence")).alias("shape_pt_sequence"),
        (F.col("d") - F.col("shape_dist_traveled")).alias("shape_dist_traveled"))
    assert twice.exceptAll(fwd.select(*twice.columns)).count() == 0
    assert fwd.select(*twice.columns).exceptAll(twice).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    def run():
        return (timetable.build_timetable(spark, small_dir), realtime.match_vehicle_trips(spark, small_dir),
                shapes.build_shapes(spark, small_dir))

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = [df.collect() for df in run()]
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = [df.collect() for df in run()]
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    for a, b in zip(one, many):
        assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_feeds_never_mix(spark, small_dir, tmp_path):
    # A copy of every feed under a new feed id: each copy must give the same rows as its original.
    names = ["stops", "patterns", "trips", "first_stop_times", "timetable_rules", "route_relations",
             "fleet_snapshots", "vehicle_positions", "arrival_estimates", "duty_schedule", "osm_elements"]
    folder = str(tmp_path)
    for name in names:
        df = read_table(spark, small_dir, name)
        if "feed_id" in df.columns:
            copy = df.withColumn("feed_id", F.concat(F.col("feed_id"), F.lit("_copy")))
            if "snapshot_id" in df.columns:
                copy = copy.withColumn("snapshot_id", F.col("snapshot_id") + F.lit(10 ** 12))
            df = df.unionByName(copy)
        df.write.parquet(f"{folder}/{name}.parquet")
    original = timetable.build_timetable(spark, small_dir)
    doubled = timetable.build_timetable(spark, folder)
    copies = doubled.where(F.col("feed_id").endswith("_copy")).withColumn("feed_id", F.expr("replace(feed_id, '_copy', '')"))
    assert copies.exceptAll(original).count() == 0 and original.exceptAll(copies).count() == 0
    vp = realtime.match_vehicle_trips(spark, small_dir)
    vp2 = realtime.match_vehicle_trips(spark, folder).where(F.col("feed_id").endswith("_copy")) \
        .withColumn("feed_id", F.expr("replace(feed_id, '_copy', '')")) \
        .withColumn("snapshot_id", F.col("snapshot_id") - F.lit(10 ** 12))
    assert vp2.exceptAll(vp).count() == 0 and vp.exceptAll(vp2).count() == 0
