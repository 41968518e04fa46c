"""Realtime feeds as snapshots land.

Two streams tell which snapshots changed: the landing manifest (one row per
snapshot, ``fleet_snapshots`` layout) and the landed rows themselves, a table
partitioned by ``feed_id`` and ``snapshot_id``. Each micro-batch builds the
messages of its changed snapshots from all that has landed for them and writes
them into the batch's own folder. So rows may land before, with or after their
manifest row, and a snapshot without rows still yields its header-only
message. A replayed batch rewrites the same folder and readers take a
snapshot's newest message. Progress is checkpointed, so a restarted stream
resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from anden.plans.realtime import OUTPUT_COLUMNS, trip_update_feed, vehicle_feed
from anden.session import work_dir
from anden.tables import read_partitioned

MANIFEST_SCHEMA = (
    "snapshot_id bigint, feed_id string, dataset string, snapshot_ts timestamp, landed_at timestamp, source_file string"
)
#: Files of landed rows that a batch takes for each file of the manifest.
ROW_FILES_PER_MANIFEST_FILE = 1000


SNAPSHOT = ["feed_id", "snapshot_id"]


def _changed_snapshots(spark: SparkSession, manifest_dir: str, data_dir: str, schema, max_files_per_trigger: int) -> DataFrame:
    """A stream of the snapshots whose manifest row or rows have landed, repeated for every row."""
    manifest = spark.readStream.schema(MANIFEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(manifest_dir)
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", ROW_FILES_PER_MANIFEST_FILE * max_files_per_trigger).parquet(data_dir)
    return manifest.select(*SNAPSHOT).unionByName(rows.select(*SNAPSHOT))


def _landed(batch: DataFrame, manifest_dir: str, data_dir: str, schema, dataset: str) -> tuple[DataFrame, DataFrame]:
    """The manifest rows and the data of a batch's snapshots.

    The snapshots' keys are stored first: from their known size the planner
    can choose to broadcast them and then reads only their partitions.
    """
    spark = batch.sparkSession
    path = work_dir(spark, "changed_snapshots")
    batch.distinct().write.parquet(path)
    keys = spark.read.schema(batch.schema).parquet(path)
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_dir).where(F.col("dataset") == dataset)
    snapshots = manifest.join(keys, SNAPSHOT, "left_semi").dropDuplicates(SNAPSHOT)
    return snapshots, spark.read.schema(schema).parquet(data_dir).join(keys, SNAPSHOT, "left_semi").select(schema.names)


def write_batch(df: DataFrame, output_dir: str, epoch_id: int) -> None:
    """Writes one micro-batch's messages into its own ``batch_id=<epoch>`` folder.

    A replayed batch has the same epoch id and rewrites the same folder, so
    replays never duplicate; readers take a snapshot's newest batch.
    """
    df.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch_id={epoch_id}")


def _start(changed: DataFrame, handle, checkpoint_dir: str, available_now: bool,
           processing_time: str | None) -> StreamingQuery:
    writer = changed.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "30 seconds")
    return writer.start()


def stream_vehicle_positions(spark: SparkSession, manifest_dir: str, positions_dir: str, schedule_path: str | None,
                             output_dir: str, checkpoint_dir: str, prefix: str = "X-",
                             max_files_per_trigger: int = 1, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """One encoded vehicle-positions message per positions snapshot, as snapshots land.

    The schedule is reread in every batch, so an updated schedule applies to
    the snapshots landing after it; without one, entities carry no trip.
    """
    schema = read_partitioned(spark, positions_dir).schema

    def handle(batch: DataFrame, epoch_id: int) -> None:
        snapshots, positions = _landed(batch, manifest_dir, positions_dir, schema, "positions")
        schedule = spark.read.parquet(schedule_path) if schedule_path else None
        write_batch(vehicle_feed(snapshots, positions, schedule, prefix), output_dir, epoch_id)

    return _start(_changed_snapshots(spark, manifest_dir, positions_dir, schema, max_files_per_trigger), handle, checkpoint_dir,
                  available_now, processing_time)


def stream_trip_updates(spark: SparkSession, manifest_dir: str, estimates_dir: str, output_dir: str,
                        checkpoint_dir: str, prefix: str = "X-", max_files_per_trigger: int = 1,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """One encoded trip-updates message per estimates snapshot, as snapshots land."""
    schema = read_partitioned(spark, estimates_dir).schema

    def handle(batch: DataFrame, epoch_id: int) -> None:
        snapshots, estimates = _landed(batch, manifest_dir, estimates_dir, schema, "estimates")
        write_batch(trip_update_feed(snapshots, estimates, prefix), output_dir, epoch_id)

    return _start(_changed_snapshots(spark, manifest_dir, estimates_dir, schema, max_files_per_trigger), handle, checkpoint_dir,
                  available_now, processing_time)


def read_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest message of every snapshot; one that landed again replaces its earlier message."""
    rows = read_partitioned(spark, output_dir.rstrip("/")).withColumn("batch_id", F.col("batch_id").cast("long"))
    newest = rows.groupBy("feed_id", "snapshot_id", "dataset").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(newest, ["feed_id", "snapshot_id", "dataset", "batch_id"], "left_semi").select(*OUTPUT_COLUMNS)
