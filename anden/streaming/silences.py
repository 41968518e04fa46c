"""Alerts for vehicles that have fallen silent, as positions land.

A batch joins what it hears to the stretches that the batch before left, moves
each feed's clock to its newest snapshot, and compares the silences before and
after. So an alert is given by the first batch that shows that time has passed,
with or without rows of that vehicle, and is corrected when rows land late.
Every batch writes folders of its own, which a replay rewrites; a restarted
stream goes on from the last finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from anden.operators import silence
from anden.session import delete_folder
from anden.tables import stored


def _state(spark: SparkSession, output_dir: str, batch: int) -> tuple[DataFrame, DataFrame]:
    """The stretches and clocks that a batch left; empty before the first."""
    tables = (("heard", silence.HEARD), ("clocks", silence.CLOCK))
    return tuple(spark.read.schema(schema).parquet(f"{output_dir}/{name}/batch_id={batch}") if batch >= 0
                 else spark.createDataFrame([], schema) for name, schema in tables)


def stream_silent_vehicles(spark: SparkSession, positions_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str, silence_s: int = 1800,
                           max_files_per_trigger: int = 1000, available_now: bool = True, processing_time: str = "30 seconds") -> StreamingQuery:
    """Follows landed positions and writes what changed in each batch to ``output_dir/alerts``.

    ``change`` is ``open`` for a silence that lasts, ``closed`` for one with an end and
    ``withdrawn`` for one that rows which landed late have removed or shortened.
    """
    output_dir, finished = output_dir.rstrip("/"), []

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = stored(silence.heard(batch, silence_s), "heard_positions")
        stretches, clocks = _state(spark, output_dir, epoch_id - 1)
        new = rows.where("vehicle_id is not null").select(stretches.columns)
        silence.joined_stretches(stretches.unionByName(new), silence_s).write.mode("overwrite").parquet(f"{output_dir}/heard/batch_id={epoch_id}")
        clocks.unionByName(rows.select(clocks.columns)).groupBy("feed_id").agg(F.max("newest_snapshot").alias("newest_snapshot")) \
            .write.mode("overwrite").parquet(f"{output_dir}/clocks/batch_id={epoch_id}")
        before, after = (silence.silences(*state, silence_s) for state in ((stretches, clocks), _state(spark, output_dir, epoch_id)))
        change = F.when(F.col("heard_again_at").isNull(), "open").otherwise("closed")
        gone = before.join(after, [*silence.VEHICLE, "last_seen"], "left_anti").withColumn("change", F.lit("withdrawn"))
        after.exceptAll(before).withColumn("change", change).unionByName(gone).write.mode("overwrite").parquet(f"{output_dir}/alerts/batch_id={epoch_id}")
        finished.append(epoch_id)
        if len(finished) > 2:  # a replay needs the state before the last batch only
            for name in ("heard", "clocks"):
                delete_folder(spark, f"{output_dir}/{name}/batch_id={finished[0]}")
            finished.pop(0)

    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(positions_dir)
    writer = rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_silences(spark: SparkSession, output_dir: str, silence_s: int = 1800) -> DataFrame:
    """All silences as the newest finished batch knows them."""
    output_dir = output_dir.rstrip("/")
    newest = spark.read.parquet(f"{output_dir}/alerts").agg(F.max("batch_id")).first()[0]
    return silence.silences(*_state(spark, output_dir, -1 if newest is None else newest), silence_s)
