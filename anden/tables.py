"""Access to a folder of input tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from anden.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_value(value) -> str:
    """A partition value as Spark writes it in a folder name."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED or ord(c) < 0x20 else c for c in str(value))


def path_part(pattern: str, group: int = 1) -> Column:
    """What ``pattern`` captures from a file's path, with escaped characters restored."""
    part = F.regexp_extract(F.col("_metadata.file_path"), pattern, group)
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))


def read_partitioned(spark: SparkSession, path: str, *parts: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table with the folder columns ``feed_id``, ``run_id`` and ``batch_id`` read as text, so that ``007`` stays.

    ``parts`` are folders under ``path`` to read instead of all. A table whose
    writes may have had no rows needs its ``schema``.
    """
    read = spark.read.option("basePath", path)
    folders = [f"{path}/{part}" for part in parts] or [path]
    text = {"feed_id", "run_id", "batch_id"}
    fields = [StructField(f.name, StringType()) if f.name in text else f for f in schema or read.parquet(*folders).schema]
    return spark.read.option("basePath", path).schema(StructType(fields)).parquet(*folders)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to a new folder beside the checkpoints and read back, for steps that use them again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
