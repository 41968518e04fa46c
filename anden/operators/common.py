"""Generic steps shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_keep_first(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (ascending, nulls first; negate a
    numeric column to take its greatest value). Ties fall to the remaining columns in order.

    Written as an aggregate of the smallest ranking struct, so duplicates collapse map-side
    before the shuffle instead of sorting every row of a key in one window.
    """
    rest = [c for c in df.columns if c not in keys]
    rank_cols = [(o if isinstance(o, F.Column) else F.col(o)).alias(f"_o{i}") for i, o in enumerate(order)]
    ranked = df.select(*keys, F.struct(*rank_cols, *[F.col(c) for c in rest]).alias("_r"))
    best = ranked.groupBy(*keys).agg(F.min("_r").alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def grouped_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The number of rows ``n``, exact ``median`` and ``largest`` value of each group.

    Rows are first counted by whole values, which shows where the middle lies;
    only the rows there are put in order. So no task orders a whole group.
    ``keys`` hold no nulls.
    """
    whole = rows.select(*keys, F.col(value).alias("_value"), F.floor(value).alias("_whole"))
    counts = whole.groupBy(*keys, "_whole").agg(F.count("*").alias("_n"), F.max("_value").alias("_largest"))
    upto = Window.partitionBy(*keys).orderBy("_whole")
    group = Window.partitionBy(*keys)
    placed = (counts.withColumn("_upto", F.sum("_n").over(upto)).withColumn("n", F.sum("_n").over(group)).withColumn("largest", F.max("_largest").over(group))
              .withColumn("_before", F.col("_upto") - F.col("_n")))
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    middle = placed.where((F.col("_before") < high) & (F.col("_upto") >= low)).select(*keys, "_whole", "_before", "n", "largest")
    place = F.col("_before") + F.row_number().over(Window.partitionBy(*keys, "_whole").orderBy("_value"))
    return (whole.join(middle, [*keys, "_whole"]).withColumn("_place", place).where(F.col("_place").between(low, high))
            .groupBy(*keys).agg(F.first("n").alias("n"), F.avg("_value").alias("median"), F.first("largest").alias("largest")))
