"""New editions of published feeds: archives are rewritten only where their content has changed.

Every edition leaves the fingerprints of its lines beside the archives. The
next one is compared with them line by line, so neither the old files nor their
order matter.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.plans.static_feed import FeedBuild
from anden.session import folder_exists
from anden.sinks import feed_files as ff
from anden.tables import stored

MEMBER = ["feed_id", "file_name"]
_PRINTS = "feed_id string, file_name string, high long, low long, n long"


def publish_edition(spark: SparkSession, tables: str | dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Publishes all feeds to ``out_dir/zip`` and reports ``feed_id, member, lines_added, lines_removed, rewritten``.

    ``tables`` are those of :class:`FeedBuild`. An archive is rewritten if a line
    of any of its files was added or removed, copies counted, or if there was no
    earlier edition of the feed. The others are not touched. The fingerprints
    are kept last, so an edition that failed midway is simply published again.
    """
    out, edition = out_dir.rstrip("/"), f"edition={time.time_ns():020d}"
    lines = stored(FeedBuild(spark, tables).lines(), "edition_lines")
    line = F.when(F.col("_k0") == 1, F.col("line"))  # headers stand for files without lines
    prints = stored(lines.groupBy(*MEMBER, F.xxhash64(line).alias("high"), F.xxhash64(F.lit(1), line).alias("low"))
                    .agg(F.sum(F.col("_k0").cast("long")).alias("n")), "edition_prints")
    last = _last_prints(spark, out)
    counts = prints.withColumn("new", F.col("n")).unionByName(last.withColumn("new", -F.col("n"))).groupBy(*MEMBER, "high", "low").agg(F.sum("new").alias("more"))
    changes = counts.groupBy(*MEMBER).agg(F.sum(F.greatest("more", F.lit(0))).alias("lines_added"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("lines_removed"))
    current = prints.select(*MEMBER).distinct().join(changes, MEMBER)
    known = last.select("feed_id").distinct().withColumn("known", F.lit(True))
    feeds = current.groupBy("feed_id").agg((F.sum(F.col("lines_added") + F.col("lines_removed")) > 0).alias("changed")).join(known, "feed_id", "left")
    feeds = feeds.select("feed_id", (F.col("changed") | F.col("known").isNull()).alias("rewritten"))
    report = stored(current.join(feeds, "feed_id").select("feed_id", F.col("file_name").alias("member"), "lines_added", "lines_removed", "rewritten"), "edition_report")

    changed = report.where("rewritten").select("feed_id").distinct()
    if not changed.isEmpty():
        ff.write_lines(lines.join(changed, "feed_id", "left_semi"), f"{out}/text/{edition}")
        ff.package_feeds(spark, f"{out}/text/{edition}", f"{out}/zip", replace=True).write.parquet(f"{out}/packages/{edition}")
    prints.write.parquet(f"{out}/prints/{edition}")
    return report


def _last_prints(spark: SparkSession, out: str) -> DataFrame:
    if not folder_exists(spark, f"{out}/prints"):
        return spark.createDataFrame([], _PRINTS)
    kept = spark.read.schema(f"{_PRINTS}, edition string").parquet(f"{out}/prints")
    return kept.where(F.col("edition") == kept.agg(F.max("edition")).first()[0]).drop("edition")
