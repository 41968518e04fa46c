"""Static GTFS files: CSV text lines per feed and one zip archive per feed.

Lines are formatted with JVM expressions (no Python on the hot path). Files
are written range-partitioned on their sort keys, so each feed's file is a
run of ordered part files; one executor task per feed then streams those
parts into the feed's zip archive with bounded memory.
"""

from __future__ import annotations

import csv
import io
import itertools
import posixpath
import urllib.parse
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from anden.functions.text import plain_decimal
from anden.session import qualified, ship_package
from anden.tables import partition_value

# Published column order of each file (feed_id is never written).
FILE_COLUMNS = {
    "stops.txt": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
                  "stop_url", "location_type", "parent_station", "wheelchair_boarding"],
    "trips.txt": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "block_id",
                  "shape_id", "wheelchair_accessible"],
    "stop_times.txt": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
                       "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"],
    "shapes.txt": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
}
# Line order within each file: the header first, then rows by these keys.
FILE_ORDER = {
    "stops.txt": ("stop_id", None),
    "trips.txt": ("trip_id", None),
    "stop_times.txt": ("trip_id", "stop_sequence"),
    "shapes.txt": ("shape_id", "shape_pt_sequence"),
}


def publish_columns(df: DataFrame, file_name: str) -> DataFrame:
    """``feed_id`` and the published columns of one file, in published order."""
    return df.select("feed_id", *FILE_COLUMNS[file_name])


def csv_field(col, data_type: str = "string") -> F.Column:
    """One CSV field: null prints empty; a field holding a comma, quote, CR or LF is
    quoted with inner quotes doubled. Doubles print as the shortest plain decimal that reads back."""
    c = F.col(col) if isinstance(col, str) else col
    if data_type in ("int", "bigint"):
        return F.coalesce(c.cast("string"), F.lit(""))
    text = plain_decimal(c) if data_type in ("double", "float") else c.cast("string")
    special = text.contains(",") | text.contains('"') | text.contains("\r") | text.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(special, quoted).otherwise(text)


def csv_lines(df: DataFrame, file_name: str, feeds: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(feed_id, file_name, line, _k1, _k2)`` rows of one file, a header for every feed in ``feeds``.

    Built files use their published columns and order; any other table passes
    through with ``columns`` as given, lines ordered by its first column.
    """
    cols = columns or FILE_COLUMNS[file_name]
    k1, k2 = FILE_ORDER.get(file_name, (cols[0], None))
    types = dict(df.dtypes)
    body = df.select(
        "feed_id", F.lit(file_name).alias("file_name"),
        F.concat_ws(",", *[csv_field(c, types[c]) for c in cols]).alias("line"),
        F.lit(1).alias("_k0"), F.col(k1).cast("string").alias("_k1"),
        (F.col(k2).cast("long") if k2 else F.lit(None).cast("long")).alias("_k2"),
    )
    header = feeds.select(
        "feed_id", F.lit(file_name).alias("file_name"), F.lit(",".join(cols)).alias("line"),
        F.lit(0).alias("_k0"), F.lit(None).cast("string").alias("_k1"), F.lit(None).cast("long").alias("_k2"),
    )
    return header.unionByName(body)


def write_lines(lines: DataFrame, path: str) -> None:
    """Writes ordered text files under ``path/feed_id=<feed>/file_name=<file>/``.

    Range partitioning on (feed, file, keys) keeps every task's output a
    contiguous, sorted slice, so part-file order is line order.
    """
    order = ["feed_id", "file_name", "_k0", "_k1", "_k2", "line"]
    (
        lines.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("feed_id", "file_name", "line")
        .write.mode("errorifexists").partitionBy("feed_id", "file_name").text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Written lines read back as ``(feed_id, file_name, line)``."""
    return spark.read.option("basePath", path).schema("value string, feed_id string, file_name string").text(path).select("feed_id", "file_name", F.col("value").alias("line"))


def record_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(feed_id, file_name, n_records)`` of the written files, header excluded.

    Read as CSV in multi-line mode so a quoted field holding a line break is
    one record, not two lines.
    """
    records = spark.read.options(header="false", multiLine="true", quote='"', escape='"').option("basePath", path) \
        .schema("c0 string, feed_id string, file_name string").csv(path)
    return records.groupBy("feed_id", "file_name").agg((F.count(F.lit(1)) - 1).alias("n_records"))


def _filesystem(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        local = urllib.parse.urlparse(path).path
        return fs.LocalFileSystem(), local
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def _copy_without_final_newline(filesystem, parts, dst, chunk: int = 1 << 20) -> None:
    """Concatenates part files, dropping the newline that ends the last line.

    Every written line ends with a newline, so this yields the lines joined by
    line breaks. One byte is held back so memory stays bounded.
    """
    held = b""
    for part in parts:
        with filesystem.open_input_stream(part) as src:
            while True:
                block = src.read(chunk)
                if not block:
                    break
                dst.write(held + block[:-1])
                held = block[-1:]
    if held and held != b"\n":
        dst.write(held)


def _zip_feeds(text_root: str, zip_root: str):
    """mapInPandas body: for each feed id, stream its part files into ``<zip_root>/<feed>.zip``."""
    from pyarrow import fs as pafs

    def run(batches):
        filesystem, text_base = _filesystem(text_root)
        _, zip_base = _filesystem(zip_root)
        filesystem.create_dir(zip_base, recursive=True)
        for batch in batches:
            out = []
            for feed in batch["feed_id"]:
                feed_dir = posixpath.join(text_base, "feed_id=" + partition_value(feed))
                members = []
                target = posixpath.join(zip_base, f"{feed}.zip")
                own = f"{target}.{uuid.uuid4().hex}.part"  # two attempts at one task never write to one file
                with filesystem.open_output_stream(own) as raw, zipfile.ZipFile(raw, "w", zipfile.ZIP_DEFLATED) as zf:
                    infos = filesystem.get_file_info(pafs.FileSelector(feed_dir, recursive=False, allow_not_found=True))
                    for info in sorted(infos, key=lambda i: i.path):
                        if info.type != pafs.FileType.Directory or "file_name=" not in info.base_name:
                            continue
                        member = urllib.parse.unquote(info.base_name.split("=", 1)[1])
                        parts = sorted(
                            p.path for p in filesystem.get_file_info(pafs.FileSelector(info.path))
                            if p.type == pafs.FileType.File and not p.base_name.startswith(("_", "."))
                        )
                        with zf.open(member, "w", force_zip64=True) as dst:
                            _copy_without_final_newline(filesystem, parts, dst)
                        members.append(member)
                if not members:
                    raise FileNotFoundError(f"no files of feed {feed} under {text_root}")
                filesystem.move(own, target)
                out.append({"feed_id": feed, "path": target, "members": sorted(members)})
            yield pd.DataFrame(out, columns=["feed_id", "path", "members"])

    return run


ZIP_RESULT = StructType([
    StructField("feed_id", StringType()), StructField("path", StringType()),
    StructField("members", ArrayType(StringType())),
])


def package_feeds(spark: SparkSession, text_root: str, zip_root: str, replace: bool = False) -> DataFrame:
    """One zip per feed from the files written by :func:`write_lines`: ``(feed_id, path, members)``.

    ``zip_root`` must not exist yet, unless new archives may ``replace`` earlier
    ones. An archive takes its name once it is complete.
    """
    from pyarrow import fs as pafs

    text_root, zip_root = qualified(spark, text_root), qualified(spark, zip_root)
    filesystem, base = _filesystem(zip_root)
    if not replace and filesystem.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{zip_root} already exists")
    ship_package(spark)
    feeds = read_lines(spark, text_root).select("feed_id").distinct()
    feeds = feeds.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "feed_id")  # a task per feed, not merged
    return feeds.mapInPandas(_zip_feeds(text_root, zip_root), ZIP_RESULT)


def archive_records(packages: DataFrame, zip_root: str, members: list[str]) -> DataFrame:
    """``feed_id``, ``member`` and the text ``fields`` of every record of these files in every packaged feed's archive.

    ``packages`` is the result of :func:`package_feeds`. Archives are streamed, so
    a task holds only a batch of records at a time.
    """
    zip_root = qualified(packages.sparkSession, zip_root)

    def run(batches):
        filesystem, _ = _filesystem(zip_root)
        for batch in batches:
            for feed, path in zip(batch["feed_id"], batch["path"]):
                with filesystem.open_input_file(path) as raw, zipfile.ZipFile(raw) as archive:
                    for member in members:
                        with archive.open(member) as file:
                            records = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
                            next(records)
                            while rows := list(itertools.islice(records, 10_000)):
                                yield pd.DataFrame({"feed_id": feed, "member": member, "fields": rows})

    ship_package(packages.sparkSession)
    return packages.select("feed_id", "path").mapInPandas(run, "feed_id string, member string, fields array<string>")


def read_archives(packages: DataFrame, zip_root: str, member: str) -> DataFrame:
    """The records of one built file in every packaged feed's archive, as text columns; empty fields read as null."""
    value = lambda k: F.nullif(F.get("fields", F.lit(k)), F.lit(""))
    return archive_records(packages, zip_root, [member]).select("feed_id", *(value(k).alias(c) for k, c in enumerate(FILE_COLUMNS[member])))
