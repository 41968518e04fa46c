"""Session settings and the shared folder for job outputs.

Jobs that write (CSV tables, zip archives, realtime payloads, stream state)
place their output under the folder the cluster names in
``spark.checkpoint.dir``, unless the caller passes an explicit path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "anden", conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE with skew joins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a fresh local one only when none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="anden-checkpoint-"))
        root = sc.getCheckpointDir()
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _hadoop(spark: SparkSession, path: str):
    """The path's file system and the path as that knows it."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, the cluster's default one if it names none, as Spark itself resolves it."""
    filesystem, hadoop_path = _hadoop(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def folder_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _hadoop(spark, path)
    return filesystem.exists(hadoop_path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder that this run has written and no longer needs."""
    filesystem, hadoop_path = _hadoop(spark, path)
    filesystem.delete(hadoop_path, True)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (pandas UDFs run there).

    Zips the package once per application into the shared checkpoint folder
    and adds it with ``addPyFile``; harmless where the package is already
    installed on the executors.
    """
    import io
    import os
    import urllib.parse
    import zipfile

    from pyarrow import fs

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{work_dir(spark, 'pyfiles')}.zip"
    if target.startswith("file:") or "://" not in target:
        filesystem, path = fs.LocalFileSystem(), urllib.parse.urlparse(target).path if target.startswith("file:") else target
    else:
        filesystem, path = fs.FileSystem.from_uri(target)
    filesystem.create_dir(os.path.dirname(path), recursive=True)
    with filesystem.open_output_stream(path) as out:
        out.write(buffer.getvalue())
    sc.addPyFile(target if "://" in target or target.startswith("file:") else path)
    _SHIPPED.add(key)
