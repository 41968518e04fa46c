"""Fleet snapshots landed as JSON documents or CSV exports.

JSON: one document per snapshot, ``{"resources": [{...}, ...]}``, at a path
naming the feed and snapshot. A value of another type than its column's reads
as null without failing the rest of its snapshot. CSV exports carry the publisher's prefixed column names, mapped to
ours here.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.tables import path_part

# Typed columns of each dataset as landed.
POSITION_FIELDS = [
    ("vehicle_id", "bigint"), ("sample_index", "int"), ("line", "int"), ("vehicle_label", "int"),
    ("duty_id", "string"), ("coord_x", "double"), ("coord_y", "double"), ("lat", "double"), ("lon", "double"),
    ("status", "int"), ("observed_at", "string"), ("speed_kmh", "double"), ("modified", "string"), ("uri", "string"),
]
ESTIMATE_FIELDS = [
    ("estimate_id", "bigint"), ("line_label", "string"), ("estimated_at", "string"), ("eta1_s", "int"),
    ("distance1_m", "int"), ("stop_code", "int"), ("destination1", "string"), ("eta2_s", "int"),
    ("distance2_m", "int"), ("destination2", "string"), ("modified", "string"), ("uri", "string"),
]
SCHEDULE_FIELDS = [
    ("schedule_id", "string"), ("modified", "string"), ("day_type", "string"), ("line", "int"), ("duty_id", "int"), ("trip_no", "int"),
    ("stop_type", "int"), ("stop_id", "int"), ("stop_name", "string"), ("event_code", "int"), ("event_desc", "string"),
    ("event_s", "int"), ("uri", "string"),
]
DATASET_FIELDS = {
    "positions": POSITION_FIELDS, "estimates": ESTIMATE_FIELDS, "schedule": SCHEDULE_FIELDS,
    "duty_cards": [(n, "string") for n in ("card_id", "modified", "card", "day", "uri")],
    "work_calendar": [(n, "string") for n in ("calendar_id", "modified", "day", "description", "day_type", "uri")],
}
#: Datasets landed per snapshot; the others land once per feed.
SNAPSHOT_DATASETS = ("positions", "estimates")

# Publisher column names of the CSV exports, in file order, with ours.
CSV_COLUMNS = {
    "positions": [("ayto:vehiculo", "vehicle_id"), ("ayto:indice", "sample_index"), ("ayto:linea", "line"),
                  ("ayto:coche", "vehicle_label"), ("ayto:servicio", "duty_id"), ("gn:coordX", "coord_x"),
                  ("gn:coordY", "coord_y"), ("wgs84_pos:lat", "lat"), ("wgs84_pos:long", "lon"),
                  ("ayto:estado", "status"), ("ayto:instante", "observed_at"), ("ayto:velocidad", "speed_kmh"),
                  ("dc:modified", "modified"), ("uri", "uri")],
    "estimates": [("dc:identifier", "estimate_id"), ("ayto:etiqLinea", "line_label"), ("ayto:fechActual", "estimated_at"),
                  ("ayto:tiempo1", "eta1_s"), ("ayto:distancia1", "distance1_m"), ("ayto:paradaId", "stop_code"),
                  ("ayto:destino1", "destination1"), ("ayto:tiempo2", "eta2_s"), ("ayto:distancia2", "distance2_m"),
                  ("ayto:destino2", "destination2"), ("dc:modified", "modified"), ("uri", "uri")],
    "schedule": [("dc:identifier", "schedule_id"), ("dc:modified", "modified"), ("ayto:tipoDia", "day_type"), ("ayto:linea", "line"),
                 ("ayto:servicio", "duty_id"), ("ayto:numViaje", "trip_no"), ("ayto:tipoParada", "stop_type"), ("ayto:idParada", "stop_id"),
                 ("ayto:nombreParada", "stop_name"), ("ayto:idEvento", "event_code"), ("ayto:descEvento", "event_desc"),
                 ("ayto:hora", "event_s"), ("uri", "uri")],
    "duty_cards": [("dc:identifier", "card_id"), ("dc:modified", "modified"), ("ayto:tarjeta", "card"), ("ayto:dia", "day"), ("uri", "uri")],
    "work_calendar": [("dc:identifier", "calendar_id"), ("dc:modified", "modified"), ("ayto:dia", "day"), ("dc:description", "description"),
                      ("ayto:tipo", "day_type"), ("uri", "uri")],
}


def _typed(col: F.Column, kind: str) -> F.Column:
    if kind == "string":
        return col
    if kind in ("bigint", "int"):
        return F.when(F.trim(col).rlike(r"^-?[0-9]+$"), F.trim(col).try_cast(kind))
    return col.try_cast(kind)


def _json_value(element: F.Column, name: str, kind: str) -> F.Column:
    """A field of a JSON object, null if the document holds another type of value there."""
    value = F.try_variant_get(element, f"$.{name}", "variant")
    found = F.schema_of_variant(value)
    fits = {"string": found == "STRING", "double": found.rlike("^(BIGINT|DOUBLE|DECIMAL)")}.get(kind, found == "BIGINT")
    return F.when(fits, F.try_variant_get(element, f"$.{name}", kind)).alias(name)


def read_fleet_json(spark: SparkSession, paths, dataset: str = "positions",
                    path_pattern: str = r"([^/]+)/([0-9]+)\.json$") -> DataFrame:
    """One row per element of each document's ``resources`` array.

    ``path_pattern`` captures the feed id and the snapshot id from the file path.
    """
    df = spark.read.option("multiLine", "true").schema("resources array<variant>").json(paths)
    rows = df.select(path_part(path_pattern).alias("feed_id"), path_part(path_pattern, 2).cast("bigint").alias("snapshot_id"),
                     F.explode("resources").alias("r"))
    return rows.select("feed_id", "snapshot_id", *[_json_value(F.col("r"), n, k) for n, k in DATASET_FIELDS[dataset]])


def read_fleet_csv(spark: SparkSession, paths, dataset: str, path_pattern: str | None = None) -> DataFrame:
    """CSV exports with a header, columns by position, renamed and typed.

    ``path_pattern`` captures the feed id and, for positions and estimates, the
    snapshot id and optionally its time from the file path; by default
    ``<feed>/<snapshot>.csv`` or ``<feed>/<any name>.csv``.
    """
    names, types = CSV_COLUMNS[dataset], dict(DATASET_FIELDS[dataset])
    by_snapshot = dataset in SNAPSHOT_DATASETS
    pattern = path_pattern or (r"([^/]+)/([0-9]+)\.csv$" if by_snapshot else r"([^/]+)/[^/]+\.csv$")
    schema = ", ".join(f"`{ours}` string" for _, ours in names)
    df = spark.read.options(header="true", enforceSchema="true", quote='"', escape='"', multiLine="true").schema(schema).csv(paths)
    snapshot = [path_part(pattern, 2).cast("bigint").alias("snapshot_id")] if by_snapshot else []
    if by_snapshot and re.compile(pattern).groups > 2:
        snapshot.append(path_part(pattern, 3).try_cast("timestamp").alias("snapshot_ts"))
    return df.select(path_part(pattern).alias("feed_id"), *snapshot, *[_typed(F.col(f"`{ours}`"), types[ours]).alias(ours) for _, ours in names])
