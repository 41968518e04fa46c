"""Static feed tables landed as CSV files with a header, one folder per feed.

Layout: ``<root>/<feed_id>/<table>.txt``. Columns are read by position with
declared types (the header line is dropped, its names ignored); empty fields
read as null; text keeps case, accents, leading zeros and surrounding spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from anden.tables import path_part


def _schema(spec: str) -> StructType:
    types = {"string": StringType(), "int": IntegerType(), "double": DoubleType(), "long": LongType()}
    fields = []
    for item in spec.split(","):
        name, _, kind = item.strip().partition(" ")
        fields.append(StructField(name, types[kind or "string"]))
    return StructType(fields)


# Column order of each landed table; untyped columns are text.
FEED_TABLE_SCHEMAS = {
    "agency": _schema("agency_id, agency_name, agency_url, agency_timezone, agency_phone, agency_lang, agency_fare_url"),
    "calendar": _schema("service_id, monday int, tuesday int, wednesday int, thursday int, friday int, saturday int, "
                        "sunday int, start_date int, end_date int"),
    "calendar_dates": _schema("service_id, date int, exception_type int"),
    "fare_attributes": _schema("fare_id, price double, currency_type, payment_method int, transfers int, transfer_duration int"),
    "fare_rules": _schema("fare_id, route_id, origin_id, destination_id, contains_id"),
    "frequencies": _schema("trip_id, start_time, end_time, headway_secs, exact_times int"),
    "routes": _schema("route_id, agency_id, route_short_name, route_long_name, route_desc, route_type int, "
                      "route_url, route_color, route_text_color"),
    "stops": _schema("stop_id, stop_code int, stop_name, stop_desc, stop_lat double, stop_lon double, zone_id, "
                     "stop_url, location_type int, parent_station, wheelchair_boarding int"),
    "trips": _schema("route_id, service_id, trip_id, trip_headsign, direction_id int, block_id, shape_id, "
                     "wheelchair_accessible int, timetable_name"),
    "first_stop_times": _schema("trip_id, arrival_time, departure_time, stop_id, stop_sequence int, stop_headsign, "
                                "pickup_type, drop_off_type, shape_dist_traveled, pattern_id"),
    "patterns": _schema("pattern_id, line, stop_sequence int, stop_id, stop_name, offset_time, origin, destination, "
                        "original_time, calc_note"),
    "timetable_rules": _schema("rule_id long, rule_kind, trip_ref, last_sequence int, from_sequence int, to_sequence int, "
                               "old_sequence int, new_sequence int, headsign"),
}

CSV_OPTIONS = {
    "header": "true", "enforceSchema": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "recursiveFileLookup": "true",
}

#: Files that the operator keeps by hand and publishes as they are.
MASTER_TABLES = ("agency", "routes", "calendar", "calendar_dates", "fare_attributes", "fare_rules", "frequencies")


def as_text(table: str) -> StructType:
    """A table's columns, all read as the text that landed."""
    return StructType([StructField(name, StringType()) for name in FEED_TABLE_SCHEMAS[table].fieldNames()])


def feed_table_paths(root: str, table: str) -> str:
    """The files of one table in the default layout ``<root>/<feed_id>/<table>.txt``."""
    return f"{root.rstrip('/')}/*/{table}.txt"


DEFAULT_FEED_PATTERN = r"([^/]+)/[^/]+$"


def read_feed_table(spark: SparkSession, paths, table: str, feed_pattern: str = DEFAULT_FEED_PATTERN,
                    schema: StructType | None = None) -> DataFrame:
    """One table of every feed in ``paths`` (files, or folders to search), with ``feed_id`` (captured by ``feed_pattern``) first."""
    schema = schema or FEED_TABLE_SCHEMAS[table]
    df = spark.read.options(**CSV_OPTIONS).schema(schema).csv(paths)
    return df.select(path_part(feed_pattern).alias("feed_id"), *schema.fieldNames())


def read_feed_tables(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """The named tables (default: stops, trips, first_stop_times and patterns) of every feed under ``root``."""
    names = tables or ("stops", "trips", "first_stop_times", "patterns")
    return {name: read_feed_table(spark, feed_table_paths(root, name), name) for name in names}


ROUTE_RELATION_SCHEMA = _schema("shape_id, route_name, relation_id long")


def read_route_relations(spark: SparkSession, paths, feed_pattern: str = r"([^/]+)/[^/]+$") -> DataFrame:
    """Headerless ``shape_id, route_name, relation_id`` files; a non-integer relation reads as null."""
    options = {**CSV_OPTIONS, "header": "false"}
    df = spark.read.options(**options).schema(ROUTE_RELATION_SCHEMA).csv(paths)
    return df.select(path_part(feed_pattern).alias("feed_id"), "shape_id", "route_name", "relation_id")
