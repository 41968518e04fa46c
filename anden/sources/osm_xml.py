"""Map extracts landed as OpenStreetMap XML, one file per extract.

Nodes, ways and relations are read with Spark's XML source (one pass per
element type, each with an explicit schema so node and member order are
kept) into the shape of the ``osm_elements`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.tables import path_part

_TAGS = "tag array<struct<_k:string,_v:string>>"
_SCHEMAS = {
    "node": f"_id long, _version int, _lat double, _lon double, {_TAGS}",
    "way": f"_id long, _version int, nd array<struct<_ref:long>>, {_TAGS}",
    "relation": f"_id long, _version int, member array<struct<_type:string,_ref:long,_role:string>>, {_TAGS}",
}
MEMBER_TYPE = "array<struct<member_type:string,ref:bigint,role:string>>"

# Extract name from a file path: the file name without an .osm or .xml extension.
DEFAULT_EXTRACT_PATTERN = r"([^/]+?)(\.osm|\.xml)?$"


def _read(spark: SparkSession, paths, element_type: str) -> DataFrame:
    return (
        spark.read.format("xml").option("rowTag", element_type).option("ignoreSurroundingSpaces", "false")
        .schema(_SCHEMAS[element_type]).load(paths)
    )


def read_osm_xml(spark: SparkSession, paths, extract_pattern: str = DEFAULT_EXTRACT_PATTERN) -> DataFrame:
    """One row per element of every extract, with ``extract_name`` from the file path."""
    name = path_part(extract_pattern)
    tags = F.coalesce(
        F.transform("tag", lambda t: F.struct(t["_k"].alias("key"), t["_v"].alias("value"))),
        F.array().cast("array<struct<key:string,value:string>>"),
    )
    common = [F.col("_id").alias("element_id")]
    nodes = _read(spark, paths, "node").select(
        *common, F.lit("node").alias("element_type"), F.col("_version").alias("version"),
        F.col("_lat").alias("lat"), F.col("_lon").alias("lon"),
        F.lit(None).cast("array<bigint>").alias("node_refs"), F.lit(None).cast(MEMBER_TYPE).alias("members"),
        tags.alias("tags"), name.alias("extract_name"),
    )
    ways = _read(spark, paths, "way").select(
        *common, F.lit("way").alias("element_type"), F.col("_version").alias("version"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        F.coalesce(F.transform("nd", lambda n: n["_ref"]), F.array().cast("array<bigint>")).alias("node_refs"),
        F.lit(None).cast(MEMBER_TYPE).alias("members"), tags.alias("tags"), name.alias("extract_name"),
    )
    relations = _read(spark, paths, "relation").select(
        *common, F.lit("relation").alias("element_type"), F.col("_version").alias("version"),
        F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"),
        F.lit(None).cast("array<bigint>").alias("node_refs"),
        F.coalesce(
            F.transform("member", lambda m: F.struct(
                m["_type"].alias("member_type"), m["_ref"].alias("ref"), F.coalesce(m["_role"], F.lit("")).alias("role"))),
            F.array().cast(MEMBER_TYPE),
        ).alias("members"),
        tags.alias("tags"), name.alias("extract_name"),
    )
    return nodes.unionByName(ways).unionByName(relations)
