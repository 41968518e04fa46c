"""Map elements: merge overlapping extracts and build way polylines.

Element ids are global (shared by every feed); node, way and relation ids are
separate spaces, so every key here starts with ``element_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anden.functions.geo import point

ELEMENT_COLUMNS = ["element_id", "element_type", "version", "lat", "lon", "node_refs", "members", "tags", "extract_name"]


def dedupe_osm_elements(elements: DataFrame) -> DataFrame:
    """One current row per ``(element_type, element_id)``.

    The highest version wins, ties to the greatest extract name; the remaining
    columns break any further tie so the choice is deterministic. Written as an
    aggregate so duplicates collapse map-side before the shuffle.
    """
    rank = F.struct("version", "extract_name", "lat", "lon", "node_refs", "members", "tags")
    best = elements.groupBy("element_type", "element_id").agg(F.max(rank).alias("_best"))
    return best.select(
        "element_id", "element_type", "_best.version", "_best.lat", "_best.lon",
        "_best.node_refs", "_best.members", "_best.tags", "_best.extract_name",
    )


def _tag_value(key) -> F.Column:
    """The value of the first tag with this key (exact match), or null."""
    k = key if isinstance(key, F.Column) else F.lit(key)
    return F.try_element_at(F.filter("tags", lambda t: t["key"] == k), F.lit(1))["value"]


def build_osm_ways(elements: DataFrame) -> DataFrame:
    """Road and rail polylines: ``(way_id, layer, sub_type, name, points)``.

    ``elements`` are deduplicated. A way with a ``highway`` tag is a road (even
    if it also has ``railway``), else with ``railway`` a rail line. Node refs
    resolve to ``(lon, lat)`` in stored order; refs to absent nodes are skipped
    and ways left with under two points dropped.
    """
    def has_key(key: str) -> F.Column:
        return F.exists("tags", lambda t: t["key"] == key)

    ways = (
        elements.where(F.col("element_type") == "way")
        .withColumn("layer", F.when(has_key("highway"), F.lit("highway")).when(has_key("railway"), F.lit("railway")))
        .where(F.col("layer").isNotNull())
        .select(F.col("element_id").alias("way_id"), "layer",
                _tag_value(F.col("layer")).alias("sub_type"), _tag_value("name").alias("name"), "node_refs")
    )
    nodes = elements.where(F.col("element_type") == "node").select(
        F.col("element_id").alias("node_id"), point("lon", "lat").alias("pt")
    )
    refs = ways.select("way_id", F.posexplode("node_refs").alias("pos", "node_id"))
    resolved = (
        refs.join(nodes, "node_id")
        .groupBy("way_id")
        .agg(F.array_sort(F.collect_list(F.struct("pos", "pt"))).alias("_pts"))
        .select("way_id", F.transform("_pts", lambda x: x["pt"]).alias("points"))
        .where(F.size("points") >= 2)
    )
    return ways.drop("node_refs").join(resolved, "way_id").select("way_id", "layer", "sub_type", "name", "points")


def read_relation_members(elements: DataFrame) -> DataFrame:
    """Way members of each relation in document order, numbered from 1.

    Node and other members are skipped and not counted; a way listed twice
    appears twice; members are kept even if the way is not in the map.
    """
    rels = elements.where(F.col("element_type") == "relation").select(
        F.col("element_id").alias("relation_id"),
        F.filter("members", lambda m: m["member_type"] == "way").alias("_ways"),
    )
    return rels.select("relation_id", F.posexplode("_ways").alias("_pos", "_m")).select(
        "relation_id", (F.col("_pos") + 1).cast("int").alias("way_order"),
        F.col("_m.ref").alias("way_id"), F.col("_m.role").alias("role"),
    )


def relation_refs(elements: DataFrame) -> DataFrame:
    """``(relation_id, ref)`` for every distinct value of a relation's ``ref`` tag."""
    rels = elements.where(F.col("element_type") == "relation")
    return (
        rels.select(F.col("element_id").alias("relation_id"), F.explode("tags").alias("t"))
        .where(F.col("t.key") == "ref")
        .select("relation_id", F.col("t.value").alias("ref"))
        .distinct()
    )
