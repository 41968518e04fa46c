"""Route shapes: ordered points with cumulative distance, from OSM relations.

A relation's ways are collected once per relation (bounded by one route),
oriented with a single fold over their endpoints, and exploded to points. The
fold's ``groupBy(relation_id)`` leaves the data hash-partitioned by relation,
so the point numbering and distance windows that follow need no shuffle.
Each relation is measured once and then copied to every shape id using it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.geo import POINT_TYPE, distance_m, line_end, line_start

_FLAG_TYPE = "array<struct<reversed:boolean,connected:boolean>>"

SHAPE_COLUMNS = ["feed_id", "shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"]


def distinct_relations(route_relations: DataFrame, members: DataFrame) -> DataFrame:
    """Relations named by any feed that have at least one way member in the map."""
    named = route_relations.where(F.col("relation_id").isNotNull()).select("relation_id").distinct()
    return named.join(members.select("relation_id"), "relation_id", "left_semi")


def attach_way_geometry(members: DataFrame, relations: DataFrame, ways: DataFrame) -> DataFrame:
    """Members of the processed relations joined to their polylines, with endpoints.

    Members whose way has no polyline vanish, leaving gaps in ``way_order``.
    """
    return (
        members.join(relations, "relation_id", "left_semi")
        .join(ways.select("way_id", "layer", "points"), "way_id")
        .select("relation_id", "way_order", "way_id", "layer", "points",
                line_start("points").alias("start_point"), line_end("points").alias("end_point"))
    )


def _orientation_step(acc, w):
    """One fold step: flip ``w`` when it ends where its oriented predecessor ends."""
    follows = F.coalesce(acc["prev_order"] == w["way_order"] - 1, F.lit(False))
    closed = F.coalesce(w["start_point"] == w["end_point"], F.lit(False))
    flip = follows & ~closed & F.coalesce(w["end_point"] == acc["prev_end"], F.lit(False))
    start = F.when(flip, w["end_point"]).otherwise(w["start_point"])
    end = F.when(flip, w["start_point"]).otherwise(w["end_point"])
    connected = follows & F.coalesce(start == acc["prev_end"], F.lit(False))
    flag = F.struct(flip.alias("reversed"), connected.alias("connected"))
    return F.struct(
        w["way_order"].alias("prev_order"), end.alias("prev_end"),
        F.concat(acc["flags"], F.array(flag)).alias("flags"),
    )


def orient_ways(attached: DataFrame) -> DataFrame:
    """Orients each relation's ways into one chain.

    Ways are taken in ``way_order``; a way flips when its end equals the end of
    way ``way_order - 1`` after that way's own orientation. First ways, ways
    after a gap and closed ways never flip. ``connected`` tells whether the
    oriented start meets the predecessor. One fold per relation over endpoints.
    """
    grouped = attached.groupBy("relation_id").agg(
        F.array_sort(F.collect_list(F.struct("way_order", "way_id", "layer", "points", "start_point", "end_point"))).alias("_ways")
    )
    init = F.struct(
        F.lit(None).cast("int").alias("prev_order"),
        F.lit(None).cast(POINT_TYPE).alias("prev_end"),
        F.array().cast(_FLAG_TYPE).alias("flags"),
    )
    folded = grouped.select("relation_id", "_ways", F.aggregate("_ways", init, _orientation_step)["flags"].alias("_flags"))
    rows = folded.select("relation_id", F.inline(F.arrays_zip("_ways", "_flags")))
    return rows.select(
        "relation_id", F.col("_ways.way_order").alias("way_order"), F.col("_ways.way_id").alias("way_id"),
        F.col("_ways.layer").alias("layer"),
        F.when(F.col("_flags.reversed"), F.reverse("_ways.points")).otherwise(F.col("_ways.points")).alias("points"),
        F.col("_flags.reversed").alias("reversed"), F.col("_flags.connected").alias("connected"),
    )


def shape_points(oriented: DataFrame, keep_last: bool = True) -> DataFrame:
    """Numbered points of each relation, each joint once.

    Every vertex of a way but its last is taken; the last too unless the next
    listed way starts exactly there (``keep_last=False`` always drops it).
    Numbering runs per relation in way order, then vertex order: per-way counts
    are summed in a window over ways, so no window runs over points.
    """
    ways = Window.partitionBy("relation_id").orderBy("way_order")
    n = F.size("points")
    next_start = F.lead(line_start("points")).over(ways)
    drop_last = F.coalesce(next_start == line_end("points"), F.lit(False)) if keep_last else F.lit(True)
    kept = F.when(drop_last, F.slice("points", 1, n - 1)).otherwise(F.col("points"))
    with_kept = oriented.withColumn("_kept", kept)
    before = ways.rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.size("_kept")).over(before), F.lit(0))
    exploded = with_kept.withColumn("_offset", offset).select(
        "relation_id", "way_id", "_offset", F.posexplode("_kept").alias("_pos", "_pt")
    )
    return exploded.select(
        "relation_id", (F.col("_offset") + F.col("_pos") + 1).cast("int").alias("shape_pt_sequence"),
        F.col("_pt.lat").alias("shape_pt_lat"), F.col("_pt.lon").alias("shape_pt_lon"), "way_id",
    )


def segment_distances(points: DataFrame, metric: str = "haversine") -> DataFrame:
    """Metres from each point to the previous one of its relation; 0 for the first."""
    seq = Window.partitionBy("relation_id").orderBy("shape_pt_sequence")
    prev_lat, prev_lon = F.lag("shape_pt_lat").over(seq), F.lag("shape_pt_lon").over(seq)
    d = distance_m(prev_lat, prev_lon, F.col("shape_pt_lat"), F.col("shape_pt_lon"), metric)
    return points.select(
        "relation_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon",
        F.when(F.col("shape_pt_sequence") == 1, F.lit(0.0)).otherwise(F.coalesce(d, F.lit(0.0))).alias("segment_m"),
    )


def cumulative_distance(segments: DataFrame) -> DataFrame:
    """Running distance in whole metres; each segment is truncated before it is added."""
    upto = Window.partitionBy("relation_id").orderBy("shape_pt_sequence").rowsBetween(Window.unboundedPreceding, 0)
    return segments.select(
        "relation_id", "shape_pt_sequence", "shape_pt_lat", "shape_pt_lon",
        F.sum(F.floor("segment_m")).over(upto).cast("int").alias("shape_dist_traveled"),
    )


def assign_shape_ids(measured: DataFrame, route_relations: DataFrame) -> DataFrame:
    """Copies each relation's points to every ``(feed_id, shape_id)`` mapped to it."""
    mapping = route_relations.where(F.col("relation_id").isNotNull()).select("feed_id", "shape_id", "relation_id").distinct()
    return measured.join(mapping, "relation_id").select(*SHAPE_COLUMNS)


def reverse_shapes(shapes: DataFrame, listed: DataFrame, suffix: str = "-V") -> DataFrame:
    """Adds a backward copy of each listed ``(feed_id, shape_id)`` named ``shape_id + suffix``.

    Sequence ``n + 1 - s`` and distance ``D - d``, with n points and D the
    distance at the last point.
    """
    chosen = shapes.join(listed.select("feed_id", "shape_id").distinct(), ["feed_id", "shape_id"], "left_semi")
    shape = Window.partitionBy("feed_id", "shape_id")
    backward = (
        chosen.withColumn("_n", F.max("shape_pt_sequence").over(shape))
        .withColumn("_total", F.max_by("shape_dist_traveled", "shape_pt_sequence").over(shape))
        .select(
            "feed_id", F.concat("shape_id", F.lit(suffix)).alias("shape_id"), "shape_pt_lat", "shape_pt_lon",
            (F.col("_n") + 1 - F.col("shape_pt_sequence")).cast("int").alias("shape_pt_sequence"),
            (F.col("_total") - F.col("shape_dist_traveled")).cast("int").alias("shape_dist_traveled"),
        )
    )
    return shapes.select(*SHAPE_COLUMNS).unionByName(backward)


def shape_lengths(measured: DataFrame) -> DataFrame:
    """Length in whole metres and number of points per relation."""
    return measured.groupBy("relation_id").agg(
        F.max("shape_dist_traveled").alias("length_m"), F.count(F.lit(1)).alias("n_points")
    )


def shape_orientation_report(relations: DataFrame, members: DataFrame, attached: DataFrame, oriented: DataFrame) -> DataFrame:
    """Per processed relation: members, members missing from the map, ways, reversals, gaps."""
    m = members.join(relations, "relation_id", "left_semi").groupBy("relation_id").agg(F.count(F.lit(1)).alias("n_members"))
    a = attached.groupBy("relation_id").agg(F.count(F.lit(1)).alias("_n_attached"))
    o = oriented.groupBy("relation_id").agg(
        F.count(F.lit(1)).alias("n_ways"),
        F.sum(F.col("reversed").cast("long")).alias("n_reversed"),
        F.sum((~F.col("connected") & (F.col("way_order") != 1)).cast("long")).alias("n_gaps"),
    )
    out = relations.join(m, "relation_id", "left").join(a, "relation_id", "left").join(o, "relation_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "relation_id",
        F.coalesce("n_members", zero).alias("n_members"),
        (F.coalesce("n_members", zero) - F.coalesce("_n_attached", zero)).alias("n_missing"),
        F.coalesce("n_ways", zero).alias("n_ways"),
        F.coalesce("n_reversed", zero).alias("n_reversed"),
        F.coalesce("n_gaps", zero).alias("n_gaps"),
    )
