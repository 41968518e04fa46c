"""Shape jobs: published GTFS ``shapes`` from route relations and a map extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anden.operators import lines, osm
from anden.operators import shapes as sh
from anden.session import work_dir
from anden.tables import read_partitioned, read_table, stored

# Feeds whose every shape also gets a return shape (tram lines run both ways on one relation).
RETURN_SHAPE_FEEDS = ("ria_tram",)


@dataclass
class ShapeStages:
    """Intermediate frames of one shape build, for reports that need several of them."""
    elements: DataFrame
    ways: DataFrame
    members: DataFrame
    relations: DataFrame
    attached: DataFrame
    oriented: DataFrame


def shape_stages(route_relations: DataFrame, elements: DataFrame) -> ShapeStages:
    current = osm.dedupe_osm_elements(elements)
    members = osm.read_relation_members(current)
    relations = sh.distinct_relations(route_relations, members)
    used = members.join(relations, "relation_id", "left_semi").select(F.lit("way").alias("element_type"), F.col("way_id").alias("element_id"))
    # Only ways of these relations look up their points.
    ways = osm.build_osm_ways(current.where("element_type = 'node'").unionByName(current.join(used, ["element_type", "element_id"], "left_semi").select(current.columns)))
    attached = sh.attach_way_geometry(members, relations, ways)
    return ShapeStages(current, ways, members, relations, attached, sh.orient_ways(attached))


def measured_points(oriented: DataFrame, keep_last: bool = True, metric: str = "haversine") -> DataFrame:
    return sh.cumulative_distance(sh.segment_distances(sh.shape_points(oriented, keep_last), metric))


def return_shape_ids(route_relations: DataFrame, feeds=RETURN_SHAPE_FEEDS) -> DataFrame:
    return route_relations.where(F.col("feed_id").isin(*feeds)).select("feed_id", "shape_id").distinct()


def shapes(route_relations: DataFrame, elements: DataFrame, return_ids: DataFrame | None = None,
           keep_last: bool = True, metric: str = "haversine") -> DataFrame:
    """Every feed's shapes, return shapes included, in the published column order."""
    stages = shape_stages(route_relations, elements)
    assigned = sh.assign_shape_ids(measured_points(stages.oriented, keep_last, metric), route_relations)
    listed = return_ids if return_ids is not None else return_shape_ids(route_relations)
    return sh.reverse_shapes(assigned, listed)


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "route_relations"), read_table(spark, tables_dir, "osm_elements")


# Jobs over a folder of tables.

def dedupe_osm_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return osm.dedupe_osm_elements(read_table(spark, tables_dir, "osm_elements"))


def build_osm_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return osm.build_osm_ways(dedupe_osm_elements(spark, tables_dir))


def read_relation_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return osm.read_relation_members(dedupe_osm_elements(spark, tables_dir))


def relation_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return osm.relation_refs(dedupe_osm_elements(spark, tables_dir))


def distinct_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_stages(*_inputs(spark, tables_dir)).relations


def attach_way_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_stages(*_inputs(spark, tables_dir)).attached


def orient_ways(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shape_stages(*_inputs(spark, tables_dir)).oriented


def shape_points(spark: SparkSession, tables_dir: str, keep_last: bool = True) -> DataFrame:
    return sh.shape_points(orient_ways(spark, tables_dir), keep_last)


def segment_distances(spark: SparkSession, tables_dir: str, metric: str = "haversine") -> DataFrame:
    return sh.segment_distances(shape_points(spark, tables_dir), metric)


def cumulative_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sh.cumulative_distance(segment_distances(spark, tables_dir))


def assign_shape_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    route_relations, _ = _inputs(spark, tables_dir)
    return sh.assign_shape_ids(cumulative_distance(spark, tables_dir), route_relations)


def reverse_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    route_relations, _ = _inputs(spark, tables_dir)
    return sh.reverse_shapes(assign_shape_ids(spark, tables_dir), return_shape_ids(route_relations))


def build_shapes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shape job: writes shapes and the orientation report, and returns the shapes as written."""
    schema = shapes(*_inputs(spark, tables_dir)).schema
    paths = write_shapes(spark, tables_dir, out_dir or work_dir(spark, "shapes"))
    return read_partitioned(spark, paths["shapes"], schema=schema).select(schema.names)


def build_shapes_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes measured the legacy way: last vertex of each way dropped, swapped-axis Mercator."""
    return shapes(*_inputs(spark, tables_dir), keep_last=False, metric="mercator_swapped")


def shape_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sh.shape_lengths(cumulative_distance(spark, tables_dir))


def shape_orientation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = shape_stages(*_inputs(spark, tables_dir))
    return sh.shape_orientation_report(s.relations, s.members, s.attached, s.oriented)


def assemble_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each route relation's ways in driving order from their ends alone, with branches, rings and gaps."""
    return lines.assemble_routes(attach_way_geometry(spark, tables_dir))


def simplify_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published shapes with fewer points, none of the dropped ones more than 5 m from the remaining line."""
    return lines.simplify_shapes(shapes(*_inputs(spark, tables_dir)))


def write_shapes(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, str]:
    """Writes shapes per feed ordered by shape and sequence, and the orientation report."""
    route_relations, elements = _inputs(spark, tables_dir)
    stages = shape_stages(route_relations, elements)
    oriented = stored(stages.oriented, "oriented_ways")
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("shapes", "shape_orientation_report")}
    sh.shape_orientation_report(stages.relations, stages.members, oriented, oriented) \
        .write.mode("errorifexists").parquet(paths["shape_orientation_report"])
    assigned = sh.assign_shape_ids(measured_points(oriented), route_relations)
    (
        stored(sh.reverse_shapes(assigned, return_shape_ids(route_relations)), "shape_rows")
        .repartitionByRange("feed_id", "shape_id", "shape_pt_sequence")
        .sortWithinPartitions("feed_id", "shape_id", "shape_pt_sequence")
        .write.mode("errorifexists").partitionBy("feed_id").parquet(paths["shapes"])
    )
    return paths


# Reference SQL (DuckDB dialect) for these jobs, over the input tables as views.

_CURRENT = """
current AS (
  SELECT element_id, element_type, version, lat, lon, node_refs, members, tags, extract_name FROM (
    SELECT *, row_number() OVER (PARTITION BY element_type, element_id ORDER BY version DESC NULLS LAST,
      extract_name DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rk
    FROM osm_elements) WHERE rk = 1)"""

_WAYS = """
way_tags AS (
  SELECT element_id AS way_id, node_refs,
    CASE WHEN len(list_filter(tags, lambda t: t.key = 'highway')) > 0 THEN 'highway'
         WHEN len(list_filter(tags, lambda t: t.key = 'railway')) > 0 THEN 'railway' END AS layer, tags
  FROM current WHERE element_type = 'way'),
way_refs AS (
  SELECT way_id, layer, tags, unnest(node_refs) AS node_id, unnest(range(len(node_refs))) AS pos
  FROM way_tags WHERE layer IS NOT NULL),
ways AS (
  SELECT r.way_id, any_value(r.layer) AS layer,
    any_value(list_filter(r.tags, lambda t: t.key = r.layer)[1].value) AS sub_type,
    any_value(list_filter(r.tags, lambda t: t.key = 'name')[1].value) AS name,
    list({'lon': n.lon, 'lat': n.lat} ORDER BY r.pos) AS points
  FROM way_refs r JOIN current n ON n.element_type = 'node' AND n.element_id = r.node_id
  GROUP BY r.way_id HAVING count(*) >= 2)"""

_MEMBERS = """
rel_ways AS (
  SELECT element_id AS relation_id, list_filter(members, lambda m: m.member_type = 'way') AS ws
  FROM current WHERE element_type = 'relation'),
members AS (
  SELECT relation_id, CAST(unnest(range(1, len(ws) + 1)) AS INTEGER) AS way_order, unnest(ws) AS m FROM rel_ways),
member_rows AS (SELECT relation_id, way_order, m.ref AS way_id, m.role AS role FROM members),
relations AS (
  SELECT DISTINCT relation_id FROM route_relations r
  WHERE relation_id IS NOT NULL AND EXISTS (SELECT 1 FROM member_rows m WHERE m.relation_id = r.relation_id)),
attached AS (
  SELECT m.relation_id, m.way_order, m.way_id, w.layer, w.points, w.points[1] AS start_point,
    w.points[-1] AS end_point
  FROM member_rows m JOIN ways w ON w.way_id = m.way_id
  WHERE m.relation_id IN (SELECT relation_id FROM relations))"""

_ORIENTED = """
numbered AS (SELECT *, row_number() OVER (PARTITION BY relation_id ORDER BY way_order) AS rn FROM attached),
fold AS (
  SELECT relation_id, rn, way_order, false AS reversed, false AS connected, end_point AS cur_end
  FROM numbered WHERE rn = 1
  UNION ALL
  SELECT a.relation_id, a.rn, a.way_order,
    (f.way_order = a.way_order - 1 AND a.start_point <> a.end_point AND a.end_point = f.cur_end) AS reversed,
    (f.way_order = a.way_order - 1 AND
      (CASE WHEN a.start_point <> a.end_point AND a.end_point = f.cur_end THEN a.end_point ELSE a.start_point END)
        = f.cur_end) AS connected,
    CASE WHEN f.way_order = a.way_order - 1 AND a.start_point <> a.end_point AND a.end_point = f.cur_end
         THEN a.start_point ELSE a.end_point END AS cur_end
  FROM fold f JOIN numbered a ON a.relation_id = f.relation_id AND a.rn = f.rn + 1),
oriented AS (
  SELECT n.relation_id, n.way_order, n.way_id, n.layer,
    CASE WHEN f.reversed THEN list_reverse(n.points) ELSE n.points END AS points, f.reversed, f.connected
  FROM numbered n JOIN fold f ON f.relation_id = n.relation_id AND f.rn = n.rn)"""


def _points_sql(keep_last: bool) -> str:
    drop = ("coalesce(lead(points[1]) OVER (PARTITION BY relation_id ORDER BY way_order) = points[-1], false)"
            if keep_last else "true")
    return f"""
kept AS (
  SELECT relation_id, way_order, way_id,
    CASE WHEN {drop} THEN points[1:len(points) - 1] ELSE points END AS kp FROM oriented),
pts AS (SELECT relation_id, way_order, way_id, unnest(range(1, len(kp) + 1)) AS i, unnest(kp) AS pt FROM kept),
points AS (
  SELECT relation_id, CAST(row_number() OVER (PARTITION BY relation_id ORDER BY way_order, i) AS INTEGER)
      AS shape_pt_sequence, pt.lat AS shape_pt_lat, pt.lon AS shape_pt_lon, way_id
  FROM pts)"""


def _segments_sql(metric: str) -> str:
    lat1, lon1 = "lag(shape_pt_lat) OVER w", "lag(shape_pt_lon) OVER w"
    if metric == "haversine":
        d = (f"2 * 6371008.8 * asin(sqrt(pow(sin(radians(shape_pt_lat - {lat1}) / 2), 2) + cos(radians({lat1}))"
             f" * cos(radians(shape_pt_lat)) * pow(sin(radians(shape_pt_lon - {lon1}) / 2), 2)))")
    else:
        x = "6378137.0 * radians({lat})"
        y = "6378137.0 * ln(tan(pi() / 4 + radians({lon}) / 2))"
        d = (f"sqrt(pow({x.format(lat='shape_pt_lat')} - {x.format(lat=lat1)}, 2)"
             f" + pow({y.format(lon='shape_pt_lon')} - {y.format(lon=lon1)}, 2))")
    return f"""
segments AS (
  SELECT relation_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon,
    CASE WHEN shape_pt_sequence = 1 THEN 0.0 ELSE coalesce({d}, 0.0) END AS segment_m
  FROM points WINDOW w AS (PARTITION BY relation_id ORDER BY shape_pt_sequence)),
measured AS (
  SELECT relation_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon,
    CAST(sum(floor(segment_m)) OVER (PARTITION BY relation_id ORDER BY shape_pt_sequence) AS INTEGER)
      AS shape_dist_traveled
  FROM segments)"""


_ASSIGNED = """
assigned AS (
  SELECT r.feed_id, r.shape_id, m.shape_pt_lat, m.shape_pt_lon, m.shape_pt_sequence, m.shape_dist_traveled
  FROM measured m JOIN (SELECT DISTINCT feed_id, shape_id, relation_id FROM route_relations
                        WHERE relation_id IS NOT NULL) r ON r.relation_id = m.relation_id),
listed AS (SELECT DISTINCT feed_id, shape_id FROM route_relations WHERE feed_id = 'ria_tram'),
shapes AS (
  SELECT * FROM assigned
  UNION ALL
  SELECT a.feed_id, a.shape_id || '-V', a.shape_pt_lat, a.shape_pt_lon,
    CAST(max(a.shape_pt_sequence) OVER s + 1 - a.shape_pt_sequence AS INTEGER),
    CAST(arg_max(a.shape_dist_traveled, a.shape_pt_sequence) OVER s - a.shape_dist_traveled AS INTEGER)
  FROM assigned a JOIN listed l ON l.feed_id = a.feed_id AND l.shape_id = a.shape_id
  WINDOW s AS (PARTITION BY a.feed_id, a.shape_id))"""

_CHAIN = f"WITH RECURSIVE {_CURRENT}, {_WAYS}, {_MEMBERS}, {_ORIENTED}"

DEDUPE_OSM_ELEMENTS_SQL = f"WITH {_CURRENT}\nSELECT * FROM current"

BUILD_OSM_WAYS_SQL = f"WITH {_CURRENT}, {_WAYS}\nSELECT way_id, layer, sub_type, name, points FROM ways"

READ_RELATION_MEMBERS_SQL = f"WITH {_CURRENT}, {_WAYS}, {_MEMBERS}\nSELECT * FROM member_rows"

RELATION_REFS_SQL = f"""WITH {_CURRENT}
SELECT DISTINCT relation_id, t.value AS ref FROM (
  SELECT element_id AS relation_id, unnest(tags) AS t FROM current WHERE element_type = 'relation')
WHERE t.key = 'ref'"""

DISTINCT_RELATIONS_SQL = f"WITH {_CURRENT}, {_WAYS}, {_MEMBERS}\nSELECT relation_id FROM relations"

ATTACH_WAY_GEOMETRY_SQL = f"WITH {_CURRENT}, {_WAYS}, {_MEMBERS}\nSELECT * FROM attached"

ORIENT_WAYS_SQL = f"{_CHAIN}\nSELECT * FROM oriented"

SHAPE_POINTS_SQL = f"{_CHAIN}, {_points_sql(True)}\nSELECT * FROM points"

SEGMENT_DISTANCES_SQL = f"{_CHAIN}, {_points_sql(True)}, {_segments_sql('haversine')}\nSELECT * FROM segments"

CUMULATIVE_DISTANCE_SQL = f"{_CHAIN}, {_points_sql(True)}, {_segments_sql('haversine')}\nSELECT * FROM measured"

SHAPE_LENGTHS_SQL = f"""{_CHAIN}, {_points_sql(True)}, {_segments_sql('haversine')}
SELECT relation_id, max(shape_dist_traveled) AS length_m, count(*) AS n_points FROM measured GROUP BY relation_id"""

ASSIGN_SHAPE_IDS_SQL = f"{_CHAIN}, {_points_sql(True)}, {_segments_sql('haversine')}, {_ASSIGNED}\nSELECT * FROM assigned"

REVERSE_SHAPES_SQL = f"{_CHAIN}, {_points_sql(True)}, {_segments_sql('haversine')}, {_ASSIGNED}\nSELECT * FROM shapes"

BUILD_SHAPES_SQL = REVERSE_SHAPES_SQL

BUILD_SHAPES_REFERENCE_SQL = (
    f"{_CHAIN}, {_points_sql(False)}, {_segments_sql('mercator_swapped')}, {_ASSIGNED}\nSELECT * FROM shapes"
)

SHAPE_ORIENTATION_REPORT_SQL = f"""{_CHAIN}
SELECT r.relation_id,
  (SELECT count(*) FROM member_rows m WHERE m.relation_id = r.relation_id) AS n_members,
  (SELECT count(*) FROM member_rows m WHERE m.relation_id = r.relation_id)
    - (SELECT count(*) FROM attached a WHERE a.relation_id = r.relation_id) AS n_missing,
  (SELECT count(*) FROM oriented o WHERE o.relation_id = r.relation_id) AS n_ways,
  (SELECT count(*) FROM oriented o WHERE o.relation_id = r.relation_id AND o.reversed) AS n_reversed,
  (SELECT count(*) FROM oriented o WHERE o.relation_id = r.relation_id AND NOT o.connected AND o.way_order <> 1) AS n_gaps
FROM relations r"""
