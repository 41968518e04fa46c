import math

from pyspark.sql import functions as F

from anden.operators import osm
from anden.operators import shapes as sh
from anden.plans.shapes import shape_stages, shapes

ELEMENT_SCHEMA = ("element_id long, element_type string, version int, lat double, lon double, node_refs array<long>, "
                  "members array<struct<member_type:string,ref:long,role:string>>, "
                  "tags array<struct<key:string,value:string>>, extract_name string")
# Made-up points as (lon, lat): A, B, C, D.
POINTS = {1: (-3.80, 43.46), 2: (-3.79, 43.46), 3: (-3.79, 43.47), 4: (-3.78, 43.47)}


def _node(i, lon, lat, version=1, extract="e1"):
    return (i, "node", version, lat, lon, None, None, [], extract)


def _way(i, refs, key="highway", extract="e1"):
    return (i, "way", 1, None, None, refs, None, [(key, "primary"), ("name", f"W{i}")], extract)


def _relation(i, ways, extract="e1"):
    members = [("node", 1, "stop")] + [("way", w, "") for w in ways]
    return (i, "relation", 1, None, None, None, members, [("type", "route"), ("ref", str(i))], extract)


def _elements(spark, relations, ways, extra=()):
    rows = [_node(i, *p) for i, p in POINTS.items()] + list(ways) + list(relations) + list(extra)
    return spark.createDataFrame(rows, ELEMENT_SCHEMA)


def _route_relations(spark, rows):
    return spark.createDataFrame(rows, "feed_id string, shape_id string, route_name string, relation_id long")


def _hav(a, b):
    (lon1, lat1), (lon2, lat2) = a, b
    p1, p2 = math.radians(lat1), math.radians(lat2)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371008.8 * math.asin(math.sqrt(x))


def _cumulative(seq):
    out, total = [0], 0
    for a, b in zip(seq, seq[1:]):
        total += math.floor(_hav(a, b))
        out.append(total)
    return out


def _shape(df, shape_id):
    rows = df.where(F.col("shape_id") == shape_id).orderBy("shape_pt_sequence").collect()
    return [((r.shape_pt_lon, r.shape_pt_lat), r.shape_dist_traveled) for r in rows]


def test_golden_chain_with_return_shape(spark):
    elements = _elements(spark, [_relation(100, [10, 11, 12])], [_way(10, [1, 2]), _way(11, [3, 2]), _way(12, [3, 4])])
    rr = _route_relations(spark, [("ria_tram", "T", "Tram", 100), ("bus", "B", "Bus", 100), ("bus", "B", "Bus", 100)])
    out = shapes(rr, elements)
    order = [POINTS[i] for i in (1, 2, 3, 4)]
    assert _shape(out, "T") == list(zip(order, _cumulative(order)))
    assert _shape(out, "B") == _shape(out, "T")
    back = _shape(out, "T-V")
    total = _cumulative(order)[-1]
    assert [p for p, _ in back] == order[::-1]
    assert [d for _, d in back] == [total - d for d in _cumulative(order)][::-1]
    assert out.where("shape_id = 'B-V'").count() == 0
    legacy = _shape(shapes(rr, elements, keep_last=False, metric="mercator_swapped"), "T")
    assert [p for p, _ in legacy] == [POINTS[1], POINTS[2], POINTS[3]]
    assert [d for _, d in legacy] == [0, 1115, 2228]


def test_orientation_edge_cases(spark):
    ways = [_way(10, [2, 1]), _way(11, [3, 2]), _way(20, [1, 2, 3, 1]), _way(23, [4, 1]), _way(22, [3, 4])]
    relations = [
        _relation(200, [10, 11]),          # backward first way: never flipped, and the next way does not meet it
        _relation(201, [20, 23]),          # closed first way, then a way ending where the loop ends
        _relation(202, [10, 99, 22]),      # way 99 missing: the way after the gap is not flipped
    ]
    elements = _elements(spark, relations, ways)
    st = shape_stages(_route_relations(spark, [("f", f"S{r}", "x", r) for r in (200, 201, 202)]), elements)
    got = {(r.relation_id, r.way_order): (r.reversed, r.connected) for r in st.oriented.collect()}
    assert got[(200, 1)] == (False, False)
    assert got[(200, 2)] == (False, False)
    assert got[(201, 1)] == (False, False)
    assert got[(201, 2)] == (True, True)
    assert got[(202, 1)] == (False, False)
    assert (202, 2) not in got
    assert got[(202, 3)] == (False, False)
    report = {r.relation_id: r for r in sh.shape_orientation_report(st.relations, st.members, st.attached, st.oriented).collect()}
    assert (report[202].n_members, report[202].n_missing, report[202].n_ways, report[202].n_gaps) == (3, 1, 2, 1)
    assert report[201].n_reversed == 1


def test_orientation_is_idempotent(spark):
    elements = _elements(spark, [_relation(100, [10, 11, 12])], [_way(10, [1, 2]), _way(11, [3, 2]), _way(12, [3, 4])])
    st = shape_stages(_route_relations(spark, [("f", "S", "x", 100)]), elements)
    again = sh.orient_ways(st.oriented.withColumn("start_point", F.element_at("points", 1))
                           .withColumn("end_point", F.element_at("points", -1)))
    assert again.where("reversed").count() == 0


def test_dedupe_and_ways(spark):
    rows = [_node(1, -3.8, 43.46, version=1, extract="a"), _node(1, -3.7, 43.46, version=2, extract="a"),
            _node(2, -3.79, 43.46, version=2, extract="a"), _node(2, -3.6, 43.0, version=2, extract="b"),
            _way(10, [1, 2, 7, 2], key="railway"), _way(11, [1, 7])]
    current = osm.dedupe_osm_elements(spark.createDataFrame(rows, ELEMENT_SCHEMA))
    pts = {r.element_id: (r.lon, r.lat) for r in current.where("element_type = 'node'").collect()}
    assert pts == {1: (-3.7, 43.46), 2: (-3.6, 43.0)}
    ways = {r.way_id: r for r in osm.build_osm_ways(current).collect()}
    assert set(ways) == {10}
    assert ways[10].layer == "railway" and len(ways[10].points) == 3
