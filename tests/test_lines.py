"""Routes put in order from their ends, and simplified shapes, against rules checked point by point."""

import math
import random
from collections import defaultdict

import pytest

from anden.functions.geo import EARTH_RADIUS_M as R
from anden.operators.lines import ordered_ways, simplify_shapes
from anden.plans import shapes


def test_lines_rings_branches_and_closed_ways():
    p = [(float(k), 0.0) for k in range(12)]
    assert ordered_ways({5: (p[0], p[1])}) == [(5, 5, "line", 1, False)]
    assert ordered_ways({8: (p[1], p[0]), 3: (p[1], p[2]), 4: (p[3], p[2])}) == [(4, 3, "line", 1, False), (3, 3, "line", 2, True), (8, 3, "line", 3, False)]
    assert ordered_ways({1: (p[0], p[1]), 2: (p[0], p[1])}) == [(1, 1, "ring", 1, False), (2, 1, "ring", 2, True)]
    assert ordered_ways({9: (p[0], p[1]), 2: (p[2], p[1]), 6: (p[0], p[2])}) == [(2, 2, "ring", 1, False), (9, 2, "ring", 2, True), (6, 2, "ring", 3, False)]
    star = ordered_ways({1: (p[0], p[1]), 2: (p[0], p[2]), 3: (p[3], p[0]), 7: (p[5], p[5]), 8: (p[0], p[0])})
    assert sorted(star) == [(1, 1, "branched", None, None), (2, 1, "branched", None, None), (3, 1, "branched", None, None), (7, 7, "closed", None, None), (8, 8, "closed", None, None)]


def test_every_line_can_be_driven(spark, odd_dir):
    ends = {(r.relation_id, r.way_id): (tuple(r.start_point), tuple(r.end_point)) for r in shapes.attach_way_geometry(spark, odd_dir).collect()}
    rows = shapes.assemble_routes(spark, odd_dir).collect()
    assert {(r.relation_id, r.way_id) for r in rows} == ends.keys() and len(rows) == len(ends)
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.relation_id, r.piece_id].append(r)
    for (relation, piece), ways in pieces.items():
        assert piece == min(r.way_id for r in ways) and len({r.kind for r in ways}) == 1
        if ways[0].kind in ("line", "ring"):
            driven = [ends[relation, r.way_id][:: -1 if r.reversed else 1] for r in sorted(ways, key=lambda r: r.way_number)]
            assert [r.way_number for r in sorted(ways, key=lambda r: r.way_number)] == list(range(1, len(ways) + 1))
            assert all(a[1] == b[0] for a, b in zip(driven, driven[1:]))
            assert (driven[0][0] == driven[-1][1]) == (ways[0].kind == "ring")


def apart(p, a, b):
    """Distance in metres from a point to a segment, on a plane around the point."""
    flat = lambda q: (R * math.cos(math.radians(p[0])) * math.radians(q[1] - p[1]), R * math.radians(q[0] - p[0]))
    (x1, y1), (x2, y2) = flat(a), flat(b)
    dx, dy = x2 - x1, y2 - y1
    share = min(1, max(0, -(x1 * dx + y1 * dy) / (dx * dx + dy * dy))) if dx or dy else 0
    return round(math.hypot(x1 + share * dx, y1 + share * dy), 3)


def simplified(points):
    """The sequences that remain of [(sequence, (lat, lon))], by the rule as it reads."""
    if len(points) < 3:
        return [s for s, _ in points]
    far, at = max((apart(p, points[0][1], points[-1][1]), -k) for k, (_, p) in enumerate(points[1:-1], 1))
    return simplified(points[: -at + 1])[:-1] + simplified(points[-at:]) if far > 5 else [points[0][0], points[-1][0]]


@pytest.mark.parametrize("source", ["table", "made up"])
def test_shapes_keep_their_line(spark, odd_dir, source):
    if source == "table":
        full = shapes.build_shapes(spark, odd_dir)
    else:
        rng = random.Random(6)
        rows = [("f", f"s{k}", 43 + 1e-4 * rng.gauss(q * rng.choice([0, 1, 3]), 1), -3 + 1e-3 * abs(q % 40 - 20), q, q) for k in range(5) for q in range(1, 120)]
        rows += [("f", "one", 43.0, -3.0, 4, 0), ("f", "loop", 43.0, -3.0, 1, 0), ("f", "loop", 43.0001, -3.0, 2, 11), ("f", "loop", 43.0, -3.0, 3, 22)]
        rows += [("f", "twice", 43.0, -3.0, q, 0) for q in (1, 2, 2, 3)] + [("f", "gap", None if q == 2 else 43.0, -3.0, q, 0) for q in (1, 2, 3)]
        full = spark.createDataFrame(rows, "feed_id string, shape_id string, shape_pt_lat double, shape_pt_lon double, shape_pt_sequence int, shape_dist_traveled int")
    lines, got = defaultdict(list), defaultdict(list)
    for r in full.collect():
        lines[r.feed_id, r.shape_id].append((r.shape_pt_sequence, (r.shape_pt_lat, r.shape_pt_lon)))
    simple = simplify_shapes(full)
    assert simple.exceptAll(full).count() == 0
    for r in simple.collect():
        got[r.feed_id, r.shape_id].append(r.shape_pt_sequence)
    for shape, points in lines.items():
        points.sort(key=lambda x: x[0])
        whole = len({s for s, _ in points}) < len(points) or any(None in p for _, p in points)
        assert sorted(got[shape]) == ([s for s, _ in points] if whole else simplified(points)), shape
    assert (sum(map(len, got.values())) < sum(map(len, lines.values()))) == (source == "made up")
