"""Lines of routes: ways put in driving order from their ends alone, and shapes with fewer points.

Both look at one route or shape at a time, as wholes that are never large.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from anden.functions.geo import EARTH_RADIUS_M
from anden.operators.shapes import SHAPE_COLUMNS
from anden.session import ship_package

ROUTE = "relation_id long, way_id long, piece_id long, kind string, way_number int, reversed boolean"
Point = tuple[float, float]


def ordered_ways(ways: dict[int, tuple[Point, Point]]) -> list[tuple[int, int, str, int | None, bool | None]]:
    """(way_id, piece_id, kind, way_number, reversed) of each of one route's ways, given by their two ends."""
    meeting, found = defaultdict(list), []
    for way, ends in sorted(ways.items()):
        if ends[0] == ends[1]:
            found.append((way, way, "closed", None, None))
        else:
            for end in ends:
                meeting[end].append(way)
    left = sorted({way for met in meeting.values() for way in met})
    while left:
        piece, reached = {left[0]}, [left[0]]
        while reached:
            new = {way for end in ways[reached.pop()] for way in meeting[end]} - piece
            piece |= new
            reached += new
        left = [way for way in left if way not in piece]
        ends = {end for way in piece for end in ways[way]}
        loose = [end for end in ends if len(meeting[end]) == 1]
        if any(len(meeting[end]) > 2 for end in ends):
            found += [(way, min(piece), "branched", None, None) for way in piece]
            continue
        kind = "line" if loose else "ring"
        way = min(meeting[end][0] for end in loose) if loose else min(piece)
        # A line begins at its loose end. A single way has two and is driven as it is, like a ring's first.
        at = ways[way][0] if len(piece) == 1 or kind == "ring" else next(end for end in ways[way] if len(meeting[end]) == 1)
        for number in range(1, len(piece) + 1):
            backward = ways[way][1] == at
            found.append((way, min(piece), kind, number, backward))
            at = ways[way][0 if backward else 1]
            way = next((other for other in meeting[at] if other != way), way)
    return found


def assemble_routes(attached: DataFrame) -> DataFrame:
    """Driving order of each relation's ways, whatever order they are listed in.

    ``attached`` holds ways with their ``start_point`` and ``end_point``. Ways with
    an equal end belong together. Pieces in which more than two ends meet at a
    point are ``branched`` and get no order; a ``closed`` way is a piece of its own.
    """
    def order(route: pd.DataFrame) -> pd.DataFrame:
        ends = {way: ((a["lon"], a["lat"]), (b["lon"], b["lat"])) for way, a, b in zip(route["way_id"], route["start_point"], route["end_point"])}
        rows = [(route["relation_id"].iloc[0], *row) for row in ordered_ways(ends)]
        return pd.DataFrame(rows, columns=["relation_id", "way_id", "piece_id", "kind", "way_number", "reversed"]).astype({"way_number": "Int32", "reversed": "boolean"})

    ship_package(attached.sparkSession)
    ways = attached.select("relation_id", "way_id", "start_point", "end_point").dropDuplicates(["relation_id", "way_id"])
    return ways.groupBy("relation_id").applyInPandas(order, ROUTE)


def needed_points(lat: np.ndarray, lon: np.ndarray, tolerance_m: float) -> np.ndarray:
    """Which points of a line to keep so that no other is more than ``tolerance_m`` from what remains.

    Between two kept points, the farthest from the segment that joins them is
    kept if it is too far, the first of equally far ones, and both halves are treated alike.
    """
    lat, lon = np.radians(lat), np.radians(lon)
    kept = np.zeros(len(lat), bool)
    kept[[0, -1]] = True
    spans = [(0, len(lat) - 1)]
    while spans:
        a, b = spans.pop()
        if b - a < 2:
            continue
        between = slice(a + 1, b)
        east = EARTH_RADIUS_M * np.cos(lat[between])
        x, y = east * (lon[a] - lon[between]), EARTH_RADIUS_M * (lat[a] - lat[between])
        dx, dy = east * (lon[b] - lon[a]), EARTH_RADIUS_M * (lat[b] - lat[a])
        length = dx * dx + dy * dy
        share = np.clip(np.divide(-(x * dx + y * dy), length, out=np.zeros_like(x), where=length > 0), 0, 1)
        far = np.round(np.hypot(x + share * dx, y + share * dy), 3)
        if far.max() > tolerance_m:
            middle = a + 1 + int(far.argmax())
            kept[middle] = True
            spans += [(a, middle), (middle, b)]
    return kept


def simplify_shapes(shapes: DataFrame, tolerance_m: float = 5.0) -> DataFrame:
    """Shapes without the points that their line does not need; sequences and distances stay as they are.

    Shapes in which a sequence stands twice, or with a point that lacks
    coordinates, have no certain line and stay whole.
    """
    def simpler(shape: pd.DataFrame) -> pd.DataFrame:
        shape = shape.sort_values("shape_pt_sequence", ignore_index=True)
        if shape["shape_pt_sequence"].duplicated().any() or shape[["shape_pt_lat", "shape_pt_lon"]].isna().any(axis=None):
            return shape
        return shape[needed_points(shape["shape_pt_lat"].to_numpy(), shape["shape_pt_lon"].to_numpy(), tolerance_m)]

    ship_package(shapes.sparkSession)
    rows = shapes.select(*SHAPE_COLUMNS)
    return rows.groupBy("feed_id", "shape_id").applyInPandas(simpler, rows.schema)
