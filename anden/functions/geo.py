"""Point and polyline expressions over ``struct<lon:double, lat:double>`` points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius (IUGG) used for great-circle distances, in metres.
EARTH_RADIUS_M = 6371008.8
# Sphere radius of the Web Mercator projection (EPSG:3857), in metres.
WEB_MERCATOR_RADIUS_M = 6378137.0

POINT_TYPE = "struct<lon:double,lat:double>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point(lon, lat) -> Column:
    return F.struct(_col(lon).cast("double").alias("lon"), _col(lat).cast("double").alias("lat"))


def line_start(points) -> Column:
    return F.try_element_at(_col(points), F.lit(1))


def line_end(points) -> Column:
    return F.try_element_at(_col(points), F.lit(-1))


def line_size(points) -> Column:
    return F.size(_col(points))


def line_reverse(points) -> Column:
    return F.reverse(_col(points))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of radius ``EARTH_RADIUS_M``."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def _mercator_x(lon: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.radians(lon)


def _mercator_y(lat: Column) -> Column:
    return F.lit(WEB_MERCATOR_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))


def mercator_swapped_m(lat1, lon1, lat2, lon2) -> Column:
    """Planar Web Mercator distance with latitude passed as x and longitude as y.

    Kept to reproduce published shapes measured with the axes swapped; it
    overstates east-west lengths at mid latitudes.
    """
    x1, y1 = _mercator_x(_col(lat1)), _mercator_y(_col(lon1))
    x2, y2 = _mercator_x(_col(lat2)), _mercator_y(_col(lon2))
    return F.hypot(x2 - x1, y2 - y1)


def distance_m(lat1, lon1, lat2, lon2, metric: str = "haversine") -> Column:
    if metric == "haversine":
        return haversine_m(lat1, lon1, lat2, lon2)
    if metric == "mercator_swapped":
        return mercator_swapped_m(lat1, lon1, lat2, lon2)
    raise ValueError(f"unknown metric {metric!r}")


def line_merge(parts) -> Column:
    """Joins ordered polyline parts into one line; a part starting where the previous ends
    does not repeat that joint."""
    empty = F.array().cast(f"array<{POINT_TYPE}>")

    def step(acc, part):
        joins = F.coalesce(F.try_element_at(acc, F.lit(-1)) == F.try_element_at(part, F.lit(1)), F.lit(False))
        tail = F.when(joins, F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0)))).otherwise(part)
        return F.concat(acc, tail)

    return F.aggregate(_col(parts), empty, step)


def nearest_on_segment(lat, lon, lat1, lon1, lat2, lon2) -> Column:
    """Where the straight segment from point 1 to point 2 comes nearest to a position.

    ``struct<share:double, offset_m:double>``: the part of the segment before that
    place, and its distance. Measured on a plane around the position, on which
    a degree of longitude is as long as at the position's latitude.
    """
    north, east = F.lit(math.radians(EARTH_RADIUS_M)), math.radians(EARTH_RADIUS_M) * F.cos(F.radians(_col(lat)))
    x1, y1 = east * (_col(lon1) - _col(lon)), north * (_col(lat1) - _col(lat))
    dx, dy = east * (_col(lon2) - _col(lon1)), north * (_col(lat2) - _col(lat1))
    along = F.try_divide(-(x1 * dx + y1 * dy), dx * dx + dy * dy)
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
    return F.struct(share.alias("share"), F.hypot(x1 + share * dx, y1 + share * dy).alias("offset_m"))
