"""Tracked vehicles set against the shapes of their routes: where they were, when they passed each stop, and how long that takes.

A position may fit several places of a line, where a route uses a street twice
or turns back. The whole journey decides: the places chosen are those that fit
the positions and the distances driven between them best. Journeys are cut where
a position fits one place only, since what comes after such a position cannot
change what came before. So pieces are decided apart, whatever their journey's
length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.geo import EARTH_RADIUS_M, haversine_m, nearest_on_segment
from anden.functions.instants import epoch_seconds
from anden.operators.common import grouped_median
from anden.operators.grid import near_segments, segment_cells, usable, with_cell
from anden.session import ship_package

LINE = ["feed_id", "shape_id"]
TRACE = ["feed_id", "run_id", "shape_id"]
#: How far a position or stop may lie from its line.
REACH_M = 50.0
#: A journey is cut at most once in this many seconds.
PIECE_SECONDS = 600
#: Stretches of line by which moves and stops are brought together.
STRETCH_M = 500.0
#: Costs closer than this count as equal; sums of equal terms differ by less.
COST_TOLERANCE = 1e-9
_MATCHED = "feed_id string, run_id long, shape_id string, observed_at timestamp, own boolean, dist_m double, offset_m double, last_at timestamp, last_dist_m double"


def shape_lines(shapes: DataFrame) -> DataFrame:
    """Each shape's segments with the metres before them; shapes in which a sequence stands twice have none.

    Points without coordinates end the line before them, and it goes on after them.
    """
    order, whole = Window.partitionBy(*LINE).orderBy("shape_pt_sequence"), Window.partitionBy(*LINE)
    following = lambda c: F.lead(c).over(order)
    segments = (shapes.withColumn("_again", F.coalesce((following("shape_pt_sequence") == F.col("shape_pt_sequence")).cast("int"), F.lit(0)))
                .withColumn("lat2", following("shape_pt_lat")).withColumn("lon2", following("shape_pt_lon")).withColumn("_again", F.max("_again").over(whole)))
    measured = segments.where("_again = 0 and shape_pt_lat + shape_pt_lon + lat2 + lon2 is not null").select(
        *LINE, "shape_pt_sequence", F.col("shape_pt_lat").alias("lat1"), F.col("shape_pt_lon").alias("lon1"), "lat2", "lon2",
        haversine_m("shape_pt_lat", "shape_pt_lon", "lat2", "lon2").alias("length_m"))
    before = F.coalesce(F.sum("length_m").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return measured.withColumn("start_m", before).drop("shape_pt_sequence")


def line_places(positions: DataFrame, lines: DataFrame, reach_m: float = REACH_M) -> DataFrame:
    """Each position with the nearest place of every segment of its shape within reach: ``dist_m`` along the line and ``offset_m`` from it."""
    near = near_segments(with_cell(positions), segment_cells(lines, reach_m), LINE)
    at = nearest_on_segment("lat", "lon", "lat1", "lon1", "lat2", "lon2")
    return (near.withColumn("_at", at).select(*positions.columns, F.round(F.col("start_m") + F.col("_at.share") * F.col("length_m"), 3).alias("dist_m"),
                                              F.round("_at.offset_m", 3).alias("offset_m")).where(F.col("offset_m") <= reach_m))


def likeliest_places(positions: list[tuple[float, float, list[tuple[float, float]]]]) -> list[int]:
    """Which of its places each position (lat, lon, places) takes, so that the total cost is smallest.

    A place is (dist_m, offset_m), in order. A position costs offset² / 200, a
    move |distance along the line - distance between the positions| / 30. Of
    equal totals, the smaller dist_m counts, the last position first.
    """
    costs, before, origins = [], None, []
    for lat, lon, places in positions:
        own = [offset * offset / 200 for _, offset in places]
        if before is None:
            costs, origin = own, [0] * len(places)
        else:
            driven, origin, reached = _great_circle_m(*before[:2], lat, lon), [], []
            for (dist, _), cost in zip(places, own):
                totals = [c + abs(dist - last - driven) / 30 for c, (last, _) in zip(costs, before[2])]
                least = min(totals)
                origin.append(next(k for k, total in enumerate(totals) if total <= least + COST_TOLERANCE))
                reached.append(least + cost)
            costs = [c - min(reached) for c in reached]
        origins.append(origin)
        before = lat, lon, places
    chosen = [next(k for k, c in enumerate(costs) if c <= min(costs) + COST_TOLERANCE)]
    for origin in reversed(origins[1:]):
        chosen.append(origin[chosen[-1]])
    return chosen[::-1]


def _great_circle_m(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    a = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(a))


def _in_pieces(places: DataFrame, piece_seconds: int) -> DataFrame:
    """Adds ``piece``, the moment of the cut that a position follows (null before the first).

    A position at a cut stands in two pieces: as the first of its own and, with
    ``own`` false, as the last of the one before, whose end it decides.
    """
    rows = places.withColumn("_span", F.floor(epoch_seconds("observed_at") / piece_seconds))
    fixed = F.when(F.size("places") == 1, F.col("observed_at"))
    earlier = Window.partitionBy(*TRACE).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    cuts = rows.groupBy(*TRACE, "_span").agg(F.min(fixed).alias("_cut")).withColumn("_last_cut", F.last("_cut", ignorenulls=True).over(earlier))
    piece = lambda moment, own: F.struct(moment.alias("piece"), F.lit(own).alias("own"))
    cut, last_cut = F.col("_cut"), F.col("_last_cut")
    standing = F.when(F.col("observed_at") == cut, F.array(piece(cut, True), piece(last_cut, False))).otherwise(
        F.array(piece(F.when(F.col("observed_at") > cut, cut).otherwise(last_cut), True)))
    return rows.join(cuts, [*TRACE, "_span"]).select(*places.columns, F.inline(standing))


def matched_tracks(tracks: DataFrame, shapes: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Matched positions with the matched position before: ``last_at`` and ``last_dist_m``.

    Rows with ``own`` are the positions, each once; the others repeat the position
    at a cut, and only they tell how the vehicle came there.
    """
    seen = tracks.where(usable("lat", "lon")).groupBy(*TRACE, "observed_at").agg(F.min(F.struct("lat", "lon")).alias("at")).select(*TRACE, "observed_at", "at.*")
    place = F.struct("dist_m", "offset_m")
    fitting = line_places(seen, shape_lines(shapes)).groupBy(*TRACE, "observed_at", "lat", "lon").agg(F.sort_array(F.collect_set(place)).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        for trace, piece in groupby(rows, key=lambda row: row[:4]):
            piece = [(*row[4:8], [(p["dist_m"], p["offset_m"]) for p in row[8]]) for row in piece]
            chosen = [p[4][k] for p, k in zip(piece, likeliest_places([p[2:] for p in piece]))]
            last = [(None, None), *((p[0], dist) for p, (dist, _) in zip(piece, chosen))]
            yield pa.RecordBatch.from_pylist([
                dict(zip(schema.names, (*trace[:3], p[0], p[1], *at, *before))) for p, at, before in zip(piece, chosen, last)], schema)

    ship_package(tracks.sparkSession)
    columns = [*TRACE, "piece", "observed_at", "own", "lat", "lon", "places"]
    moment = pa.timestamp("us", "UTC")
    schema = pa.schema([("feed_id", pa.string()), ("run_id", pa.int64()), ("shape_id", pa.string()), ("observed_at", moment), ("own", pa.bool_()),
                        ("dist_m", pa.float64()), ("offset_m", pa.float64()), ("last_at", moment), ("last_dist_m", pa.float64())])
    pieces = _in_pieces(fitting, piece_seconds).select(*columns)
    return pieces.repartition(*TRACE, "piece").sortWithinPartitions(*TRACE, "piece", "observed_at").mapInArrow(run, _MATCHED)


def match_vehicle_paths(matched: DataFrame) -> DataFrame:
    """Where along its line each vehicle was at every position that lies near it."""
    return matched.where("own").select(*TRACE, "observed_at", "dist_m", "offset_m")


def observed_stop_times(matched: DataFrame, shape_stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """The first moment at which each vehicle was at each stop's place on the line.

    Between two matched positions it moves evenly, forward or backward. A stop's
    place is the nearest one on its line, ties to the smaller distance from the
    start. Stops with several coordinates count where they are passed first.
    """
    stop = [*LINE, "stop_sequence", "stop_id"]
    surveyed = shape_stops.where(usable("stop_lat", "stop_lon")).select(*stop, F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")).distinct()
    placed = line_places(surveyed, shape_lines(shapes)).groupBy(*stop, "lat", "lon").agg(F.min(F.struct("offset_m", "dist_m"))["dist_m"].alias("at_m"))
    stretch = lambda dist: F.floor(dist / STRETCH_M)
    placed = placed.select(*stop, "at_m", stretch(F.col("at_m")).alias("stretch")).distinct()
    low, high = F.least("dist_m", "last_dist_m"), F.greatest("dist_m", "last_dist_m")
    moves = matched.where("last_at is not null").withColumn("stretch", F.explode(F.sequence(stretch(low), stretch(high))))
    began, ended = F.unix_micros("last_at") / 1e6, F.unix_micros("observed_at") / 1e6
    share = F.coalesce(F.try_divide(F.col("at_m") - F.col("last_dist_m"), F.col("dist_m") - F.col("last_dist_m")), F.lit(0.0))
    return (moves.join(placed, [*LINE, "stretch"]).where(F.col("at_m").between(low, high))
            .groupBy(*TRACE, "stop_sequence", "stop_id").agg(F.min(began + share * (ended - began)).alias("passed_epoch_s")))


def measure_travel_times(passed: DataFrame, shape_stops: DataFrame) -> DataFrame:
    """Median and longest time between neighbouring stops of each shape, over all rides that passed both in order."""
    stops = shape_stops.select(*LINE, "stop_sequence").distinct()
    onward = stops.withColumn("to_sequence", F.lead("stop_sequence").over(Window.partitionBy(*LINE).orderBy("stop_sequence"))).where("to_sequence is not null")
    first = passed.join(onward, [*LINE, "stop_sequence"]).select(
        *TRACE, "to_sequence", F.col("stop_sequence").alias("from_sequence"), F.col("stop_id").alias("from_stop_id"), F.col("passed_epoch_s").alias("left"))
    second = passed.select(*TRACE, F.col("stop_sequence").alias("to_sequence"), F.col("stop_id").alias("to_stop_id"), F.col("passed_epoch_s").alias("reached"))
    rides = first.join(second, [*TRACE, "to_sequence"]).where("reached > left").withColumn("ride_s", F.col("reached") - F.col("left"))
    pair = [*LINE, "from_sequence", "from_stop_id", "to_sequence", "to_stop_id"]
    return grouped_median(rides, pair, "ride_s").select(*pair, F.col("n").alias("n_rides"), F.col("median").alias("median_s"), F.col("largest").alias("longest_s"))
