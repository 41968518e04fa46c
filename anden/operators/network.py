"""What a published timetable means for those who use it: how far riders get, how many vehicles it takes, and which patterns it follows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.times import format_service_time, parse_service_time
from anden.tables import stored

NETWORK = ["feed_id", "service_id"]
TRIP = [*NETWORK, "trip_id"]


def _calls(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Each trip's stops on every service it runs on, times in seconds of the service day."""
    services = trips.select("feed_id", "trip_id", "service_id").distinct()
    return stop_times.select("feed_id", "trip_id", "stop_sequence", "stop_id", parse_service_time("arrival_time").alias("arrival_s"),
                             parse_service_time("departure_time").alias("departure_s")).join(services, ["feed_id", "trip_id"])


def earliest_arrivals(stop_times: DataFrame, trips: DataFrame, start_s: int = 8 * 3600) -> DataFrame:
    """When each stop of a network can be reached from its busiest one, and with how few rides.

    A network is one feed's service. The busiest stop has the most timetable
    rows, ties to the smallest id. Changes take no time and happen at one stop
    id. Every pass adds one more ride to the journeys that the pass before
    improved, and the search ends when none improves. So a pass only touches the
    trips that call at improved stops, and no network is held in one place. The
    stops stay dealt and sorted by trip between passes, which would otherwise
    each send the whole timetable over the network.
    """
    n_partitions = int(stop_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # not merged, so that Spark knows how they are dealt
    calls = _calls(stop_times, trips).repartition(n_partitions, *TRIP).sortWithinPartitions(*TRIP).persist()
    stop = [*NETWORK, "stop_id"]
    busiest = calls.where("stop_id is not null").groupBy(*stop).count().groupBy(*NETWORK).agg(F.min(F.struct(-F.col("count"), "stop_id"))["stop_id"].alias("stop_id"))
    best = stored(busiest.select(*stop, F.lit(start_s).alias("arrival_s"), F.lit(0).alias("n_rides")), "arrivals")
    rides = 0
    while True:
        improved = stored(best.where(F.col("n_rides") == rides).select(*stop, "arrival_s"), "improved")
        if improved.isEmpty():
            calls.unpersist()
            return best.select(*stop, format_service_time("arrival_s").alias("arrival_time"), "n_rides")
        rides += 1
        boarded = calls.drop("arrival_s").join(improved, stop).where("departure_s >= arrival_s")
        # Boarding later is only of use where the trip leaves earlier, which happens in faulty timetables.
        earlier = Window.partitionBy(*TRIP).orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
        boarded = (boarded.groupBy(*TRIP, "stop_sequence").agg(F.min("departure_s").alias("left_s")).withColumn("before", F.min("left_s").over(earlier))
                   .where("before is null or left_s < before").select(*TRIP, F.col("stop_sequence").alias("boarded_at"), "left_s"))
        reached = (calls.join(boarded, TRIP).where("stop_sequence > boarded_at and arrival_s >= left_s and stop_id is not null")
                   .groupBy(*stop).agg(F.min("arrival_s").alias("arrival_s")).withColumn("n_rides", F.lit(rides)))
        best = stored(best.unionByName(reached).groupBy(*stop).agg(F.min(F.struct("arrival_s", "n_rides")).alias("at")).select(*stop, "at.*"), "arrivals")


def plan_vehicle_blocks(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """The fewest vehicles that can run each network's trips, and the trips of each in turn.

    A vehicle goes on where its last trip ended, at that time or later. At every
    stop, the trip that leaves next takes the vehicle that has waited longest.
    That is a queue, so counting replaces a walk through it: up to each
    departure, the vehicles that had to be fetched are the largest surplus of
    departures over arrivals so far, and the others left in order of arrival.
    """
    calls = _calls(stop_times, trips)
    first, last = (pick(F.struct("stop_sequence", "stop_id", "arrival_s", "departure_s")).alias(name) for pick, name in ((F.min, "first"), (F.max, "last")))
    runs = stored(calls.groupBy(*TRIP).agg(first, last).select(
        *TRIP, F.col("first.stop_id").alias("from_stop"), F.col("first.departure_s").alias("start_s"), F.col("last.stop_id").alias("to_stop"),
        F.col("last.arrival_s").alias("end_s")).where("from_stop is not null and to_stop is not null and end_s > start_s"), "trip_runs")
    event = lambda stop, time, leaves: runs.select(*TRIP, F.col(stop).alias("stop"), F.col(time).alias("at_s"), F.lit(leaves).alias("leaves"))
    place = [*NETWORK, "stop"]
    upto = Window.partitionBy(*place).orderBy("at_s", "leaves", "trip_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = (event("to_stop", "end_s", 0).unionByName(event("from_stop", "start_s", 1))
               .withColumn("left", F.sum("leaves").over(upto)).withColumn("arrived", F.sum(1 - F.col("leaves")).over(upto))
               .withColumn("fetched", F.greatest(F.lit(0), F.max(F.when(F.col("leaves") == 1, F.col("left") - F.col("arrived"))).over(upto))))
    fetched_before = F.coalesce(F.lag("fetched").over(Window.partitionBy(*place).orderBy("at_s", "leaves", "trip_id")), F.lit(0))
    counted = stored(counted.withColumn("is_new", (F.col("leaves") == 1) & (F.col("fetched") > fetched_before)), "terminal_events")
    waiting = counted.where("leaves = 0").select(*place, F.col("arrived").alias("number"), F.col("trip_id").alias("last_trip"))
    leaving = counted.where("leaves = 1").select(*place, "trip_id", F.when(~F.col("is_new"), F.col("left") - F.col("fetched")).alias("number"))
    linked = leaving.join(waiting, [*place, "number"], "left").select(*TRIP, F.col("last_trip").alias("block_id"))
    return _numbered_chains(linked)


def _numbered_chains(linked: DataFrame) -> DataFrame:
    """Follows ``block_id``, each trip's one before, to the vehicle's first trip; every pass doubles the reach."""
    at = stored(linked.select(*TRIP, F.coalesce("block_id", "trip_id").alias("block_id"), F.when(F.col("block_id").isNull(), 0).otherwise(1).alias("steps")), "chains")
    while not at.join(_renamed(at), [*NETWORK, "block_id"]).where("further > 0").isEmpty():
        at = stored(at.join(_renamed(at), [*NETWORK, "block_id"]).select(
            *TRIP, F.col("earlier").alias("block_id"), (F.col("steps") + F.col("further")).alias("steps")), "chains")
    return at.select(*TRIP, "block_id", (F.col("steps") + 1).cast("int").alias("trip_number"))


def _renamed(at: DataFrame) -> DataFrame:
    return at.select(*NETWORK, F.col("trip_id").alias("block_id"), F.col("block_id").alias("earlier"), F.col("steps").alias("further"))


def derive_patterns(stop_times: DataFrame) -> DataFrame:
    """Travel-time patterns of a complete timetable: trips that serve the same stops at the same pace share one.

    A trip's profile lists its stops with seconds since its first arrival. Trips
    with a missing arrival have none. Profiles are counted before they are sent
    on, so those of a busy pattern do not meet in one task.
    """
    arrival, departure = parse_service_time("arrival_time"), parse_service_time("departure_time")
    call = F.struct("stop_sequence", "stop_id", arrival.alias("arrival_s"), departure.alias("departure_s"))
    trips = stop_times.select("feed_id", "trip_id", call.alias("call")).groupBy("feed_id", "trip_id").agg(F.array_sort(F.collect_list("call")).alias("calls"))
    begin = F.get("calls", F.lit(0))["arrival_s"]
    since: Column = F.transform("calls", lambda c: F.struct(
        c["stop_id"].alias("stop_id"), (c["arrival_s"] - begin).alias("arrival_offset_s"), (c["departure_s"] - begin).alias("departure_offset_s")))
    complete = trips.where(~F.exists("calls", lambda c: c["arrival_s"].isNull())).select("feed_id", "trip_id", since.alias("profile"))
    shared = complete.groupBy("feed_id", "profile").agg(
        F.min("trip_id").alias("pattern_id"), F.count("*").alias("n_trips"))
    return shared.select("feed_id", "pattern_id", F.posexplode("profile").alias("place", "stop"), "n_trips").select(
        "feed_id", "pattern_id", (F.col("place") + 1).cast("int").alias("stop_sequence"), "stop.*", "n_trips")
