"""How the network runs: departures per hour, vehicles' days, scheduled trips seen on the road, and stops to change at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from anden.functions.geo import EARTH_RADIUS_M, haversine_m
from anden.functions.instants import SECONDS_PER_DAY, parse_instant, service_date, utc_date
from anden.functions.times import WHITE_SPACE, format_service_time, parse_service_time
from anden.operators.fleet import TRIP_START_CODES
from anden.tables import stored


def service_frequency(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Departures of each route from each stop by hour, and the longest wait that ends in the hour.

    ``stop_times`` and ``trips`` are the published tables. A trip's last stop has
    no departure. Hours count from the start of the service day and may pass 23.
    """
    last = Window.partitionBy("feed_id", "trip_id")
    departures = (stop_times.withColumn("last_sequence", F.max("stop_sequence").over(last))
                  .where("stop_sequence < last_sequence and departure_time is not null")
                  .select("feed_id", "trip_id", "stop_id", parse_service_time("departure_time").alias("departure_s")))
    service = trips.select("feed_id", "trip_id", "route_id", "direction_id", "service_id").distinct()
    group = ["feed_id", "route_id", "direction_id", "service_id", "stop_id"]
    wait = F.col("departure_s") - F.lag("departure_s").over(Window.partitionBy(*group).orderBy("departure_s"))
    return (departures.join(service, ["feed_id", "trip_id"]).withColumn("wait", wait)
            .groupBy(*group, F.floor(F.col("departure_s") / 3600).cast("int").alias("hour"))
            .agg(F.count("*").alias("n_departures"), F.max("wait").cast("int").alias("longest_wait_s")))


def vehicle_days(positions: DataFrame) -> DataFrame:
    """Each vehicle's service day: observations, first and last, distance driven and longest silence.

    ``positions`` are usable positions, however often sent; those at (0, 0) are
    left out. Rows of one vehicle and moment are one observation, at the
    greatest latitude, then longitude. A service day begins at 06:00 UTC.
    """
    seen = (positions.where("not (lat = 0 and lon = 0)").groupBy("feed_id", "vehicle_id", "observed_at")
            .agg(F.max(F.struct("lat", "lon")).alias("at")).withColumn("service_date", service_date("observed_at")))
    day = ["feed_id", "vehicle_id", "service_date"]
    before = Window.partitionBy(*day).orderBy("observed_at")
    steps = seen.withColumn("last_at", F.lag("at").over(before)).withColumn("last_seen", F.lag("observed_at").over(before))
    silence = F.floor((F.unix_micros("observed_at") - F.unix_micros("last_seen")) / 1_000_000)
    moved = haversine_m("last_at.lat", "last_at.lon", "at.lat", "at.lon")
    return steps.withColumn("moved", moved).withColumn("silence", silence).groupBy(*day).agg(
        F.count("*").alias("n_observations"), F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen"),
        F.coalesce(F.sum("moved"), F.lit(0.0)).alias("distance_m"), F.coalesce(F.max("silence"), F.lit(0)).cast("long").alias("longest_gap_s"))


def scheduled_trips_run(matches: DataFrame, schedule_wd: DataFrame) -> DataFrame:
    """Every scheduled trip start of every service day, with the vehicles seen on it; none stands for a missed trip.

    ``matches`` come from ``match_positions_asof`` and ``schedule_wd`` from
    ``schedule_weekday``. A feed is reported from its first to its last service
    date with a match. Trips that start past 24:00 belong to the day before.
    """
    trip = ["feed_id", "service_date", "duty_id", "trip_id", "event_s"]
    night = F.when(F.col("event_s") >= SECONDS_PER_DAY, 1).otherwise(0)
    seen = (matches.withColumn("service_date", F.date_sub(utc_date("observed_at"), night)).groupBy(*trip)
            .agg(F.count_distinct("vehicle_id").alias("n_vehicles"), F.min("observed_at").alias("first_seen"), F.max("observed_at").alias("last_seen")))
    days = (seen.groupBy("feed_id").agg(F.explode(F.sequence(F.min("service_date"), F.max("service_date"))).alias("service_date"))
            .withColumn("weekday", F.dayofweek("service_date") - 1))
    starts = schedule_wd.where(F.col("event_code").isin(*TRIP_START_CODES) & F.col("weekday").isNotNull()).select(
        "feed_id", "weekday", F.col("duty_id").cast("long").alias("duty_id"), F.col("schedule_id").alias("trip_id"), "event_s").distinct()
    return (days.join(starts, ["feed_id", "weekday"]).join(seen, trip, "left")
            .select(*trip, F.coalesce("n_vehicles", F.lit(0).cast("long")).alias("n_vehicles"), "first_seen", "last_seen"))


def stop_transfers(stops: DataFrame, walk_m: float = 500.0) -> DataFrame:
    """Ordered pairs of different stops at most ``walk_m`` apart, within and between feeds.

    Stops are dealt to cubes of that size in space around the globe's centre, so
    only those of neighbouring cubes are compared, at any latitude and across
    the 180th meridian. Of a stop's several rows the nearest counts; rows
    without usable coordinates are left out.
    """
    usable = "abs(stop_lat) <= 90 and abs(stop_lon) <= 180 and not (stop_lat = 0 and stop_lon = 0)"  # NaN counts as larger
    lat, lon = F.radians("stop_lat"), F.radians("stop_lon")
    cube = lambda share: F.floor(share * (EARTH_RADIUS_M / (walk_m * 1.001))).cast("long")
    placed = stops.where(usable).select("feed_id", "stop_id", "stop_lat", "stop_lon").distinct().select(
        "*", cube(F.cos(lat) * F.cos(lon)).alias("x"), cube(F.cos(lat) * F.sin(lon)).alias("y"), cube(F.sin(lat)).alias("z"))
    near = placed
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.array(*(F.col(axis) + step for step in (-1, 0, 1)))))
    a, b = near.alias("a"), placed.alias("b")
    first = F.struct("a.feed_id", "a.stop_id") < F.struct("b.feed_id", "b.stop_id")
    pairs = a.join(b, (F.col("a.x") == F.col("b.x")) & (F.col("a.y") == F.col("b.y")) & (F.col("a.z") == F.col("b.z")) & first).select(
        F.col("a.feed_id").alias("from_feed_id"), F.col("a.stop_id").alias("from_stop_id"), F.col("b.feed_id").alias("to_feed_id"),
        F.col("b.stop_id").alias("to_stop_id"), haversine_m("a.stop_lat", "a.stop_lon", "b.stop_lat", "b.stop_lon").alias("distance_m"))
    ends = ["from_feed_id", "from_stop_id", "to_feed_id", "to_stop_id"]
    links = pairs.where(F.col("distance_m") <= walk_m).groupBy(*ends).agg(F.min("distance_m").alias("distance_m"))
    ways = F.array(F.struct(*ends), F.struct(*(F.col(c).alias(n) for c, n in zip(ends[2:] + ends[:2], ends))))
    return links.select(F.explode(ways).alias("way"), "distance_m").select("way.*", "distance_m")


def _calendar_date(digits: str) -> F.Column:
    """The date that YYYYMMDD stands for, null if there is no such day."""
    text = F.col(digits).cast("string")
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd"))).cast("date")


def service_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """The dates on which each service runs: its weekdays within its periods and added dates, without removed ones."""
    service = ["feed_id", "service_id"]
    periods = calendar.withColumn("_from", _calendar_date("start_date")).withColumn("_to", _calendar_date("end_date")).where("_from <= _to")
    days = periods.withColumn("service_date", F.explode(F.sequence("_from", "_to")))
    flags = F.array(*(F.col(day).cast("int") for day in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")))
    regular = days.where(F.get(flags, F.weekday("service_date")) == 1).select(*service, "service_date")
    exceptions = calendar_dates.select(*service, _calendar_date("date").alias("service_date"), F.col("exception_type").cast("int").alias("kind")).where("service_date is not null")
    running = regular.unionByName(exceptions.where("kind = 1").drop("kind")).distinct()
    return running.join(exceptions.where("kind = 2"), [*service, "service_date"], "left_anti")


def daily_service(stop_times: DataFrame, trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Departures of every route on every date, with the first and last.

    A trip with usable ``frequencies`` starts at these intervals instead of at its
    timetabled time. Starts are added up per route and set of services first, so
    that dates multiply these sums and not the trips. The sums are stored, since
    they are read twice and the whole timetable stands behind them.
    """
    trip, route = ["feed_id", "trip_id"], ["feed_id", "route_id"]
    timetabled = stop_times.groupBy(*trip).agg(F.min(F.struct("stop_sequence", "departure_time"))["departure_time"].alias("departure"))
    headway = F.btrim("headway_secs", F.lit(WHITE_SPACE))
    repeats = frequencies.select(*trip, parse_service_time("start_time").alias("from_s"), parse_service_time("end_time").alias("to_s"),
                                 F.when(headway.rlike("^[0-9]+$"), headway.try_cast("int")).alias("every_s")).where("from_s + to_s is not null and every_s > 0")
    again = F.when(F.col("from_s") < F.col("to_s"), F.sequence(F.col("from_s"), F.col("to_s") - 1, F.col("every_s")))
    repeated = repeats.select(*trip, F.explode_outer(again).alias("start_s")).distinct().withColumn("repeats", F.lit(True))
    starts = timetabled.join(repeated, trip, "left").select(
        *trip, F.when(F.col("repeats"), F.col("start_s")).otherwise(parse_service_time("departure")).alias("start_s")).where("start_s is not null")
    runs = starts.groupBy(*trip).agg(F.count("*").alias("n"), F.min("start_s").alias("first_s"), F.max("start_s").alias("last_s"))
    services = trips.groupBy(*trip, "route_id").agg(F.sort_array(F.collect_set("service_id")).alias("services"))
    sums = stored(runs.join(services, trip).groupBy(*route, "services").agg(
        F.sum("n").alias("n"), F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s")), "route_starts")
    dates = (sums.select("feed_id", "services").distinct().select("feed_id", "services", F.explode("services").alias("service_id"))
             .join(service_dates(calendar, calendar_dates), ["feed_id", "service_id"]).select("feed_id", "services", "service_date").distinct())
    return sums.join(dates, ["feed_id", "services"]).groupBy("feed_id", "service_date", "route_id").agg(
        F.sum("n").alias("n_departures"), format_service_time(F.min("first_s")).alias("first_departure"), format_service_time(F.max("last_s")).alias("last_departure"))


def planned_day(day: str) -> F.Column:
    """The date of a planned day, written as such or as an instant; null if unreadable."""
    plain = F.when(F.col(day).rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(F.col(day), F.lit("yyyy-MM-dd"))).cast("date")
    return F.coalesce(plain, utc_date(parse_instant(day)))


def duty_cards_by_day(cards: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct duty cards planned for each day, beside every day type and description that the work calendar gives it."""
    day = ["feed_id", "service_date"]
    card = F.nullif(F.btrim("card", F.lit(WHITE_SPACE)), F.lit(""))
    planned = cards.withColumn("service_date", planned_day("day")).where("service_date is not null").groupBy(*day).agg(F.count_distinct(card).alias("n_cards"))
    days = calendar.withColumn("service_date", planned_day("day")).where("service_date is not null").select(*day, "day_type", "description").distinct()
    return days.join(planned, day, "full").select(*day, "day_type", "description", F.coalesce("n_cards", F.lit(0)).alias("n_cards"))


def rows_without_day(cards: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of either table whose day is missing or cannot be read, with the reason."""
    reason = F.when(F.col("day").isNull(), "no_day").otherwise("unreadable_day")
    return cards.select("feed_id", F.lit("duty_cards").alias("dataset"), F.col("card_id").alias("row_id"), "day").unionByName(
        calendar.select("feed_id", F.lit("work_calendar").alias("dataset"), F.col("calendar_id").alias("row_id"), "day")).where(
        planned_day("day").isNull()).distinct().withColumn("reason", reason)
