"""Builders for small made-up input tables in the landed layouts."""

from anden.sources.feed_csv import FEED_TABLE_SCHEMAS

SEED_COLUMNS = ["feed_id"] + FEED_TABLE_SCHEMAS["first_stop_times"].fieldNames()
PATTERN_COLUMNS = ["feed_id"] + FEED_TABLE_SCHEMAS["patterns"].fieldNames()
TRIP_COLUMNS = ["feed_id"] + FEED_TABLE_SCHEMAS["trips"].fieldNames()
RULE_SCHEMA = ("rule_id long, feed_id string, rule_kind string, trip_ref string, last_sequence int, "
               "from_sequence int, to_sequence int, old_sequence int, new_sequence int, headsign string")


def _ddl(columns, schema):
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in columns)


def seeds(spark, rows):
    """rows: (feed, trip, arrival, departure, stop, sequence, headsign, pattern)."""
    full = [(f, t, a, d, s, q, h, "0", "0", None, p) for f, t, a, d, s, q, h, p in rows]
    return spark.createDataFrame(full, _ddl(SEED_COLUMNS, FEED_TABLE_SCHEMAS["first_stop_times"]))


def patterns(spark, rows):
    """rows: (feed, pattern, sequence, stop, offset)."""
    full = [(f, p, "L", q, s, None, o, None, None, None, None) for f, p, q, s, o in rows]
    return spark.createDataFrame(full, _ddl(PATTERN_COLUMNS, FEED_TABLE_SCHEMAS["patterns"]))


def trips(spark, rows):
    """rows: (feed, trip, headsign)."""
    full = [(f, "R", "WK", t, h, 0, None, "SH", 1, "T") for f, t, h in rows]
    return spark.createDataFrame(full, _ddl(TRIP_COLUMNS, FEED_TABLE_SCHEMAS["trips"]))


def rules(spark, rows):
    return spark.createDataFrame(rows, RULE_SCHEMA)
