"""Compare a DataFrame with the result of reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("stops", "patterns", "trips", "first_stop_times", "timetable_rules", "osm_elements", "route_relations",
          "fleet_snapshots", "vehicle_positions", "arrival_estimates", "duty_schedule",
          "master_files", "duty_cards", "work_calendar", "shape_stops", "vehicle_tracks")


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def duckdb_rows(sql: str, tables_dir: str, tables=TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def compare(df, sql: str, tables_dir: str, digits: int = 6) -> tuple[bool, str]:
    """True when both give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(sql, tables_dir)
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in expected)
    if got == want:
        return True, f"{sum(got.values())} rows equal"
    extra, missing = got - want, want - got
    return False, (f"{sum(got.values())} vs {sum(want.values())} rows; only in Spark: {list(extra.items())[:3]}; "
                   f"only in SQL: {list(missing.items())[:3]}")
