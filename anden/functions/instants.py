"""Instants landed as text in mixed formats, and their UTC calendar fields.

Accepted forms (anything else, impossible dates included, is null):

- ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction and an optional ``Z``: UTC
- ``YYYY-MM-DD HH:MM:SS``: UTC
- ``YYYY-MM-DDTHH:MM:SS+hh:mm``: the offset is applied

Calendar fields are computed from epoch seconds so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from anden.functions.times import SECONDS_PER_DAY

_ISO_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"
_NAIVE_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_WITH_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(text) -> Column:
    """Timestamp of an instant text, or null when it is not one of the accepted forms."""
    s = _col(text)
    iso, naive, offset = s.rlike(_ISO_UTC), s.rlike(_NAIVE_UTC), s.rlike(_WITH_OFFSET)
    zone = F.when(offset, F.substring(s, 20, 6)).otherwise(F.lit("Z"))
    normal = F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), zone)
    whole = F.try_to_timestamp(normal, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    fraction = F.regexp_extract(s, r"\.([0-9]+)", 1)
    micros = F.when(
        iso & (fraction != ""), F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
    ).otherwise(F.lit(0))
    parsed = F.timestamp_micros(F.unix_micros(whole) + micros)
    return F.when(iso | naive | offset, parsed)


def epoch_seconds(ts) -> Column:
    """Whole epoch seconds of a timestamp, the fraction dropped."""
    return F.floor(F.unix_micros(_col(ts)) / 1_000_000)


def _wall_clock(ts, tz: str) -> Column:
    """The instant shifted so its UTC fields read as wall-clock fields in ``tz``."""
    t = _col(ts)
    return t if tz == "UTC" else F.from_utc_timestamp(t, tz)


def weekday(ts, tz: str = "UTC") -> Column:
    """Day of the week in ``tz`` (default UTC), Sunday 0 to Saturday 6."""
    days = F.floor(epoch_seconds(_wall_clock(ts, tz)) / SECONDS_PER_DAY)
    return F.pmod(days + 4, F.lit(7)).cast("int")


def second_of_day(ts, tz: str = "UTC") -> Column:
    """Whole seconds since midnight in ``tz`` (default UTC)."""
    return F.pmod(epoch_seconds(_wall_clock(ts, tz)), F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(ts, tz: str = "UTC") -> Column:
    """Calendar date of a timestamp in ``tz`` (default UTC)."""
    return F.date_from_unix_date(F.floor(epoch_seconds(_wall_clock(ts, tz)) / SECONDS_PER_DAY).cast("int"))


def service_date(ts, cutoff_s: int = 6 * 3600, tz: str = "UTC") -> Column:
    """Date in ``tz``, one day earlier when the time of day is below ``cutoff_s``."""
    early = second_of_day(ts, tz) < cutoff_s
    return F.date_sub(utc_date(ts, tz), F.when(early, 1).otherwise(0))


def yyyymmdd(date) -> Column:
    return F.date_format(_col(date), "yyyyMMdd")


def kmh_to_ms(speed) -> Column:
    """Speed in metres per second as float32; null stays null."""
    return (_col(speed) * 1000.0 / 3600.0).cast("float")
