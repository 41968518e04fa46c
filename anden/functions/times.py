"""Service times: ``H:MM:SS`` text that may pass 24:00, held as integer seconds.

A service day can run past midnight (a trip leaving at 23:50 reaches its last
stop at 24:10:00), so these values are not clock times and are never wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours are one or more digits; minutes and seconds two digits below 60.
SERVICE_TIME_PATTERN = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])$"

WHITE_SPACE = " \t\n\x0b\f\r"

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_service_time(text) -> Column:
    """Seconds since the service day began, or null when the text is malformed.

    Surrounding white space is ignored; ``7:30`` or ``N/D`` give null.
    """
    t = F.btrim(_col(text), F.lit(WHITE_SPACE))
    colon = F.instr(t, ":")
    hours = F.substring(t, F.lit(1), colon - 1).try_cast("bigint")
    minutes = F.substring(t, colon + 1, F.lit(2)).try_cast("bigint")
    seconds = F.substring(t, colon + 4, F.lit(2)).try_cast("bigint")
    total = F.try_add(F.try_multiply(hours, F.lit(3600)), minutes * 60 + seconds)
    return F.when(t.rlike(SERVICE_TIME_PATTERN), total.try_cast("int"))


def format_service_time(seconds) -> Column:
    """``HH:MM:SS`` with at least two hour digits (``24:10:00``); null stays null."""
    s = _col(seconds).cast("bigint")
    hours, minutes, rest = F.floor(s / 3600), F.pmod(F.floor(s / 60), F.lit(60)), F.pmod(s, F.lit(60))
    two_digits = lambda n: F.concat(F.when(n.between(0, 9), "0").otherwise(""), n.cast("string"))
    return F.concat(two_digits(hours), F.lit(":"), two_digits(minutes), F.lit(":"), two_digits(rest))


def add_service_time(seconds, offset, wrap: bool = False) -> Column:
    """Adds a duration; null on overflow. ``wrap`` folds the result into one clock day."""
    total = F.try_add(_col(seconds), _col(offset))
    return F.pmod(total, F.lit(SECONDS_PER_DAY)) if wrap else total
