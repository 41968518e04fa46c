"""Text helpers for trip ids and route labels."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character that never appears in trip ids, used so LIKE patterns have no escape.
_NO_ESCAPE = "\u0001"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(text) -> Column:
    """Lower-cases ASCII letters only; accented letters keep their case."""
    return F.translate(_col(text), string.ascii_uppercase, string.ascii_lowercase)


def like_ascii_ci(text, pattern) -> Column:
    """SQL LIKE (``%`` any run, ``_`` one character, no escape), ASCII case-insensitive."""
    return F.like(ascii_lower(text), ascii_lower(pattern), F.lit(_NO_ESCAPE))


def plain_decimal(number) -> Column:
    """A double as the shortest decimal that reads back, never with an exponent (``0.0005``, not ``5.0E-4``)."""
    text = (F.col(number) if isinstance(number, str) else number).cast("string")
    part = lambda k: F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", k)
    digits, power = F.concat(part(2), F.regexp_replace(part(3), "^0$", "")), part(4).try_cast("int")
    whole = F.rpad(digits, power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(power.isNull(), text).otherwise(F.concat(part(1), F.when(power < 0, small).otherwise(large)))
