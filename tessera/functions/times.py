"""GTFS clock times and raw-text numbers as Spark expressions.

Transit schedules write times as ``H:MM:SS`` or ``HH:MM:SS`` where hours may
exceed 23 for trips running past midnight of the service day.  The parser
accepts exactly that shape (hours 0-47, minutes and seconds 0-59) and yields
seconds after midnight; anything else, blanks included, is unknown (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact shape of a GTFS time: one or two hour digits, two minute and second digits.
TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
MAX_HOUR = 47
_INT_PATTERN = r"^[+-]?[0-9]+$"
_NUM_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def gtfs_seconds(col: Column | str) -> Column:
    """Seconds after midnight of a GTFS time string, NULL when not a valid time."""
    c = _c(col)
    ok = F.coalesce(c.rlike(TIME_PATTERN), F.lit(False))
    h = F.regexp_extract(c, TIME_PATTERN, 1).cast("long")
    m = F.regexp_extract(c, TIME_PATTERN, 2).cast("long")
    s = F.regexp_extract(c, TIME_PATTERN, 3).cast("long")
    return F.when(ok & (h <= MAX_HOUR), h * 3600 + m * 60 + s).cast("long")


def as_int(col: Column | str) -> Column:
    """Integer value of a raw text field, surrounding spaces ignored; NULL otherwise."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INT_PATTERN), t).try_cast("int")


def as_long(col: Column | str) -> Column:
    """Long value of a raw text field, surrounding spaces ignored; NULL otherwise."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_INT_PATTERN), t).try_cast("long")


def as_double(col: Column | str) -> Column:
    """Double value of a raw text field, surrounding spaces ignored; NULL otherwise."""
    t = F.trim(_c(col))
    return F.when(t.rlike(_NUM_PATTERN), t).try_cast("double")


def blank_to_null(col: Column | str) -> Column:
    """NULL for an empty text value, the value otherwise."""
    c = _c(col)
    return F.when(c != "", c)


def trimmed_or_null(col: Column | str) -> Column:
    """Trimmed text, NULL when blank."""
    t = F.trim(_c(col))
    return F.when(t != "", t)
