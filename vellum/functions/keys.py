"""Name comparison keys.

Names in the user directory, the audit log and the access model are compared
case-insensitively, accent-sensitively and ignoring trailing spaces, the way
the product's database collation compares them. The comparison key makes that
an ordinary string, so joins on it stay hash or sort-merge equi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(c: Column | str) -> Column:
    """Lower case (Unicode) after removing trailing spaces; accents count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def cut(c: Column | str, n: int) -> Column:
    """Cap a text at ``n`` characters, as a fixed-length text column would."""
    c = F.col(c) if isinstance(c, str) else c
    return F.substring(c, 1, n)


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days (floor) from ``start`` to ``end`` on zone-less timestamps."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def local_time(c: Column, offset_hours: int) -> Column:
    """Shift a zone-less timestamp by a fixed number of hours (no daylight saving)."""
    return c + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal for a Python datetime, whatever the session time zone.

    ``F.lit(datetime)`` goes through the Python process's and the session's time
    zones; a text literal cast to ``timestamp_ntz`` does not.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


_EPOCH = "1970-01-01 00:00:00"
_HOUR_MICROS = 3_600_000_000


def slot_start(c: Column, micros: int) -> Column:
    """Start of the slot of ``micros`` microseconds, counted from 1970, that holds a time."""
    since = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), c)
    return F.timestamp_add("MICROSECOND", -F.pmod(since, F.lit(micros)), c)


def hour_start(c: Column) -> Column:
    """Start of the clock hour of a zone-less timestamp, computed without any time zone."""
    return slot_start(c, _HOUR_MICROS)
