"""Time-of-day parsing for timetable feeds.

Feed times are ``H:MM:SS`` or ``HH:MM:SS`` text.  Hours may run past 23 for trips that
cross midnight, so a time is kept as integer seconds after midnight rather than as a
clock time; integer seconds also let range filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One- or two-digit hours, minutes and seconds 00 to 59.
TIME_OF_DAY = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_time_of_day(c) -> Column:
    """True when the text is a well-formed time of day (null for null input)."""
    return _col(c).rlike(TIME_OF_DAY)


def is_blank(c) -> Column:
    """True for null, empty or white-space-only text: a non-timepoint call."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*$")


def seconds_of_day(c) -> Column:
    """``h*3600 + m*60 + s`` for a well-formed time, else null (hours past 23 kept)."""
    c = _col(c)
    h = F.regexp_extract(c, TIME_OF_DAY, 1).cast("int")
    m = F.regexp_extract(c, TIME_OF_DAY, 2).cast("int")
    s = F.regexp_extract(c, TIME_OF_DAY, 3).cast("int")
    return F.when(is_time_of_day(c), h * 3600 + m * 60 + s)


def parse_hms(text: str) -> int:
    """Parse a time parameter given as ``H:MM:SS`` on the driver."""
    parts = text.strip().split(":")
    if len(parts) != 3:
        raise ValueError(f"not a time of day: {text!r}")
    h, m, s = (int(p) for p in parts)
    if not (0 <= m < 60 and 0 <= s < 60 and h >= 0):
        raise ValueError(f"not a time of day: {text!r}")
    return h * 3600 + m * 60 + s
