"""UTC calendar fields of timestamps, whatever the session time zone.

Spark renders timestamps in the session time zone; reports by day or hour are defined
in UTC, so these helpers compute from epoch time instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_S = 86_400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(us / F.lit(_HOUR_US)) * F.lit(_HOUR_US))


def utc_date(ts) -> Column:
    """The UTC calendar date of the timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(_DAY_S)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
