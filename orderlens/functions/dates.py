"""Date rules of the reports.

A report "for year Y" keeps timestamps from Y-01-01 00:00 up to and including
Y-12-31 00:00: the closed range ends at midnight at the start of 31 December,
so later that day is outside. ``year(d) == Y`` would be wrong. Bounds are
zone-free timestamp literals so the range reaches the Parquet scan as a pushed
filter and does not move with the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: dt.datetime | dt.date | str | None) -> Column:
    """A zone-free timestamp literal."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, (dt.datetime, dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def year_bounds(year: int | None) -> tuple[Column, Column]:
    if year is None:
        return ts(None), ts(None)
    return ts(f"{int(year):04d}-01-01 00:00:00"), ts(f"{int(year):04d}-12-31 00:00:00")


def in_year(c: Column | str, year: int | None) -> Column:
    """Closed range Y-01-01 00:00 .. Y-12-31 00:00; a null year keeps nothing."""
    c = F.col(c) if isinstance(c, str) else c
    lo, hi = year_bounds(year)
    return c.between(lo, hi)


def in_range(c: Column | str, begin, end) -> Column:
    """Closed range between two timestamps; a null bound keeps nothing."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(ts(begin), ts(end))


def days_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two zone-free timestamps in days, as double."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000.0)


def guard_year(year: str | None) -> str | None:
    """Year argument guard: anything but '1996', '1997' or '1998' becomes '1998'.

    A null stays null (the test of a null is unknown), so it selects nothing.
    """
    if year is None:
        return None
    return year if year in ("1996", "1997", "1998") else "1998"
