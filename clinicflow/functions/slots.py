"""Slot times: a slot is a date plus start and end times of day in seconds.

``start_ts`` and ``end_ts`` add the seconds to midnight of the date and are taken as is,
so a slot that ends after midnight appears to end before it starts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def at_seconds(date_col: str | Column, secs_col: str | Column) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    s = F.col(secs_col) if isinstance(secs_col, str) else secs_col
    return F.timestamp_add("SECOND", s, d.cast("timestamp_ntz"))


def start_ts(prefix: str = "") -> Column:
    return at_seconds(f"{prefix}date_creneau", f"{prefix}heure_debut")


def end_ts(prefix: str = "") -> Column:
    return at_seconds(f"{prefix}date_creneau", f"{prefix}heure_fin")


def as_of_lit(as_of: str | datetime) -> Column:
    """The job clock as a ``timestamp_ntz`` literal."""
    if isinstance(as_of, datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(as_of).cast("timestamp_ntz")


def parse_as_of(as_of: str | datetime) -> datetime:
    return as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))


def time_bound_filter(secs: str, lo: datetime, hi: datetime) -> Column:
    """A filter on ``date_creneau`` that keeps every slot whose ``date + secs`` may fall in [lo, hi].

    Times of day within 0..86399 land on their own date, so only dates lo.date()..hi.date()
    can match; rows with an out-of-range time of day are kept for the exact test. The
    date predicate reaches the Parquet scan and prunes date-partitioned folders.
    """
    d_lo = lo.date().isoformat()
    d_hi = hi.date().isoformat()
    in_days = F.col("date_creneau").between(F.lit(d_lo).cast("date"), F.lit(d_hi).cast("date"))
    odd_time = (F.col(secs) < 0) | (F.col(secs) >= SECONDS_PER_DAY)
    return in_days | odd_time


def shift(ts: datetime, hours: float = 0, days: float = 0) -> datetime:
    return ts + timedelta(hours=hours, days=days)


def hours_between(start: Column, end: Column) -> Column:
    """(end - start) in hours as a double, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3.6e9)


def iso_weekday(date_col: str | Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return (F.weekday(d) + 1).cast("int")


def hour_floor(col: str | Column) -> Column:
    """A wall-clock timestamp truncated to its hour, computed without any time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
