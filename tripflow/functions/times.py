"""Time parsing and calendar parts.

Ride times arrive as text. Only ISO-8601 wall-clock times are accepted: a date,
a space or ``T``, then ``hh:mm:ss`` with an optional fraction. Everything else
(empty text, ``NaT``, impossible dates, US-style dates, words) becomes null.
Times carry no zone, so they are ``TIMESTAMP_NTZ`` and never shift with the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of a ride time: date, space or T, time with optional fraction.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: Column | str) -> Column:
    """Parse ISO-8601 text into ``TIMESTAMP_NTZ``; null when it does not parse.

    The layout check keeps Spark's lenient cast from accepting dates without a
    time, times without seconds or zone suffixes; ``try_cast`` then rejects
    impossible dates such as February 30 instead of failing the job.
    """
    c = _col(text)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def timestamp_literal(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, for cutoffs and bucket boundaries."""
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """End minus start in fractional seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1e6)


def hour_start(ts: Column | str) -> Column:
    """The clock hour of a wall-clock time (minutes and seconds cut), as NTZ."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def calendar_parts(ts: Column | str, suffix: str = "") -> dict[str, Column]:
    """Year, month, day, weekday (Monday = 0), hour, minute and second of a time.

    Returns a mapping for ``withColumns``; ``suffix`` is appended to each name,
    for example ``_started``.
    """
    c = _col(ts)
    parts = {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "weekday": F.weekday(c),
        "hour": F.hour(c),
        "minute": F.minute(c),
        "second": F.second(c),
    }
    return {f"{k}{suffix}": v.cast("int") for k, v in parts.items()}


def bucket_columns(ts: Column | str, with_hour: bool = True) -> list[Column]:
    """The calendar bucket ``(year, month, weekday[, hour])`` of a time."""
    c = _col(ts)
    cols = [F.year(c).alias("year"), F.month(c).alias("month"), F.weekday(c).alias("weekday")]
    if with_hour:
        cols.append(F.hour(c).alias("hour"))
    return cols
