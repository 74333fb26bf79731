"""Demand aggregates over trips: calendar-bucket counts, peaks and durations.

A calendar bucket is ``(year, month, weekday[, hour])`` of a time: it pools all
Tuesdays of a month, so it is not a date. Weekday 0 is Monday. Every operator
is a grouped count or average that Spark computes with partial (map-side)
aggregation, so a hot bucket or station never lands whole on one task.
The coarser series are derived from the finer counts, not from the trips
again, so the trips are scanned and shuffled once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET = ["year", "month", "weekday"]
HOURLY_BUCKET = BUCKET + ["hour"]


def with_start_bucket(trips: DataFrame, column: str = "started_at") -> DataFrame:
    """Add ``year, month, weekday, hour`` of ``column`` (Monday = 0)."""
    c = F.col(column)
    return trips.withColumns({"year": F.year(c), "month": F.month(c),
                              "weekday": F.weekday(c), "hour": F.hour(c)})


def hourly_demand(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trips per start ``(year, month, weekday, hour)``, optionally per ``by`` keys."""
    keys = list(by) + HOURLY_BUCKET
    return with_start_bucket(trips).groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def peak_of_hours(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The largest hourly count per ``(by..., year, month, weekday)``.

    Hours without trips are absent, not zero, so they never lower a peak.
    """
    keys = list(by) + BUCKET
    return hourly.groupBy(*keys).agg(F.max("count").alias("count"))


def peak_demand(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The peak-demand series: per bucket, the busiest hour's trip count.

    ``by`` gives one series per key, for example per start station.
    """
    return peak_of_hours(hourly_demand(trips, by), by)


def weekday_demand(trips: DataFrame) -> DataFrame:
    """Trips per start ``(year, month, weekday)``."""
    return with_start_bucket(trips).groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("count"))


def monthly_demand(trips: DataFrame) -> DataFrame:
    """Trips per start ``(year, month)``."""
    return with_start_bucket(trips).groupBy("year", "month").agg(F.count(F.lit(1)).alias("count"))


def duration_by(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean ``duration_s`` per start-calendar keys over trips with a duration.

    Negative and multi-day durations count; trips without an end are left out,
    and a group with no duration at all is absent.
    """
    return (with_start_bucket(trips).where(F.col("duration_s").isNotNull())
            .groupBy(*keys).agg(F.avg("duration_s").alias("average_duration")))


def duration_by_month(trips: DataFrame) -> DataFrame:
    """Mean trip duration in seconds per start ``(year, month)``."""
    return duration_by(trips, ["year", "month"])


def duration_by_weekday(trips: DataFrame) -> DataFrame:
    """Mean trip duration in seconds per start ``(year, weekday)``."""
    return duration_by(trips, ["year", "weekday"])


def exclude_year(df: DataFrame, year: int = 2024, column: str = "year") -> DataFrame:
    """Drop an incomplete year before a seasonality analysis."""
    return df.where(F.col(column) != F.lit(year))
