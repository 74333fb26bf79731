"""Demand jobs: calendar counts, peak series, durations and seasonality tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import demand as ops
from tripflow.operators import seasonality, series
from tripflow.plans.common import trips
from tripflow.plans.reference_sql import with_trips

_START = ["started_at"]
_DURATION = ["started_at", "duration_s"]


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start ``(year, month, weekday, hour)``."""
    return ops.hourly_demand(trips(spark, data_dir, _START))


def peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """The system peak-demand series the demand models forecast."""
    return ops.peak_demand(trips(spark, data_dir, _START))


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start ``(year, month, weekday)``."""
    return ops.weekday_demand(trips(spark, data_dir, _START))


def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start ``(year, month)``."""
    return ops.monthly_demand(trips(spark, data_dir, _START))


def duration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per start ``(year, month)``."""
    return ops.duration_by_month(trips(spark, data_dir, _DURATION))


def duration_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip duration per start ``(year, weekday)``."""
    return ops.duration_by_weekday(trips(spark, data_dir, _DURATION))


def member_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rider mix: trips and mean duration per member type, bike type and start hour.

    Durations are summed in whole microseconds, so the mean doesn't depend on the order of the rows.
    """
    microseconds = F.sum(F.round(F.col("duration_s") * 1e6).cast("bigint")).cast("double")
    rides = trips(spark, data_dir, [*_DURATION, "member_casual", "rideable_type"])
    return (rides.groupBy("member_casual", "rideable_type", F.hour("started_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.try_divide(microseconds, F.count("duration_s") * 1e6).alias("average_duration")))


def station_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """A peak-demand series per start station."""
    t = trips(spark, data_dir, ["started_at", "start_station_name"])
    t = t.where(F.col("start_station_name").isNotNull()).withColumnRenamed(
        "start_station_name", "station_name")
    return ops.peak_demand(t, by=["station_name"])


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak-demand series with its eight previous values as lag features."""
    return series.row_lags(peak_demand(spark, data_dir), "count", 8)


def peak_demand_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The peak-demand series split 80/20 by position into train and test."""
    return series.ordered_split(peak_demand(spark, data_dir)).select(
        "year", "month", "weekday", "count", "position", "split")


def peak_demand_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of the peak-demand series in three consecutive folds."""
    train = peak_demand_split(spark, data_dir).where(F.col("split") == "train")
    return series.contiguous_folds(train, 3).select("year", "month", "weekday", "count", "fold")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal (period 7) and residual parts of the peak-demand series."""
    return series.seasonal_decompose(peak_demand(spark, data_dir), "count", 7).select(
        "year", "month", "weekday", "count", "trend", "seasonal", "residual")


def seasonality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonality chart tables over complete years (2024 excluded)."""
    t = trips(spark, data_dir, _DURATION)
    t = t.where(F.year("started_at") != 2024)
    return seasonality.seasonality_report(t)


def _hourly_before_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand(spark, data_dir).where(F.col("year") < 2024)


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly trip count per hour of day, overall and per weekday."""
    return seasonality.seasonal_profile(_hourly_before_2024(spark, data_dir), "hour", "count",
                                        hue="weekday").select("hour", "weekday", "mean_count", "rows")


def profile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """95% bootstrap interval of the mean hourly trip count per hour of day."""
    return seasonality.profile_interval(_hourly_before_2024(spark, data_dir), "hour", "count",
                                        n_boot=1000, seed=42)


_BUCKET_SQL = ("year(started_at) AS year, month(started_at) AS month, "
               "isodow(started_at) - 1 AS weekday")

# Trips per start (year, month, weekday, hour).
HOURLY_DEMAND_SQL = with_trips(f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour, count(*) AS count
FROM (SELECT {_BUCKET_SQL}, hour(started_at) AS hour FROM trips) GROUP BY ALL
""")

# Largest hourly trip count per (year, month, weekday).
PEAK_DEMAND_SQL = with_trips(f"""
, h AS (SELECT {_BUCKET_SQL}, hour(started_at) AS hour, count(*) AS c FROM trips GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, max(c) AS count FROM h GROUP BY ALL
""")

# Trips per (year, month, weekday).
WEEKDAY_DEMAND_SQL = with_trips(f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, count(*) AS count
FROM (SELECT {_BUCKET_SQL} FROM trips) GROUP BY ALL
""")

# Trips per (year, month).
MONTHLY_DEMAND_SQL = with_trips("""
SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
       count(*) AS count FROM trips GROUP BY ALL
""")

# Mean duration per start (year, month) over trips with a duration.
DURATION_BY_MONTH_SQL = with_trips("""
SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(month(started_at) AS INTEGER) AS month,
       avg(duration_s) AS average_duration
FROM trips WHERE duration_s IS NOT NULL GROUP BY ALL
""")

# Mean duration per start (year, weekday) over trips with a duration.
DURATION_BY_WEEKDAY_SQL = with_trips("""
SELECT CAST(year(started_at) AS INTEGER) AS year, CAST(isodow(started_at) - 1 AS INTEGER) AS weekday,
       avg(duration_s) AS average_duration
FROM trips WHERE duration_s IS NOT NULL GROUP BY ALL
""")

# Per start station, the largest hourly departure count per (year, month, weekday).
STATION_PEAK_DEMAND_SQL = with_trips(f"""
, h AS (SELECT start_station_name AS station_name, {_BUCKET_SQL}, hour(started_at) AS hour,
               count(*) AS c FROM trips WHERE start_station_name IS NOT NULL GROUP BY ALL)
SELECT station_name, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, max(c) AS count FROM h GROUP BY ALL
""")

_PEAK_CTE = f"""
, h AS (SELECT {_BUCKET_SQL}, hour(started_at) AS hour, count(*) AS c FROM trips GROUP BY ALL)
, peak AS (SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
                  CAST(weekday AS INTEGER) AS weekday, max(c) AS count FROM h GROUP BY ALL)
"""

# The peak series with the counts of the eight previous rows.
DEMAND_LAGS_SQL = with_trips(_PEAK_CTE + """
SELECT year, month, weekday, count,
""" + ",\n".join(f"  lag(count, {i}) OVER (ORDER BY year, month, weekday) AS lag_{i}" for i in range(1, 9))
    + "\nFROM peak")

# Position and 80/20 train/test label of each peak-series row.
PEAK_DEMAND_SPLIT_SQL = with_trips(_PEAK_CTE + """
, pos AS (SELECT *, row_number() OVER (ORDER BY year, month, weekday) - 1 AS position,
                 count(*) OVER () AS n FROM peak)
SELECT year, month, weekday, count, CAST(position AS BIGINT) AS position,
       CASE WHEN position < floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM pos
""")

# Three consecutive folds of the training rows.
PEAK_DEMAND_FOLDS_SQL = with_trips(_PEAK_CTE + """
, pos AS (SELECT *, row_number() OVER (ORDER BY year, month, weekday) - 1 AS position,
                 count(*) OVER () AS n FROM peak)
, train AS (SELECT *, count(*) OVER () AS m FROM pos WHERE position < floor(n * 0.8))
, qr AS (SELECT *, m // 3 AS q, m % 3 AS r FROM train)
SELECT year, month, weekday, count,
       CAST(CASE WHEN position < r * (q + 1) THEN position // (q + 1)
                 ELSE r + (position - r * (q + 1)) // q END AS INTEGER) AS fold
FROM qr
""")

# Additive decomposition with period 7: centred 7-row mean, phase means centred on 0.
SEASONAL_DECOMPOSE_SQL = with_trips(_PEAK_CTE + """
, pos AS (SELECT *, row_number() OVER (ORDER BY year, month, weekday) - 1 AS t,
                 count(*) OVER () AS n FROM peak)
, tr AS (SELECT *, CASE WHEN count(count) OVER w = 7 THEN avg(count) OVER w END AS trend
         FROM pos WHERE n >= 14
         WINDOW w AS (ORDER BY t ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))
, ph AS (SELECT t % 7 AS phase, avg(count - trend) AS pm FROM tr GROUP BY 1)
, centre AS (SELECT avg(pm) AS c FROM ph)
SELECT year, month, weekday, count, trend, pm - c AS seasonal,
       CASE WHEN trend IS NOT NULL THEN count - trend - (pm - c) END AS residual
FROM tr JOIN ph ON tr.t % 7 = ph.phase CROSS JOIN centre
""")

# Seven seasonality profiles over complete years (before 2024).
SEASONALITY_REPORT_SQL = with_trips(f"""
, t AS (SELECT *, {_BUCKET_SQL}, hour(started_at) AS hour FROM trips WHERE year(started_at) <> 2024)
, h AS (SELECT year, month, weekday, hour, count(*) AS n FROM t GROUP BY ALL)
SELECT 'duration_month' AS profile, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(NULL AS INTEGER) AS weekday, CAST(NULL AS INTEGER) AS hour, avg(duration_s) AS value
FROM t WHERE duration_s IS NOT NULL GROUP BY year, month
UNION ALL
SELECT 'duration_weekday', year, NULL, weekday, NULL, avg(duration_s)
FROM t WHERE duration_s IS NOT NULL GROUP BY year, weekday
UNION ALL SELECT 'trips_hour', year, month, weekday, hour, n FROM h
UNION ALL SELECT 'trips_weekday', year, month, weekday, NULL, sum(n) FROM h GROUP BY year, month, weekday
UNION ALL SELECT 'peak_weekday', year, month, weekday, NULL, max(n) FROM h GROUP BY year, month, weekday
UNION ALL SELECT 'trips_month', year, month, NULL, NULL, sum(n) FROM h GROUP BY year, month
""")

# Mean hourly count per hour of day, overall (weekday null) and per weekday, before 2024.
SEASONAL_PROFILE_SQL = with_trips(f"""
, h AS (SELECT {_BUCKET_SQL}, hour(started_at) AS hour, count(*) AS c FROM trips
        WHERE year(started_at) < 2024 GROUP BY ALL)
SELECT CAST(hour AS INTEGER) AS hour, CAST(NULL AS INTEGER) AS weekday, avg(c) AS mean_count,
       count(*) AS rows FROM h GROUP BY hour
UNION ALL
SELECT CAST(hour AS INTEGER), CAST(weekday AS INTEGER), avg(c), count(*) FROM h GROUP BY hour, weekday
""")

# Trips and mean duration per member type, bike type and start hour.
MEMBER_TYPE_PROFILE_SQL = with_trips("""
SELECT member_casual, rideable_type, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS trips,
       CAST(sum(CAST(round(duration_s * 1000000) AS BIGINT)) AS DOUBLE) / nullif(count(duration_s) * 1e6, 0) AS average_duration
FROM trips GROUP BY 1, 2, 3
""")
