"""The tables behind the seasonality charts.

The charts of the original analysis plot bar and point charts of calendar
aggregates. Here they are tables: the profiles themselves, the plain means a
chart draws over aggregated rows, and bootstrap intervals for its error bars.
All profiles of the report come from one hourly aggregation of the trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.demand import HOURLY_BUCKET, with_start_bucket


def seasonality_report(trips: DataFrame) -> DataFrame:
    """Seven profiles in one long table ``(profile, year, month, weekday, hour, value)``.

    ``duration_month`` and ``duration_weekday`` are mean durations over trips
    with a duration; ``trips_hour``, ``trips_weekday`` and ``trips_month`` are
    trip counts; ``peak_weekday`` is the busiest hour's count per weekday
    bucket. Columns a profile does not use are null. The trips are scanned and
    shuffled once: a single ``groupBy`` per hourly bucket keeps trip counts
    and duration sums, and every profile is re-aggregated from that small
    table (Spark reuses the one exchange across the union branches).
    """
    hourly = (with_start_bucket(trips).groupBy(*HOURLY_BUCKET).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_s").alias("dur_sum"),
        F.count("duration_s").alias("dur_n")))

    null_i = F.lit(None).cast("int")

    def shape(df: DataFrame, profile: str, keys: Sequence[str], value) -> DataFrame:
        cols = [F.lit(profile).alias("profile")]
        for k in ["year", "month", "weekday", "hour"]:
            cols.append((F.col(k) if k in keys else null_i).alias(k))
        cols.append(value.cast("double").alias("value"))
        return df.select(*cols)

    def dur(keys: list[str], name: str) -> DataFrame:
        g = hourly.groupBy(*keys).agg(F.sum("dur_sum").alias("s"), F.sum("dur_n").alias("c"))
        return shape(g.where(F.col("c") > 0), name, keys, F.col("s") / F.col("c"))

    def cnt(keys: list[str], name: str) -> DataFrame:
        g = hourly.groupBy(*keys).agg(F.sum("n").alias("v"))
        return shape(g, name, keys, F.col("v"))

    peak = shape(hourly.groupBy("year", "month", "weekday").agg(F.max("n").alias("v")),
                 "peak_weekday", ["year", "month", "weekday"], F.col("v"))
    parts = [
        dur(["year", "month"], "duration_month"),
        dur(["year", "weekday"], "duration_weekday"),
        shape(hourly, "trips_hour", HOURLY_BUCKET, F.col("n")),
        cnt(["year", "month", "weekday"], "trips_weekday"),
        peak,
        cnt(["year", "month"], "trips_month"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seasonal_profile(rows: DataFrame, x: str, value: str, hue: str | None = None) -> DataFrame:
    """Plain mean of ``value`` per ``x`` and, with ``hue``, per ``(x, hue)``.

    Every input row weighs the same (a chart's mean over aggregated rows).
    The overall rows carry a null ``hue``. One ``GROUPING SETS`` aggregation
    computes both levels.
    """
    if hue is None:
        return rows.groupBy(x).agg(F.avg(value).alias(f"mean_{value}"),
                                   F.count(F.lit(1)).alias("rows"))
    return (rows.groupingSets([[x], [x, hue]], x, hue)
            .agg(F.avg(value).alias(f"mean_{value}"), F.count(F.lit(1)).alias("rows")))


def profile_interval(rows: DataFrame, x: str, value: str, n_boot: int = 1000,
                     seed: int = 42, level: float = 0.95) -> DataFrame:
    """Bootstrap interval of the mean of ``value`` per ``x``.

    Each resample draws as many rows as the group has, with replacement: every
    row stands for one draw per resample, and a seeded hash of the row's number
    and the resample says which row is drawn. Spark averages the drawn values
    per ``(x, resample)`` with partial aggregation, and ``percentile`` over the
    ``n_boot`` means gives the bounds. The result is reproducible for a fixed
    seed and independent of partitioning.
    """
    alpha = (1.0 - level) / 2.0
    group = Window.partitionBy(x)
    numbered = rows.select(x, value, (F.row_number().over(group.orderBy(*rows.columns)) - 1).cast("bigint").alias("_i"),
                           F.count(F.lit(1)).over(group).alias("_n"))
    draws = (numbered.select(x, "_i", "_n", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("_b"))
             .select(x, "_b", F.pmod(F.xxhash64(F.lit(seed), "_i", "_b"), F.col("_n")).alias("_i")))
    means = draws.join(numbered.select(x, "_i", value), [x, "_i"]).groupBy(x, "_b").agg(F.avg(value).alias("_m"))
    bounds = means.groupBy(x).agg(
        F.percentile("_m", F.lit(alpha)).alias("lower"),
        F.percentile("_m", F.lit(1.0 - alpha)).alias("upper"))
    plain = rows.groupBy(x).agg(F.avg(value).alias(f"mean_{value}"))
    return plain.join(bounds, x).select(x, f"mean_{value}", "lower", "upper")
