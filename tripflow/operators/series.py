"""Operators on demand series: row lags, ordered splits, folds and decomposition.

A series is a DataFrame with optional key columns ``by`` (one series per key,
for example per station) and an explicit order. Row order carries meaning
(lags step over rows, splits cut by position), so every operator takes
``order_by``. With keys, windows are partitioned by the key, so each task
holds whole series; a calendar series has at most 84 rows a year, so that
size is bounded by the time span, not by trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.sampling import number_rows

SERIES_ORDER = ["year", "month", "weekday"]


def _window(by: Sequence[str], order_by: Sequence[str]):
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return w.orderBy(*order_by)


def row_lags(series: DataFrame, column: str = "count", lags: int = 8,
             order_by: Sequence[str] = SERIES_ORDER, by: Sequence[str] = (),
             prefix: str = "lag_") -> DataFrame:
    """Add ``lag_1`` .. ``lag_n``: the value ``i`` rows earlier, null before the start.

    All lags share one window specification, so Spark evaluates them in a
    single ``Window`` operator.
    """
    w = _window(by, order_by)
    return series.select("*", *[F.lag(column, i).over(w).alias(f"{prefix}{i}")
                                for i in range(1, lags + 1)])


def positions(series: DataFrame, order_by: Sequence[str] = SERIES_ORDER,
              by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """0-based position of each row in ``order_by`` order (within its key)."""
    if by:
        w = _window(by, order_by)
        return series.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    return number_rows(series, list(order_by), name)


def _with_count(df: DataFrame, by: Sequence[str], name: str = "_n", among: Column | None = None) -> DataFrame:
    keys = list(by)
    rows = F.count(F.lit(1)) if among is None else F.count_if(among)
    if keys:
        counts = df.groupBy(*keys).agg(rows.alias(name))
        return df.join(counts, keys)
    return df.withColumn(name, df.agg(rows).scalar())


def ordered_split(series: DataFrame, order_by: Sequence[str] = SERIES_ORDER,
                  test_size: float = 0.2, by: Sequence[str] = ()) -> DataFrame:
    """Mark the first ``floor(n * (1 - test_size))`` rows 'train' and the rest 'test'.

    The cut is computed in double precision. Adds ``position`` (0-based) and
    ``split``. Without keys, positions come from a distributed numbering, not a
    single-partition window.
    """
    pos = positions(series, order_by, by)
    counted = _with_count(pos, by)
    cut = F.floor(F.col("_n").cast("double") * F.lit(1.0 - test_size))
    return (counted.withColumn("split", F.when(F.col("position") < cut, "train").otherwise("test"))
            .drop("_n"))


def contiguous_folds(rows: DataFrame, k: int = 3, position: str = "position",
                     by: Sequence[str] = (), among: Column | None = None) -> DataFrame:
    """Assign consecutive, unshuffled folds ``0..k-1`` by position.

    With ``m`` rows, each fold has ``floor(m / k)`` rows and the first
    ``m mod k`` folds one more, as scikit-learn's ``KFold(shuffle=False)``.
    ``position`` must number the rows from 0 (within each key). With a condition
    ``among``, only the rows that meet it are folded, which must come first; the
    others get null.
    """
    counted = _with_count(rows, by, "_m", among)
    m, p = F.col("_m"), F.col(position)
    q = F.floor(m / k)
    r = m - q * k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    fold = fold.cast("int")
    return counted.withColumn("fold", fold if among is None else F.when(among, fold)).drop("_m")


def seasonal_decompose(series: DataFrame, column: str = "count", period: int = 7,
                       order_by: Sequence[str] = SERIES_ORDER, by: Sequence[str] = ()) -> DataFrame:
    """Additive decomposition into trend, seasonal and residual parts.

    The trend is a centred moving average over ``period`` rows (for an even
    period, ``period + 1`` rows with half weight at both ends), null where the
    window leaves the series. The seasonal part is the mean detrended value
    of each phase ``position mod period``, centred so it sums to 0 over a
    cycle. The residual is the rest. A series shorter than two periods gives
    no rows.
    """
    keys = list(by)
    w = _window(keys, order_by)
    half = period // 2
    frame = w.rowsBetween(-half, half)
    n_in = F.count(F.col(column)).over(frame)
    total = F.sum(F.col(column).cast("double")).over(frame)
    if period % 2 == 1:
        trend = F.when(n_in == period, total / period)
    else:
        ends = (F.lag(column, half).over(w) + F.lead(column, half).over(w)).cast("double")
        trend = F.when(n_in == period + 1, (total - 0.5 * ends) / period)
    t = positions(series, order_by, keys, "_t")
    t = _with_count(t, keys, "_n").where(F.col("_n") >= 2 * period)
    t = t.withColumn("trend", trend).withColumn("_phase", F.col("_t") % period)
    t = t.withColumn("_detrended", F.col(column) - F.col("trend"))
    phase_w = Window.partitionBy(*keys, "_phase")
    t = t.withColumn("_phase_mean", F.avg("_detrended").over(phase_w))
    # Mean of the phase means: average each phase once (first row of its phase).
    first_of_phase = F.col("_t") < period
    all_w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    t = t.withColumn("_centre", F.avg(F.when(first_of_phase, F.col("_phase_mean"))).over(all_w))
    seasonal = F.col("_phase_mean") - F.col("_centre")
    out = t.withColumn("seasonal", seasonal).withColumn(
        "residual", F.when(F.col("trend").isNotNull(), F.col(column) - F.col("trend") - F.col("seasonal")))
    return out.drop("_t", "_n", "_phase", "_detrended", "_phase_mean", "_centre")


def lagged_value(column: str, lag: int, by: Sequence[str], order_by: Sequence[str]) -> Column:
    """The value of ``column`` ``lag`` rows earlier within the key."""
    return F.lag(column, lag).over(_window(by, order_by))


def fill_calendar_gaps(series: DataFrame, by: Sequence[str], value: str = "count") -> DataFrame:
    """Zero-fill the missing ``(year, month, weekday)`` buckets of each keyed series.

    A key's series runs from its first bucket to the last bucket of all
    keys; a bucket without rows gets ``value`` 0 (no trips, so a peak of 0).
    Buckets are numbered ``(year * 12 + month - 1) * 7 + weekday`` and each
    key's range is exploded from that number, so the rows made are bounded
    by keys times calendar buckets, not by trips. The last bucket is a scalar
    subquery (one aggregate value). Other columns are dropped.
    """
    keys = list(by)
    idx = (F.col("year") * 12 + F.col("month") - 1) * 7 + F.col("weekday")
    numbered = series.select(*keys, idx.alias("_b"), value)
    last = numbered.agg(F.max("_b")).scalar()
    spans = (numbered.groupBy(*keys).agg(F.min("_b").alias("_first"))
             .select(*keys, F.explode(F.sequence("_first", last)).alias("_b")))
    filled = spans.join(numbered, keys + ["_b"], "left")
    return filled.select(
        *keys, (F.floor(F.col("_b") / 84)).cast("int").alias("year"),
        (F.floor((F.col("_b") % 84) / 7) + 1).cast("int").alias("month"),
        (F.col("_b") % 7).cast("int").alias("weekday"),
        F.coalesce(F.col(value), F.lit(0)).cast(series.schema[value].dataType).alias(value))


def later_buckets(df: DataFrame, years: int) -> DataFrame:
    """The calendar buckets (``year``, ``month``, ``weekday``) of the ``years`` that follow the last one of a series."""
    last = df.agg(F.max((F.col("year") * 12 + F.col("month") - 1) * 7 + F.col("weekday")).cast("int").alias("last"))
    number = last.select(F.explode(F.sequence(F.col("last") + 1, F.col("last") + 84 * years)).alias("n"))
    return number.selectExpr("CAST(n DIV 84 AS INT) AS year", "CAST(n DIV 7 % 12 + 1 AS INT) AS month", "n % 7 AS weekday")
