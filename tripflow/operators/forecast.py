"""Per-series statistical models: seasonal forecasts and unit-root tests.

Each operator groups a DataFrame of series by its key columns and runs a small
NumPy fit per series on the executors (``applyInPandas``). A calendar series
has at most 84 points a year, so one series always fits one task, and many
series (for example one per station) run in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import ship_package

# --------------------------------------------------------------------------
# Seasonal forecast: trigonometric seasons, Box-Cox, trend and AR(1) errors.
# --------------------------------------------------------------------------

BOX_COX_LAMBDAS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _box_cox(y: np.ndarray, lam: float) -> np.ndarray:
    return np.log(y) if lam == 0 else (np.power(y, lam) - 1.0) / lam


def _inv_box_cox(z: np.ndarray, lam: float) -> np.ndarray:
    if lam == 0:
        return np.exp(z)
    return np.power(np.maximum(lam * z + 1.0, 1e-12), 1.0 / lam)


def _design(t: np.ndarray, periods: Sequence[int], harmonics: Sequence[int], trend: bool) -> np.ndarray:
    cols = [np.ones_like(t, dtype=float)]
    if trend:
        cols.append(t.astype(float))
    seen: set[tuple[int, int]] = set()
    for p, k in zip(periods, harmonics):
        for j in range(1, k + 1):
            # Skip a harmonic that repeats a frequency already present (84 is 12 x 7).
            f = Fraction(j, p)
            key = (f.numerator, f.denominator)
            if key in seen or 2 * j >= p:
                continue
            seen.add(key)
            w = 2.0 * np.pi * j * t / p
            cols.append(np.sin(w))
            cols.append(np.cos(w))
    return np.column_stack(cols)


def fit_seasonal(y: np.ndarray, periods: Sequence[int] = (7, 84), max_harmonics: int = 6) -> dict:
    """Choose and fit a trigonometric seasonal model by AIC.

    Candidates vary the Box-Cox power, the presence of a linear trend and the
    number of harmonics per period; each is fitted by least squares on the
    transformed series with an AR(1) model of the residuals. The AIC includes
    the Box-Cox Jacobian so models on different scales compare fairly.
    """
    n = len(y)
    t = np.arange(n)
    positive = bool(np.all(y > 0))
    best = None
    for lam in (BOX_COX_LAMBDAS if positive else (1.0,)):
        z = _box_cox(y, lam)
        jac = (lam - 1.0) * np.sum(np.log(y)) if positive else 0.0
        for trend in (False, True):
            for k in range(0, max_harmonics + 1):
                harm = [min(k, max(0, (p - 1) // 2)) for p in periods]
                x = _design(t, periods, harm, trend)
                if x.shape[1] + 2 >= n:
                    continue
                beta, *_ = np.linalg.lstsq(x, z, rcond=None)
                resid = z - x @ beta
                rho = float(np.dot(resid[1:], resid[:-1]) / max(np.dot(resid[:-1], resid[:-1]), 1e-12))
                rho = max(-0.99, min(0.99, rho))
                innov = resid[1:] - rho * resid[:-1]
                sse = float(np.dot(innov, innov)) + float(resid[0] ** 2)
                params = x.shape[1] + 2 + (1 if positive else 0)
                aic = n * math.log(max(sse / n, 1e-300)) + 2 * params - 2 * jac
                if best is None or aic < best["aic"]:
                    best = {"aic": aic, "lam": lam, "trend": trend, "harmonics": harm, "beta": beta,
                            "rho": rho, "resid": resid, "n": n, "periods": tuple(periods)}
    return best


def seasonal_predictions(model: dict, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """One-step fitted values over the training span and an ``horizon``-step forecast."""
    n = model["n"]
    t_fit = np.arange(n)
    x_fit = _design(t_fit, model["periods"], model["harmonics"], model["trend"])
    base = x_fit @ model["beta"]
    resid = model["resid"]
    ar = np.concatenate([[0.0], model["rho"] * resid[:-1]])
    fitted = _inv_box_cox(base + ar, model["lam"])
    t_new = np.arange(n, n + horizon)
    x_new = _design(t_new, model["periods"], model["harmonics"], model["trend"])
    decay = model["rho"] ** np.arange(1, horizon + 1) * resid[-1]
    forecast = _inv_box_cox(x_new @ model["beta"] + decay, model["lam"])
    return fitted, forecast


def seasonal_forecast(split_series: DataFrame, value: str = "count", periods: Sequence[int] = (7, 84),
                      by: Sequence[str] = (), order_by: Sequence[str] = ("year", "month", "weekday")) -> DataFrame:
    """Fit on the 'train' rows and forecast the 'test' rows of each series.

    Input rows carry ``split``. Output: the keys, order columns, the value,
    ``split`` and ``prediction`` (fitted for train rows, forecast for test
    rows), plus ``status``: 'ok', or 'too_short' when a series has fewer
    than 14 training points (its predictions are null).
    """
    keys = list(by)
    order = list(order_by)
    cols = keys + order + [value, "split"]
    schema_fields = [f for f in split_series.select(*cols).schema.fields]
    from pyspark.sql import types as T

    out_schema = T.StructType(schema_fields + [T.StructField("prediction", T.DoubleType()),
                                               T.StructField("status", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order).reset_index(drop=True)
        train = pdf[pdf["split"] == "train"]
        test_n = int((pdf["split"] == "test").sum())
        pdf["prediction"] = np.nan
        pdf["status"] = "too_short"
        y = train[value].to_numpy(dtype=float)
        if len(y) >= 14 and np.isfinite(y).all():
            model = fit_seasonal(y, periods)
            if model is not None:
                fitted, forecast = seasonal_predictions(model, test_n)
                pdf.loc[pdf["split"] == "train", "prediction"] = fitted
                pdf.loc[pdf["split"] == "test", "prediction"] = forecast
                pdf["status"] = "ok"
        return pdf[[f.name for f in out_schema.fields]]

    ship_package(split_series.sparkSession)
    data = split_series.select(*cols)
    if keys:
        return data.groupBy(*keys).applyInPandas(run, out_schema)
    data = data.withColumn("_series", F.lit(0))
    return data.groupBy("_series").applyInPandas(lambda pdf: run(pdf.drop(columns=["_series"])), out_schema)


def rolling_forecast(split_series: DataFrame, periods: Sequence[int] = (7, 84)) -> DataFrame:
    """Forecast each test month of a monthly series from earlier months only.

    ``split_series`` has ``year``, ``month``, ``weekday``, ``count`` and ``split``.
    Every test month gets a copy of all rows before it, and Spark fits the
    months in parallel; copies are bounded by the calendar, not by the trips.
    Returns the test rows with ``train_rows`` (earlier rows), ``last_count`` (the
    same weekday in the latest earlier month that has it) and ``prediction``,
    which is null if there are too few earlier rows.
    """
    number = F.col("year") * 12 + F.col("month")
    series = split_series.select("year", "month", "weekday", "count", "split", number.alias("own")).checkpoint()
    months = sorted(r.own for r in series.where("split = 'test'").select("own").distinct().collect())
    later = F.filter(F.array(*map(F.lit, months)).cast("array<int>"), lambda m: m >= F.col("own"))
    copies = (series.withColumn("tested", F.col("split") == "test").withColumn("origin", F.explode(later))
              .withColumn("split", F.when(F.col("own") < F.col("origin"), "train").otherwise("test")))
    forecasts = (seasonal_forecast(copies, "count", periods, by=["origin"]).where("split = 'test'")
                 .select("year", "month", "weekday", F.when(~F.isnan("prediction"), F.col("prediction")).alias("prediction")))
    earlier = copies.where("split = 'train'")
    sizes = earlier.groupBy("origin").agg(F.count(F.lit(1)).alias("train_rows"))
    last = earlier.groupBy("origin", "weekday").agg(F.max_by("count", "own").alias("last_count"))
    return (copies.where("tested AND own = origin").join(sizes, "origin", "left").join(last, ["origin", "weekday"], "left")
            .join(forecasts, ["year", "month", "weekday"], "left")
            .select("year", "month", "weekday", "count", F.coalesce("train_rows", F.lit(0)).alias("train_rows"), "last_count", "prediction"))


def recursive_forecast(series: DataFrame, predict: Callable[[np.ndarray], np.ndarray], lags: int) -> DataFrame:
    """Predict each bucket of a series from its calendar parts and the ``lags`` values before it, latest first.

    ``series`` has ``year``, ``month``, ``weekday`` and ``count``; where the count is null, the
    prediction takes its place as a later lag. Lags before the first row are -1.
    One task works through the series, which has 84 rows a year whatever the number of trips.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            rows = pd.concat(parts).sort_values(["year", "month", "weekday"])
            before, found = [-1.0] * lags, []
            for *bucket, count in rows[["year", "month", "weekday", "count"]].itertuples(index=False):
                found.append(float(predict(np.array([[*bucket, *before]], dtype=float))[0]))
                before = [found[-1] if pd.isna(count) else float(count), *before[:-1]]
            yield rows[["year", "month", "weekday"]].assign(prediction=found)

    ship_package(series.sparkSession)
    return (series.select("year", "month", "weekday", "count").coalesce(1)
            .mapInPandas(run, "year int, month int, weekday int, prediction double"))


# --------------------------------------------------------------------------
# Augmented Dickey-Fuller test with a constant.
# --------------------------------------------------------------------------

# MacKinnon (1994) p-value approximation, regression with constant, one series:
# largest and smallest statistics covered, switch point, and polynomial
# coefficients for small and large p-values (the large ones already scaled).
ADF_TAU_MAX = 2.74
ADF_TAU_MIN = -18.83
ADF_TAU_STAR = -1.61
ADF_SMALL_P = (2.1659, 1.4412, 0.038269)
ADF_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical values, regression with constant, one series:
# c0 + c1/T + c2/T^2 + c3/T^3 for the 1%, 5% and 10% levels.
ADF_CRITICAL = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}


def _norm_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    coef = ADF_SMALL_P if stat <= ADF_TAU_STAR else ADF_LARGE_P
    return _norm_cdf(sum(c * stat ** i for i, c in enumerate(coef)))


def _ols(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid, float(resid @ resid)


def adf_test(series: np.ndarray) -> dict:
    """ADF test with a constant; the lag order is chosen by AIC on a common sample.

    The largest lag considered is ``min(ceil(12 * (n / 100) ** 0.25), n // 2 - 2)``;
    all orders are compared on the same rows, and the chosen order is refitted
    on all rows it allows.
    """
    y = np.asarray(series, dtype=float)
    n = len(y)
    maxlag = int(min(math.ceil(12.0 * (n / 100.0) ** 0.25), n // 2 - 2))
    if maxlag < 0:
        raise ValueError("series too short for the test")
    dy = np.diff(y)

    def frame(lag: int, start: int):
        rows = np.arange(start, n - 1)
        target = dy[rows]
        cols = [np.ones(len(rows)), y[rows]]
        for i in range(1, lag + 1):
            cols.append(dy[rows - i])
        return target, np.column_stack(cols)

    best_lag, best_aic = 0, None
    for lag in range(0, maxlag + 1):
        target, x = frame(lag, maxlag)
        _, _, sse = _ols(target, x)
        m = len(target)
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(max(sse / m, 1e-300)) + 1)
        aic = -2 * llf + 2 * x.shape[1]
        if best_aic is None or aic < best_aic:
            best_lag, best_aic = lag, aic
    target, x = frame(best_lag, best_lag)
    beta, resid, sse = _ols(target, x)
    m, k = x.shape
    sigma2 = sse / (m - k)
    cov = sigma2 * np.linalg.inv(x.T @ x)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    crit = {lvl: c[0] + c[1] / m + c[2] / m ** 2 + c[3] / m ** 3 for lvl, c in ADF_CRITICAL.items()}
    return {"statistic": stat, "p_value": adf_pvalue(stat), "lags": best_lag, "observations": m,
            "critical_1": crit["1%"], "critical_5": crit["5%"], "critical_10": crit["10%"]}


def stationarity(series: DataFrame, value: str = "count", by: Sequence[str] = (),
                 order_by: Sequence[str] = ("year", "month", "weekday")) -> DataFrame:
    """ADF test per series: statistic, p-value, lags, observations, critical values.

    A series too short or constant gets a ``status`` instead of failing the job.
    """
    keys = list(by)
    order = list(order_by)
    from pyspark.sql import types as T

    key_fields = [f for f in series.select(*keys).schema.fields] if keys else []
    out_schema = T.StructType(key_fields + [
        T.StructField("statistic", T.DoubleType()), T.StructField("p_value", T.DoubleType()),
        T.StructField("lags", T.IntegerType()), T.StructField("observations", T.IntegerType()),
        T.StructField("critical_1", T.DoubleType()), T.StructField("critical_5", T.DoubleType()),
        T.StructField("critical_10", T.DoubleType()), T.StructField("status", T.StringType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        row = {k: pdf[k].iloc[0] for k in keys}
        y = pdf[value].to_numpy(dtype=float)
        try:
            if len(y) < 8 or np.ptp(y) == 0:
                raise ValueError("short or constant")
            row.update(adf_test(y))
            row["status"] = "ok"
        except (ValueError, np.linalg.LinAlgError):
            row.update({"statistic": None, "p_value": None, "lags": None, "observations": None,
                        "critical_1": None, "critical_5": None, "critical_10": None,
                        "status": "too_short_or_constant"})
        return pd.DataFrame([row])[[f.name for f in out_schema.fields]]

    ship_package(series.sparkSession)
    data = series.select(*keys, *order, value)
    if keys:
        return data.groupBy(*keys).applyInPandas(run, out_schema)
    data = data.withColumn("_series", F.lit(0))
    return data.groupBy("_series").applyInPandas(lambda pdf: run(pdf.drop(columns=["_series"])), out_schema)


def forecast_frame(predictions: DataFrame, order_by: Sequence[str] = ("year", "month", "weekday"),
                   by: Sequence[str] = ("model",), value: str = "count",
                   prediction: str = "prediction") -> DataFrame:
    """Observed, fitted and forecast values of a series on one axis, the forecast chart as a table.

    ``predictions`` has one row per series point with its ``split``. Each row
    gets its ``position`` in the series (per ``by`` key, in ``order_by``
    order) and four columns: ``observed_train`` and ``fitted`` on training
    rows, ``observed_test`` and ``forecast`` on test rows, null elsewhere.
    A series holds one row per calendar bucket, so the window per key is small.
    """
    w = Window.partitionBy(*by).orderBy(*order_by)
    train = F.col("split") == F.lit("train")
    test = F.col("split") == F.lit("test")
    return predictions.select(
        *by, *order_by, "split", (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.when(train, F.col(value).cast("double")).alias("observed_train"),
        F.when(train, F.col(prediction)).alias("fitted"),
        F.when(test, F.col(value).cast("double")).alias("observed_test"),
        F.when(test, F.col(prediction)).alias("forecast"))
