"""Demand forecasting jobs: three forecasters of the system peak-demand series.

The series (one row per calendar bucket) is split 80/20 by position. Three
models are scored on the test rows:

* ``TBATS``: a trigonometric seasonal model (periods 7 and 84) with Box-Cox,
  trend and AR(1) errors chosen by AIC, fitted per series on the executors;
* ``XGBoost``: boosted trees on (year, month, weekday), tuned by three-fold
  contiguous cross-validation;
* ``XGBoost with time-lagged features``: the same plus the eight previous
  values of the series.

The best model by test MAPE (first listed wins ties) is picked, and all
models are saved so that forecast requests can be answered later.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import forecast, models, series
from tripflow.operators.explain import tree_ensemble
from tripflow.operators.requests import answer_requests
from tripflow.plans.common import table
from tripflow.plans.demand import peak_demand, station_peak_demand
from tripflow.session import checkpoint_dir, run_concurrently
from tripflow.sources import model_tables

MODEL_NAMES = ["TBATS", "XGBoost", "XGBoost with time-lagged features"]
MODEL_KEYS = {"TBATS": "tbats", "XGBoost": "xgboost", "XGBoost with time-lagged features": "xgboost_lagged"}
CALENDAR = ["year", "month", "weekday"]
LAGS = [f"lag_{i}" for i in range(1, 9)]
TREE_CANDIDATES = [{"maxDepth": depth, "stepSize": step} for depth in (3, 5) for step in (0.15, 0.3)]
#: Years after the last bucket of the series for which requests get a forecast.
HORIZON_YEARS = 5


def _split_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    peak = peak_demand(spark, data_dir)
    lagged = series.row_lags(peak, "count", 8)
    split = series.ordered_split(lagged)
    train = split.where(F.col("split") == "train")
    folds = series.contiguous_folds(train, 3).select(*CALENDAR, "fold")
    out = split.join(folds, CALENDAR, "left").withColumn("label", F.col("count").cast("double"))
    checkpoint_dir(spark)
    # The series has one row per calendar bucket (84 a year), so one partition holds it.
    return models.fill_missing(out, LAGS).coalesce(1).checkpoint(eager=True)


def _tree_predictions(data: DataFrame, features: list[str], name: str) -> tuple[DataFrame, PipelineModel]:
    train = data.where(F.col("split") == "train")
    model, _ = models.search_boosted(train, features, candidates=TREE_CANDIDATES)
    pred = models.predict(model, data).select(*CALENDAR, "count", "split", F.lit(name).alias("model"),
                                              "prediction")
    return pred, model


def demand_model_run(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> dict:
    """Fit, score and save the three forecasters; returns their frames and models."""
    data = _split_with_folds(spark, data_dir)
    later = series.later_buckets(data, HORIZON_YEARS).withColumn("split", F.lit("test"))
    tbats = forecast.seasonal_forecast(data.select(*CALENDAR, "count", "split").unionByName(later, allowMissingColumns=True), "count", (7, 84))
    # The three forecasters are independent: fit them at the same time.
    fitted_tbats, (plain, plain_model), (lagged, lagged_model) = run_concurrently([
        lambda: tbats.checkpoint(eager=True),
        lambda: _tree_predictions(data, CALENDAR, "XGBoost"),
        lambda: _tree_predictions(data, CALENDAR + LAGS, "XGBoost with time-lagged features"),
    ], 3)
    seasonal = fitted_tbats.where("count IS NOT NULL").select(*CALENDAR, "count", "split", F.lit("TBATS").alias("model"), "prediction")
    preds = seasonal.unionByName(plain).unionByName(lagged).checkpoint(eager=True)
    test = preds.where(F.col("split") == "test")
    board = models.leaderboard([(n, models.metrics(test.where(F.col("model") == n), "count", "prediction",
                                                   "actual")) for n in MODEL_NAMES])
    board = board.checkpoint(eager=True)
    best = models.best_by(board, "mape").select("model").first()
    best_name = best["model"] if best else None
    model_dir = model_dir or f"{checkpoint_dir(spark).rstrip('/')}/demand-models-{uuid.uuid4().hex}"
    plain_model.write().save(f"{model_dir}/xgboost")
    lagged_model.write().save(f"{model_dir}/xgboost_lagged")
    fitted_tbats.select(*CALENDAR, "prediction").write.parquet(f"{model_dir}/tbats")
    board.write.parquet(f"{model_dir}/leaderboard")
    model_tables.write_metrics(board, f"{model_dir}/metrics")
    data.select(*CALENDAR, "count", "split").write.parquet(f"{model_dir}/series")
    spark.createDataFrame([(json.dumps({"best": MODEL_KEYS.get(best_name)}),)], "meta string") \
        .write.text(f"{model_dir}/best")
    return {"predictions": preds, "leaderboard": board, "best": best_name, "model_dir": model_dir,
            "xgboost": plain_model, "xgboost_lagged": lagged_model, "series": data}


def compare_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of the three forecasters with the chosen best model flagged."""
    run = demand_model_run(spark, data_dir)
    return run["leaderboard"].withColumn("best", F.col("model") == F.lit(run["best"])).withColumn(
        "model_dir", F.lit(run["model_dir"]))


def demand_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE (divided by the actual) of each forecaster on the test rows."""
    return demand_model_run(spark, data_dir)["leaderboard"].select("model", "mae", "rmse", "mape")


def best_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best forecaster's fitted and forecast values."""
    run = demand_model_run(spark, data_dir)
    return run["predictions"].where(F.col("model") == F.lit(run["best"]))


def best_forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best forecaster's chart table: observed, fitted and forecast values by series position."""
    run = demand_model_run(spark, data_dir)
    return forecast.forecast_frame(run["predictions"].where(F.col("model") == F.lit(run["best"])))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal forecaster run per start station on that station's peak-demand series.

    Each station's series is split 80/20 in calendar order and fitted on the
    executors, one grouped task per station. A series has one row per
    calendar bucket, so the busiest station costs no more than a quiet one.
    Missing buckets (days without departures) are zero-filled from the
    station's first bucket to the last bucket of the data, so the weekly
    season stays in phase. Stations with fewer than 14 training points get
    status ``too_short`` and no predictions.
    """
    peak = series.fill_calendar_gaps(station_peak_demand(spark, data_dir), ["station_name"])
    split = series.ordered_split(peak, by=["station_name"])
    return forecast.seasonal_forecast(split.select("station_name", *CALENDAR, "count", "split"), "count",
                                      (7, 84), by=["station_name"])


def station_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: train and test rows, fit status and test MAE, RMSE and MAPE (divided by the actual)."""
    checkpoint_dir(spark)
    f = station_demand_forecast(spark, data_dir).checkpoint(eager=True)
    test = f.where((F.col("split") == "test") & (F.col("status") == "ok"))
    scores = models.metrics(test, "count", "prediction", "actual", by=["station_name"])
    rows = f.groupBy("station_name").agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"), F.max("status").alias("status"))
    return rows.join(scores, "station_name", "left")


def tbats_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal state-space-style forecast: fitted values for train and forecasts for test."""
    data = peak_demand(spark, data_dir)
    split = series.ordered_split(data)
    return forecast.seasonal_forecast(split.select(*CALENDAR, "count", "split"), "count", (7, 84))


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test month of the peak-demand series, forecast from earlier months only, to see how the forecaster would have done."""
    checkpoint_dir(spark)
    return forecast.rolling_forecast(series.ordered_split(peak_demand(spark, data_dir)))


def demand_tree_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuned boosted-tree forecasts with and without eight row lags."""
    data = _split_with_folds(spark, data_dir)
    (plain, _), (lagged, _) = run_concurrently([
        lambda: _tree_predictions(data, CALENDAR, "XGBoost"),
        lambda: _tree_predictions(data, CALENDAR + LAGS, "XGBoost with time-lagged features"),
    ], 2)
    return plain.unionByName(lagged)


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test with a constant on the peak-demand series."""
    return forecast.stationarity(peak_demand(spark, data_dir), "count")


def station_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Augmented Dickey-Fuller test per start station's zero-filled peak-demand series, one task each."""
    peak = series.fill_calendar_gaps(station_peak_demand(spark, data_dir), ["station_name"])
    return forecast.stationarity(peak, "count", by=["station_name"])


def demand_forecasts(spark: SparkSession, model_dir: str) -> DataFrame:
    """What each saved model below ``model_dir`` predicts for every bucket of its series and of the ``HORIZON_YEARS`` after it."""
    known = spark.read.parquet(f"{model_dir}/series").select(*CALENDAR, "count")
    buckets = known.unionByName(series.later_buckets(known, HORIZON_YEARS), allowMissingColumns=True)
    plain = models.predict(PipelineModel.load(f"{model_dir}/xgboost"), buckets)
    lagged = forecast.recursive_forecast(buckets, tree_ensemble(PipelineModel.load(f"{model_dir}/xgboost_lagged"), spark).predict, len(LAGS))
    named = {"xgboost": plain, "xgboost_lagged": lagged, "tbats": spark.read.parquet(f"{model_dir}/tbats")}
    parts = [rows.select(*CALENDAR, F.lit(key).alias("model_used"), F.col("prediction").alias("forecast")) for key, rows in named.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def forecast_demand_requests(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Answer each request from the saved demand models; requests that can't be answered get a reason.

    ``model_dir`` is a folder that :func:`compare_demand_models` has written; without
    it the models are fitted and saved first. ``best`` uses the model that won the
    comparison. All requests share one table of forecasts, which covers the
    series and the ``HORIZON_YEARS`` after it.
    """
    model_dir = model_dir or demand_model_run(spark, data_dir)["model_dir"]
    best = json.loads(spark.read.text(f"{model_dir}/best").first()[0])["best"]
    return answer_requests(table(spark, data_dir, "demand_requests"), demand_forecasts(spark, model_dir), best)
