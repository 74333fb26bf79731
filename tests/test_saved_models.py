"""Saved models that score by themselves, allocation plans and rolling forecasts, worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tripflow.operators import flows, forecast, models


@pytest.fixture(scope="module")
def panel(spark):
    """Made-up rows of a feature table, some without coordinates or graph measures."""
    return spark.range(400).selectExpr(
        "concat('s', id % 7) AS station_name", "CAST(2022 + id % 3 AS INT) AS year", "CAST(1 + id % 12 AS INT) AS month",
        "CAST(id % 7 AS INT) AS weekday", "CAST(id % 24 AS INT) AS hour", "IF(id % 11 = 0, NULL, 40.0 + id % 7) AS latitudes",
        "IF(id % 11 = 0, NULL, -74.0) AS longitudes", "IF(id % 5 = 0, NULL, CAST(id % 3 AS INT)) AS community",
        "IF(id % 5 = 0, NULL, 0.1) AS betweenness", "IF(id % 5 = 0, NULL, 0.2) AS pagerank", "CAST(id % 24 + id % 3 AS BIGINT) AS incoming_bikes")


def test_reloaded_model_scores_raw_rows(spark, panel, tmp_path):
    years = models.year_vocabulary(panel)
    matrix = models.station_feature_matrix(panel, "incoming_bikes", years, log=True)
    model = models.fit_boosted(matrix, models.feature_columns(matrix), maxIter=3, maxDepth=3)
    models.self_contained(model, years, models.BASE_FEATURES).write().save(str(tmp_path / "model"))
    again = models.score(PipelineModel.load(str(tmp_path / "model")), panel, "predicted")
    assert again.columns == [*panel.columns, "predicted"]
    keys = models.STATION_KEYS
    want = sorted([*(r[f"key_{k}"] for k in keys), r.prediction] for r in models.predict(model, matrix).collect())
    assert sorted([*(r[k] for k in keys), r.predicted] for r in again.collect()) == want
    later = panel.withColumn("year", F.lit(2030))
    assert models.score(PipelineModel.load(str(tmp_path / "model")), later, "predicted").where("predicted IS NULL").isEmpty()


def test_feature_matrix(panel):
    matrix = models.station_feature_matrix(panel, "incoming_bikes", [2022, 2023], log=True, threshold=9)
    rows = matrix.collect()
    assert len(rows) == panel.where("incoming_bikes > 9").count() and min(r.label for r in rows) == pytest.approx(2.397895)
    assert {(r.key_year, r.year_2022, r.year_2023) for r in rows} == {(2022, True, False), (2023, False, True), (2024, False, False)}
    assert {r.latitudes for r in rows} >= {-999.0} and {r.community for r in rows} == {-1.0, 0.0, 1.0, 2.0}


def test_allocation_plan(spark):
    """November 2024 has five Fridays (weekday 4) and four Mondays."""
    rows = [("a", 4, 8, 0.0, 10.0), ("a", 4, 9, 25.0, 0.0), ("a", 4, 7, 0.0, 5.0), ("a", 0, 8, 8.0, 4.0), ("b", 0, 23, 1.0, 5.0)]
    predicted = spark.createDataFrame([(*r, 1.0, None) for r in rows], "station_name string, weekday int, hour int, "
                                      "incoming_bikes double, outgoing_bikes double, latitude double, longitude double")
    found = {(r.station_name, r.weekday): tuple(r)[2:] for r in flows.allocation_plan(predicted, 2024, 11).collect()}
    assert found == {("a", 4): (1.0, None, 3, 2.0, 3.0), ("a", 0): (1.0, None, 1, 1.0, 0.0), ("b", 0): (1.0, None, 1, -1.0, 1.0)}


def test_rolling_forecast_uses_earlier_months_only(spark):
    def run(changed_from):
        months = [(2022 + m // 12, m % 12 + 1) for m in range(10)]
        rows = [(y, m, d, 100 + 10 * d + (500 if (y, m) >= changed_from else 0), "test" if k * 7 + d >= 52 else "train")
                for k, (y, m) in enumerate(months) for d in range(7) if (k, d) != (6, 2)]
        series = spark.createDataFrame(rows, "year int, month int, weekday int, count long, split string")
        return {(r.month, r.weekday): r for r in forecast.rolling_forecast(series).collect()}

    before, after = run((2030, 1)), run((2022, 10))
    assert sorted(before) == [(8, d) for d in range(3, 7)] + [(m, d) for m in (9, 10) for d in range(7)]
    assert all(after[key].prediction == before[key].prediction for key in before) and after[10, 0].count != before[10, 0].count
    assert (before[8, 3].train_rows, before[10, 0].train_rows, after[10, 1].last_count) == (48, 62, 110)
    assert all(r.prediction is not None for r in before.values())


def test_rolling_forecast_of_a_short_series(spark):
    rows = [(2024, 1, 0, 5, "train"), (2024, 2, 0, 6, "test"), (2024, 2, 1, 7, "test")]
    found = forecast.rolling_forecast(spark.createDataFrame(rows, "year int, month int, weekday int, count long, split string")).collect()
    assert sorted(map(tuple, found)) == [(2024, 2, 0, 6, 1, 5, None), (2024, 2, 1, 7, 1, None, None)]
