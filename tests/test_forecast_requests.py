"""Forecasts beyond a series and the requests they answer, worked out by hand."""

from __future__ import annotations

from tripflow.operators import forecast, series
from tripflow.operators.requests import answer_requests


def test_later_buckets(spark):
    known = spark.createDataFrame([(2023, 12, 5), (2023, 11, 6)], "year int, month int, weekday int")
    found = sorted(map(tuple, series.later_buckets(known, 1).collect()))
    assert len(set(found)) == 84 and found[:2] == [(2023, 12, 6), (2024, 1, 0)] and found[-1] == (2024, 12, 5)
    assert series.later_buckets(known.limit(0), 1).isEmpty()


def test_forecasts_feed_later_ones(spark):
    """The model adds the last value and ten times the one before it."""
    rows = spark.createDataFrame([(2024, 1, 3, None), (2024, 1, 0, 5), (2024, 1, 2, None), (2024, 1, 1, 7)],
                                 "year int, month int, weekday int, count long")
    found = forecast.recursive_forecast(rows, lambda x: x[:, 3] + 10 * x[:, 4], 2).collect()
    assert [(r.weekday, r.prediction) for r in found] == [(0, -11.0), (1, -5.0), (2, 57.0), (3, 127.0)]
    assert forecast.recursive_forecast(rows.limit(0), lambda x: x[:, 3], 2).isEmpty()


def test_requests_within_and_beyond_the_forecasts(spark):
    asked = [(1, "Best ", 2024, 1, 2), (2, "tbats", 2024, 1, 2), (3, "tbats", 9999, 1, 2), (4, "none", 2024, 1, 2),
             (5, "xgboost", 2024, 13, 2), (6, "xgboost", None, 1, 2), (1, "Best ", 2024, 1, 2)]
    requests = spark.createDataFrame(asked, "request_id long, model string, year int, month int, weekday int")
    forecasts = spark.createDataFrame([(2024, 1, 2, "xgboost", 57.0), (2024, 1, 2, "tbats", 60.0)],
                                      "year int, month int, weekday int, model_used string, forecast double")
    found = sorted((r.request_id, r.valid, r.reason, r.forecast) for r in answer_requests(requests, forecasts, "xgboost").collect())
    assert found == [(1, True, None, 57.0), (1, True, None, 57.0), (2, True, None, 60.0), (3, False, "range", None),
                     (4, False, "model", None), (5, False, "month", None), (6, False, "range", None)]
