"""Small cases whose answers are known: test statistics, best model, intervals and station coordinates."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tripflow.operators.forecast import adf_pvalue
from tripflow.operators.models import best_by
from tripflow.operators.seasonality import profile_interval
from tripflow.operators.stations import station_locations


@pytest.mark.parametrize("statistic,p", [(-1.61, 0.478), (-1.60, 0.484), (-1.0, 0.753), (0.0, 0.959)])
def test_adf_p_values(statistic, p):
    assert abs(adf_pvalue(statistic) - p) < 2e-3


def test_a_model_without_a_score_never_wins(spark):
    board = spark.createDataFrame([("a", 0, None), ("b", 1, 0.4), ("c", 2, 0.2), ("d", 3, float("nan"))],
                                  "model string, position int, mape double")
    assert [r.model for r in best_by(board).collect()] == ["c"]
    assert best_by(board.where("model IN ('a', 'd')")).count() == 0


def test_interval_of_a_small_group(spark):
    values = [3.0, 8.0, 1.0, 40.0, 12.0, 7.0]
    rows = spark.createDataFrame([(h, v) for h in (1, 2) for v in values], "hour int, count double")
    means = np.random.default_rng(1).choice(values, (200_000, len(values))).mean(1)
    for r in profile_interval(rows, "hour", "count", n_boot=20_000).collect():
        assert r.mean_count == pytest.approx(np.mean(values))
        assert [r.lower, r.upper] == pytest.approx(np.percentile(means, [2.5, 97.5]), rel=0.03)


def test_complete_coordinates_win(spark):
    day = dt.datetime(2023, 1, 1)
    rows = [("1", "A", 1.5, None, None, None, None, day), ("2", "A", 2.5, 3.5, None, None, None, day + dt.timedelta(1)),
            ("3", "B", 4.5, None, None, None, None, day), ("4", "B", None, None, None, None, None, day)]
    trips = spark.createDataFrame(rows, "ride_id string, start_station_name string, start_lat double, start_lng double, "
                                        "end_station_name string, end_lat double, end_lng double, started_at timestamp")
    got = {r.station_name: (r.latitude, r.longitude, r.location) for r in station_locations(trips).collect()}
    assert got == {"A": (2.5, 3.5, "(2.5, 3.5)"), "B": (4.5, None, None)}


def test_station_locations_sort_only_the_earliest_ends(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", at, "A", 1.0, 2.0, "B", 3.0, 4.0), ("b", None, "A", 5.0, 6.0, "B", None, 8.0),
            ("c", at, "A", 0.5, 9.0, "B", 3.0, 3.5), ("d", at, "C", None, 7.0, "C", 1.0, 1.0), ("e", at, "D", 2.0, 2.0, "D", 1.0, 1.0)]
    trips = spark.createDataFrame(rows, "ride_id string, started_at timestamp_ntz, start_station_name string, start_lat double, "
                                        "start_lng double, end_station_name string, end_lat double, end_lng double")
    found = station_locations(trips)
    assert {r.station_name: (r.latitude, r.longitude) for r in found.collect()} == {
        "A": (5.0, 6.0), "B": (3.0, 3.5), "C": (None, 7.0), "D": (2.0, 2.0)}
    plan = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    assert "HashAggregate" in [line for line in plan if "Aggregate" in line][-1]
