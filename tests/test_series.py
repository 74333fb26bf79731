"""Series operators: lags, ordered splits, folds, decomposition, ADF and seasonal forecasts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import forecast, series


def series_df(spark, values, key=None):
    rows = []
    for t, v in enumerate(values):
        y, rest = divmod(t, 84)
        m, w = divmod(rest, 7)
        rows.append((key, 2020 + y, m + 1, w, int(v)))
    return spark.createDataFrame(rows, "key string, year int, month int, weekday int, count bigint")


def test_split_and_folds(spark):
    df = series.ordered_split(series_df(spark, range(196)))
    rows = sorted(df.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(196))
    assert sum(r.split == "train" for r in rows) == 156
    folds = series.contiguous_folds(df.where("split = 'train'"), 3).collect()
    sizes = np.bincount([r.fold for r in folds])
    assert list(sizes) == [52, 52, 52]
    small = series.contiguous_folds(series.ordered_split(series_df(spark, range(10)), test_size=0.0), 3)
    by_pos = sorted((r.position, r.fold) for r in small.collect())
    assert [f for _, f in by_pos] == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]


def test_ninety_rows_at_thirty_percent(spark):
    df = series.ordered_split(series_df(spark, range(90)), test_size=0.3)
    assert df.where("split = 'train'").count() == 62


def test_row_lags(spark):
    out = sorted(series.row_lags(series_df(spark, range(20)), "count", 8).collect(),
                 key=lambda r: (r.year, r.month, r.weekday))
    assert out[0].lag_1 is None and out[8].lag_8 == 0 and out[19].lag_3 == 16


def test_decomposition_recovers_trend_and_pattern(spark):
    pattern = np.array([3, -1, 2, -4, 0, 1, -1])
    values = [100 + 2 * t + pattern[t % 7] for t in range(70)]
    out = sorted(series.seasonal_decompose(series_df(spark, values)).collect(),
                 key=lambda r: (r.year, r.month, r.weekday))
    assert all(r.trend is None for r in out[:3] + out[-3:])
    for t, r in enumerate(out[3:-3], start=3):
        assert abs(r.trend - (100 + 2 * t)) < 1e-9
        assert abs(r.seasonal - pattern[t % 7]) < 1e-9
        assert abs(r.residual) < 1e-9


def test_adf_rejects_unit_root_only_for_white_noise():
    rng = np.random.default_rng(42)
    noise = rng.normal(size=300)
    assert forecast.adf_test(noise)["p_value"] < 0.01
    assert forecast.adf_test(np.cumsum(noise))["p_value"] > 0.1


def test_seasonal_forecast_beats_seasonal_naive(spark):
    t = np.arange(196)
    rows = []
    for k, amp in (("a", 10.0), ("b", 25.0)):
        y = 200 + 0.5 * t + amp * np.sin(2 * np.pi * t / 7) + 2 * amp * np.sin(2 * np.pi * t / 84)
        rows.append(series_df(spark, np.round(y), k))
    df = rows[0].unionByName(rows[1])
    split = series.ordered_split(df, by=["key"])
    out = forecast.seasonal_forecast(split, "count", (7, 84), by=["key"]).toPandas()
    for k, g in out.groupby("key"):
        g = g.sort_values(["year", "month", "weekday"])
        test = g[g.split == "test"]
        err = np.abs(test["count"] - test["prediction"]).mean()
        naive = np.abs(test["count"].to_numpy() - g["count"].shift(7)[g.split == "test"].to_numpy()).mean()
        assert err < naive


def test_forecast_frame_places_values_by_split(spark):
    df = series.ordered_split(series_df(spark, range(10, 30)))
    pred = df.withColumn("prediction", df["count"] + 0.5).withColumn("model", df["split"].substr(1, 0))
    out = forecast.forecast_frame(pred).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(20))
    train, test = out[:16], out[16:]
    assert all(r["split"] == "train" and r["observed_test"] is None and r["forecast"] is None for r in train)
    assert all(r["split"] == "test" and r["observed_train"] is None and r["fitted"] is None for r in test)
    assert [r["observed_train"] for r in train] == [float(v) for v in range(10, 26)]
    assert [r["forecast"] for r in test] == [v + 0.5 for v in range(26, 30)]


def test_keyed_seasonal_forecast_equals_each_series_alone(spark):
    t = np.arange(120)
    a = 100 + 10 * np.sin(2 * np.pi * t / 7) + t * 0.2
    b = 40 + 5 * np.cos(2 * np.pi * t / 7)
    both = series_df(spark, a, "a").unionByName(series_df(spark, b, "b")).unionByName(
        series_df(spark, range(5), "short"))
    keyed = forecast.seasonal_forecast(series.ordered_split(both, by=["key"]), "count", (7, 84), by=["key"])
    got = {(r["key"], r["year"], r["month"], r["weekday"]): (r["prediction"], r["status"]) for r in keyed.collect()}
    for key, values in (("a", a), ("b", b)):
        alone = forecast.seasonal_forecast(series.ordered_split(series_df(spark, values)), "count", (7, 84))
        for r in alone.collect():
            pred, status = got[(key, r["year"], r["month"], r["weekday"])]
            assert status == r["status"] == "ok"
            assert pred == pytest.approx(r["prediction"], rel=1e-9, abs=1e-9)
    assert {v[1] for k, v in got.items() if k[0] == "short"} == {"too_short"}


def test_keyed_stationarity_equals_each_series_alone(spark):
    rng = np.random.default_rng(3)
    walk = 200 + np.cumsum(rng.standard_normal(150))
    noise = 50 + rng.standard_normal(150)
    keyed = forecast.stationarity(
        series_df(spark, walk * 10, "walk").unionByName(series_df(spark, noise * 10, "noise")), "count",
        by=["key"]).collect()
    got = {r["key"]: r.asDict() for r in keyed}
    for key, values in (("walk", walk * 10), ("noise", noise * 10)):
        alone = forecast.stationarity(series_df(spark, values), "count").first().asDict()
        for col, v in alone.items():
            if col == "key":
                continue
            if isinstance(v, float):
                assert got[key][col] == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert got[key][col] == v
    assert got["noise"]["p_value"] < got["walk"]["p_value"]


def test_fill_calendar_gaps_zero_fills_each_key_to_the_last_bucket(spark):
    rows = [("a", 2022, 1, 0, 5), ("a", 2022, 1, 3, 2), ("b", 2022, 1, 6, 1), ("b", 2022, 2, 1, 4),
            ("c", 2022, 2, 1, 9)]
    df = spark.createDataFrame(rows, "key string, year int, month int, weekday int, count bigint")
    out = series.fill_calendar_gaps(df, ["key"])
    assert out.columns == ["key", "year", "month", "weekday", "count"]
    got = {k: [] for k in "abc"}
    for r in out.orderBy("key", "year", "month", "weekday").collect():
        got[r["key"]].append((r["month"], r["weekday"], r["count"]))
    # The last bucket overall is (2022, 2, 1): 'a' spans 9 buckets, 'b' 3, 'c' 1.
    assert got["a"] == [(1, 0, 5), (1, 1, 0), (1, 2, 0), (1, 3, 2), (1, 4, 0), (1, 5, 0), (1, 6, 0),
                        (2, 0, 0), (2, 1, 0)]
    assert got["b"] == [(1, 6, 1), (2, 0, 0), (2, 1, 4)]
    assert got["c"] == [(2, 1, 9)]
    # A year boundary: December's weekday 6 is followed by January's weekday 0.
    edge = spark.createDataFrame([("k", 2022, 12, 6, 1), ("k", 2023, 1, 1, 2)],
                                 "key string, year int, month int, weekday int, count bigint")
    assert [(r.year, r.month, r.weekday, r["count"]) for r in
            series.fill_calendar_gaps(edge, ["key"]).orderBy("year", "month", "weekday").collect()] == \
        [(2022, 12, 6, 1), (2023, 1, 0, 0), (2023, 1, 1, 2)]


def test_folds_among_the_first_rows_only(spark):
    df = series.ordered_split(series_df(spark, range(10)), test_size=0.3)
    folds = series.contiguous_folds(df, 3, among=F.col("split") == "train").orderBy("position").collect()
    assert [r.fold for r in folds] == [0, 0, 0, 1, 1, 2, 2, None, None, None]
