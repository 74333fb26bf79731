"""Boosted trees, metrics, leaderboards and TreeSHAP attributions."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import models


def test_metrics_fixture(spark):
    df = spark.createDataFrame([(10.0, 8.0), (20.0, 25.0)], "y double, p double")
    a = models.metrics(df, "y", "p", "actual").first()
    f = models.metrics(df, "y", "p", "forecast").first()
    assert a.mae == 3.5 and abs(a.rmse - np.sqrt(14.5)) < 1e-12 and abs(a.mape - 22.5) < 1e-6
    assert abs(f.mape - 22.5) < 1e-6
    one = spark.createDataFrame([(10.0, 5.0)], "y double, p double")
    assert abs(models.metrics(one, "y", "p", "actual").first().mape - 50) < 1e-6
    assert abs(models.metrics(one, "y", "p", "forecast").first().mape - 100) < 1e-6


def test_best_by_mape_first_listed_wins_ties(spark):
    rows = [("TBATS", 235.3677, 271.4059, 24.49), ("XGBoost", 144.6293, 192.4890, 15.71),
            ("XGBoost with time-lagged features", 141.8522, 190.4210, 15.99)]
    named = [(n, spark.createDataFrame([(a, b, c)], "mae double, rmse double, mape double")) for n, a, b, c in rows]
    board = models.leaderboard(named)
    assert models.best_by(board).first().model == "XGBoost"
    tie = models.leaderboard([("first", named[1][1]), ("second", named[1][1])])
    assert models.best_by(tie).first().model == "first"


def fitted(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = 2 * x[:, 0] + x[:, 1] * x[:, 2] + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t), i)
                                for i, ((a, b, c), t) in enumerate(zip(x, y))],
                               "a double, b double, c double, label double, id int")
    return df, x, models.fit_boosted(df, ["a", "b", "c"], maxIter=3, maxDepth=2)


def test_model_beats_the_mean_and_reloads(spark, tmp_path):
    df, _, model = fitted(spark)
    pred = models.predict(model, df)
    mae = pred.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    mean = df.agg(F.avg("label")).first()[0]
    base = df.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    assert mae < base
    path = str(tmp_path / "model")
    model.write().save(path)
    from pyspark.ml import PipelineModel

    again = models.predict(PipelineModel.load(path), df).select("id", "prediction").collect()
    first = {r.id: r.prediction for r in pred.select("id", "prediction").collect()}
    assert all(first[r.id] == r.prediction for r in again)


def test_search_finds_the_deeper_trees_and_refits_the_winner(spark):
    df, _, _ = fitted(spark)
    train = df.withColumn("fold", F.col("id") % 3).checkpoint()
    candidates = [{"maxDepth": depth, "stepSize": step} for depth in (1, 4) for step in (0.01, 0.3)]
    model, scores = models.search_boosted(train, ["a", "b", "c"], candidates=candidates, tree_limits=(2, 5))
    assert [(s["tree_limit"], s["maxDepth"], s["stepSize"]) for s in scores[-1:]] == [(5, 4, 0.3)] and len(scores) == 5
    assert [s["won"] for s in scores] == [False] * 4 + [True]
    assert model.stages[-1].getNumTrees == scores[-1]["trees"] and model.stages[-1].getMaxDepth() == 4

    def error(fold):
        fit = models.fit_boosted(train.where(F.col("fold") != fold), ["a", "b", "c"], maxIter=scores[-1]["trees"], maxDepth=4, stepSize=0.3)
        rows = models.predict(fit, train.where(F.col("fold") == fold)).select("label", "prediction").collect()
        return np.mean([(r.label - r.prediction) ** 2 for r in rows])

    assert scores[-1]["mse"] == pytest.approx(np.mean([error(fold) for fold in range(3)]))
    one_fold, none = models.search_boosted(train.withColumn("fold", F.lit(0)), ["a", "b", "c"], candidates=candidates, tree_limits=(1,))
    assert none == [] and one_fold.stages[-1].getNumTrees == 1


def test_concurrent_steps_keep_order_and_raise(spark):
    from tripflow.session import run_concurrently

    df = spark.range(100)
    tasks = [lambda k=k: df.where(f"id % 4 = {k}").count() * 10 + k for k in range(4)]
    assert run_concurrently(tasks, 4) == [250, 251, 252, 253]

    def broken():
        raise ValueError("step failed")

    with pytest.raises(ValueError, match="step failed"):
        run_concurrently([lambda: df.count(), broken], 2)


def _partner_scores_by_hand(rows, feature, features):
    """The run-correlation rule written out directly with NumPy, row by row."""
    ref = sorted((r for r in rows if r[1] == feature), key=lambda r: (r[2], r[0]))
    keys = [r[0] for r in ref]
    contrib = np.array([r[3] for r in ref])
    values = {(r[0], r[1]): r[2] for r in rows}
    step = max(min(len(ref) // 10, 50), 1)
    scores = {}
    for other in features:
        if other == feature:
            continue
        v_all = np.array([values[(k, other)] for k in keys])
        total = 0.0
        if np.abs([values[(k, other)] for k, f in values if f == other]).sum() >= 1e-8:
            for j in range(0, len(keys), step):
                a, b = contrib[j:j + step], v_all[j:j + step]
                if np.std(a) > 0 and np.std(b) > 0:
                    total += abs(np.corrcoef(a, b)[0, 1])
        scores[other] = total
    return scores
