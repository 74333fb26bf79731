"""Boosted-tree regression with MLlib: feature matrices, fitting, tuning, scoring.

The models are ``Pipeline([VectorAssembler, GBTRegressor])``: squared-error
gradient-boosted trees trained by MLlib on the executors. The parameter
search compares candidates over explicit, contiguous folds, which follow row
order as in an unshuffled k-fold split, in parallel and in stages.

MLlib's trees reject missing values, so graph measures and lags that are
absent get the sentinel -1 (real values are never negative) and missing
coordinates -999.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.metrics import error_metrics
from tripflow.operators.graph import GRAPH_MEASURES
from tripflow.session import run_concurrently

STATION_KEYS = ["station_name", "year", "month", "weekday", "hour"]
BASE_FEATURES = ["latitudes", "longitudes", "month", "weekday", "hour", "community", "betweenness", "pagerank"]
MISSING_MEASURE = -1.0
MISSING_COORDINATE = -999.0

DEFAULT_TREE_PARAMS = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.15, "maxBins": 256, "seed": 42}
"""Defaults sized for interactive runs; ``stepSize`` is half the learning rate of
boosting libraries whose later trees fit the plain residual."""

SEARCH_CANDIDATES = [{"maxDepth": depth, "stepSize": step, "subsamplingRate": rows, "featureSubsetStrategy": columns}
                     for depth in (3, 5) for step in (0.15, 0.3) for rows, columns in ((1.0, "all"), (0.7, "0.7"))]
"""Depth, step size and the shares of rows and columns that a tree sees."""


def year_vocabulary(df: DataFrame, column: str = "year") -> list[int]:
    """The distinct years of a (small, calendar-bounded) column, sorted."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def one_hot_year(df: DataFrame, years: Sequence[int], column: str = "year", drop: bool = True) -> DataFrame:
    """Replace ``year`` by boolean ``year_<y>`` columns over a stored vocabulary.

    No level is dropped; a year outside the vocabulary gets all false.
    """
    out = df.withColumns({f"year_{y}": (F.col(column) == F.lit(y)) for y in years})
    return out.drop(column) if drop else out


def fill_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls the trees cannot take: coordinates with -999, measures and lags with -1."""
    fills = {}
    for c in columns:
        if c in ("latitudes", "longitudes"):
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(MISSING_COORDINATE))
        elif c.startswith(tuple(GRAPH_MEASURES)) or "lag" in c:
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(MISSING_MEASURE))
    return df.withColumns(fills) if fills else df


def station_feature_matrix(table: DataFrame, target: str, years: Sequence[int], log: bool = False,
                           threshold: float | None = None, with_lags: bool = False) -> DataFrame:
    """The training matrix of a station model.

    Keeps the panel keys, the base features (coordinates, calendar parts,
    community, betweenness, PageRank), one boolean per year and the label
    ``label``; optionally all ``*_lag_*`` columns. ``log`` models
    ``log1p(target)``; ``threshold`` keeps only rows with ``target >
    threshold`` (rows, not stations).
    """
    df = table
    if threshold is not None:
        df = df.where(F.col(target) > F.lit(threshold))
    label = F.log1p(F.col(target).cast("double")) if log else F.col(target).cast("double")
    lag_cols = [c for c in table.columns if "_lag_" in c] if with_lags else []
    out = df.select(*[F.col(k).alias(f"key_{k}") for k in STATION_KEYS], "year",
                    *BASE_FEATURES, *lag_cols, label.alias("label"))
    out = one_hot_year(out, years)
    return fill_missing(out, BASE_FEATURES + lag_cols)


def feature_columns(matrix: DataFrame) -> list[str]:
    """The feature columns of a matrix (everything but keys, label, split and fold)."""
    skip = {"label", "label_count", "split", "position", "fold", "prediction"}
    return [c for c in matrix.columns if c not in skip and not c.startswith("key_")]


def boosted_pipeline(features: Sequence[str], label: str = "label", **params) -> Pipeline:
    """VectorAssembler plus GBTRegressor with the given parameters."""
    p = {**DEFAULT_TREE_PARAMS, **params}
    gbt = GBTRegressor(featuresCol="features", labelCol=label, predictionCol="prediction", **p)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), gbt])


def fit_boosted(train: DataFrame, features: Sequence[str], label: str = "label", **params) -> PipelineModel:
    """Fit squared-error boosted trees (seed 42) on ``train``."""
    return boosted_pipeline(features, label, **params).fit(train)


def search_boosted(train: DataFrame, features: Sequence[str], label: str = "label", candidates: Sequence[dict] = SEARCH_CANDIDATES,
                   tree_limits: Sequence[int] = (4, 12), fold_col: str = "fold", parallelism: int = 8,
                   **params) -> tuple[PipelineModel, list[dict]]:
    """Staged search for the parameters with the lowest squared error over the folds in ``fold_col``.

    All ``candidates`` are fitted with the first number of trees; the
    better quarter goes on to the next. One fit gives the error after each of its
    trees, so the number of trees is searched without further fits. The winner
    is refitted on all of ``train``. All fits read the same assembled rows, which
    are kept (in memory, else on disk) until the search ends.

    Returns the model and one row per candidate and stage: its parameters, the
    ``tree_limit`` of the stage, the best number of ``trees``, their mean error
    ``mse`` and whether it ``won``. Without two folds there is nothing to compare:
    the first candidate is fitted and there are no rows.
    """
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(train).select("features", label, fold_col).persist()
    try:
        scores = _search(rows, label, candidates, tree_limits, fold_col, parallelism, params)
    finally:
        rows.unpersist()
    if not scores:
        return fit_boosted(train, features, label, **{**params, **candidates[0], "maxIter": tree_limits[-1]}), []

    best = next(s for s in scores if s["won"])
    return fit_boosted(train, features, label, **{**params, **{name: best[name] for name in candidates[0]}, "maxIter": best["trees"]}), scores


def _search(rows: DataFrame, label: str, candidates: Sequence[dict], tree_limits: Sequence[int], fold_col: str,
            parallelism: int, params: dict) -> list[dict]:
    """The scores of :func:`search_boosted` over rows with assembled ``features``; none without two folds."""
    folds = sorted(r[0] for r in rows.select(fold_col).distinct().collect())
    if len(folds) < 2:
        return []

    def errors(candidate: dict, trees: int, fold: int) -> list[float]:
        gbt = GBTRegressor(featuresCol="features", labelCol=label, **{**DEFAULT_TREE_PARAMS, **params, **candidate, "maxIter": trees})
        return gbt.fit(rows.where(F.col(fold_col) != fold)).evaluateEachIteration(rows.where(F.col(fold_col) == fold), "squared")

    scores = []
    for limit in tree_limits:
        curves = run_concurrently([partial(errors, c, limit, fold) for c in candidates for fold in folds], parallelism)
        means = np.reshape(curves, (len(candidates), len(folds), limit)).mean(axis=1)
        stage = [{**c, "tree_limit": limit, "trees": int(m.argmin()) + 1, "mse": float(m.min()), "won": False}
                 for c, m in zip(candidates, means)]
        scores += stage
        ranked = sorted(stage, key=lambda s: s["mse"])
        candidates = [{name: s[name] for name in candidates[0]} for s in ranked[:-(-len(ranked) // 4)]]
    ranked[0]["won"] = True
    return scores


def self_contained(model: PipelineModel, years: Sequence[int], features: Sequence[str]) -> PipelineModel:
    """The model with its preparation as a first stage, so that it scores rows of the feature table as they are.

    That stage adds the boolean columns of the years seen in training and fills
    gaps in ``features``; the assembler keeps the order of the features. All of
    it is saved and loaded with the model.
    """
    gap = lambda c: MISSING_COORDINATE if c in ("latitudes", "longitudes") else MISSING_MEASURE
    filled = [c for c in features if c in ("latitudes", "longitudes") or "lag" in c or c.startswith(tuple(GRAPH_MEASURES))]
    columns = [f"coalesce(CAST({c} AS DOUBLE), {gap(c)}D) AS {c}" for c in filled] + [f"year <=> {y} AS year_{y}" for y in years]
    prepare = SQLTransformer(statement=f"SELECT * EXCEPT ({', '.join(filled)}), {', '.join(columns)} FROM __THIS__")
    return PipelineModel([prepare, *model.stages])


def score(model: PipelineModel, rows: DataFrame, name: str) -> DataFrame:
    """Add the prediction of a self-contained model as column ``name``."""
    return model.transform(rows).select(*rows.columns, F.col("prediction").alias(name))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Score rows; adds ``prediction`` and drops the assembled vector."""
    return model.transform(df).drop("features")


def metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction",
            denominator: str = "actual", by: Sequence[str] = ()) -> DataFrame:
    """MAE, RMSE and MAPE per group; MAPE divides by the actual or the forecast."""
    cols = error_metrics(label, prediction, denominator)
    return pred.groupBy(*by).agg(*cols) if by else pred.agg(*cols)


def leaderboard(named: Sequence[tuple[str, DataFrame]], extra: dict[str, Sequence] | None = None) -> DataFrame:
    """Stack one-row metric frames, labelled with ``model`` and their ``position``."""
    out = None
    for i, (name, m) in enumerate(named):
        row = m.select(F.lit(name).alias("model"), F.lit(i).alias("position"), "mae", "rmse", "mape")
        if extra:
            row = row.withColumns({k: F.lit(v[i]) for k, v in extra.items()})
        out = row if out is None else out.unionByName(row)
    return out


def best_by(board: DataFrame, metric: str = "mape") -> DataFrame:
    """The row with the lowest ``metric``; the first listed wins a tie. Models without a score can't win."""
    scored = board.where(F.col(metric).isNotNull() & ~F.isnan(metric))
    best = scored.agg(F.min_by("model", F.struct(F.col(metric), F.col("position"))).alias("model"))
    return board.join(best, "model", "left_semi")
