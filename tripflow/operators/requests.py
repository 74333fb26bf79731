"""Forecast requests: validation and model-name mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Accepted model names (after trimming and case folding) and their model keys.
MODEL_KEYS = {
    "xgboost": "xgboost",
    "xgboost with time-lagged features": "xgboost_lagged",
    "tbats": "tbats",
    "best": "best",
}


def model_key(name_col: str = "model"):
    """The model key of a requested model name; null for unknown or null names."""
    folded = F.lower(F.btrim(F.col(name_col)))
    expr = F.lit(None).cast("string")
    for name, key in reversed(list(MODEL_KEYS.items())):
        expr = F.when(folded == F.lit(name), F.lit(key)).otherwise(expr)
    return expr


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check each request; ``reason`` is the first failing check, null if valid.

    Checks in order: ``model`` (unknown model name), ``month`` (not 1-12),
    ``weekday`` (null or not 0-6). The year is not checked.
    """
    key = model_key("model")
    m, w = F.col("month"), F.col("weekday")
    reason = (F.when(key.isNull(), F.lit("model"))
              .when(m.isNull() | (m < 1) | (m > 12), F.lit("month"))
              .when(w.isNull() | (w < 0) | (w > 6), F.lit("weekday")))
    return requests.select("request_id", key.alias("model_key"), reason.alias("reason"),
                           *[c for c in requests.columns if c not in ("request_id",)]).select(
        "request_id", "model_key", F.col("reason").isNull().alias("valid"), "reason",
        "year", "month", "weekday", "model")


def quarantined_requests(validated: DataFrame) -> DataFrame:
    """The invalid requests with their reason."""
    return validated.where(~F.col("valid"))


def answer_requests(requests: DataFrame, forecasts: DataFrame, best: str | None) -> DataFrame:
    """The forecast each request asks for.

    ``forecasts`` has one row per ``year``, ``month``, ``weekday`` and
    ``model_used``; ``best`` is the key of the best model. Requests for a bucket
    without forecasts get the reason ``range``.
    """
    bucket = ["year", "month", "weekday", "model_used"]
    used = F.when(F.col("model_key") == "best", F.lit(best)).otherwise(F.col("model_key"))
    found = validate_requests(requests).withColumn("model_used", used).join(forecasts.withColumn("covered", F.lit(True)), bucket, "left")
    reason = F.when(F.col("valid") & F.col("covered").isNull(), F.lit("range")).otherwise(F.col("reason"))
    return (found.withColumn("reason", reason)
            .select("request_id", "model_key", "model_used", F.col("reason").isNull().alias("valid"), "reason",
                    "year", "month", "weekday", "forecast"))
