"""Forecast error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-10
"""Added to the MAPE denominator so zero actuals or predictions do not divide by zero."""


def error_metrics(actual: str, predicted: str, denominator: str = "actual") -> list[Column]:
    """MAE, RMSE and MAPE (in percent) over the rows of a group.

    ``denominator='actual'`` divides the absolute error by ``actual + 1e-10``,
    the usual MAPE of the demand models. ``denominator='forecast'`` divides by
    ``predicted + 1e-10``, the variant the station models report.
    """
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    base = y if denominator == "actual" else p
    if denominator not in ("actual", "forecast"):
        raise ValueError(f"denominator must be 'actual' or 'forecast', not {denominator!r}")
    return [
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        (F.avg(F.abs(F.try_divide(y - p, base + F.lit(EPSILON)))) * 100).alias("mape"),
    ]
