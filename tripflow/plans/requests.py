"""Jobs over the forecast request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import requests as ops
from tripflow.plans.common import table
from tripflow.session import scratch_path


def validate_demand_requests(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Each request's model key, validity and first failing check.

    Invalid requests are also written whole to ``quarantine_path``, a new
    folder (below the checkpoint folder by default).
    """
    checked = ops.validate_requests(table(spark, data_dir, "demand_requests"))
    ops.quarantined_requests(checked).write.parquet(quarantine_path or scratch_path(spark, "quarantined-requests"))
    return checked.select("request_id", "model_key", "valid", "reason")


# Model key, validity and the first failing check of each request.
VALIDATE_DEMAND_REQUESTS_SQL = """
WITH k AS (
  SELECT request_id, month, weekday,
         CASE lower(trim(model, ' '))
              WHEN 'xgboost' THEN 'xgboost'
              WHEN 'xgboost with time-lagged features' THEN 'xgboost_lagged'
              WHEN 'tbats' THEN 'tbats'
              WHEN 'best' THEN 'best' END AS model_key
  FROM demand_requests),
r AS (SELECT *, CASE WHEN model_key IS NULL THEN 'model'
                     WHEN month IS NULL OR month < 1 OR month > 12 THEN 'month'
                     WHEN weekday IS NULL OR weekday < 0 OR weekday > 6 THEN 'weekday' END AS reason FROM k)
SELECT request_id, model_key, reason IS NULL AS valid, reason FROM r
"""
