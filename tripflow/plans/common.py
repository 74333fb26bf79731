"""Shared loading steps of the jobs: read a data folder's tables and ingest.

Each job takes ``(spark, data_dir)``: ``data_dir`` is a folder holding the
Parquet tables ``rides``, ``station_map``, ``scenarios`` and
``demand_requests``. Jobs ask the ingest for just the trip columns they use,
so Spark prunes the scan to those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow import CUTOFF
from tripflow.operators.ingest import ingest_rides, trips_before_cutoff
from tripflow.sources.rides import read_rides, table_path


def raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ride feed of a data folder."""
    return read_rides(spark, table_path(data_dir, "rides"))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None,
          cutoff: str | None = CUTOFF) -> DataFrame:
    """Ingested trips of a data folder, cut at ``cutoff`` (``None``: no cut)."""
    raw = raw_rides(spark, data_dir)
    if cutoff is None:
        return ingest_rides(raw, columns)
    return trips_before_cutoff(raw, columns, cutoff)
