"""Streaming jobs: restarts, late records and corrections end at the batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.test_ingest import raw
from tripflow.operators.flows import station_hourly_flow
from tripflow.operators.ingest import ingest_rides, trips_before_cutoff
from tripflow.streaming import jobs


def run_two_batches(spark, starter, read):
    root = tempfile.mkdtemp(prefix="tripflow-stream-")
    rows = raw(spark)
    # The newer correction of R2 arrives first; its older version arrives late, after a restart.
    late = (F.col("ride_id") == "R2") & (F.col("end_station_name") == "B")
    rows.where(~late).coalesce(1).write.parquet(f"{root}/feed/a")
    starter(jobs.ride_stream(spark, f"{root}/feed/*/*.parquet", 1), f"{root}/out", f"{root}/ckpt").awaitTermination()
    rows.where(late).unionByName(rows.where(F.col("ride_id") == "R1")).coalesce(1).write.parquet(f"{root}/feed/b")
    starter(jobs.ride_stream(spark, f"{root}/feed/*/*.parquet", 1), f"{root}/out", f"{root}/ckpt").awaitTermination()
    return rows, read(spark, f"{root}/out"), f"{root}/out"


def test_hourly_demand_stream_equals_batch(spark):
    rows, got, _ = run_two_batches(spark, jobs.start_hourly_demand, jobs.read_hourly_demand)
    trips = trips_before_cutoff(rows, ["started_at"])
    want = {r[0]: r[1] for r in trips.groupBy(F.date_trunc("hour", "started_at").cast("timestamp_ntz"))
            .count().collect()}
    assert {r.hour_start: r.trips for r in got.collect()} == want


def test_state_is_on_disk(spark, tmp_path):
    raw(spark).coalesce(1).write.parquet(f"{tmp_path}/feed/a")
    query = jobs.start_trips_ingest(jobs.ride_stream(spark, f"{tmp_path}/feed/*/*.parquet"), f"{tmp_path}/out", f"{tmp_path}/ckpt")
    query.awaitTermination()
    assert any("rocksdb" in name for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(jobs.STATE_STORE, None) is None


@pytest.mark.parametrize("name, columns", [("station_flow", ["started_at", "ended_at", "start_station_name", "end_station_name"]),
                                           ("hourly_demand", ["started_at"])])
def test_state_holds_only_the_columns_in_use(spark, tmp_path, monkeypatch, name, columns):
    raw(spark).coalesce(1).write.parquet(f"{tmp_path}/feed/a")
    seen, changes = [], getattr(jobs, f"{name}_changes")
    monkeypatch.setattr(jobs, f"{name}_changes", lambda df, cutoff: seen.append(df.columns) or changes(df, cutoff))
    start = getattr(jobs, f"start_{name}")
    start(jobs.ride_stream(spark, f"{tmp_path}/feed/*/*.parquet"), f"{tmp_path}/out", f"{tmp_path}/ckpt").awaitTermination()
    assert seen == [["ride_id", "had_old", *[f"old_{c}" for c in columns], *[f"new_{c}" for c in columns]]]
