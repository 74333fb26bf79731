"""Ride ingest: parsing, latest versions, cleaning, quarantine and the stored table."""

from __future__ import annotations

import datetime as dt
import tempfile

from tripflow.operators.ingest import (
    TRIP_COLUMNS,
    feed_latency,
    ingest_rides,
    quality_report,
    quarantined_records,
    ride_corrections,
    trips_before_cutoff,
)
from tripflow.sources.rides import RAW_RIDES_SCHEMA

T = dt.datetime


def raw_rows():
    # Made-up feed records for the test: repeats, a correction, junk times and dirty names.
    base = dict(rideable_type="classic_bike", start_station_id="1.0", end_station_id="2.0",
                start_lat=40.7, start_lng=-74.0, end_lat=40.71, end_lng=-74.01, member_casual="member")
    rows = [
        dict(ride_id="R1", started_at="2023-06-01 08:00:00", ended_at="2023-06-01 08:10:00.5",
             start_station_name=" A", end_station_name="B  C", published_at=T(2023, 6, 1, 8, 11)),
        dict(ride_id="R1", started_at="2023-06-01 08:00:00", ended_at="2023-06-01 08:10:00.5",
             start_station_name=" A", end_station_name="B  C", published_at=T(2023, 6, 1, 8, 11)),
        dict(ride_id="R2", started_at="2023-06-02T09:00:00", ended_at="2023-06-02 09:20:00",
             start_station_name="A", end_station_name="B", published_at=T(2023, 6, 2, 9, 21)),
        dict(ride_id="R2", started_at="2023-06-02T09:00:00", ended_at="2023-06-02 09:30:00",
             start_station_name="A", end_station_name="C", published_at=T(2023, 6, 5, 0, 0)),
        dict(ride_id="R3", started_at="NaT", ended_at="2023-06-02 09:30:00",
             start_station_name="A", end_station_name="C", published_at=T(2023, 6, 5, 0, 0)),
        dict(ride_id="R4", started_at="2024-05-01 00:00:00", ended_at="unknown",
             start_station_name=None, end_station_name=None, published_at=T(2024, 5, 2, 0, 0)),
        dict(ride_id="R5", started_at="2023-07-01 10:00:00", ended_at="2023-07-01 09:59:00",
             start_station_name="B", end_station_name="B", published_at=T(2023, 7, 1, 10, 0)),
        dict(ride_id="R6", started_at="2023-07-01 10:00:00", ended_at=None,
             start_station_name="B", end_station_name=None, published_at=T(2023, 7, 1, 10, 0)),
        dict(ride_id="R6", started_at="04/31/2023 8:00 AM", ended_at=None,
             start_station_name="B", end_station_name=None, published_at=T(2023, 7, 2, 10, 0)),
    ]
    return [tuple({**base, **r}[c] for c in RAW_RIDES_SCHEMA.fieldNames()) for r in rows]


def raw(spark):
    return spark.createDataFrame(raw_rows(), RAW_RIDES_SCHEMA)


def test_latest_valid_versions(spark):
    out = {r.ride_id: r for r in ingest_rides(raw(spark)).collect()}
    assert sorted(out) == ["R1", "R2", "R4", "R5"]
    assert out["R1"].start_station_name == "A" and out["R1"].end_station_name == "B C"
    assert out["R1"].duration_s == 600.5
    assert out["R2"].end_station_name == "C" and out["R2"].duration_s == 1800.0
    assert out["R4"].ended_at is None and out["R4"].duration_s is None
    assert out["R5"].duration_s == -60.0
    assert list(ingest_rides(raw(spark)).columns) == TRIP_COLUMNS


def test_cutoff_is_strict(spark):
    ids = {r.ride_id for r in trips_before_cutoff(raw(spark), ["ride_id"]).collect()}
    assert ids == {"R1", "R2", "R5"}


def test_quarantine_and_corrections(spark):
    q = quarantined_records(raw(spark)).collect()
    assert sorted((r.ride_id, r.is_current) for r in q) == [("R3", True), ("R6", True)]
    c = {r.ride_id: r for r in ride_corrections(raw(spark)).collect()}
    assert set(c) == {"R2", "R6"}
    assert c["R2"].versions == 2 and c["R2"].end_changed and not c["R2"].start_changed
    assert c["R6"].start_changed and not c["R6"].end_changed


def test_quality_report(spark):
    got = {r.issue: r.rows for r in quality_report(raw(spark)).collect()}
    assert got == {"raw_rows": 9, "exact_repeats": 1, "superseded": 2, "bad_started_at": 2,
                   "bad_ended_at": 1, "missing_end": 0, "negative_duration": 1, "over_one_day": 0,
                   "null_start_station": 0, "null_end_station": 0, "after_cutoff": 1}


def test_feed_latency(spark):
    got = {r.date: r for r in feed_latency(raw(spark)).collect()}
    assert got[dt.date(2023, 6, 2)].records == 2
    assert got[dt.date(2023, 6, 2)].late_records == 1
    assert got[dt.date(2023, 6, 2)].max_delay_s == 2 * 86400 + 14.5 * 3600
