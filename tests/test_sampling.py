"""Row numbering, exact samples, heat grid and station locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.operators import flows, sampling, stations


def test_number_rows_is_contiguous(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), F.col("id")).repartition(7)
    out = sampling.number_rows(df, ["k", "id"], "position").collect()
    got = sorted((r.k, r.id, r.position) for r in out)
    assert [p for _, _, p in got] == list(range(5000))


def test_sample_is_exact_and_stable(spark):
    df = spark.range(0, 3000).select(F.format_string("r%05d", "id").alias("ride_id"))
    a = {r.ride_id for r in sampling.sample_rows(df, 500, "ride_id").collect()}
    b = {r.ride_id for r in sampling.sample_rows(df.repartition(5), 500, "ride_id").collect()}
    assert len(a) == 500 and a == b
    assert sampling.sample_rows(df, 5000, "ride_id").count() == 3000


def test_heat_grid_counts_all(spark):
    df = spark.createDataFrame([(40.7001,), (40.7009,), (40.7011,)], "start_lat double").withColumn(
        "start_lng", F.lit(-74.0))
    got = sorted((r["cell_lat"], r["count"]) for r in sampling.heat_grid(df).collect())
    assert got == [(40700, 2), (40701, 1)]


def nine_trips(spark):
    # Made-up edge-case trips: a year crossing, pooled Tuesdays, a fraction, an hour crossing,
    # a self-loop ending before it starts, missing stations, and trips around the cutoff.
    T = dt.datetime
    rows = [
        ("r1", T(2023, 12, 31, 23, 50), T(2024, 1, 1, 0, 10), "A", "B", 40.70, -74.00, 40.7101, -74.0101),
        ("r2", T(2024, 4, 2, 8, 0), T(2024, 4, 2, 8, 10), "A", "B", 40.7001, -74.0001, 40.71, -74.01),
        ("r3", T(2024, 4, 2, 8, 30, 0, 500000), T(2024, 4, 2, 8, 40), "A", "B", 40.70, -74.00, 40.71, -74.01),
        ("r4", T(2024, 4, 9, 8, 55), T(2024, 4, 9, 9, 5), "A", "B", 40.70, -74.00, 40.71, -74.01),
        ("r5", T(2024, 4, 9, 8, 5), T(2024, 4, 9, 8, 4), "B", "B", 40.71, -74.01, 40.71, -74.01),
        ("r6", T(2024, 4, 9, 17, 0), T(2024, 4, 9, 17, 20), "B", None, 40.71, -74.01, None, None),
        ("r7", T(2024, 4, 10, 17, 0), T(2024, 4, 10, 17, 5), None, "A", 40.73, -74.03, 40.70, -74.00),
        ("r8", T(2024, 4, 30, 23, 59, 59), T(2024, 5, 1, 0, 9, 59), "B", "C", 40.71, -74.01, 40.72, -74.02),
    ]
    return spark.createDataFrame(rows, "ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
                                       "start_station_name string, end_station_name string, start_lat double, "
                                       "start_lng double, end_lat double, end_lng double")


def test_net_flow_on_edge_cases(spark):
    got = sorted(tuple(r) for r in flows.station_net_flow(nine_trips(spark)).collect())
    assert got == [
        ("A", 2023, 12, 6, 23, 1, 0, -1), ("A", 2024, 4, 1, 8, 3, 0, -3), ("A", 2024, 4, 2, 17, 0, 1, 1),
        ("B", 2024, 1, 0, 0, 0, 1, 1), ("B", 2024, 4, 1, 8, 1, 3, 2), ("B", 2024, 4, 1, 9, 0, 1, 1),
        ("B", 2024, 4, 1, 17, 1, 0, -1), ("B", 2024, 4, 1, 23, 1, 0, -1), ("C", 2024, 5, 2, 0, 0, 1, 1)]


def test_locations_on_edge_cases(spark):
    got = {r.station_name: (r.latitude, r.longitude, r.location)
           for r in stations.station_locations(nine_trips(spark)).collect()}
    assert got == {"A": (40.70, -74.00, "(40.7, -74.0)"), "B": (40.71, -74.01, "(40.71, -74.01)"),
                   "C": (40.72, -74.02, "(40.72, -74.02)")}
