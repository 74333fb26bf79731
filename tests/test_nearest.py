"""Nearest stations against all distances, with far points, ties, poles and the date line."""

from __future__ import annotations

import math
import random

from tripflow.operators.flows import station_stock_need
from tripflow.operators.nearest import nearest_station


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2)))


def test_equals_all_distances(spark):
    rng = random.Random(5)
    stations = [(f"s{i}", 40.7 + rng.gauss(0, 0.05), -74 + rng.gauss(0, 0.05)) for i in range(60)]
    stations += [("Fiji", -17.0, 179.999), ("pole", 89.9, 10.0), ("tie b", 10.0, 20.0), ("tie a", 10.0, 20.0), ("nowhere", None, 3.0)]
    points = [(40.7 + rng.gauss(0, 0.2), -74 + rng.gauss(0, 0.2)) for _ in range(60)]
    points += [(-17.0, -179.999), (89.9, -170.0), (10.1, 20.0), (-40.7, 106.0), (0.0, 0.0), (rng.uniform(-90, 90), rng.uniform(-180, 180))]
    found = nearest_station(spark.createDataFrame([*points, points[0], (None, 1.0)], "lat double, lng double"),
                            spark.createDataFrame(stations, "station_name string, latitude double, longitude double")).collect()
    assert {(r.lat, r.lng) for r in found} == set(points) and len(found) == len(points)
    for r in found:
        distance, name = min((metres((r.lat, r.lng), s[1:]), s[0]) for s in stations if s[1] is not None)
        assert r.station_name == name and abs(r.distance_m - distance) < 1e-3


def test_without_stations(spark):
    none = spark.createDataFrame([], "station_name string, latitude double, longitude double")
    row = nearest_station(spark.createDataFrame([(1.0, 2.0)], "lat double, lng double"), none).first()
    assert row.station_name is None and row.distance_m is None


def test_stock_need_of_a_day(spark):
    """Two bikes leave at once, three come back a minute later, and one leaves in the same minute."""
    trips = spark.sql("""SELECT * FROM VALUES
        ('a', '2024-03-01 08:00:00', 'b', '2024-03-01 08:01:10'), ('a', '2024-03-01 08:00:00', 'a', '2024-03-01 08:01:10'),
        ('b', '2024-03-01 07:00:00', 'a', '2024-03-01 08:01:10'), (NULL, '2024-03-01 07:00:00', 'a', '2024-03-01 08:01:20'),
        ('a', '2024-03-01 08:01:30', 'b', '2024-03-02 00:00:00'), ('b', '2024-03-01 09:00:00', 'a', NULL)
        AS t(start_station_name, started_at, end_station_name, ended_at)""")
    trips = trips.withColumns({c: trips[c].cast("timestamp_ntz") for c in ("started_at", "ended_at")})
    found = {(r.station_name, str(r.date)): tuple(r)[2:] for r in station_stock_need(trips).collect()}
    assert found == {("a", "2024-03-01"): (2, 1, 0), ("b", "2024-03-01"): (1, 0, -1), ("b", "2024-03-02"): (0, 1, 1)}
