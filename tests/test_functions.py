"""Column expressions: time parsing, name cleaning, coordinates, marker colours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions import (
    clean_station_name,
    format_location,
    marker_colour,
    marker_radius,
    parse_iso_timestamp,
    parse_location,
    seconds_between,
)


def test_parse_iso_timestamp(spark):
    rows = [("2023-06-01 08:15:02.123",), ("2022-01-01T10:00:00",), ("2023-02-30 10:00:00",),
            ("2023-13-45 25:61:00",), ("04/31/2023 8:00 AM",), ("NaT",), ("",), (None,),
            ("2023-06-01",), ("2023-06-01 08:15",), ("2023-06-01 08:15:02Z",), ("unknown",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_iso_timestamp("s")).collect()]
    assert got[0] == dt.datetime(2023, 6, 1, 8, 15, 2, 123000)
    assert got[1] == dt.datetime(2022, 1, 1, 10, 0, 0)
    assert all(v is None for v in got[2:])


def test_seconds_between_keeps_negatives_and_fractions(spark):
    df = spark.sql("SELECT timestamp_ntz'2024-04-02 08:30:00.5' AS s, timestamp_ntz'2024-04-02 08:40:00' AS e, "
                   "timestamp_ntz'2024-04-09 08:05:00' AS s2, timestamp_ntz'2024-04-09 08:04:00' AS e2")
    r = df.select(seconds_between("s", "e").alias("a"), seconds_between("s2", "e2").alias("b")).first()
    assert r.a == 599.5 and r.b == -60.0


def test_clean_station_name(spark):
    rows = [(" Maple St & Canal Ave",), ("Maple St  &  Canal Ave ",), ("Église Chestnut",), (None,), ("a   b",)]
    got = [r[0] for r in spark.createDataFrame(rows, "n string").select(clean_station_name("n")).collect()]
    assert got == ["Maple St & Canal Ave", "Maple St & Canal Ave", "Église Chestnut", None, "a b"]


def test_location_round_trip(spark):
    df = spark.createDataFrame([(40.712345, -74.001234), (40.71, -74.0), (None, -74.0)], "la double, ln double")
    texts = [r[0] for r in df.select(format_location("la", "ln")).collect()]
    assert texts == ["(40.712345, -74.001234)", "(40.71, -74.0)", None]
    parsed = spark.createDataFrame([(t,) for t in texts] + [("(nan, nan)",), ("40.1; -73.2",), (" 40.5 , -73.5 ",),
                                                            ("(40.5, )",)], "t string")
    lat, lng = parse_location("t")
    got = [(r[0], r[1]) for r in parsed.select(lat, lng).collect()]
    assert got == [(40.712345, -74.001234), (40.71, -74.0), (None, None), (None, None), (None, None),
                   (40.5, -73.5), (None, None)]


def test_marker_colours_match_saved_map(spark):
    lo, hi = -4.785102844238281, 72.0068359375
    values = [(lo, "#0000ff", 7.785102844238281), (-2.881847381591797, "#6464ff", 5.881847381591797),
              (0.09946250915527344, "#fffefe", 3.0994625091552734), (15.906079292297363, "#ffc6c6", 10.0),
              (hi, "#ff0000", 10.0)]
    df = spark.createDataFrame([(v,) for v, _, _ in values], "x double").withColumns(
        {"lo": F.lit(lo), "hi": F.lit(hi)})
    got = df.select(marker_colour("x", "lo", "hi"), marker_radius("x")).collect()
    assert [(r[0], r[1]) for r in got] == [(c, r) for _, c, r in values]


def test_marker_colour_one_sided(spark):
    df = spark.createDataFrame([(0.0,), (2.0,)], "x double").withColumns({"lo": F.lit(0.0), "hi": F.lit(2.0)})
    got = [r[0] for r in df.select(marker_colour("x", "lo", "hi")).collect()]
    assert got == ["#fffefe", "#ff0000"]
