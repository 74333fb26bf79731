"""Distances on the globe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Mean radius of the earth in metres.
EARTH_RADIUS = 6_371_000


def great_circle(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Metres between two points given in degrees; null if a coordinate is."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lng, other_lng)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))
