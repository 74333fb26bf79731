"""The nearest station to any point, exact at any distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.distance import EARTH_RADIUS, great_circle

#: Edge of the first grid's cells, the growth from one grid to the next, and an edge that spans the globe (earth radii).
FIRST_CELL, GROWTH, WHOLE_GLOBE = 500 / EARTH_RADIUS, 8, 2


def _cell(lat: str, lng: str, edge: float) -> dict[str, Column]:
    """The grid cell of a point on the unit sphere. In space, neither poles nor the date line are special."""
    up, east = F.radians(lat), F.radians(lng)
    place = {"x": F.cos(up) * F.cos(east), "y": F.cos(up) * F.sin(east), "z": F.sin(up)}
    return {name: F.floor(value / edge) for name, value in place.items()}


def nearest_station(points: DataFrame, locations: DataFrame) -> DataFrame:
    """The nearest station to each distinct ``(lat, lng)`` of ``points``, and the metres to it.

    ``locations`` has ``station_name``, ``latitude`` and ``longitude``; those
    without both coordinates don't count, and of equally near stations the
    smallest name does. Stations are put into their grid cell and its neighbours,
    so a point finds all within one cell's edge by an equi-join. Points without a
    station that near go on to a coarser grid, until one covers the globe.
    Without stations both result columns are null.
    """
    stations = locations.where("latitude IS NOT NULL AND longitude IS NOT NULL").select("station_name", "latitude", "longitude")
    left = points.select("lat", "lng").where("lat IS NOT NULL AND lng IS NOT NULL").distinct().checkpoint()
    edge, done = FIRST_CELL, None
    while True:
        around = stations.withColumns(_cell("latitude", "longitude", edge))
        for axis in "xyz":
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        metres = great_circle(F.col("lat"), F.col("lng"), F.col("latitude"), F.col("longitude"))
        candidate = F.when(F.col("station_name").isNotNull(), F.struct(metres.alias("distance_m"), "station_name"))
        best = (left.withColumns(_cell("lat", "lng", edge)).join(around, ["x", "y", "z"], "left")
                .groupBy("lat", "lng").agg(F.min(candidate).alias("best")).checkpoint())
        last = edge >= WHOLE_GLOBE
        near = F.lit(True) if last else F.coalesce(F.col("best.distance_m") <= edge * EARTH_RADIUS, F.lit(False))
        found = best.where(near).select("lat", "lng", "best.station_name", "best.distance_m")
        done = found if done is None else done.union(found)
        left = best.where(~near).select("lat", "lng")
        if last or left.isEmpty():
            return done
        edge = min(edge * GROWTH, WHOLE_GLOBE)


def stationless_trip_ends(endpoints: DataFrame, locations: DataFrame) -> DataFrame:
    """The nearest station of every trip start or end that has coordinates but no station."""
    ends = endpoints.where("station_name IS NULL AND lat IS NOT NULL AND lng IS NOT NULL").select("ride_id", "role", "lat", "lng")
    return ends.join(nearest_station(ends, locations), ["lat", "lng"]).select("ride_id", "role", "station_name", "distance_m")
