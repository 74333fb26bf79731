"""Station dimension and station rankings.

The station name is the key of every station analysis. Locations, rankings
and id checks reduce the trips to one row per station (or per station pair)
with partially aggregated ``groupBy``s; windows only ever run over those
reduced tables, whose size is bounded by the number of stations, not trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.distance import great_circle
from tripflow.functions.text import clean_station_name
from tripflow.functions.text import format_location


def station_endpoints(trips: DataFrame) -> DataFrame:
    """Two rows per trip: role 0 the start, role 1 the end, with name and coordinates.

    Null names and coordinates stay null; ``started_at`` is the trip's start on
    both rows.
    """
    start = F.struct(F.lit(0).alias("role"), F.col("start_station_name").alias("station_name"),
                     F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"))
    end = F.struct(F.lit(1).alias("role"), F.col("end_station_name").alias("station_name"),
                   F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"))
    return trips.select("ride_id", "started_at", F.inline(F.array(start, end))).select(
        "ride_id", "role", "station_name", "lat", "lng", "started_at")


def station_locations(trips: DataFrame) -> DataFrame:
    """One coordinate pair per station name, and its mapping-file text.

    A station takes the start coordinates of its earliest-started departure;
    a station that never starts a trip takes the end coordinates of its
    earliest-started arrival. Ties go to the smallest latitude, then longitude.
    Candidates with both coordinates go before those with one, and these before
    those with none.

    Each station's earliest start is found first, a hash aggregation of plain
    values; only the few trip ends at that instant are then ordered as a whole.
    """
    missing = F.col("lat").isNull().cast("int") + F.col("lng").isNull().cast("int")
    # Ends without a time go before others of their kind.
    kind = F.struct("role", missing.alias("missing"), F.col("started_at").isNotNull().alias("timed"))
    ends = station_endpoints(trips).where(F.col("station_name").isNotNull()).withColumn("_kind", kind)
    earliest = (ends.groupBy("station_name", "_kind").agg(F.min("started_at").alias("_start"))
                .groupBy("station_name").agg(F.min(F.struct("_kind", "_start")).alias("_first")).select("station_name", "_first.*"))
    ends = (ends.join(F.broadcast(earliest), ["station_name", "_kind"])
            .where(F.col("started_at").eqNullSafe(F.col("_start"))))
    order = F.struct(
        F.col("role"),
        (F.col("lat").isNull().cast("int") + F.col("lng").isNull().cast("int")).alias("_missing"),
        F.col("started_at"),
        F.col("lat").isNull().alias("_lat_null"),
        F.col("lat"),
        F.col("lng").isNull().alias("_lng_null"),
        F.col("lng"))
    best = ends.groupBy("station_name").agg(F.min(order).alias("_best"))
    return best.select(
        "station_name",
        F.col("_best.lat").alias("latitude"),
        F.col("_best.lng").alias("longitude"),
        format_location(F.col("_best.lat"), F.col("_best.lng")).alias("location"))


def station_at_location(points: DataFrame, locations: DataFrame,
                        lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Name the station at each coordinate by exact match; null when none matches.

    The locations are first reduced to one name per coordinate pair (the
    smallest name), so the lookup is a plain equi-join that cannot multiply
    rows.
    """
    by_point = (locations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                .groupBy(F.col("latitude").alias(lat), F.col("longitude").alias(lng))
                .agg(F.min("station_name").alias("station_name")))
    return points.join(by_point, [lat, lng], "left")


def distinct_start_points(trips: DataFrame) -> DataFrame:
    """Each distinct ``(lat, lng)`` a trip starts from."""
    return trips.select(F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng")).distinct()


def station_id_conflicts(trips: DataFrame) -> DataFrame:
    """Station codes used with several names, and names used with several codes.

    Pairs ``(station_id, station_name)`` come from both ends of each trip,
    skipping pairs with a null part; ``trips`` counts trip ends with the pair.
    """
    a = F.struct(F.col("start_station_id").alias("station_id"),
                 F.col("start_station_name").alias("station_name"))
    b = F.struct(F.col("end_station_id").alias("station_id"),
                 F.col("end_station_name").alias("station_name"))
    pairs = (trips.select(F.inline(F.array(a, b)))
             .where(F.col("station_id").isNotNull() & F.col("station_name").isNotNull())
             .groupBy("station_id", "station_name").agg(F.count(F.lit(1)).alias("trips")))
    per_id = pairs.groupBy("station_id").agg(F.count(F.lit(1)).alias("_names"))
    per_name = pairs.groupBy("station_name").agg(F.count(F.lit(1)).alias("_ids"))
    return (pairs.join(per_id, "station_id").join(per_name, "station_name")
            .where((F.col("_names") > 1) | (F.col("_ids") > 1))
            .select("station_id", "station_name", "trips"))


def start_counts(trips: DataFrame) -> DataFrame:
    """Trips per non-null start station."""
    return (trips.where(F.col("start_station_name").isNotNull())
            .groupBy(F.col("start_station_name").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("count")))


def top_stations(trips: DataFrame, number: int = 10) -> DataFrame:
    """The ``number`` busiest start stations, ties by smallest name; ``rank`` from 1.

    ``orderBy().limit()`` runs as a per-partition top-k followed by one small
    merge, so the ranking never sorts all stations in one task.
    """
    top = start_counts(trips).orderBy(F.desc("count"), F.asc("station_name")).limit(number)
    w = Window.orderBy(F.desc("count"), F.asc("station_name"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_station_trips(trips: DataFrame, number: int = 10) -> DataFrame:
    """Trips that start at one of the ``number`` busiest start stations.

    The station list has at most ``number`` rows, so it is broadcast for a
    left semi join.
    """
    top = top_stations(trips, number).select(F.col("station_name").alias("start_station_name"))
    return trips.join(F.broadcast(top), "start_station_name", "left_semi")


def popular_stations(trips: DataFrame, side: str = "start") -> DataFrame:
    """Stations ranked by trips within each start month, years pooled.

    ``side='start'`` ranks start stations, ``side='end'`` end stations (still by
    the month the trip started). Ties go to the smallest name.
    """
    name = f"{side}_station_name"
    counts = (trips.where(F.col(name).isNotNull())
              .groupBy(F.month("started_at").alias("month"), F.col(name).alias("station_name"))
              .agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("month").orderBy(F.desc("count"), F.asc("station_name"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def duration_quantiles(trips: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9),
                       accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate duration quantiles per start station.

    ``percentile_approx`` keeps a mergeable quantile sketch per station, so a
    busy station is summarised map-side instead of being sorted in one task;
    its rank error is at most ``trips / accuracy``. Returned values are
    durations that occur at the station.
    """
    rows = trips.where(F.col("start_station_name").isNotNull() & F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", list(probabilities), accuracy)
    out = (rows.groupBy(F.col("start_station_name").alias("station_name"))
           .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")))
    names = [f"p{int(round(p * 100))}_s" for p in probabilities]
    return out.select("station_name", "trips", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_routes(trips: DataFrame, number: int = 100) -> DataFrame:
    """The ``number`` most travelled (start, end) station routes, round trips included.

    Counts are exact: route counts are partially aggregated per map task and
    the top ``number`` come from a per-partition top-k and one small merge.
    ``rank`` orders by count descending, ties by names.
    """
    counts = (trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
              .groupBy(F.col("start_station_name").alias("src"), F.col("end_station_name").alias("dst"))
              .agg(F.count(F.lit(1)).alias("trips")))
    order = [F.desc("trips"), F.asc("src"), F.asc("dst")]
    top = counts.orderBy(*order).limit(number)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def destinations_per_station(trips: DataFrame) -> DataFrame:
    """Number of distinct end stations reached from each start station (exact).

    Distinct (start, end) pairs are bounded by stations squared, so the exact
    count costs one partially aggregated distinct and one count.
    """
    pairs = (trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
             .select(F.col("start_station_name").alias("station_name"), "end_station_name").distinct())
    return pairs.groupBy("station_name").agg(F.count(F.lit(1)).alias("destinations"))


def compare_with_map(locations: DataFrame, mapping: DataFrame) -> DataFrame:
    """Each station of the trips or of the parsed mapping file, with what the file has for it.

    ``map_rows`` and ``valid_rows`` count its rows in the file; ``distance_m``
    is the distance from the trips' coordinates to the nearest valid location
    there, null if either side has none.
    """
    own = locations.select("station_name", F.lit(True).alias("_trips"), F.col("latitude").alias("_lat"),
                           F.col("longitude").alias("_lng"))
    saved = mapping.select(clean_station_name("station_name").alias("station_name"), "latitude", "longitude", "valid")
    apart = great_circle(F.col("_lat"), F.col("_lng"), F.col("latitude"), F.col("longitude"))
    return own.join(saved, "station_name", "full").groupBy("station_name").agg(
        F.coalesce(F.max("_trips"), F.lit(False)).alias("in_trips"),
        F.count("valid").alias("map_rows"),
        F.count_if("valid").alias("valid_rows"),
        F.min(apart).alias("distance_m"))
