"""Station flows: departures, arrivals and net bikes per station and bucket.

Departures are bucketed by start time at the start station, arrivals by end
time at the end station. Instead of two aggregations and a full outer join,
each trip is turned into its two endpoint rows (``inline`` of two structs, a
narrow operation) and one ``groupBy`` sums both sides: one scan and one
shuffle, with map-side combining so the hub station is pre-aggregated in every
map task.
"""

from __future__ import annotations

from calendar import monthrange
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.colour import marker_colour, marker_radius
from tripflow.functions.times import hour_start

STATION_BUCKET = ["station_name", "year", "month", "weekday", "hour"]


def _bucket_struct(name: Column, ts: Column, out: int, inc: int) -> Column:
    return F.struct(name.alias("station_name"), F.year(ts).alias("year"), F.month(ts).alias("month"),
                    F.weekday(ts).alias("weekday"), F.hour(ts).alias("hour"),
                    F.lit(out).alias("_out"), F.lit(inc).alias("_in"))


def _endpoints(trips: DataFrame, start: Column, end: Column) -> DataFrame:
    """Two rows per trip: the departure (``_out = 1``) and the arrival (``_in = 1``).

    Endpoints with a null name or a null bucket time are dropped.
    """
    return (trips.select(F.inline(F.array(start, end)))
            .where(F.col("station_name").isNotNull()))


def station_outflow(trips: DataFrame) -> DataFrame:
    """Departures per ``(station_name, year, month, weekday, hour)`` of start."""
    s = F.col("started_at")
    return (trips.where(F.col("start_station_name").isNotNull())
            .groupBy(F.col("start_station_name").alias("station_name"), F.year(s).alias("year"),
                     F.month(s).alias("month"), F.weekday(s).alias("weekday"), F.hour(s).alias("hour"))
            .agg(F.count(F.lit(1)).alias("outgoing_bikes")))


def station_inflow(trips: DataFrame) -> DataFrame:
    """Arrivals per ``(station_name, year, month, weekday, hour)`` of end.

    Only the start time is cut upstream, so arrivals may fall after the cutoff.
    """
    e = F.col("ended_at")
    return (trips.where(F.col("end_station_name").isNotNull() & e.isNotNull())
            .groupBy(F.col("end_station_name").alias("station_name"), F.year(e).alias("year"),
                     F.month(e).alias("month"), F.weekday(e).alias("weekday"), F.hour(e).alias("hour"))
            .agg(F.count(F.lit(1)).alias("incoming_bikes")))


def station_net_flow(trips: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """The station panel: departures, arrivals and ``net_bikes = in - out``.

    One row per station and hourly bucket present on either side; the other
    side is 0. Null station names and arrivals without an end time are left
    out. With ``buckets`` (rows of ``year, month, weekday, hour``), only the
    panel rows of those buckets are built: each endpoint is semi-joined with
    the distinct buckets (at most 2,016 a year) before the
    aggregation, so the shuffle carries only the selected hours.
    """
    s, e = F.col("started_at"), F.col("ended_at")
    start = _bucket_struct(F.col("start_station_name"), s, 1, 0)
    end = F.when(e.isNotNull(), _bucket_struct(F.col("end_station_name"), e, 0, 1))
    ends = _endpoints(trips, start, end)
    if buckets is not None:
        keys = STATION_BUCKET[1:]
        wanted = buckets.select(*[F.col(k).cast("int").alias(k) for k in keys]).distinct()
        ends = ends.join(wanted, keys, "left_semi")
    return (ends
            .groupBy(*STATION_BUCKET)
            .agg(F.sum("_out").cast("bigint").alias("outgoing_bikes"),
                 F.sum("_in").cast("bigint").alias("incoming_bikes"))
            .withColumn("net_bikes", F.col("incoming_bikes") - F.col("outgoing_bikes")))


def station_hourly_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net bikes per station and clock hour.

    ``hour_start`` is the start (or end) time with minutes and seconds cut.
    """
    s, e = F.col("started_at"), F.col("ended_at")

    def side(name: str, ts: Column, out: int, inc: int) -> Column:
        return F.struct(F.col(name).alias("station_name"), hour_start(ts).alias("hour_start"),
                        F.lit(out).alias("_out"), F.lit(inc).alias("_in"))

    start = side("start_station_name", s, 1, 0)
    end = F.when(e.isNotNull(), side("end_station_name", e, 0, 1))
    return (_endpoints(trips, start, end)
            .groupBy("station_name", "hour_start")
            .agg(F.sum("_out").cast("bigint").alias("departures"),
                 F.sum("_in").cast("bigint").alias("arrivals"))
            .withColumn("net_bikes", F.col("arrivals") - F.col("departures")))


def station_daily_net_flow(trips: DataFrame) -> DataFrame:
    """Departures by start date, arrivals by end date, and net bikes per station and date."""
    s, e = F.col("started_at"), F.col("ended_at")

    def side(name: str, ts: Column, out: int, inc: int) -> Column:
        return F.struct(F.col(name).alias("station_name"), F.to_date(ts).alias("date"),
                        F.lit(out).alias("_out"), F.lit(inc).alias("_in"))

    start = side("start_station_name", s, 1, 0)
    end = F.when(e.isNotNull(), side("end_station_name", e, 0, 1))
    return (_endpoints(trips, start, end)
            .groupBy("station_name", "date")
            .agg(F.sum("_out").cast("bigint").alias("departures"),
                 F.sum("_in").cast("bigint").alias("arrivals"))
            .withColumn("net_bikes", F.col("arrivals") - F.col("departures")))


def station_stock_need(trips: DataFrame) -> DataFrame:
    """Bikes and free docks each station needs at midnight to get through each date with an event.

    The balance starts at 0, takes a bike off at each departure and adds one at
    each arrival; events at one instant count together. ``bikes_needed`` is how
    far it falls below 0, ``docks_needed`` how far it rises above. Lowest and
    highest balance of a stretch add up with those of the next, so instants are
    reduced to minutes first, and a date to at most 1,440 of these: a busy
    station's day never has to fit in one task.
    """
    side = lambda name, at, change: F.struct(F.col(name).alias("station_name"), F.col(at).alias("at"), F.lit(change).alias("change"))
    ends = F.array(side("start_station_name", "started_at", -1), side("end_station_name", "ended_at", 1))
    instants = (trips.select(F.inline(ends)).where("station_name IS NOT NULL AND at IS NOT NULL")
                .groupBy("station_name", F.to_date("at").alias("date"), (F.hour("at") * 60 + F.minute("at")).alias("minute"), "at")
                .agg(F.sum("change").alias("change")))
    balance = F.sum("change").over(Window.partitionBy("station_name", "date", "minute").orderBy("at"))
    minutes = (instants.withColumn("balance", balance).groupBy("station_name", "date", "minute")
               .agg(F.min("balance").alias("lowest"), F.max("balance").alias("highest"), F.sum("change").alias("change")))
    so_far = Window.partitionBy("station_name", "date").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (minutes.withColumn("before", F.sum("change").over(so_far) - F.col("change"))
            .groupBy("station_name", "date")
            .agg(F.greatest(F.lit(0), -F.min(F.col("before") + F.col("lowest"))).cast("bigint").alias("bikes_needed"),
                 F.greatest(F.lit(0), F.max(F.col("before") + F.col("highest"))).cast("bigint").alias("docks_needed"),
                 F.sum("change").cast("bigint").alias("net_bikes")))


def allocation_plan(predicted: DataFrame, year: int, month: int) -> DataFrame:
    """Bikes each station needs at the start of a weekday, from predicted flows per station, weekday and hour.

    ``predicted`` holds ``incoming_bikes`` and ``outgoing_bikes`` of a whole month, so
    their difference is divided by the month's number of such weekdays.
    ``bikes_needed`` is how far its running sum over the hours falls below 0.
    """
    days = Counter(date(year, month, day + 1).weekday() for day in range(monthrange(year, month)[1]))
    dates = F.get(F.array(*[F.lit(days[weekday]) for weekday in range(7)]), F.col("weekday"))
    so_far = Window.partitionBy("station_name", "weekday").orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (predicted.withColumn("net", (F.col("incoming_bikes") - F.col("outgoing_bikes")) / dates)
            .withColumn("balance", F.sum("net").over(so_far))
            .groupBy("station_name", "weekday")
            .agg(F.first("latitude").alias("latitude"), F.first("longitude").alias("longitude"), F.count(F.lit(1)).alias("hours"),
                 F.sum("net").alias("net_bikes"), F.greatest(F.lit(0.0), -F.min("balance")).alias("bikes_needed")))


def attach_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` of each station; null when unknown.

    ``locations`` has one row per station (a dimension bounded by the number of
    stations), so the join is left to Spark's size-based choice: it broadcasts
    the dimension while it is below the broadcast threshold and falls back to a
    shuffle join beyond it.
    """
    dim = locations.select("station_name", "latitude", "longitude")
    return df.join(dim, "station_name", "left")


def net_flow_profile(panel: DataFrame, locations: DataFrame, by: str = "hour") -> DataFrame:
    """Mean ``net_bikes`` per station and ``by`` over the panel rows that exist.

    Missing buckets are not zeros. ``rows`` counts the averaged rows; the
    coordinates come from the station locations.
    """
    prof = (panel.groupBy("station_name", by)
            .agg(F.avg("net_bikes").alias("mean_net_bikes"), F.count(F.lit(1)).alias("rows")))
    return attach_locations(prof, locations).select(
        "station_name", by, "latitude", "longitude", "mean_net_bikes", "rows")


def map_extent(layer: DataFrame, value: str = "net_bikes", frame: str = "hour") -> DataFrame:
    """Bounds of a map layer: coordinate and value ranges, centre and frame count.

    Rows without coordinates are ignored. The centre is the mean over rows.
    """
    rows = layer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return rows.agg(
        F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"),
        F.avg("latitude").alias("center_lat"), F.avg("longitude").alias("center_lng"),
        F.min(value).alias("min_value"), F.max(value).alias("max_value"),
        F.count_distinct(frame).alias("frames"))


def marker_layer(points: DataFrame, value: str = "net_bikes", by: str | None = None) -> DataFrame:
    """Marker colour and radius for each row, the colour scaled per ``by`` group.

    ``lo`` and ``hi`` (smallest and largest value of the group, or of the whole
    layer without ``by``) come from a partially aggregated ``groupBy`` joined
    back on the group key, so no group is gathered into one task. One side of
    zero may be empty.
    """
    keyed = points if by else points.withColumn("_layer", F.lit(0))
    key = by or "_layer"
    bounds = keyed.groupBy(key).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return (keyed.join(bounds, key)
            .withColumn("colour", marker_colour(value, "_lo", "_hi"))
            .withColumn("radius", marker_radius(value))
            .drop("_lo", "_hi", "_layer"))


def net_flow_markers(panel: DataFrame, locations: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Observed net bikes per station in each scenario's bucket, as map markers.

    Each scenario selects the panel rows of its ``(year, month, weekday,
    hour)``; stations without coordinates are dropped. Scenarios are a small
    request table; the join is an equi-join on the bucket, and the marker
    colour is scaled per scenario.
    """
    sel = scenarios.select("scenario_id", "year", "month", "weekday", "hour")
    rows = (panel.join(sel, ["year", "month", "weekday", "hour"])
            .select("scenario_id", "station_name", "net_bikes"))
    located = (rows.join(locations.select("station_name", "latitude", "longitude"), "station_name")
               .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()))
    return marker_layer(located, "net_bikes", by="scenario_id").select(
        "scenario_id", "station_name", "latitude", "longitude", "net_bikes", "colour", "radius")
