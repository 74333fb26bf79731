"""Station jobs: flow panels, locations, rankings, map layers and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import flows, nearest, sampling, stations
from tripflow.plans.common import table, trips
from tripflow.plans.reference_sql import with_trips
from tripflow.session import checkpoint_dir, scratch_path
from tripflow.sources.station_map import parse_station_map, rejected_station_rows, write_station_map

_FLOW = ["started_at", "ended_at", "start_station_name", "end_station_name"]
_ENDPOINTS = ["ride_id", "started_at", "start_station_name", "start_lat", "start_lng",
              "end_station_name", "end_lat", "end_lng"]


def station_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station and start bucket."""
    return flows.station_outflow(trips(spark, data_dir, ["started_at", "start_station_name"]))


def station_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per station and end bucket."""
    return flows.station_inflow(trips(spark, data_dir, ["ended_at", "end_station_name"]))


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station panel: departures, arrivals and net bikes per station and bucket."""
    return flows.station_net_flow(trips(spark, data_dir, _FLOW))


def station_daily_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net bikes per station and calendar date."""
    return flows.station_daily_net_flow(trips(spark, data_dir, _FLOW))


def station_rebalancing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running net-bike balance per station and date, to size overnight rebalancing moves."""
    so_far = Window.partitionBy("station_name").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return station_daily_net_flow(spark, data_dir).select(
        "station_name", "date", "net_bikes", F.sum("net_bikes").over(so_far).alias("balance"))


def station_stock_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and free docks each station needed at midnight to get through each day without running empty or full."""
    return flows.station_stock_need(trips(spark, data_dir, _FLOW))


def stationless_trip_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest station to every trip start or end recorded without one, so that these rides can count in station flows."""
    checkpoint_dir(spark)
    known = trips(spark, data_dir, _ENDPOINTS).checkpoint()
    return nearest.stationless_trip_ends(stations.station_endpoints(known), stations.station_locations(known).checkpoint())


def station_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's start and end as two endpoint rows."""
    return stations.station_endpoints(trips(spark, data_dir, _ENDPOINTS))


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One coordinate pair per station name, derived from the trips."""
    return stations.station_locations(trips(spark, data_dir, _ENDPOINTS))


def build_station_locations(spark: SparkSession, data_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Station locations, also written as the mapping file.

    The file is CSV with a header: ``station_name, location``. ``output_path``
    must be new; it defaults to a folder below the checkpoint folder.
    """
    output_path = output_path or scratch_path(spark, "station-map")
    locations = station_locations(spark, data_dir).checkpoint()
    write_station_map(locations, output_path)
    return locations


def station_at_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station name at each distinct trip start coordinate (exact match)."""
    t = trips(spark, data_dir, _ENDPOINTS)
    return stations.station_at_location(stations.distinct_start_points(t),
                                        stations.station_locations(t)).select("lat", "lng", "station_name")


def net_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean net bikes per station and hour of day, with coordinates."""
    t = trips(spark, data_dir, _ENDPOINTS + ["ended_at"])
    return flows.net_flow_profile(flows.station_net_flow(t), stations.station_locations(t))


def map_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate and value bounds of the net-flow map layer."""
    t = trips(spark, data_dir, _ENDPOINTS + ["ended_at"])
    layer = flows.attach_locations(flows.station_net_flow(t), stations.station_locations(t))
    return flows.map_extent(layer, "net_bikes", "hour")


def net_flow_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers of observed net bikes for each scenario's bucket."""
    t = trips(spark, data_dir, _ENDPOINTS + ["ended_at"])
    scenarios = table(spark, data_dir, "scenarios")
    panel = flows.station_net_flow(t, buckets=scenarios)
    return flows.net_flow_markers(panel, stations.station_locations(t), scenarios)


def read_station_map(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """The saved station mapping file with parsed coordinates and a validity flag.

    Rows that do not parse are also written to ``rejected_path``, a new folder
    (below the checkpoint folder by default).
    """
    parsed = parse_station_map(table(spark, data_dir, "station_map"))
    rejected_station_rows(parsed).write.parquet(rejected_path or scratch_path(spark, "rejected-stations"))
    return parsed


def station_map_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved mapping file against the trips: missing, unused, unlocated and moved stations."""
    return stations.compare_with_map(station_locations(spark, data_dir),
                                     parse_station_map(table(spark, data_dir, "station_map")))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest start stations."""
    return stations.top_stations(trips(spark, data_dir, ["started_at", "start_station_name"]), 10)


def top_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start at one of the ten busiest start stations."""
    t = trips(spark, data_dir, ["ride_id", "start_station_name", "started_at",
                                "end_station_name", "duration_s"])
    return stations.top_station_trips(t, 10).select(
        "ride_id", "start_station_name", "started_at", "end_station_name", "duration_s")


def popular_start_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start stations ranked by trips within each start month."""
    t = trips(spark, data_dir, ["started_at", "start_station_name"])
    return stations.popular_stations(t, "start")


def popular_end_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """End stations ranked by trips within each start month."""
    t = trips(spark, data_dir, ["started_at", "end_station_name"])
    return stations.popular_stations(t, "end")


def rides_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips numbered from 0 in start-time order (ties by ride id)."""
    t = trips(spark, data_dir, ["ride_id", "started_at"])
    return sampling.number_rows(t, ["started_at", "ride_id"], "position").select(
        "ride_id", "started_at", "position")


def sample_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible uniform sample of exactly 100,000 trips (seed 42)."""
    t = trips(spark, data_dir, ["ride_id", "started_at", "start_lat", "start_lng"])
    return sampling.sample_rows(t, 100_000, "ride_id", seed=42)


def heat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip origins counted on 0.001-degree cells, over all trips."""
    t = trips(spark, data_dir, ["started_at", "start_lat", "start_lng"])
    return sampling.heat_grid(t, "start_lat", "start_lng", 0.001)


_STATION_BUCKET = ("year({t}) AS year, month({t}) AS month, isodow({t}) - 1 AS weekday, "
                   "hour({t}) AS hour")

# Departures per (station, start year, month, weekday, hour).
STATION_OUTFLOW_SQL = with_trips(f"""
SELECT station_name, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour, count(*) AS outgoing_bikes
FROM (SELECT start_station_name AS station_name, {_STATION_BUCKET.format(t='started_at')}
      FROM trips WHERE start_station_name IS NOT NULL) GROUP BY ALL
""")

# Arrivals per (station, end year, month, weekday, hour).
STATION_INFLOW_SQL = with_trips(f"""
SELECT station_name, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(weekday AS INTEGER) AS weekday, CAST(hour AS INTEGER) AS hour, count(*) AS incoming_bikes
FROM (SELECT end_station_name AS station_name, {_STATION_BUCKET.format(t='ended_at')}
      FROM trips WHERE end_station_name IS NOT NULL AND ended_at IS NOT NULL) GROUP BY ALL
""")

_PANEL_CTE = f"""
, o AS (SELECT start_station_name AS station_name, {_STATION_BUCKET.format(t='started_at')}, count(*) AS c
        FROM trips WHERE start_station_name IS NOT NULL GROUP BY ALL)
, i AS (SELECT end_station_name AS station_name, {_STATION_BUCKET.format(t='ended_at')}, count(*) AS c
        FROM trips WHERE end_station_name IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL)
, panel AS (
  SELECT coalesce(o.station_name, i.station_name) AS station_name,
         CAST(coalesce(o.year, i.year) AS INTEGER) AS year, CAST(coalesce(o.month, i.month) AS INTEGER) AS month,
         CAST(coalesce(o.weekday, i.weekday) AS INTEGER) AS weekday, CAST(coalesce(o.hour, i.hour) AS INTEGER) AS hour,
         coalesce(o.c, 0) AS outgoing_bikes, coalesce(i.c, 0) AS incoming_bikes,
         coalesce(i.c, 0) - coalesce(o.c, 0) AS net_bikes
  FROM o FULL OUTER JOIN i ON o.station_name = i.station_name AND o.year = i.year AND o.month = i.month
       AND o.weekday = i.weekday AND o.hour = i.hour)
"""

# Earliest-start coordinates per station (ends only for stations never started from).
_LOCATIONS_CTE = """
, ends AS (
  SELECT 0 AS role, start_station_name AS station_name, start_lat AS lat, start_lng AS lng, started_at FROM trips
  UNION ALL SELECT 1, end_station_name, end_lat, end_lng, started_at FROM trips)
, loc AS (
  SELECT station_name, lat AS latitude, lng AS longitude FROM ends WHERE station_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_name
          ORDER BY role, CAST(lat IS NULL AS INT) + CAST(lng IS NULL AS INT), started_at, lat, lng) = 1)
"""

# The station panel: full outer join of departures and arrivals per bucket.
STATION_NET_FLOW_SQL = with_trips(_PANEL_CTE + "SELECT * FROM panel")

# Departures by start date and arrivals by end date per station.
STATION_DAILY_NET_FLOW_SQL = with_trips("""
, o AS (SELECT start_station_name AS station_name, CAST(started_at AS DATE) AS date, count(*) AS c
        FROM trips WHERE start_station_name IS NOT NULL GROUP BY ALL)
, i AS (SELECT end_station_name AS station_name, CAST(ended_at AS DATE) AS date, count(*) AS c
        FROM trips WHERE end_station_name IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(o.station_name, i.station_name) AS station_name, coalesce(o.date, i.date) AS date,
       coalesce(o.c, 0) AS departures, coalesce(i.c, 0) AS arrivals, coalesce(i.c, 0) - coalesce(o.c, 0) AS net_bikes
FROM o FULL OUTER JOIN i ON o.station_name = i.station_name AND o.date = i.date
""")

# Running sum of each station's net bikes over its dates.
STATION_REBALANCING_GAP_SQL = f"""
SELECT station_name, date, net_bikes, CAST(sum(net_bikes) OVER (PARTITION BY station_name ORDER BY date) AS BIGINT) AS balance
FROM ({STATION_DAILY_NET_FLOW_SQL})
"""

# Lowest and highest running balance of each station's day; events at one instant count together.
STATION_STOCK_NEED_SQL = with_trips("""
, events AS (SELECT start_station_name AS station_name, started_at AS moment, -1 AS change FROM trips
             UNION ALL SELECT end_station_name, ended_at, 1 FROM trips)
, balances AS (SELECT station_name, CAST(moment AS DATE) AS date, change,
                      sum(change) OVER (PARTITION BY station_name, CAST(moment AS DATE) ORDER BY moment) AS balance
               FROM events WHERE station_name IS NOT NULL AND moment IS NOT NULL)
SELECT station_name, date, CAST(greatest(0, -min(balance)) AS BIGINT) AS bikes_needed,
       CAST(greatest(0, max(balance)) AS BIGINT) AS docks_needed, CAST(sum(change) AS BIGINT) AS net_bikes
FROM balances GROUP BY ALL
""")

# Every endpoint without a station against every located station.
STATIONLESS_TRIP_ENDS_SQL = with_trips(_LOCATIONS_CTE + """
, loose AS (SELECT ride_id, 0 AS role, start_lat AS lat, start_lng AS lng FROM trips WHERE start_station_name IS NULL
           UNION ALL SELECT ride_id, 1, end_lat, end_lng FROM trips WHERE end_station_name IS NULL)
, distances AS (
  SELECT lat, lng, station_name, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(latitude - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - lng) / 2), 2)))) AS distance_m
  FROM (SELECT DISTINCT lat, lng FROM loose WHERE lat IS NOT NULL AND lng IS NOT NULL)
  LEFT JOIN (SELECT * FROM loc WHERE latitude IS NOT NULL AND longitude IS NOT NULL) ON true)
, nearest AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY lat, lng ORDER BY distance_m, station_name) = 1)
SELECT ride_id, role, station_name, distance_m FROM loose JOIN nearest USING (lat, lng)
""")

# Start and end endpoint rows of each trip.
STATION_ENDPOINTS_SQL = with_trips("""
SELECT ride_id, 0 AS role, start_station_name AS station_name, start_lat AS lat, start_lng AS lng, started_at FROM trips
UNION ALL
SELECT ride_id, 1, end_station_name, end_lat, end_lng, started_at FROM trips
""")

# One location per station name with its mapping-file text.
BUILD_STATION_LOCATIONS_SQL = with_trips(_LOCATIONS_CTE + """
SELECT station_name, latitude, longitude,
       CASE WHEN latitude IS NOT NULL THEN '(' || CAST(latitude AS VARCHAR) || ', ' || CAST(longitude AS VARCHAR) || ')' END AS location
FROM loc
""")

# Smallest station name at each distinct start coordinate, by exact match.
STATION_AT_LOCATION_SQL = with_trips(_LOCATIONS_CTE + """
, pts AS (SELECT DISTINCT start_lat AS lat, start_lng AS lng FROM trips)
, byp AS (SELECT latitude, longitude, min(station_name) AS station_name FROM loc
          WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2)
SELECT lat, lng, byp.station_name FROM pts LEFT JOIN byp ON pts.lat = byp.latitude AND pts.lng = byp.longitude
""")

# Mean net bikes per station and hour of day, with coordinates.
NET_FLOW_PROFILE_SQL = with_trips(_PANEL_CTE + _LOCATIONS_CTE + """
SELECT p.station_name, p.hour, loc.latitude, loc.longitude, avg(p.net_bikes) AS mean_net_bikes, count(*) AS rows
FROM panel p LEFT JOIN loc ON p.station_name = loc.station_name
GROUP BY p.station_name, p.hour, loc.latitude, loc.longitude
""")

# Bounds, centre and frame count of the located panel.
MAP_EXTENT_SQL = with_trips(_PANEL_CTE + _LOCATIONS_CTE + """
, layer AS (SELECT p.*, loc.latitude, loc.longitude FROM panel p JOIN loc ON p.station_name = loc.station_name
            WHERE loc.latitude IS NOT NULL AND loc.longitude IS NOT NULL)
SELECT min(latitude) AS min_lat, max(latitude) AS max_lat, min(longitude) AS min_lng, max(longitude) AS max_lng,
       avg(latitude) AS center_lat, avg(longitude) AS center_lng,
       min(net_bikes) AS min_value, max(net_bikes) AS max_value, count(DISTINCT hour) AS frames
FROM layer
""")

# Observed net bikes of each scenario bucket with marker colour and radius.
NET_FLOW_MARKERS_SQL = with_trips(_PANEL_CTE + _LOCATIONS_CTE + """
, rows AS (SELECT s.scenario_id, p.station_name, loc.latitude, loc.longitude, p.net_bikes
           FROM scenarios s JOIN panel p ON p.year = s.year AND p.month = s.month
                AND p.weekday = s.weekday AND p.hour = s.hour
           JOIN loc ON p.station_name = loc.station_name
           WHERE loc.latitude IS NOT NULL AND loc.longitude IS NOT NULL)
, b AS (SELECT *, min(net_bikes) OVER (PARTITION BY scenario_id) AS lo,
               max(net_bikes) OVER (PARTITION BY scenario_id) AS hi FROM rows)
, u AS (SELECT *, CASE WHEN net_bikes < 0 THEN 0.5 * (net_bikes - lo) / (-lo)
                       WHEN hi = 0 THEN 0.5 ELSE 0.5 + 0.5 * net_bikes / hi END AS u FROM b)
, ci AS (SELECT *, CAST(least(255, floor(256 * u)) AS INTEGER) AS i FROM u)
SELECT scenario_id, station_name, latitude, longitude, net_bikes,
       CASE WHEN i < 128 THEN printf('#%02x%02x%02x', 2 * i, 2 * i, 255)
            ELSE printf('#%02x%02x%02x', 255, 510 - 2 * i, 510 - 2 * i) END AS colour,
       least(10.0, 3.0 + abs(net_bikes)) AS radius
FROM ci
""")

# Parsed station mapping file with a validity flag.
READ_STATION_MAP_SQL = r"""
WITH m AS (
  SELECT trim(station_name, ' ') AS station_name,
         regexp_extract(location, '^\s*(?:\(\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*,\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\)|([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*,\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?))\s*$', ['a', 'b', 'c', 'd']) AS g
  FROM station_map)
, p AS (SELECT station_name, TRY_CAST(coalesce(nullif(g.a, ''), nullif(g.c, '')) AS DOUBLE) AS lat,
               TRY_CAST(coalesce(nullif(g.b, ''), nullif(g.d, '')) AS DOUBLE) AS lng FROM m)
SELECT station_name,
       CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lat END AS latitude,
       CASE WHEN lat IS NOT NULL AND lng IS NOT NULL THEN lng END AS longitude,
       (lat IS NOT NULL AND lng IS NOT NULL) AS valid
FROM p
"""

# Map rows, valid rows and least distance in metres per station of the trips or the mapping file.
STATION_MAP_CHECK_SQL = "WITH t AS (" + BUILD_STATION_LOCATIONS_SQL + "), m AS (" + READ_STATION_MAP_SQL + """)
, c AS (SELECT regexp_replace(trim(station_name, ' '), ' {2,}', ' ', 'g') AS station_name, latitude AS lat,
               longitude AS lng, valid FROM m)
SELECT coalesce(t.station_name, c.station_name) AS station_name, bool_or(t.station_name IS NOT NULL) AS in_trips,
       count(valid) AS map_rows, count(*) FILTER (valid) AS valid_rows,
       min(2 * 6371000 * asin(sqrt(pow(sin(radians(lat - latitude) / 2), 2) + cos(radians(lat))
           * cos(radians(latitude)) * pow(sin(radians(lng - longitude) / 2), 2)))) AS distance_m
FROM t FULL JOIN c ON t.station_name = c.station_name GROUP BY 1
"""

# Ten busiest start stations, ties by name.
TOP_STATIONS_SQL = with_trips("""
SELECT station_name, count, CAST(row_number() OVER (ORDER BY count DESC, station_name) AS INTEGER) AS rank
FROM (SELECT start_station_name AS station_name, count(*) AS count FROM trips
      WHERE start_station_name IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
""")

# Trips starting at one of the ten busiest start stations.
TOP_STATION_TRIPS_SQL = with_trips("""
, top AS (SELECT start_station_name AS s FROM trips WHERE start_station_name IS NOT NULL
          GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10)
SELECT ride_id, start_station_name, started_at, end_station_name, duration_s
FROM trips WHERE start_station_name IN (SELECT s FROM top)
""")

_POPULAR_SQL = """
SELECT month, station_name, count,
       CAST(row_number() OVER (PARTITION BY month ORDER BY count DESC, station_name) AS INTEGER) AS rank
FROM (SELECT CAST(month(started_at) AS INTEGER) AS month, {col} AS station_name, count(*) AS count
      FROM trips WHERE {col} IS NOT NULL GROUP BY 1, 2)
"""

# Start stations ranked within each start month.
POPULAR_START_STATIONS_SQL = with_trips(_POPULAR_SQL.format(col="start_station_name"))

# End stations ranked within each start month.
POPULAR_END_STATIONS_SQL = with_trips(_POPULAR_SQL.format(col="end_station_name"))

# Trips numbered by start time, ties by ride id.
RIDES_IN_ORDER_SQL = with_trips("""
SELECT ride_id, started_at, CAST(row_number() OVER (ORDER BY started_at, ride_id) - 1 AS BIGINT) AS position
FROM trips
""")

# Trip origins on 0.001-degree cells.
HEAT_GRID_SQL = with_trips("""
SELECT CAST(floor(start_lat / 0.001) AS BIGINT) AS cell_lat, CAST(floor(start_lng / 0.001) AS BIGINT) AS cell_lng,
       count(*) AS count
FROM trips WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL GROUP BY 1, 2
""")


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile trip duration per start station (sketch-based)."""
    t = trips(spark, data_dir, ["started_at", "start_station_name", "duration_s"])
    return stations.duration_quantiles(t, (0.5, 0.9))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most travelled station-to-station routes with their trip counts."""
    t = trips(spark, data_dir, ["started_at", "start_station_name", "end_station_name"])
    return stations.top_routes(t, 100)


def approx_destinations_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct end stations reached from each start station."""
    t = trips(spark, data_dir, ["started_at", "start_station_name", "end_station_name"])
    return stations.destinations_per_station(t)


# The 100 most travelled routes by exact count, ranked, ties by names.
APPROX_TOP_ROUTES_SQL = with_trips("""
SELECT src, dst, trips, CAST(row_number() OVER (ORDER BY trips DESC, src, dst) AS INTEGER) AS rank
FROM (SELECT start_station_name AS src, end_station_name AS dst, count(*) AS trips FROM trips
      WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 100
""")

# Exact number of distinct destinations per start station.
APPROX_DESTINATIONS_PER_STATION_SQL = with_trips("""
SELECT start_station_name AS station_name, count(DISTINCT end_station_name) AS destinations
FROM trips WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY 1
""")


def origin_density(spark: SparkSession, data_dir: str, grid: int = 100) -> DataFrame:
    """Joint and marginal kernel density of trip origins per hour, month, weekday and year."""
    from tripflow.operators.density import origin_density as kde

    s = F.col("started_at")
    t = trips(spark, data_dir, ["started_at", "start_lat", "start_lng"]).select(
        "start_lat", "start_lng", F.hour(s).alias("hour"), F.month(s).alias("month"),
        F.weekday(s).alias("weekday"), F.year(s).alias("year"))
    out = None
    for by in ("hour", "month", "weekday", "year"):
        part = kde(t, by, grid=grid).withColumn("by", F.lit(by))
        out = part if out is None else out.unionByName(part)
    return out.select("by", F.col("group").alias("value"), "kind", "lat", "lng", "density")


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net bikes per station and clock hour, in one batch."""
    return flows.station_hourly_flow(trips(spark, data_dir, _FLOW)).select(
        "station_name", "hour_start", "departures", "arrivals", "net_bikes")


# Departures by start hour and arrivals by end hour per station (clock hours).
STATION_HOURLY_FLOW_SQL = with_trips("""
, d AS (SELECT start_station_name AS station_name, date_trunc('hour', started_at) AS hour_start, count(*) AS c
        FROM trips WHERE start_station_name IS NOT NULL GROUP BY ALL)
, a AS (SELECT end_station_name AS station_name, date_trunc('hour', ended_at) AS hour_start, count(*) AS c
        FROM trips WHERE end_station_name IS NOT NULL AND ended_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(d.station_name, a.station_name) AS station_name, coalesce(d.hour_start, a.hour_start) AS hour_start,
       coalesce(d.c, 0) AS departures, coalesce(a.c, 0) AS arrivals, coalesce(a.c, 0) - coalesce(d.c, 0) AS net_bikes
FROM d FULL OUTER JOIN a ON d.station_name = a.station_name AND d.hour_start = a.hour_start
""")
