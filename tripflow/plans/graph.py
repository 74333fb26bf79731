"""Graph jobs: hourly flow graphs and their vertex measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import flows, graph, stations
from tripflow.plans.common import trips
from tripflow.plans.reference_sql import with_trips
from tripflow.session import checkpoint_dir

_EDGE_COLUMNS = ["started_at", "start_station_name", "end_station_name"]


def od_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-to-station edges per start hour with mean trips per active day."""
    return graph.od_edges(trips(spark, data_dir, _EDGE_COLUMNS))


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edges, written once to the checkpoint folder for the iterative measures."""
    checkpoint_dir(spark)
    return od_edges(spark, data_dir).checkpoint(eager=True)


def hourly_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex set of each hourly graph."""
    return graph.hourly_vertices(od_edges(spark, data_dir))


def hourly_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In- and out-degree of every station in each hourly graph."""
    return graph.degrees(od_edges(spark, data_dir))


def full_day_station_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees per hour of the stations present in all 24 hourly graphs."""
    return graph.full_day_degrees(od_edges(spark, data_dir))


def hourly_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every station in each hourly graph."""
    return graph.pagerank(_edges(spark, data_dir))


def hourly_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised betweenness of every station in each hourly graph."""
    return graph.betweenness(_edges(spark, data_dir))


def hourly_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy-modularity community of every station in each hourly graph."""
    return graph.communities(_edges(spark, data_dir))


def hourly_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five measures per station and hour."""
    return graph.node_features(_edges(spark, data_dir))


def station_graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph measures of the stations present in all 24 hourly graphs."""
    return graph.require_all_hours(hourly_node_features(spark, data_dir))


def graph_feature_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station panel with the five hourly graph measures and their 23 row lags.

    The feed is ingested once; the panel and the hourly graphs share the
    checkpointed trips.
    """
    checkpoint_dir(spark)
    t = trips(spark, data_dir, ["started_at", "ended_at", "start_station_name", "end_station_name"])
    t = t.checkpoint(eager=True)
    edges = graph.od_edges(t).checkpoint(eager=True)
    return graph.graph_feature_lags(flows.station_net_flow(t), graph.require_all_hours(graph.node_features(edges)))


def station_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-station hourly training table: flows, coordinates, graph measures and lags.

    130 columns: the five panel keys, three flows, two coordinates, five graph
    measures and their 115 lags.

    The feed is ingested once (one shuffle by ride) and the pruned trips are
    checkpointed; the panel, the station locations and the hourly graphs are
    all derived from that table.
    """
    checkpoint_dir(spark)
    t = trips(spark, data_dir, ["ride_id", "started_at", "ended_at", "start_station_name",
                                "start_lat", "start_lng", "end_station_name", "end_lat", "end_lng"])
    t = t.checkpoint(eager=True)
    panel = flows.station_net_flow(t)
    located = flows.attach_locations(panel, stations.station_locations(t)).withColumnsRenamed(
        {"latitude": "latitudes", "longitude": "longitudes"})
    edges = graph.od_edges(t).checkpoint(eager=True)
    return graph.graph_feature_lags(located, graph.require_all_hours(graph.node_features(edges)))


_EDGES_CTE = """
, daily AS (SELECT CAST(started_at AS DATE) AS d, CAST(hour(started_at) AS INTEGER) AS hour,
                   start_station_name AS src, end_station_name AS dst, count(*) AS n
            FROM trips WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL GROUP BY ALL)
, edges AS (SELECT hour, src, dst, avg(n) AS count, count(*) AS days FROM daily GROUP BY ALL)
"""

# Mean trips per active day per (hour, src, dst).
OD_EDGES_SQL = with_trips(_EDGES_CTE + "SELECT hour, src, dst, count, days FROM edges")

# Stations on at least one edge of each hour.
HOURLY_VERTICES_SQL = with_trips(_EDGES_CTE + """
SELECT DISTINCT hour, station_name FROM (SELECT hour, src AS station_name FROM edges
                                         UNION ALL SELECT hour, dst FROM edges)
""")

_DEGREES_CTE = _EDGES_CTE + """
, deg AS (
  SELECT hour, station_name, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
  FROM (SELECT hour, src AS station_name, 0 AS i, 1 AS o FROM edges
        UNION ALL SELECT hour, dst, 1, 0 FROM edges) GROUP BY ALL)
"""

# Distinct predecessors and successors per (hour, station).
HOURLY_DEGREES_SQL = with_trips(_DEGREES_CTE + "SELECT * FROM deg")

# Degrees of stations that are vertices in all 24 hours.
FULL_DAY_STATION_DEGREES_SQL = with_trips(_DEGREES_CTE + """
SELECT station_name, hour, in_degree, out_degree FROM deg
WHERE station_name IN (SELECT station_name FROM deg GROUP BY 1 HAVING count(DISTINCT hour) = 24)
""")
