"""Every job with an exact answer matches its reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duckdb_over
from tripflow.plans import demand, graph, ingest, requests, stations

JOBS = [
    (ingest.ingest_rides, ingest.INGEST_RIDES_SQL),
    (ingest.ingest_quality_report, ingest.INGEST_QUALITY_REPORT_SQL),
    (ingest.ride_corrections, ingest.RIDE_CORRECTIONS_SQL),
    (ingest.feed_latency, ingest.FEED_LATENCY_SQL),
    (ingest.station_id_conflicts, ingest.STATION_ID_CONFLICTS_SQL),
    (demand.hourly_demand, demand.HOURLY_DEMAND_SQL),
    (demand.peak_demand, demand.PEAK_DEMAND_SQL),
    (demand.weekday_demand, demand.WEEKDAY_DEMAND_SQL),
    (demand.monthly_demand, demand.MONTHLY_DEMAND_SQL),
    (demand.duration_by_month, demand.DURATION_BY_MONTH_SQL),
    (demand.duration_by_weekday, demand.DURATION_BY_WEEKDAY_SQL),
    (demand.station_peak_demand, demand.STATION_PEAK_DEMAND_SQL),
    (demand.member_type_profile, demand.MEMBER_TYPE_PROFILE_SQL),
    (demand.demand_lags, demand.DEMAND_LAGS_SQL),
    (demand.peak_demand_split, demand.PEAK_DEMAND_SPLIT_SQL),
    (demand.peak_demand_folds, demand.PEAK_DEMAND_FOLDS_SQL),
    (demand.seasonal_decompose, demand.SEASONAL_DECOMPOSE_SQL),
    (demand.seasonality_report, demand.SEASONALITY_REPORT_SQL),
    (demand.seasonal_profile, demand.SEASONAL_PROFILE_SQL),
    (stations.station_outflow, stations.STATION_OUTFLOW_SQL),
    (stations.station_inflow, stations.STATION_INFLOW_SQL),
    (stations.station_net_flow, stations.STATION_NET_FLOW_SQL),
    (stations.station_daily_net_flow, stations.STATION_DAILY_NET_FLOW_SQL),
    (stations.station_rebalancing_gap, stations.STATION_REBALANCING_GAP_SQL),
    (stations.station_stock_need, stations.STATION_STOCK_NEED_SQL),
    (stations.stationless_trip_ends, stations.STATIONLESS_TRIP_ENDS_SQL),
    (stations.station_endpoints, stations.STATION_ENDPOINTS_SQL),
    (stations.build_station_locations, stations.BUILD_STATION_LOCATIONS_SQL),
    (stations.station_at_location, stations.STATION_AT_LOCATION_SQL),
    (stations.net_flow_profile, stations.NET_FLOW_PROFILE_SQL),
    (stations.map_extent, stations.MAP_EXTENT_SQL),
    (stations.net_flow_markers, stations.NET_FLOW_MARKERS_SQL),
    (stations.read_station_map, stations.READ_STATION_MAP_SQL),
    (stations.station_map_check, stations.STATION_MAP_CHECK_SQL),
    (stations.top_stations, stations.TOP_STATIONS_SQL),
    (stations.top_station_trips, stations.TOP_STATION_TRIPS_SQL),
    (stations.popular_start_stations, stations.POPULAR_START_STATIONS_SQL),
    (stations.popular_end_stations, stations.POPULAR_END_STATIONS_SQL),
    (stations.rides_in_order, stations.RIDES_IN_ORDER_SQL),
    (stations.heat_grid, stations.HEAT_GRID_SQL),
    (stations.station_hourly_flow, stations.STATION_HOURLY_FLOW_SQL),
    (stations.approx_top_routes, stations.APPROX_TOP_ROUTES_SQL),
    (stations.approx_destinations_per_station, stations.APPROX_DESTINATIONS_PER_STATION_SQL),
    (graph.od_edges, graph.OD_EDGES_SQL),
    (graph.hourly_vertices, graph.HOURLY_VERTICES_SQL),
    (graph.hourly_degrees, graph.HOURLY_DEGREES_SQL),
    (graph.full_day_station_degrees, graph.FULL_DAY_STATION_DEGREES_SQL),
    (requests.validate_demand_requests, requests.VALIDATE_DEMAND_REQUESTS_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, job, sql, which):
    folder = small_dir if which == "small" else odd_dir
    got = job(spark, folder).toPandas()
    want = duckdb_over(folder).execute(sql).fetchdf()
    assert_same(got, want)
