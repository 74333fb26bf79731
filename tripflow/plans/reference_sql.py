"""DuckDB SQL that states what the ingest returns, for tests of the Spark jobs.

The tables of a data folder are registered as DuckDB views under their own
names (``rides``, ``station_map``, ``scenarios``, ``demand_requests``). Each
job module keeps the SQL of its own results beside its code and builds it on
the trips defined here.
"""

# Trips table: latest version per ride, ISO-8601 times parsed, names cleaned.
TRIPS_SQL = r"""
trips_all AS (
  SELECT ride_id, rideable_type, s_ts AS started_at, e_ts AS ended_at,
    regexp_replace(trim(start_station_name, ' '), ' {2,}', ' ', 'g') AS start_station_name,
    start_station_id,
    regexp_replace(trim(end_station_name, ' '), ' {2,}', ' ', 'g') AS end_station_name,
    end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, published_at,
    date_diff('microsecond', s_ts, e_ts) / 1e6 AS duration_s
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
           THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts,
      CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
           THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts
    FROM rides
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY published_at DESC) = 1)
  WHERE s_ts IS NOT NULL),
trips AS (
  SELECT * FROM trips_all WHERE started_at < TIMESTAMP '2024-05-01 00:00:00')
"""

# Prefix for a query over the trips before the cutoff: WITH <trips>, ...
WITH_TRIPS_SQL = "WITH " + TRIPS_SQL.strip()


def with_trips(body: str) -> str:
    """``WITH`` the trips CTEs, then more CTEs or a final query (``body``).

    ``body`` starts with ``, name AS (...)`` for further CTEs or with
    ``SELECT`` for the final query.
    """
    body = body.strip()
    sep = "\n" if body.startswith(",") else "\n"
    return WITH_TRIPS_SQL + sep + body
