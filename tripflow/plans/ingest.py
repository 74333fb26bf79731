"""Jobs over the raw feed: the clean trips table and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import ingest as ops
from tripflow.operators import stations
from tripflow.plans.common import raw_rides, trips
from tripflow.plans.reference_sql import TRIPS_SQL, with_trips
from tripflow.session import scratch_path
from tripflow.sources.rides import read_trip_csvs
from tripflow.sources.tables import merge_latest_versions


def ingest_rides(spark: SparkSession, data_dir: str, trips_path: str | None = None,
                 quarantine_path: str | None = None) -> DataFrame:
    """Ingest the feed into a stored trips table keyed by ``ride_id``; returns the table as stored.

    It holds the latest valid version of each ride, without a date cut. Rows
    already stored are merged with the feed by ``published_at``: a later version
    replaces the stored one, and rerunning on the same input leaves the table
    unchanged. Records whose ``started_at`` does not parse are written to the
    quarantine. Both paths default to new folders below the checkpoint folder.
    """
    return merge_latest_versions(spark, raw_rides(spark, data_dir), trips_path or scratch_path(spark, "trips"),
                                 quarantine_path or scratch_path(spark, "quarantined-rides"))


def load_trip_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """The clean trips of a folder of CSV files, whose columns may stand in any order."""
    return ops.ingest_rides(read_trip_csvs(spark, folder, pattern))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of data problem found while ingesting."""
    return ops.quality_report(raw_rides(spark, data_dir))


def ride_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides delivered in several versions, with what the latest changed."""
    return ops.ride_corrections(raw_rides(spark, data_dir))


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, late records and worst delay per start date of the raw feed."""
    return ops.feed_latency(raw_rides(spark, data_dir))


def station_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station codes with several names and names with several codes."""
    t = trips(spark, data_dir, ["start_station_id", "start_station_name",
                                "end_station_id", "end_station_name"])
    return stations.station_id_conflicts(t)


INGEST_RIDES_SQL = "WITH " + TRIPS_SQL.strip() + "\nSELECT * FROM trips_all"

# Counts of each data problem of the feed, in report order.
INGEST_QUALITY_REPORT_SQL = r"""
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s_ts,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e_ts
  FROM rides),
cur AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY published_at DESC) = 1),
trips AS (SELECT *, date_diff('microsecond', s_ts, e_ts) / 1e6 AS d FROM cur
          WHERE s_ts IS NOT NULL AND s_ts < TIMESTAMP '2024-05-01 00:00:00'),
counts AS (
  SELECT 1 AS k, 'raw_rows' AS issue, (SELECT count(*) FROM rides) AS rows
  UNION ALL SELECT 2, 'exact_repeats', (SELECT count(*) FROM rides) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rides))
  UNION ALL SELECT 3, 'superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM rides)) - (SELECT count(DISTINCT ride_id) FROM rides)
  UNION ALL SELECT 4, 'bad_started_at', (SELECT count(*) FROM cur WHERE s_ts IS NULL)
  UNION ALL SELECT 5, 'bad_ended_at', (SELECT count(*) FROM cur WHERE ended_at IS NOT NULL AND e_ts IS NULL)
  UNION ALL SELECT 6, 'missing_end', (SELECT count(*) FROM trips WHERE e_ts IS NULL)
  UNION ALL SELECT 7, 'negative_duration', (SELECT count(*) FROM trips WHERE d < 0)
  UNION ALL SELECT 8, 'over_one_day', (SELECT count(*) FROM trips WHERE d > 86400)
  UNION ALL SELECT 9, 'null_start_station', (SELECT count(*) FROM trips WHERE start_station_name IS NULL)
  UNION ALL SELECT 10, 'null_end_station', (SELECT count(*) FROM trips WHERE end_station_name IS NULL)
  UNION ALL SELECT 11, 'after_cutoff', (SELECT count(*) FROM cur WHERE s_ts >= TIMESTAMP '2024-05-01 00:00:00'))
SELECT issue, CAST(rows AS BIGINT) AS rows FROM counts ORDER BY k
"""

# Rides with two or more versions; whether the latest changed the start or end.
RIDE_CORRECTIONS_SQL = r"""
WITH v AS (SELECT DISTINCT ride_id, published_at, started_at, start_station_name, start_lat, start_lng,
                  ended_at, end_station_name, end_lat, end_lng FROM rides),
r AS (SELECT ride_id, count(DISTINCT published_at) AS versions,
             min(published_at) AS first_published, max(published_at) AS last_published
      FROM v GROUP BY ride_id HAVING count(DISTINCT published_at) >= 2),
f AS (SELECT v.* FROM v JOIN r ON v.ride_id = r.ride_id AND v.published_at = r.first_published),
l AS (SELECT v.* FROM v JOIN r ON v.ride_id = r.ride_id AND v.published_at = r.last_published)
SELECT r.ride_id, CAST(r.versions AS BIGINT) AS versions, r.first_published, r.last_published,
  (f.ended_at IS DISTINCT FROM l.ended_at OR f.end_station_name IS DISTINCT FROM l.end_station_name
   OR f.end_lat IS DISTINCT FROM l.end_lat OR f.end_lng IS DISTINCT FROM l.end_lng) AS end_changed,
  (f.started_at IS DISTINCT FROM l.started_at OR f.start_station_name IS DISTINCT FROM l.start_station_name
   OR f.start_lat IS DISTINCT FROM l.start_lat OR f.start_lng IS DISTINCT FROM l.start_lng) AS start_changed
FROM r JOIN f ON r.ride_id = f.ride_id JOIN l ON r.ride_id = l.ride_id
"""

# Raw records per start date, those over an hour late, and the worst delay.
FEED_LATENCY_SQL = r"""
WITH p AS (
  SELECT
    CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(replace(started_at, 'T', ' ') AS TIMESTAMP) END AS s,
    CASE WHEN regexp_full_match(ended_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(replace(ended_at, 'T', ' ') AS TIMESTAMP) END AS e,
    published_at
  FROM rides),
d AS (SELECT s, date_diff('microsecond', coalesce(e, s), published_at) / 1e6 AS delay FROM p WHERE s IS NOT NULL)
SELECT CAST(s AS DATE) AS date, count(*) AS records,
       count(*) FILTER (WHERE delay > 3600) AS late_records, max(delay) AS max_delay_s
FROM d GROUP BY 1
"""

# Station codes with several names and names with several codes, with trip-end counts.
STATION_ID_CONFLICTS_SQL = with_trips(r"""
, pairs AS (
  SELECT station_id, station_name, count(*) AS trips FROM (
    SELECT start_station_id AS station_id, start_station_name AS station_name FROM trips
    UNION ALL SELECT end_station_id, end_station_name FROM trips)
  WHERE station_id IS NOT NULL AND station_name IS NOT NULL GROUP BY 1, 2)
SELECT station_id, station_name, trips FROM pairs
WHERE station_id IN (SELECT station_id FROM pairs GROUP BY 1 HAVING count(*) > 1)
   OR station_name IN (SELECT station_name FROM pairs GROUP BY 1 HAVING count(*) > 1)
""")
