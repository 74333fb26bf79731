"""Streaming jobs over the ride feed: trips table, station flows and hourly demand.

Every job reads raw ride records as a stream, keeps each ride's versions in
the state store, turns every micro-batch into per-ride version changes
(:mod:`tripflow.streaming.changes`) and adds them to its output table with an
exactly-once sink (:mod:`tripflow.streaming.sinks`). The ``read_`` functions
combine these changes to the current table. Progress and state live in the
query's checkpoint location, so a stopped job resumes where it stopped. The
tables equal the batch computations over the whole feed, whatever the batch
cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import CUTOFF
from tripflow.functions.text import clean_station_name
from tripflow.functions.times import hour_start, parse_iso_timestamp, timestamp_literal
from tripflow.operators.ingest import latest_versions, parse_current_versions
from tripflow.sources.rides import RAW_RIDES_SCHEMA
from tripflow.streaming.changes import changes_from_versions, current_versions, ride_versions, unparsed_records
from tripflow.streaming.sinks import appending_sink, read_changes

#: The state has a row per ride, so it is kept on disk unless the session names another store.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def ride_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw ride records arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(RAW_RIDES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _is_trip(started: Column, cutoff: str) -> Column:
    return started.isNotNull() & (started < timestamp_literal(cutoff))


def _trip_ends(side: str, trips: int, cutoff: str) -> Column:
    """The departure and the arrival of one side of a change, counted ``trips`` times (1 or -1)."""
    started, ended = (parse_iso_timestamp(F.col(f"{side}_{c}_at")) for c in ("started", "ended"))

    def end(station: str, time: Column, departures: int, arrivals: int) -> Column:
        return F.struct(clean_station_name(F.col(f"{side}_{station}_station_name")).alias("station_name"), hour_start(time).alias("hour_start"),
                        F.lit(departures).cast("bigint").alias("departures"), F.lit(arrivals).cast("bigint").alias("arrivals"))

    return F.when(_is_trip(started, cutoff), F.array(end("start", started, trips, 0), end("end", ended, 0, trips))).otherwise(F.array())


def station_flow_changes(changes: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """What a batch adds to the departures and arrivals per station and hour; corrected trips move."""
    ends = changes.select(F.inline(F.concat(_trip_ends("old", -1, cutoff), _trip_ends("new", 1, cutoff))))
    return combine_station_flow(ends.where(F.col("station_name").isNotNull() & F.col("hour_start").isNotNull()))


def combine_station_flow(changes: DataFrame) -> DataFrame:
    """Sum changes per station and hour."""
    return (changes.groupBy("station_name", "hour_start").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
            .where((F.col("departures") != 0) | (F.col("arrivals") != 0)))


def hourly_demand_changes(changes: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """What a batch adds to the trips per clock hour; corrected trips move."""
    def start(side: str, trips: int) -> Column:
        started = parse_iso_timestamp(F.col(f"{side}_started_at"))
        return F.when(_is_trip(started, cutoff), F.struct(hour_start(started).alias("hour_start"), F.lit(trips).cast("bigint").alias("trips")))

    return combine_hourly_demand(changes.select(F.inline(F.array_compact(F.array(start("old", -1), start("new", 1))))))


def combine_hourly_demand(changes: DataFrame) -> DataFrame:
    """Sum changes per clock hour."""
    return changes.groupBy("hour_start").agg(F.sum("trips").alias("trips")).where(F.col("trips") != 0)


def read_trips(spark: SparkSession, path: str) -> DataFrame | None:
    """The current trips table: one row per ride whose latest version is valid. ``None`` before the first batch."""
    versions = read_changes(spark, path)
    return None if versions is None else parse_current_versions(latest_versions(versions))


def read_station_flow(spark: SparkSession, path: str) -> DataFrame | None:
    """Current departures, arrivals and net bikes per station and clock hour. ``None`` before the first batch."""
    changes = read_changes(spark, path)
    return None if changes is None else combine_station_flow(changes).withColumn("net_bikes", F.col("arrivals") - F.col("departures"))


def read_hourly_demand(spark: SparkSession, path: str) -> DataFrame | None:
    """Current trips per clock hour of start. ``None`` before the first batch."""
    changes = read_changes(spark, path)
    return None if changes is None else combine_hourly_demand(changes)


def start(records: DataFrame, tables: Mapping[str, Callable[[DataFrame], DataFrame]], checkpoint_location: str,
          columns: Sequence[str] | None = None, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream over ``records`` that adds to each path what its function makes of the touched rides' versions.

    The versions have the raw ``columns``, by default all.
    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs with a ``processing_time`` trigger until stopped.
    """
    versions = ride_versions(records, columns) if columns else ride_versions(records)
    writer = (versions.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_location).foreachBatch(appending_sink(tables)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    conf = records.sparkSession.conf
    if conf.get(STATE_STORE, None):
        return writer.start()
    # A query keeps the settings it was started with.
    conf.set(STATE_STORE, ON_DISK)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE)


def start_trips_ingest(records: DataFrame, trips_path: str, checkpoint_location: str, quarantine_path: str | None = None,
                       **trigger) -> StreamingQuery:
    """Keep the trips table current (:func:`read_trips`).

    Records whose ``started_at`` does not parse are set aside below
    ``quarantine_path``, by default ``quarantine`` in ``trips_path``; read them with
    :func:`tripflow.streaming.sinks.read_changes`.
    """
    tables = {trips_path: lambda versions: current_versions(changes_from_versions(versions)),
              quarantine_path or f"{trips_path.rstrip('/')}/quarantine": unparsed_records}
    return start(records, tables, checkpoint_location, **trigger)


def start_station_flow(records: DataFrame, output_path: str, checkpoint_location: str,
                       cutoff: str = CUTOFF, **trigger) -> StreamingQuery:
    """Keep departures and arrivals per station and clock hour current (:func:`read_station_flow`)."""
    tables = {output_path: lambda versions: station_flow_changes(changes_from_versions(versions), cutoff)}
    columns = ["started_at", "ended_at", "start_station_name", "end_station_name"]
    return start(records, tables, checkpoint_location, columns, **trigger)


def start_hourly_demand(records: DataFrame, output_path: str, checkpoint_location: str,
                        cutoff: str = CUTOFF, **trigger) -> StreamingQuery:
    """Keep trips per clock hour of start current (:func:`read_hourly_demand`)."""
    tables = {output_path: lambda versions: hourly_demand_changes(changes_from_versions(versions), cutoff)}
    return start(records, tables, checkpoint_location, ["started_at"], **trigger)
