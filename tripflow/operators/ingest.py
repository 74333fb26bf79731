"""Ingest of the raw ride feed into a clean trips table.

A ride can be delivered several times: exact repeats (identical records) and
corrections (the same ``ride_id`` with a later ``published_at``). The current
version of a ride is its record with the latest ``published_at``. A current
version is valid when its ``started_at`` parses; valid rides form the trips
table and invalid ones go to the quarantine.

Finding the latest version is one hash-partitioned aggregation on
``ride_id``. It is written as ``max(struct(published_at, ...))`` so Spark
combines versions map-side before the shuffle (a hot ``ride_id`` with many
copies costs one row per map task, not one task), and the result is
deterministic even for exact repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow import CUTOFF
from tripflow.functions.text import clean_station_name
from tripflow.functions.times import parse_iso_timestamp, seconds_between, timestamp_literal

TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "published_at",
    "duration_s",
]
"""Columns of the trips table, in order."""

_RAW_NEEDS = {
    "duration_s": ("started_at", "ended_at"),
}


def _raw_columns(columns: Sequence[str]) -> list[str]:
    need: list[str] = ["started_at"]
    for c in columns:
        for r in _RAW_NEEDS.get(c, (c,)):
            if r not in need and r not in ("ride_id", "published_at"):
                need.append(r)
    return need


def latest_versions(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``ride_id``: its record with the latest ``published_at``.

    ``columns`` limits the raw columns carried through the shuffle; the scan
    then reads only those (plus ``ride_id`` and ``published_at``).
    """
    carry = [c for c in (columns or [c for c in raw.columns]) if c not in ("ride_id", "published_at")]
    return (raw.groupBy("ride_id")
            .agg(F.max(F.struct("published_at", *carry)).alias("_v"))
            .select("ride_id", "_v.*"))


def _parsed_columns(columns: Sequence[str]) -> dict[str, Column]:
    out: dict[str, Column] = {}
    for c in columns:
        if c in ("started_at", "ended_at"):
            out[c] = parse_iso_timestamp(F.col(c))
        elif c in ("start_station_name", "end_station_name"):
            out[c] = clean_station_name(F.col(c))
        elif c == "duration_s":
            out[c] = seconds_between(parse_iso_timestamp("started_at"), parse_iso_timestamp("ended_at"))
        else:
            out[c] = F.col(c)
    return out


def ingest_rides(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The trips table: one row per ride whose current version is valid.

    Times are parsed as ISO-8601 wall-clock times (a bad or null ``ended_at``
    becomes null), station names are trimmed with inner space runs collapsed,
    and ``duration_s`` is ``ended_at - started_at`` in seconds (negatives kept,
    null without an end). No date cut is applied here.

    ``columns`` selects output columns (default: all of :data:`TRIP_COLUMNS`);
    asking only for what a query needs keeps the scan and the shuffle narrow.
    """
    columns = list(columns or TRIP_COLUMNS)
    unknown = [c for c in columns if c not in TRIP_COLUMNS]
    if unknown:
        raise ValueError(f"unknown trip columns: {unknown}")
    current = latest_versions(raw, _raw_columns(columns))
    return parse_current_versions(current, columns)


def parse_current_versions(current: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn current raw versions (one per ride) into trips: parse, clean, keep valid ones."""
    columns = list(columns or TRIP_COLUMNS)
    exprs = _parsed_columns(columns)
    valid = parse_iso_timestamp("started_at").isNotNull()
    return current.where(valid).select(*[exprs[c].alias(c) for c in columns])


def before_cutoff(trips: DataFrame, cutoff: str = CUTOFF, column: str = "started_at") -> DataFrame:
    """Keep trips that start strictly before the cutoff (a wall-clock time)."""
    return trips.where(F.col(column) < timestamp_literal(cutoff))


def trips_before_cutoff(raw: DataFrame, columns: Sequence[str] | None = None,
                        cutoff: str = CUTOFF) -> DataFrame:
    """Ingest and cut in one step: the trips every analysis starts from."""
    cols = list(columns or TRIP_COLUMNS)
    extra = [] if "started_at" in cols else ["started_at"]
    out = before_cutoff(ingest_rides(raw, cols + extra), cutoff)
    return out.drop(*extra) if extra else out


def quarantined_records(raw: DataFrame) -> DataFrame:
    """Raw records whose ``started_at`` does not parse, with a ``reason``.

    ``is_current`` marks the records that are the current version of their
    ride, which is why that ride is missing from the trips table.
    """
    latest = raw.groupBy("ride_id").agg(F.max("published_at").alias("_latest"))
    bad = raw.where(parse_iso_timestamp("started_at").isNull())
    return (bad.join(latest, "ride_id", "left")
            .select(*raw.columns, F.lit("bad_started_at").alias("reason"),
                    (F.col("published_at") == F.col("_latest")).alias("is_current")))


def ride_corrections(raw: DataFrame) -> DataFrame:
    """Rides delivered in more than one version and what the latest changed.

    A version is a distinct ``published_at`` of a ride; exact repeats are one
    version. ``end_changed`` compares ended_at text, end station name and end
    coordinates of the latest version with the earliest; ``start_changed`` the
    same for the start. Nulls compare equal to nulls.
    """
    start_cols = ["started_at", "start_station_name", "start_lat", "start_lng"]
    end_cols = ["ended_at", "end_station_name", "end_lat", "end_lng"]
    both = start_cols + end_cols
    agg = (raw.groupBy("ride_id").agg(
        F.count_distinct("published_at").alias("versions"),
        F.min(F.struct("published_at", *both)).alias("_first"),
        F.max(F.struct("published_at", *both)).alias("_last"))
        .where(F.col("versions") >= 2))

    def changed(cols: list[str]) -> Column:
        diffs = [~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")) for c in cols]
        out = diffs[0]
        for d in diffs[1:]:
            out = out | d
        return out

    return agg.select(
        "ride_id", "versions",
        F.col("_first.published_at").alias("first_published"),
        F.col("_last.published_at").alias("last_published"),
        changed(end_cols).alias("end_changed"),
        changed(start_cols).alias("start_changed"))


def feed_latency(raw: DataFrame) -> DataFrame:
    """Per start date: raw records, records over an hour late, and the worst delay.

    Every raw record whose ``started_at`` parses counts, repeats and older
    versions included. The delay is ``published_at`` minus ``ended_at`` (or
    minus ``started_at`` when the end is missing or does not parse).
    """
    started = parse_iso_timestamp("started_at")
    ended = parse_iso_timestamp("ended_at")
    delay = seconds_between(F.coalesce(ended, started), F.col("published_at"))
    return (raw.select(started.alias("_s"), delay.alias("_delay"))
            .where(F.col("_s").isNotNull())
            .groupBy(F.to_date("_s").alias("date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("_delay") > 3600, True)).alias("late_records"),
                 F.max("_delay").alias("max_delay_s")))


QUALITY_ISSUES = [
    "raw_rows", "exact_repeats", "superseded", "bad_started_at", "bad_ended_at",
    "missing_end", "negative_duration", "over_one_day", "null_start_station",
    "null_end_station", "after_cutoff",
]
"""The kinds of data problem the quality report counts, in report order."""


def quality_report(raw: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Count data problems of the feed, one row per kind (0 when none).

    Counts are over the raw rows (``raw_rows``, ``exact_repeats``,
    ``superseded``), over current versions (``bad_started_at``,
    ``bad_ended_at``), over trips before the cutoff (``missing_end``,
    ``negative_duration``, ``over_one_day``, ``null_start_station``,
    ``null_end_station``) and over trips from the cutoff on (``after_cutoff``).

    Records equal in ``ride_id`` and ``published_at`` are copies, so distinct
    records are distinct ``(ride_id, published_at)`` pairs and one
    aggregation by ``ride_id`` gives rows, versions and the latest version.
    """
    per_ride = (raw.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("published_at").alias("_distinct"),
        F.max(F.struct("published_at", "started_at", "ended_at",
                       "start_station_name", "end_station_name")).alias("_v")))
    s = parse_iso_timestamp("_v.started_at")
    e = parse_iso_timestamp("_v.ended_at")
    dur = seconds_between(s, e)
    cut = timestamp_literal(cutoff)
    is_trip = s.isNotNull() & (s < cut)

    def n(cond: Column) -> Column:
        return F.count(F.when(cond, True))

    totals = per_ride.agg(
        F.sum("_rows").alias("raw_rows"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        (F.sum("_distinct") - F.count(F.lit(1))).alias("superseded"),
        n(s.isNull()).alias("bad_started_at"),
        n(F.col("_v.ended_at").isNotNull() & e.isNull()).alias("bad_ended_at"),
        n(is_trip & e.isNull()).alias("missing_end"),
        n(is_trip & (dur < 0)).alias("negative_duration"),
        n(is_trip & (dur > 86400)).alias("over_one_day"),
        n(is_trip & F.col("_v.start_station_name").isNull()).alias("null_start_station"),
        n(is_trip & F.col("_v.end_station_name").isNull()).alias("null_end_station"),
        n(s.isNotNull() & (s >= cut)).alias("after_cutoff"),
    )
    stack = ", ".join(f"'{k}', CAST(coalesce({k}, 0) AS BIGINT)" for k in QUALITY_ISSUES)
    return totals.selectExpr(f"stack({len(QUALITY_ISSUES)}, {stack}) AS (issue, rows)")
