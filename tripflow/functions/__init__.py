"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside whole-stage code generation."""

from tripflow.functions.colour import marker_colour, marker_radius
from tripflow.functions.metrics import error_metrics
from tripflow.functions.text import clean_station_name, format_location, parse_location
from tripflow.functions.times import (
    ISO_TIMESTAMP_PATTERN,
    calendar_parts,
    hour_start,
    parse_iso_timestamp,
    seconds_between,
    timestamp_literal,
)

__all__ = [
    "ISO_TIMESTAMP_PATTERN",
    "calendar_parts",
    "clean_station_name",
    "error_metrics",
    "format_location",
    "hour_start",
    "marker_colour",
    "marker_radius",
    "parse_iso_timestamp",
    "parse_location",
    "seconds_between",
    "timestamp_literal",
]
