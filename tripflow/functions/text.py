"""Station names and coordinate text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A location such as "(40.712345, -74.001234)": two decimals separated by one
# comma, optionally inside one pair of parentheses, with free white space.
_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
LOCATION_PATTERN = (r"^\s*(?:\(\s*(" + _NUMBER + r")\s*,\s*(" + _NUMBER + r")\s*\)|(" + _NUMBER
                    + r")\s*,\s*(" + _NUMBER + r"))\s*$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_station_name(name: Column | str) -> Column:
    """Trim a station name and collapse runs of inner spaces to one space.

    Case and accents are kept, and null stays null, so names compare exactly
    after cleaning.
    """
    return F.regexp_replace(F.btrim(_col(name)), " {2,}", " ")


def format_location(lat: Column | str, lng: Column | str) -> Column:
    """The mapping-file text ``(lat, lng)``; null when a coordinate is missing.

    Each number is written as the shortest decimal that reads back as the same
    double, which is what casting a double to text gives for coordinates.
    """
    la, ln = _col(lat), _col(lng)
    return F.when(la.isNotNull() & ln.isNotNull(),
                  F.concat(F.lit("("), la.cast("string"), F.lit(", "), ln.cast("string"), F.lit(")")))


def parse_location(text: Column | str) -> tuple[Column, Column]:
    """Parse location text into (latitude, longitude) doubles.

    Both are null unless the text has the accepted form and both numbers are
    finite; ``nan`` and ``inf`` do not match the number pattern.
    """
    t = _col(text)
    lat = F.coalesce(F.nullif(F.regexp_extract(t, LOCATION_PATTERN, 1), F.lit("")),
                     F.nullif(F.regexp_extract(t, LOCATION_PATTERN, 3), F.lit("")))
    lng = F.coalesce(F.nullif(F.regexp_extract(t, LOCATION_PATTERN, 2), F.lit("")),
                     F.nullif(F.regexp_extract(t, LOCATION_PATTERN, 4), F.lit("")))
    ok = t.rlike(LOCATION_PATTERN)
    return (F.when(ok, lat.try_cast("double")), F.when(ok, lng.try_cast("double")))
