"""The station mapping file: one ``station_name, location`` row per station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.text import parse_location

STATION_MAP_SCHEMA = T.StructType([
    T.StructField("station_name", T.StringType()),
    T.StructField("location", T.StringType()),
])


def read_station_map_file(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read a mapping file written as CSV (with a header) or Parquet."""
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "csv")
    if fmt == "csv":
        return spark.read.csv(path, header=True, schema=STATION_MAP_SCHEMA)
    return spark.read.parquet(path).select("station_name", "location")


def parse_station_map(mapping: DataFrame) -> DataFrame:
    """Parse location text into ``latitude`` and ``longitude``.

    One row per input row; repeated names stay repeated. ``valid`` is false
    when the location is null, has another form (a semicolon, a missing
    number) or holds a non-finite number; both coordinates are then null.
    Names are trimmed; case and accents are kept.
    """
    lat, lng = parse_location(F.col("location"))
    parsed = mapping.select(F.btrim("station_name").alias("station_name"),
                            lat.alias("latitude"), lng.alias("longitude"))
    ok = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
          & ~F.isnan("latitude") & ~F.isnan("longitude")
          & (F.abs("latitude") < float("inf")) & (F.abs("longitude") < float("inf")))
    return parsed.select(
        "station_name",
        F.when(ok, F.col("latitude")).alias("latitude"),
        F.when(ok, F.col("longitude")).alias("longitude"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def rejected_station_rows(parsed: DataFrame) -> DataFrame:
    """The rows of :func:`parse_station_map` that did not parse."""
    return parsed.where(~F.col("valid"))


def write_station_map(locations: DataFrame, path: str) -> None:
    """Write ``station_name, location`` as CSV with a header.

    The table is small (one row per station), so it is written as one file. ``path`` must
    be new.
    """
    (locations.select("station_name", "location")
     .coalesce(1).write.option("header", True).csv(path))
