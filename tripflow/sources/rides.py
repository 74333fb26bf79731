"""The raw ride feed and CSV trip folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RIDE_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at",
    "start_station_name", "start_station_id", "end_station_name", "end_station_id",
    "start_lat", "start_lng", "end_lat", "end_lng", "member_casual", "published_at",
]

RAW_RIDES_SCHEMA = T.StructType([
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("ended_at", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
])
"""Schema of the raw feed: times as text, as delivered, plus the arrival time."""


#: A quoted CSV field that ends in its line; quotes within it are doubled.
COMPLETE_FIELD = r'(?<![^,])"[^"]*(?:""[^"]*)*"(?![^,])'


def read_rides(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw ride feed from Parquet.

    Only the columns a later ``select`` uses are read: Catalyst prunes the scan.
    """
    return spark.read.parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of one Parquet table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def files_with_open_quotes(spark: SparkSession, files: list[str]) -> list[str]:
    """The CSV files (as URIs) with a line that has more quotes than those of complete fields, so that a field may go on in the next line."""
    rest = F.regexp_replace("value", COMPLETE_FIELD, "")
    lines = spark.read.text(files).where(F.col("value").contains('"') & rest.contains('"'))
    return [r[0] for r in lines.select(F.input_file_name()).distinct().collect()]


def read_trip_csvs(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read every CSV file of a folder and append them, matching columns by name.

    Spark binds CSV columns by position, so files whose headers list the same
    columns in another order would silently swap values. Files are therefore
    grouped by header, each group is read with its own string schema, and the
    groups are combined with ``unionByName``. Columns missing from a file are
    null, and so is empty text. A file with line breaks inside quoted fields is
    read by one task, other files by several. Coordinates are cast to double; times stay text for
    :func:`tripflow.operators.ingest.ingest_rides` to parse.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(hpath(f"{folder.rstrip('/')}/{pattern}"))
    files = sorted(str(s.getPath().toString()) for s in (statuses or []))
    if not files:
        raise FileNotFoundError(f"no files match {pattern} in {folder}")
    broken = {hpath(jvm.java.net.URI(f)).toString() for f in files_with_open_quotes(spark, files)}
    by_header: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for f in files:
        # Only the header line of each file is read on the driver.
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath(f)), "UTF-8"))
        try:
            first = reader.readLine() or ""
        finally:
            reader.close()
        cols = tuple(c.strip().strip('"').lstrip("\ufeff") for c in first.split(","))
        by_header.setdefault((cols, f in broken), []).append(f)
    frames = []
    for (cols, whole), group in sorted(by_header.items()):
        schema = T.StructType([T.StructField(c, T.StringType()) for c in cols])
        frames.append(spark.read.csv(group, header=True, schema=schema, multiLine=whole, escape='"'))
    df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    df = df.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
    for c in ("start_lat", "start_lng", "end_lat", "end_lng"):
        if c in df.columns:
            df = df.withColumn(c, df[c].try_cast("double"))
    if "published_at" in df.columns:
        df = df.withColumn("published_at", df["published_at"].try_cast("timestamp_ntz"))
    return df
