"""Ordering, numbering and sampling of trips, without a single-partition step."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import checkpoint_dir, store


def number_rows(df: DataFrame, order_by: list[str], name: str = "position") -> DataFrame:
    """Number rows from 0 in the order of ``order_by`` (a total order).

    A global ``row_number()`` would move every row into one task. Instead the
    rows are range-partitioned by a sort; each row's index within its
    partition comes from ``monotonically_increasing_id`` (whose low 33 bits
    count rows within a partition), and partition offsets are a running sum
    over the per-partition counts, a table with one row per partition. The
    sorted frame is checkpointed first so both uses see the same partitions.
    """
    sorted_df = (df.orderBy(*order_by)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_mono", F.monotonically_increasing_id()))
    checkpoint_dir(df.sparkSession)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    idx = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (sorted_df.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, (F.col("_offset") + idx).cast("bigint"))
            .drop("_part", "_mono", "_offset"))


def sample_rows(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, uniform without replacement.

    Each row gets a seeded hash of its key, a pseudo-random number that does
    not depend on partitioning; the sample is the ``n`` smallest. The rows are
    computed once and stored with their hashes. Their number, which Parquet
    keeps, gives a threshold below which, with overwhelming probability, at
    least ``n`` hashes fall; the exact top-``n`` then sorts only those. If fewer
    do, the threshold is widened.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    unit = (F.shiftright(h, 11).cast("double") + F.lit(2.0 ** 52)) / F.lit(2.0 ** 53)
    keyed = store(df.withColumn("_u", unit), "sample")
    total = keyed.count()
    if total <= n:
        return keyed.drop("_u")
    frac = min(1.0, (n + 10.0 * math.sqrt(n) + 100.0) / total)
    while True:
        cand = keyed.where(F.col("_u") < F.lit(frac)) if frac < 1.0 else keyed
        if frac >= 1.0 or cand.count() >= n:
            return cand.orderBy("_u", key).limit(n).drop("_u")
        frac = min(1.0, frac * 2.0)


def heat_grid(trips: DataFrame, lat: str = "start_lat", lng: str = "start_lng",
              cell: float = 0.001) -> DataFrame:
    """Trip origins counted on a grid of ``cell``-degree cells, over all trips.

    ``cell_lat = floor(lat / cell)``, ``cell_lng = floor(lng / cell)``; only
    cells with a trip appear, and the counts sum to the number of trips with
    coordinates.
    """
    return (trips.where(F.col(lat).isNotNull() & F.col(lng).isNotNull())
            .groupBy(F.floor(F.col(lat) / F.lit(cell)).cast("bigint").alias("cell_lat"),
                     F.floor(F.col(lng) / F.lit(cell)).cast("bigint").alias("cell_lng"))
            .agg(F.count(F.lit(1)).alias("count")))
