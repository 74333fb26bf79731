"""Slices of a table by document id, for work that follows the order of the ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slices per shuffle partition, so that hashing them to partitions stays even.
SLICES_PER_PARTITION = 4
#: Stands for a missing id: such rows come before all others.
NO_ID = -(1 << 63)


def id_key(name: str = "doc_id") -> Column:
    return F.coalesce(F.col(name), F.lit(NO_ID))


def slice_bounds(docs: DataFrame, slices: int | None = None) -> list[int]:
    """The largest id of each of about ``slices`` equal slices, ascending.

    One pass over the id column; the result has one number per slice. Empty for
    an empty table.
    """
    if slices is None:
        slices = SLICES_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / slices for k in range(slices)]
    row = docs.select(id_key().alias("k")).agg(
        F.percentile_approx("k", shares, 20 * slices).alias("inner"), F.max("k").alias("last")).first()
    return sorted({*(row["inner"] or []), row["last"]}) if row["last"] is not None else []


def slice_of(key: Column, bounds: list[int]) -> Column:
    """Number of bounds below ``key``, by binary search."""
    table = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        (at + step <= len(bounds)) & (F.get(table, at + step - 1) < key), at + step).otherwise(at))


def neighbour_slices(docs: DataFrame) -> DataFrame:
    """Partition documents so that each stands directly before its next smaller id.

    Adds ``part`` (slice) and ``borrowed``. Every slice ends with a borrowed
    copy of the document that follows its last one, so tasks never look at each
    other's rows; the slice with the smallest ids borrows the largest id. Only
    one document a slice is copied.
    """
    bounds = slice_bounds(docs)
    if not bounds:
        return docs.select(F.lit(0).alias("part"), F.lit(0).alias("borrowed"), "*")
    own = slice_of(id_key(), bounds)
    ends_slice = F.array_contains(F.array(*[F.lit(b).cast("bigint") for b in bounds]), id_key())
    places = F.when(ends_slice, F.array(
        F.struct(F.col("at").alias("part"), F.lit(0).alias("borrowed")),
        F.struct(((F.col("at") + 1) % len(bounds)).alias("part"), F.lit(1).alias("borrowed")))).otherwise(
        F.array(F.struct(F.col("at").alias("part"), F.lit(0).alias("borrowed"))))
    return (docs.withColumn("at", own).withColumn("place", F.explode(places))
            .select("place.*", *docs.columns)
            .repartition("part")
            .sortWithinPartitions("part", "borrowed", id_key().desc(), "text"))
