"""Bounded, reproducible samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``; a missing id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def labelled_sample(labels: DataFrame, label: str, per_label: int, total: int) -> DataFrame:
    """At most ``per_label`` rows of each label and ``total`` rows in all.

    ``labels`` has ``doc_id`` and the label. Rows are drawn by a hash of the id;
    Spark cuts each label to ``per_label`` rows before the shuffle. Labels share
    the total evenly, so a frequent label doesn't crowd out a rare one.
    """
    order = F.xxhash64("doc_id")
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    return (labels.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .withColumn("place", place).where(F.col("place") <= per_label)
            .orderBy("place", order).limit(total).select("doc_id", label))
