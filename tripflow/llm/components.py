"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two node columns. Alternating large-star and small-star steps
    attach the neighbours of every node to the smallest of them, until each
    node hangs directly on its component's smallest; a chain shortens by half or
    more each time. Nothing gathers a component in one place. Each round is
    checkpointed. Nodes that are only linked with themselves don't appear.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
             .where("node != other").distinct())
    state = None
    while True:
        both = edges.union(edges.select("other", "node"))
        least = F.least("node", F.min("other").over(Window.partitionBy("node")))
        large = (both.withColumn("least", least).where("other > node").select(F.col("other").alias("node"), "least")
                 .where("node != least"))
        smallest = F.min("least").over(Window.partitionBy("node"))
        small = large.withColumn("smallest", smallest)
        edges = (small.select(F.inline(F.array(F.struct(F.col("node"), F.col("smallest").alias("other")),
                                               F.struct(F.col("least").alias("node"), F.col("smallest").alias("other")))))
                 .where("node != other").distinct().checkpoint())
        new = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if new == state:
            return edges.select("node", F.col("other").alias("component"))
        state = new
