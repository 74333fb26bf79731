"""Hourly origin-destination graphs and their vertex measures.

There is one directed graph per start hour of day (0-23). Its edges are the
station pairs with at least one trip in that hour (self-loops kept) and its
vertices the stations on those edges. All 24 graphs are processed together,
keyed by ``hour``. Every measure is unweighted: the mean trip count stored on
an edge does not enter degrees, PageRank, betweenness or communities.

Trips are reduced to edges by Spark first, so the graphs' size depends on the
number of stations (at most stations squared edges per hour), not on the
number of trips.

* Degrees are one ``groupBy`` over both edge ends.
* PageRank is a Spark loop of join and aggregate over all hours at once,
  checkpointed every few steps.
* Betweenness (Brandes 2001) is split over sources: each task receives one
  hour's edge list and a share of its sources, runs a vectorised
  breadth-first search for them, and Spark sums the partial dependencies per
  vertex.
* Communities come from greedy modularity merging in Spark rounds: in each
  round all communities look for their best partner at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.session import checkpoint_dir, run_concurrently, ship_package

#: PageRank steps between two checkpoints.
STEPS_PER_CHECKPOINT = 5
#: Sources searched together, and edges worked through at a time, in a betweenness task.
SOURCES, EDGE_SLICE = 128, 16_384
#: Where more than one in so many station pairs is an edge, sums over edges are matrix products, this many pairs at a time.
DENSE, PAIR_SLICE = 64, 4_194_304
GRAPH_MEASURES = ["in_degree", "out_degree", "community", "betweenness", "pagerank"]


def od_edges(trips: DataFrame) -> DataFrame:
    """Edges per start hour: mean trips per active day for each (src, dst).

    Trips are counted per (date, hour, src, dst); the edge ``count`` is the
    mean of those daily counts over the dates with a trip (so at least 1) and
    ``days`` is the number of such dates. Trips without a start or end station
    are left out.
    """
    s = F.col("started_at")
    daily = (trips.where(F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
             .groupBy(F.to_date(s).alias("date"), F.hour(s).alias("hour"),
                      F.col("start_station_name").alias("src"), F.col("end_station_name").alias("dst"))
             .agg(F.count(F.lit(1)).alias("_n")))
    return (daily.groupBy("hour", "src", "dst")
            .agg(F.avg("_n").alias("count"), F.count(F.lit(1)).alias("days")))


def hourly_vertices(edges: DataFrame) -> DataFrame:
    """The vertex set of each hour's graph: stations on at least one edge."""
    return (edges.select("hour", F.explode(F.array("src", "dst")).alias("station_name"))
            .distinct())


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree per (hour, station): distinct predecessors and successors.

    A self-loop adds 1 to each. Both ends of every edge are emitted by
    ``inline`` and summed in one partially aggregated ``groupBy``, so a side
    with no edges gets 0.
    """
    ends = F.array(
        F.struct(F.col("src").alias("station_name"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("station_name"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return (edges.select("hour", F.inline(ends))
            .groupBy("hour", "station_name")
            .agg(F.sum("i").cast("bigint").alias("in_degree"), F.sum("o").cast("bigint").alias("out_degree")))


def full_day_stations(vertices: DataFrame, hours: int = 24) -> DataFrame:
    """Stations that are a vertex of every one of the ``hours`` hourly graphs."""
    return (vertices.groupBy("station_name").agg(F.count_distinct("hour").alias("_h"))
            .where(F.col("_h") == hours).select("station_name"))


def full_day_degrees(edges: DataFrame) -> DataFrame:
    """Degrees per hour restricted to stations present in all 24 graphs."""
    deg = degrees(edges)
    keep = full_day_stations(deg.select("hour", "station_name"))
    return deg.join(keep, "station_name", "left_semi").select(
        "station_name", "hour", "in_degree", "out_degree")


class PageRankDidNotConverge(RuntimeError):
    """Raised when an hour's PageRank does not converge within ``max_iter`` steps."""


def pagerank(edges: DataFrame, alpha: float = 0.85, tol: float = 1e-6, max_iter: int = 100) -> DataFrame:
    """Unweighted PageRank of every station in each hourly graph.

    A vertex passes ``alpha`` of its score equally to its out-neighbours (a
    self-loop is an ordinary out-link), vertices without out-links spread their
    share evenly over all ``N`` vertices, and every vertex gets
    ``(1 - alpha) / N``. Spreading evenly only scales the scores, so the loop
    leaves it out and the result is scaled to sum to 1 per hour.

    Each step joins the edges with the scores and sums per target. Every
    ``STEPS_PER_CHECKPOINT`` steps the scores are checkpointed; the loop ends
    when the last step changed no hour's scores by ``N * tol`` or more in sum.
    Only whether that holds returns to the driver.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("hour", "src", "dst").distinct()
    vertices = hourly_vertices(e)
    size = vertices.groupBy("hour").agg(F.count(F.lit(1)).alias("_n"))
    links = e.groupBy("hour", "src").agg((F.lit(alpha) / F.count(F.lit(1))).alias("_share"))
    # A row of weight 0 from each vertex to itself keeps vertices without in-links and brings the last score along.
    own = vertices.select("hour", F.col("station_name").alias("src"), F.col("station_name").alias("dst"),
                          F.lit(0.0).alias("_share"), F.lit(1).alias("_own"))
    e = (e.join(links, ["hour", "src"]).withColumn("_own", F.lit(0)).unionByName(own)
         .join(size, "hour").checkpoint())
    scores = e.where("_own = 1").select("hour", F.col("src").alias("station_name"), (1 / F.col("_n")).alias("pagerank"))
    for _ in range(0, max_iter, STEPS_PER_CHECKPOINT):
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = (e.join(scores.select("hour", F.col("station_name").alias("src"), "pagerank"), ["hour", "src"])
                      .groupBy("hour", F.col("dst").alias("station_name"))
                      .agg((F.sum(F.col("pagerank") * F.col("_share")) + (1 - alpha) / F.max("_n")).alias("pagerank"),
                           F.sum(F.col("pagerank") * F.col("_own")).alias("_before")))
        scores = scores.checkpoint()
        change = scores.groupBy("hour").agg(F.sum(F.abs(F.col("pagerank") - F.col("_before"))).alias("_change"),
                                            F.count(F.lit(1)).alias("_n"))
        if change.where(F.col("_change") >= F.col("_n") * tol).isEmpty():
            break
    else:
        raise PageRankDidNotConverge(f"an hour did not converge in {max_iter} steps")
    total = scores.groupBy("hour").agg(F.sum("pagerank").alias("_total"))
    return scores.join(total, "hour").select("hour", "station_name", (F.col("pagerank") / F.col("_total")).alias("pagerank"))


def _summed_over_edges(x: np.ndarray, source: np.ndarray, target: np.ndarray,
                       of: np.ndarray | None = None, to: np.ndarray | None = None) -> np.ndarray:
    """Row ``v`` is the sum of ``x[u]`` over the edges ``u -> v``; with ``of`` and ``to`` only those with ``of[u]`` and ``to[v]``.

    The edges are ordered by target. Memory holds ``EDGE_SLICE``
    edges or about ``PAIR_SLICE`` pairs at a time, however many there are.
    """
    out = np.zeros_like(x)
    of, to = (np.ones(len(x), bool) if chosen is None else chosen for chosen in (of, to))
    chosen = of[source] & to[target]
    source, target = source[chosen], target[chosen]
    rows, columns = np.flatnonzero(to), np.flatnonzero(of)
    if len(source) * DENSE <= len(rows) * len(columns):
        for at in range(0, len(source), EDGE_SLICE):
            ends = target[at:at + EDGE_SLICE]
            starts = np.flatnonzero(np.diff(ends, prepend=-1))
            out[ends[starts]] += np.add.reduceat(x[source[at:at + EDGE_SLICE]], starts, axis=0)
        return out
    source, target, values = (np.cumsum(of) - 1)[source], (np.cumsum(to) - 1)[target], x[columns]
    step = max(1, PAIR_SLICE // len(columns))
    for at in range(0, len(rows), step):
        first, last = np.searchsorted(target, (at, at + step))
        linked = np.zeros((len(rows[at:at + step]), len(columns)))
        np.add.at(linked, (target[first:last] - at, source[first:last]), 1)
        out[rows[at:at + step]] = linked @ values
    return out


def _dependencies(src: np.ndarray, dst: np.ndarray, n: int, sources: np.ndarray) -> np.ndarray:
    """Summed Brandes dependencies of all ``n`` vertices for some sources.

    Level-synchronous breadth-first search, vectorised over sources: path
    counts and dependencies of every source are columns of ``(n, sources)``
    arrays. Path counts are integers held exactly in doubles. Each step takes
    only the edges between vertices that are on its two levels for some source.
    """
    forward, backward = np.argsort(dst, kind="stable"), np.argsort(src, kind="stable")
    push, pull = (src[forward], dst[forward]), (dst[backward], src[backward])
    columns = np.arange(len(sources))
    level_of = np.full((n, len(sources)), -1, np.int32)
    paths = np.zeros((n, len(sources)))
    level_of[sources, columns], paths[sources, columns] = 0, 1
    frontier, level = paths.copy(), 0
    while True:
        reached = _summed_over_edges(frontier, *push, frontier.any(axis=1), (level_of < 0).any(axis=1))
        new = (reached > 0) & (level_of < 0)
        if not new.any():
            break
        level += 1
        level_of[new] = level
        frontier = np.where(new, reached, 0.0)
        paths += frontier
    dependency = np.zeros_like(paths)
    for at in range(level, 1, -1):
        here, before = level_of == at, level_of == at - 1
        share = np.divide(1 + dependency, paths, out=np.zeros_like(paths), where=here)
        dependency += np.where(before, paths * _summed_over_edges(share, *pull, here.any(axis=1), before.any(axis=1)), 0.0)
    return dependency.sum(axis=1)


def _betweenness_task(pdf: pd.DataFrame) -> pd.DataFrame:
    hour, bucket, buckets = (int(pdf[c].iloc[0]) for c in ("hour", "_bucket", "_buckets"))
    codes, names = pd.factorize(pd.concat([pdf["src"], pdf["dst"]]), sort=True)
    src, dst = codes[:len(pdf)], codes[len(pdf):]
    between = src != dst
    total = np.zeros(len(names))
    sources = np.arange(bucket, len(names), buckets)
    for at in range(0, len(sources), SOURCES):
        total += _dependencies(src[between], dst[between], len(names), sources[at:at + SOURCES])
    return pd.DataFrame({"hour": hour, "station_name": names, "_part": total})


def betweenness(edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Normalised directed shortest-path betweenness per (hour, station).

    The sum over ordered pairs ``(s, t)`` of the share of shortest paths
    through the vertex, divided by ``(N - 1)(N - 2)`` when ``N > 2``.
    Self-loops and trip volumes do not matter.

    The sources are dealt over about ``tasks`` groups (three for each core of
    the cluster unless given), more for hours with more vertices. Each group
    gets a copy of its hour's edge list (at most stations squared), so the
    number of copies follows the cluster, not the graph.
    """
    spark = edges.sparkSession
    tasks = tasks or 3 * spark.sparkContext.defaultParallelism
    e = edges.select("hour", "src", "dst").distinct()
    verts = hourly_vertices(e)
    n = verts.groupBy("hour").agg(F.count(F.lit(1)).alias("_N"))
    share = F.col("_N") / n.agg(F.sum("_N")).scalar()
    plan = n.select("hour", F.least("_N", F.ceil(share * tasks)).cast("int").alias("_buckets"))
    rep = e.join(plan, "hour").withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
    ship_package(spark)
    parts = rep.groupBy("hour", "_bucket").applyInPandas(
        _betweenness_task, "hour int, station_name string, _part double")
    sums = parts.groupBy("hour", "station_name").agg(F.sum("_part").alias("_sum"))
    pairs = F.when(F.col("_N") > 2, (F.col("_N") - 1) * (F.col("_N") - 2)).otherwise(1)
    return sums.join(n, "hour").select("hour", "station_name", (F.col("_sum") / pairs).alias("betweenness"))


def _best_partners(links: DataFrame) -> DataFrame:
    """For each community the linked one whose merge raises modularity most; none if no merge does.

    The gain ``(e_uv + e_vu)/m - (out_u*in_v + out_v*in_u)/m^2`` is compared
    exactly, as an integer scaled by ``m^2``; ties go to the smallest labels.
    """
    degree = (links.select("hour", F.inline(F.array(
        F.struct(F.col("src").alias("c"), F.col("n").alias("o"), F.lit(0).cast("bigint").alias("i")),
        F.struct(F.col("dst").alias("c"), F.lit(0).cast("bigint").alias("o"), F.col("n").alias("i")))))
        .groupBy("hour", "c").agg(F.sum("o").alias("o"), F.sum("i").alias("i")))
    pairs = (links.where("src <> dst")
             .groupBy("hour", "m", F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y"))
             .agg(F.sum("n").alias("w"))
             .join(degree.toDF("hour", "x", "ox", "ix"), ["hour", "x"])
             .join(degree.toDF("hour", "y", "oy", "iy"), ["hour", "y"])
             .withColumn("loss", F.expr("ox * iy + oy * ix - m * w")).where("loss < 0"))
    best = (pairs.select("hour", F.explode(F.array("x", "y")).alias("c"), F.struct("loss", "x", "y").alias("pair"))
            .groupBy("hour", "c").agg(F.min("pair").alias("pair")))
    return best.select("hour", "c", F.when(F.col("c") == F.col("pair.x"), F.col("pair.y")).otherwise(
        F.col("pair.x")).alias("partner"))


def communities(edges: DataFrame) -> DataFrame:
    """Community id per (hour, station) by greedy modularity merging; id 0 is the largest.

    Every vertex starts on its own. In each round, two communities that are
    each other's best partner merge, and those whose best partner is one of the
    two join them. The best pair of an hour always merges, so the rounds end: no
    merge of two communities raises modularity any more. Ids are ranks by size,
    ties by the smallest member name.

    A round is a few joins and aggregates over the links between communities,
    for all hours at once; links and labels are checkpointed after it.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("hour", "src", "dst").distinct()
    total = e.groupBy("hour").agg(F.count(F.lit(1)).alias("m"))
    links = e.join(total, "hour").withColumn("n", F.lit(1).cast("bigint")).checkpoint()
    labels = hourly_vertices(e).withColumn("c", F.col("station_name")).checkpoint()
    while True:
        best = _best_partners(links).checkpoint()
        if best.isEmpty():
            break
        of_partner = best.toDF("hour", "partner", "back")
        merged = best.join(of_partner, ["hour", "partner"]).where("back = c").select(
            "hour", "c", F.least("c", "partner").alias("into"))
        moves = (best.join(merged.toDF("hour", "partner", "into"), ["hour", "partner"])
                 .select("hour", "c", "into").checkpoint())
        labels = _moved(labels, moves, "c").checkpoint()
        links = (_moved(_moved(links, moves, "src"), moves, "dst")
                 .groupBy("hour", "m", "src", "dst").agg(F.sum("n").alias("n")).checkpoint())
    ranked = labels.groupBy("hour", "c").agg(F.count(F.lit(1)).alias("_size"), F.min("station_name").alias("_first"))
    ranked = ranked.select("hour", "c", (F.row_number().over(
        Window.partitionBy("hour").orderBy(F.desc("_size"), "_first")) - 1).alias("community"))
    return labels.join(ranked, ["hour", "c"]).select("hour", "station_name", "community")


def _moved(table: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """Replace the community labels in a column by those they merged into."""
    return (table.join(moves.toDF("hour", column, "_into"), ["hour", column], "left")
            .withColumn(column, F.coalesce("_into", column)).drop("_into"))


def node_features(edges: DataFrame, pagerank_df: DataFrame | None = None) -> DataFrame:
    """One row per (hour, station) with degrees, community, betweenness and PageRank.

    The last three don't need each other and are computed at the same time.
    """
    checkpoint_dir(edges.sparkSession)
    e = edges.select("hour", "src", "dst").distinct()
    pr, groups, between = run_concurrently([
        lambda: pagerank_df if pagerank_df is not None else pagerank(e),
        lambda: communities(e), lambda: betweenness(e).checkpoint()])
    keys = ["hour", "station_name"]
    return (degrees(e).join(groups, keys).join(between, keys).join(pr, keys)
            .select("station_name", "hour", *GRAPH_MEASURES))


def require_all_hours(features: DataFrame, hours: int = 24) -> DataFrame:
    """Keep the feature rows of stations that are vertices in all ``hours`` graphs."""
    keep = full_day_stations(features.select("hour", "station_name"), hours)
    return features.join(keep, "station_name", "left_semi")


def graph_feature_lags(panel: DataFrame, features: DataFrame, lags: int = 23,
                       order_by: tuple[str, ...] = ("year", "month", "weekday", "hour")) -> DataFrame:
    """Attach the hourly graph measures to the panel and add their row lags.

    The measures join on ``(station_name, hour)`` (null for stations that are
    missing from any hourly graph); then ``<measure>_lag_<i>`` holds the
    measure ``i`` panel rows earlier for the station. All ``5 * lags`` lags
    share one window specification, evaluated by one ``Window`` operator over
    one shuffle by station; a station's rows are bounded by its calendar
    buckets.
    """
    feats = features.select("station_name", "hour", *GRAPH_MEASURES)
    joined = panel.join(feats, ["station_name", "hour"], "left")
    w = Window.partitionBy("station_name").orderBy(*order_by)
    lag_cols = [F.lag(m, i).over(w).alias(f"{m}_lag_{i}") for m in GRAPH_MEASURES for i in range(1, lags + 1)]
    return joined.select("*", *lag_cols)

