"""Gaussian kernel density of trip origins, joint and marginal, per group.

For each group (for example each start hour) the kernel is Gaussian with
Scott's rule: the kernel covariance is the sample covariance times
``n ** (-1/3)`` in two dimensions and the sample variance times
``n ** (-2/5)`` in one. The grid spans the data range extended by three
kernel standard deviations, and each group's density is scaled by its share of
all rows, so the groups of one table add up to the overall density.

Spark does the data work: exact moments per group (one partially aggregated
``groupBy``) and the origin counts binned onto each group's grid (another).
The binned counts of one group are bounded by the grid size, not by trips;
each group's grid is convolved with its kernel by FFT on an executor. The
kernel is averaged over each grid cell, so a density still integrates to its
group's share where many trips make the kernel narrower than a cell.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.session import ship_package

CUT = 3.0
#: Where in a grid cell, as parts of its side, the kernel is evaluated for its average.
WITHIN_CELL = (np.arange(16) + 0.5) / 16 - 0.5

_OUT = T.StructType([
    T.StructField("group", T.IntegerType()), T.StructField("kind", T.StringType()),
    T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType()),
    T.StructField("density", T.DoubleType())])


def _conv2(counts: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    g0, g1 = counts.shape
    k0, k1 = kernel.shape
    s0, s1 = g0 + k0 - 1, g1 + k1 - 1
    full = np.fft.irfft2(np.fft.rfft2(counts, (s0, s1)) * np.fft.rfft2(kernel, (s0, s1)), (s0, s1))
    o0, o1 = (k0 - 1) // 2, (k1 - 1) // 2
    return full[o0:o0 + g0, o1:o1 + g1]


def cell_means_2d(cov: np.ndarray, dlat: float, dlng: float, grid: int) -> np.ndarray:
    """The mean of a two-dimensional Gaussian over each cell, for all distances between two cells of the grid."""
    inv, steps = np.linalg.inv(cov), np.arange(-(grid - 1), grid)
    dj = dlng * (steps[:, None] + WITHIN_CELL).ravel()[None, :]
    total = np.zeros((len(steps), len(steps)))
    for part in WITHIN_CELL:
        di = dlat * (steps + part)[:, None]
        q = inv[0, 0] * di * di + 2 * inv[0, 1] * di * dj + inv[1, 1] * dj * dj
        total += np.exp(-0.5 * q).reshape(len(steps), len(steps), -1).mean(2)
    return total / len(WITHIN_CELL) / (2 * np.pi * np.sqrt(np.linalg.det(cov)))


def cell_means(variance: float, step: float, grid: int) -> np.ndarray:
    """The mean of a Gaussian over each cell of one axis, for all distances between two cells."""
    off = step * (np.arange(-(grid - 1), grid)[:, None] + WITHIN_CELL)
    return np.exp(-0.5 * off * off / variance).mean(1) / np.sqrt(2 * np.pi * variance)


def _density_task(grid: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        r = pdf.iloc[0]
        g = int(r["group"])
        counts = np.zeros((grid, grid))
        counts[pdf["i"].to_numpy(dtype=int), pdf["j"].to_numpy(dtype=int)] = pdf["c"].to_numpy(dtype=float)
        n, share = float(r["n"]), float(r["share"])
        lat0, lng0, dlat, dlng = (float(r[k]) for k in ("lat0", "lng0", "dlat", "dlng"))
        lat_axis = lat0 + dlat * np.arange(grid)
        lng_axis = lng0 + dlng * np.arange(grid)
        out = []
        cov = np.array([[r["h_lat"], r["h_cov"]], [r["h_cov"], r["h_lng"]]], dtype=float)
        if n > 2 and np.linalg.det(cov) > 0:
            kernel = cell_means_2d(cov, dlat, dlng, grid)
            dens = np.maximum(_conv2(counts, kernel), 0.0) / n * share
            la, ln = np.meshgrid(lat_axis, lng_axis, indexing="ij")
            out.append(pd.DataFrame({"group": g, "kind": "joint", "lat": la.ravel(), "lng": ln.ravel(),
                                     "density": dens.ravel()}))
        for kind, axis, step, h1 in (("lat", 0, dlat, "m_lat"), ("lng", 1, dlng, "m_lng")):
            var = float(r[h1])
            if n > 1 and var > 0:
                marg = counts.sum(axis=1 - axis)
                ker = cell_means(var, step, grid)
                dens = np.maximum(np.convolve(marg, ker, mode="full")[grid - 1:2 * grid - 1], 0.0) / n * share
                ax = lat_axis if axis == 0 else lng_axis
                out.append(pd.DataFrame({"group": g, "kind": kind,
                                         "lat": ax if axis == 0 else np.nan,
                                         "lng": ax if axis == 1 else np.nan, "density": dens}))
        if not out:
            return pd.DataFrame({c.name: [] for c in _OUT.fields})
        return pd.concat(out, ignore_index=True)
    return run


def origin_density(points: DataFrame, by: str, lat: str = "start_lat", lng: str = "start_lng",
                   grid: int = 100) -> DataFrame:
    """Joint and marginal Gaussian KDE of ``(lat, lng)`` per value of ``by``.

    Returns ``group, kind ('joint', 'lat' or 'lng'), lat, lng, density``;
    marginal rows leave the other coordinate null. Densities are per square
    degree (joint) or per degree (marginal), scaled by the group's share.
    """
    pts = points.where(F.col(lat).isNotNull() & F.col(lng).isNotNull() & F.col(by).isNotNull()).select(
        F.col(by).cast("int").alias("group"), F.col(lat).alias("_y"), F.col(lng).alias("_x"))
    total = pts.agg(F.count(F.lit(1))).scalar()
    stats = (pts.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.var_samp("_y").alias("v_lat"), F.var_samp("_x").alias("v_lng"),
        F.covar_samp("_y", "_x").alias("c"), F.min("_y").alias("y_min"), F.max("_y").alias("y_max"),
        F.min("_x").alias("x_min"), F.max("_x").alias("x_max"))
        .withColumn("_total", total))
    f2 = F.pow(F.col("n").cast("double"), F.lit(-1.0 / 3.0))
    f1 = F.pow(F.col("n").cast("double"), F.lit(-2.0 / 5.0))
    stats = stats.select(
        "group", "n", (F.col("n") / F.col("_total")).alias("share"),
        (F.coalesce("v_lat", F.lit(0.0)) * f2).alias("h_lat"), (F.coalesce("v_lng", F.lit(0.0)) * f2).alias("h_lng"),
        (F.coalesce("c", F.lit(0.0)) * f2).alias("h_cov"),
        (F.coalesce("v_lat", F.lit(0.0)) * f1).alias("m_lat"), (F.coalesce("v_lng", F.lit(0.0)) * f1).alias("m_lng"),
        "y_min", "y_max", "x_min", "x_max")
    pad_y = CUT * F.sqrt(F.greatest("h_lat", "m_lat"))
    pad_x = CUT * F.sqrt(F.greatest("h_lng", "m_lng"))
    stats = stats.select("*", (F.col("y_min") - pad_y).alias("lat0"), (F.col("x_min") - pad_x).alias("lng0"),
                         ((F.col("y_max") - F.col("y_min") + 2 * pad_y) / F.lit(grid - 1)).alias("dlat"),
                         ((F.col("x_max") - F.col("x_min") + 2 * pad_x) / F.lit(grid - 1)).alias("dlng"))
    # The stats table has one row per group (hours, months...), so it is broadcast.
    binned = (pts.join(F.broadcast(stats.select("group", "lat0", "lng0", "dlat", "dlng")), "group")
              .select("group",
                      F.least(F.lit(grid - 1), F.coalesce(F.round(F.try_divide(F.col("_y") - F.col("lat0"),
                                                                             F.col("dlat"))), F.lit(0))).cast("int").alias("i"),
                      F.least(F.lit(grid - 1), F.coalesce(F.round(F.try_divide(F.col("_x") - F.col("lng0"),
                                                                             F.col("dlng"))), F.lit(0))).cast("int").alias("j"))
              .groupBy("group", "i", "j").agg(F.count(F.lit(1)).alias("c")))
    ship_package(points.sparkSession)
    return (binned.join(F.broadcast(stats), "group")
            .groupBy("group").applyInPandas(_density_task(grid), _OUT))
