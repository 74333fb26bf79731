"""Whitening of embeddings by the exact characteristic polynomial of their scatter.

1. Every entry becomes a whole number of steps, so Spark can sum the products of
   all pairs of dimensions without rounding. With n vectors, sums S and products
   P, the matrix n*P - S*S' is n*n times the covariance and has whole entries.
2. Its characteristic polynomial is found modulo many primes, in parallel, by
   reduction to Hessenberg form, and put together by Chinese remaindering.
3. All roots are real, so the sign changes of the shifted polynomial count those
   above a point. That isolates each root, also close or repeated ones.
4. One step of inverse iteration with whole numbers gives each component's
   vector to double precision, however different the eigenvalues are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from math import prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import ship_package

COMPONENTS = 32
#: Steps per unit of an entry, and the largest number of steps; entries beyond it count as that large.
STEPS, LARGEST = 64, 1 << 44
#: Products of two digits of so many bits, summed over a slab of rows, are exact in a double.
DIGIT_BITS, SLAB = 20, 8192
#: Binary places of a root, and further ones in the elimination.
ROOT_BITS, GUARD_BITS = 64, 64
#: Matrix entries reduced at a time.
RESIDUES = 1 << 22


def steps(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of whole steps."""
    return np.clip(np.floor(STEPS * np.stack(vectors.to_numpy()).astype(float)), -LARGEST, LARGEST).astype(np.int64)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of whole numbers, as Python integers."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for at in range(0, len(rows), SLAB):
        rest, digits = rows[at:at + SLAB], []
        while rest.any():
            digit = ((rest + (1 << DIGIT_BITS - 1)) & ((1 << DIGIT_BITS) - 1)) - (1 << DIGIT_BITS - 1)
            digits.append(digit.astype(float))
            rest = (rest - digit) >> DIGIT_BITS
        for j, left in enumerate(digits):
            for k, right in enumerate(digits):
                total += (left.T @ right).astype(np.int64).astype(object) * (1 << DIGIT_BITS * (j + k))
    return total


def summed_products(vectors: DataFrame, rows_of: Callable[[pd.Series], np.ndarray], kind: str) -> np.ndarray:
    """Products of all pairs of columns, summed over all vectors; a column of ones comes last.

    Each task adds up its own rows first. ``kind`` is the type to sum in.
    """
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                rows = rows_of(batch.iloc[:, 0])
                rows = np.column_stack([rows, np.ones(len(rows), rows.dtype)])
                total = total + (exact_products(rows) if rows.dtype == np.int64 else rows.T @ rows)
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in total[i, j]]})

    sums = (vectors.mapInPandas(partial, "i int, j int, value string")
            .groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")).collect())
    size = max((r.j for r in sums), default=-1) + 1
    table = np.zeros((size, size), float if kind == "double" else object)
    for r in sums:
        table[r.i, r.j] = table[r.j, r.i] = r.value if kind == "double" else int(r.value)
    return table


def primes_above(product: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds ``product``."""
    divisors, found, candidate, whole = np.arange(3, 46342, 2), [], (1 << 31) - 1, 1
    while whole <= product:
        if (candidate % divisors).all():
            found.append(candidate)
            whole *= candidate
        candidate -= 2
    return found


def polynomial_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of ``det(x - matrix)`` modulo each prime (rows), lowest power first."""
    size, each = len(matrix), np.arange(len(primes))
    h = (matrix[None] % primes.astype(object)[:, None, None]).astype(np.int64)
    p1, p2 = primes[:, None], primes[:, None, None]
    for k in range(size - 2):
        pivot_row = k + 1 + (h[:, k + 1:, k] != 0).argmax(1)
        h[each, k + 1], h[each, pivot_row] = h[each, pivot_row], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot_row] = h[each, :, pivot_row], h[each, :, k + 1]
        inverse = np.array([pow(int(v), -1, int(p)) if v else 0 for v, p in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2:, k] * inverse[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, None, k + 1]) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p2).sum(2)) % p1
    leading = np.zeros((size + 1, len(primes), size + 1), np.int64)
    leading[0, :, 0] = 1
    for m in range(size):
        new = (np.roll(leading[m], 1, 1) - h[:, m, m, None] * leading[m]) % p1
        path = np.ones(len(primes), np.int64)
        for i in range(m - 1, -1, -1):
            path = path * h[:, i + 1, i] % primes
            new = (new - (path * h[:, i, m] % primes)[:, None] * leading[i]) % p1
        leading[m + 1] = new
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - matrix)``, lowest power first, for a whole matrix without negative eigenvalues."""
    size = len(matrix)
    # No coefficient exceeds the sum of those of (x + mean eigenvalue) ** size.
    primes = primes_above(2 * (int(matrix.trace()) // size + 2) ** size)
    block = max(1, RESIDUES // size ** 2)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), block):
                part = batch["prime"].to_numpy(np.int64)[at:at + block]
                yield pd.DataFrame({"prime": part, "residues": list(polynomial_residues(matrix, part))})

    rows = (spark.createDataFrame([(p,) for p in primes], "prime long").repartition(spark.sparkContext.defaultParallelism)
            .mapInPandas(reduce, "prime long, residues array<long>").collect())
    whole = prod(primes)
    weights = [whole // r.prime * pow(whole // r.prime, -1, r.prime) for r in rows]
    found = [sum(w * r.residues[k] for w, r in zip(weights, rows)) % whole for k in range(size + 1)]
    return [c - whole if 2 * c > whole else c for c in found]


def roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots above ``point``, if all are real: the sign changes after a shift to it."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def root(polynomial: list[int], rank: int) -> int:
    """The root with the given rank (the largest is 1), rounded up, if all roots are real and none is negative."""
    low, high = -1, 1
    above = {low: len(polynomial) - 1}
    while (count := roots_above(polynomial, high)) >= rank:
        low, above[high], high = high, count, high << 8
    above[high] = count
    while high - low > 1:
        middle = (low + high) // 2
        if above.get(low) == rank and above.get(high) == rank - 1:
            # Alone between both points: the sign tells on which side it is.
            above[middle] = rank - 1
            value = 0
            for c in reversed(polynomial):
                value = value * middle + c
            if value and (value > 0) == (rank % 2 == 0):
                above[middle] = rank
        else:
            above[middle] = roots_above(polynomial, middle)
        low, high = (middle, high) if above[middle] >= rank else (low, middle)
    return high


def null_vector(matrix: np.ndarray, seed: int) -> np.ndarray:
    """A unit vector that a nearly singular whole matrix takes to almost nothing, by one inverse iteration."""
    size = len(matrix)
    start = np.random.default_rng(seed).integers(1 << 30, 1 << 31, size).astype(object)
    m = np.column_stack([matrix, start]) * (1 << GUARD_BITS)
    for k in range(size):
        best = max(range(k, size), key=lambda i: abs(m[i, k]))
        m[[k, best]] = m[[best, k]]
        m[k, k] = m[k, k] or 1
        m[k + 1:, k:] -= m[k + 1:, k, None] * m[None, k, k:] // m[k, k]
    x = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        x[k] = (m[k, size] * (1 << 2 * GUARD_BITS + ROOT_BITS) - (m[k, k + 1:size] * x[k + 1:]).sum()) // m[k, k]
    x = (x * (1 << 60) // max(abs(v) for v in x)).astype(float)
    return x / np.linalg.norm(x)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into components of unit variance."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: list[float]

    def centred(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whole distances from a whole number near the mean, and what is left of the sums."""
        near = np.array([s // self.count for s in self.sums])
        return rows - near.astype(np.int64), self.sums - self.count * near

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        distance, rest = self.centred(rows)
        return (distance - (rest / self.count).astype(float)) @ self.axes.T

    def deviation(self, rows: np.ndarray) -> np.ndarray:
        """Exact sum over dimensions of ``(count * x - sum) ** 2``."""
        distance, rest = self.centred(rows)
        largest = max(int(np.abs(distance).max(initial=0)), self.count)
        kind = np.int64 if largest ** 2 * distance.shape[1] < 1 << 62 else object
        d, r = distance.astype(kind), rest.astype(kind)
        return (self.count ** 2 * (d * d).sum(1).astype(object) - 2 * self.count * (d * r).sum(1).astype(object)
                + sum(v * v for v in rest))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to all vectors (one array column, equal lengths, no missing entries); None without any."""
    spark = vectors.sparkSession
    ship_package(spark)
    table = summed_products(vectors, steps, "decimal(38,0)")
    if len(table) < 2:
        return None
    count, sums, size = table[-1, -1], table[-1, :-1], len(table) - 1
    scatter = count * table[:-1, :-1] - sums[:, None] * sums[None, :]
    trace = int(scatter.trace())
    if not trace:
        return Whitening(count, sums, np.zeros((0, size)), [])
    polynomial = characteristic_polynomial(spark, scatter)
    positive = size - next(k for k, c in enumerate(polynomial) if c)
    finer = [c << ROOT_BITS * (size - k) for k, c in enumerate(polynomial)]

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rank in batch["rank"]:
                value = root(finer, int(rank))
                shifted = scatter * (1 << ROOT_BITS) - np.diag([value] * size).astype(object)
                yield pd.DataFrame({"rank": [rank], "value": [str(value)], "vector": [null_vector(shifted, int(rank))]})

    ranks = [(k,) for k in range(1, min(components, positive) + 1)]
    found = sorted(spark.createDataFrame(ranks, "rank int").repartition(len(ranks))
                   .mapInPandas(solve, "rank int, value string, vector array<double>").collect())
    axes: list[np.ndarray] = []
    for row in found:
        axis = np.array(row.vector)
        for _ in range(2):
            # Only changes the vectors of repeated eigenvalues, which may be any in their common space.
            axis = axis - sum((axis @ other) * other for other in axes)
            axis /= np.linalg.norm(axis)
        axes.append(axis)
    values = [Fraction(int(row.value), 1 << ROOT_BITS) for row in found]
    scale = np.array([float(v / count ** 2) for v in values]) ** -0.5
    return Whitening(count, sums, np.array(axes) * scale[:, None], [float(v / trace) for v in values])


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))), F.lit(False))


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its coordinate there, centred and scaled to unit variance.

    Vectors that are null, empty or hold a null or non-finite entry are left out,
    as are those of another length than most have (of equally frequent lengths
    the longest). Components come by falling variance, numbered from 1; those
    without variance don't exist, so vectors that are all equal give no rows.
    Rows that repeat a key or a vector all count and all appear.

    Columns: the key, ``component``, ``n`` (vectors fitted), ``deviation`` (exact
    sum of ``(n * x - S) ** 2`` over dimensions; null beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error``
    (how far the covariance of all coordinates is from the identity).
    """
    good = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).where(usable(F.col("vector")))
    length = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    good = good.where(F.size("vector") == (length["length"] if length else 0))
    model = fit_whitening(good.select("vector"), components)
    if model is None:
        model = Whitening(0, np.zeros(0), np.zeros((0, 0)), [])
    error = 0.0
    if model.explained:
        moments = summed_products(good.select("vector"), lambda v: model.whitened(steps(v)), "double") / model.count
        error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(model.axes))).max())

    @F.pandas_udf("deviation string, whitened array<double>")
    def describe(column: pd.Series) -> pd.DataFrame:
        if not len(column) or not model.explained:
            return pd.DataFrame({"deviation": [None] * len(column), "whitened": [[]] * len(column)})
        rows = steps(column)
        return pd.DataFrame({"deviation": [str(v) for v in model.deviation(rows)], "whitened": list(model.whitened(rows))})

    return (good.select("key", describe("vector").alias("d"))
            .select("key", "d.deviation", F.posexplode("d.whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"),
                    F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), "whitened",
                    F.get(F.lit(model.explained).cast("array<double>"), "at").alias("explained"), F.lit(error).alias("identity_error")))
