"""Whitened components against NumPy, with repeated, missing and very different variances."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.llm.whitening import exact_products, root, roots_above, whiten

SCHEMA = "vec_id long, embedding array<double>, component string"


def whitened(spark, rows, **options):
    found = whiten(spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA), **options)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return found.collect()


def coordinates(found):
    table = {(r.vec_id, r.component): r.whitened for r in found}
    ids, parts = (sorted({key[k] for key in table}) for k in (0, 1))
    return np.array([[table[i, c] for c in parts] for i in ids])


def test_products_are_exact():
    rows = np.random.default_rng(1).integers(-(1 << 44), 1 << 44, (50, 4))
    big = rows.astype(object)
    assert (exact_products(rows) == big.T @ big).all()


def test_roots_are_counted_and_found():
    """(x - 3)(x - 3)(x - 10)x"""
    polynomial = [0, -90, 69, -16, 1]
    assert [roots_above(polynomial, at) for at in (-1, 0, 2, 3, 9, 10)] == [4, 3, 3, 1, 1, 0]
    assert [root(polynomial, rank) for rank in (1, 2, 3, 4)] == [10, 3, 3, 0]


def test_equals_the_eigenvectors_of_the_covariance(spark):
    """The variances differ by twelve orders of magnitude."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(200, 6)) * [1e6, 1e3, 30, 7, 3, 1] @ np.linalg.qr(rng.normal(size=(6, 6)))[0] + 5000
    found = whitened(spark, list(enumerate(vectors.tolist())))
    x = np.floor(64 * vectors)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = coordinates(found)
    assert np.abs(np.cov(got.T, bias=True) - np.eye(6)).max() < 1e-9 and found[0].identity_error < 1e-9
    want = ((x - x.mean(0)) @ axes / np.sqrt(values))[:, ::-1]
    signs = np.sign((got * want).sum(0))
    assert np.abs(got[:, :3] - (want * signs)[:, :3]).max() < 1e-6
    assert np.allclose([r.explained for r in sorted(found)[:6]], values[::-1] / values.sum())
    whole = [[int(v) for v in row] for row in x]
    sums = [sum(c) for c in zip(*whole)]
    assert {r.vec_id: int(r.deviation) for r in found} == {
        i: sum((200 * v - s) ** 2 for v, s in zip(row, sums)) for i, row in enumerate(whole)}


def test_repeated_variances_and_flat_dimensions(spark):
    corners = [(i, [float(a), float(b), 1.0]) for i, (a, b) in enumerate([(-1, -1), (-1, 1), (1, -1), (1, 1)])]
    found = whitened(spark, corners)
    got = coordinates(found)
    assert got.shape == (4, 2) and np.allclose(got.T @ got / 4, np.eye(2))
    assert {r.explained for r in found} == {0.5} and coordinates(whitened(spark, corners, components=1)).shape == (4, 1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])]])
def test_without_variance(spark, rows):
    assert whitened(spark, rows) == []


def test_unusable_vectors_are_left_out(spark):
    """Null, empty, incomplete, infinite and shorter vectors go; repeated rows and rows without a key stay."""
    good = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [2.0, 0.5]), (3, [1.0, 3.0])]
    bad = [(4, None), (5, []), (6, [1.0, None]), (7, [1.0, float("nan")]), (8, [float("-inf"), 0.0]), (9, [4.0])]
    found = whitened(spark, good + bad)
    assert sorted(str(r.vec_id) for r in found) == ["1"] * 4 + ["3"] * 2 + ["None"] * 2 and {r.n for r in found} == {4}


def test_entries_beyond_the_largest_count(spark):
    found = whitened(spark, [(1, [1e300]), (2, [0.0]), (3, [-1e300])])
    assert np.allclose(sorted(r.whitened for r in found), np.array([-1, 0, 1]) * 1.5 ** 0.5)
