"""Kernel densities on a grid: they integrate to the group's share, and equal the plain sum of kernels."""

from __future__ import annotations

import numpy as np
import pytest

from tripflow.operators.density import origin_density


@pytest.fixture(scope="module")
def points(spark):
    """Made-up trip origins of two groups, three quarters of them in the first, and one without a place."""
    rng = np.random.default_rng(4)
    rows = [(int(i % 4 == 0), float(40 + a), float(-74 + 2 * b + a)) for i, (a, b) in enumerate(rng.normal(size=(4000, 2)))]
    return spark.createDataFrame([*rows, (0, None, 1.0)], "hour int, start_lat double, start_lng double")


@pytest.mark.parametrize("grid", [11, 60])
def test_integrates_to_the_share(points, grid):
    """With 11 grid points the kernel is about a third as wide as a cell."""
    found = origin_density(points, "hour", grid=grid).toPandas()
    for (group, kind), rows in found.groupby(["group", "kind"]):
        sides = [np.diff(np.unique(rows[axis])).mean() for axis in ("lat", "lng") if kind in ("joint", axis)]
        assert rows["density"].sum() * np.prod(sides) == pytest.approx([0.75, 0.25][group], rel=0.01)


def test_fine_grid_equals_the_sum_of_kernels(points):
    found = origin_density(points, "hour", grid=200).where("group = 1 AND kind = 'lat'").toPandas()
    lat = np.array([r.start_lat for r in points.where("hour = 1").collect()])
    width = lat.std(ddof=1) * len(lat) ** -0.2
    plain = np.exp(-0.5 * ((found["lat"].to_numpy()[:, None] - lat) / width) ** 2).mean(1) / width / np.sqrt(2 * np.pi) * 0.25
    assert np.abs(found["density"] - plain).max() < 0.01 * plain.max()
