"""Test density-based clustering against a brute-force pairwise implementation."""

from __future__ import annotations

import numpy as np
import pytest

from digzone.operators.density import cluster_by_density
from tests.support.tables import assert_same_rows, rows


def brute_force(points: np.ndarray) -> list[tuple]:
    is_neighbour = ((points[:, None] - points) ** 2).sum(axis=2) <= 100**2
    is_core = is_neighbour.sum(axis=1) >= 10
    noise = len(points)
    labels, previous_labels = np.arange(noise), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.where(is_neighbour & is_core, labels, noise).min(axis=1),
            labels,
        )
    return [
        (n, bool(is_core[n]), None if c == noise else c)
        for n, c in enumerate(labels.tolist())
    ]


@pytest.mark.parametrize(("bridge", "clusters"), [([], 2), ([(30 - 60, 30 + 80)], 1)])
def test_dense_clusters_merge_only_with_bridge_point(spark, bridge, clusters):
    """Use parallel diagonals just over 100 apart, whose bounding boxes are much closer."""
    rng = np.random.default_rng(1)
    diagonal = np.arange(0, 60, 0.125)[:, None] * [1, 1]
    distant_points = rng.integers(-3000, -2100, (300, 2))
    points = rng.permutation(
        np.vstack(
            [
                diagonal,
                diagonal + [-71, 71],
                *bridge,
                distant_points,
                distant_points[:40],
            ]
        )
    )
    expected = brute_force(points)
    assert (
        len({cluster for n, _, cluster in expected if points[n, 0] > -1000}) == clusters
    )

    records = [(n, x, y) for n, (x, y) in enumerate(points.tolist())]
    actual = cluster_by_density(
        spark.createDataFrame(records, "id bigint, x double, y double"), 100, 10
    )
    assert_same_rows(rows(actual), expected)
