"""Deterministic k-means whose result does not depend on how the input is partitioned.

Scores are integers, so their sums are exact in any order. Centres are initialised from a sample
selected by key hash, then refined with Lloyd's algorithm over all rows until convergence.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, expr, xxhash64

from digzone.functions.planar import double_literal

SAMPLE_ROWS = 20_000
NUM_RESTARTS = 8
SEED = 7


def fit_centres(
    df: DataFrame,
    key_col: str,
    count: int,
    tolerance: float,
    sample_rows: int = SAMPLE_ROWS,
) -> np.ndarray:
    """Fit up to ``count`` centres to the integer array column ``scores`` of a non-empty DataFrame.

    Iteration stops when no centre moves more than ``tolerance`` along any axis.
    """
    sample_table = (
        df.orderBy(xxhash64(key_col), key_col)
        .limit(sample_rows)
        .select("scores")
        .toArrow()
    )
    sample = np.array(sample_table["scores"].to_pylist(), float)
    rng = np.random.default_rng(SEED)
    candidates = [
        _refine_centres(sample, _init_centres(sample, count, rng))
        for _ in range(NUM_RESTARTS)
    ]
    centres = min(
        candidates,
        key=lambda candidate: _squared_distances(sample, candidate).min(axis=1).sum(),
    )

    sum_exprs = [
        F.sum(col("scores")[axis].cast("decimal(20, 0)"))
        for axis in range(len(centres[0]))
    ]
    while True:
        new_centres = centres.copy()
        clusters = df.groupBy(nearest_centre(centres)["number"])
        for cluster_id, size, *totals in clusters.agg(
            F.count("*"), *sum_exprs
        ).collect():
            new_centres[cluster_id] = np.array(totals, float) / size
        if np.abs(new_centres - centres).max() <= tolerance:
            return new_centres
        centres = new_centres


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the ``squared`` distance and index (``number``) of the centre nearest ``scores``."""

    def build_distance_struct(cluster_id: int) -> Column:
        squared_diffs = (
            f"pow(scores[{axis}] - {double_literal(x)}, 2)"
            for axis, x in enumerate(centres[cluster_id])
        )
        return expr(
            f"struct({' + '.join(squared_diffs)} AS squared, {cluster_id} AS number)"
        )

    return array_min(array(*map(build_distance_struct, range(len(centres)))))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _init_centres(
    sample: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise ``count`` centres by k-means++, or fewer if the sample has fewer distinct rows."""
    centres = sample[[rng.integers(len(sample))]]
    while (
        len(centres) < count
        and (sq_distances := _squared_distances(sample, centres).min(axis=1)).any()
    ):
        centres = np.vstack(
            [
                centres,
                sample[rng.choice(len(sample), p=sq_distances / sq_distances.sum())],
            ]
        )
    return centres


def _refine_centres(sample: np.ndarray, centres: np.ndarray) -> np.ndarray:
    best_cost = np.inf
    while (
        cost := (sq_distances := _squared_distances(sample, centres)).min(axis=1).sum()
    ) < best_cost:
        best_cost, labels = cost, sq_distances.argmin(axis=1)
        centres = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres
