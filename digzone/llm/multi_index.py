"""An inverted multi-index of unit vectors (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with a separate codebook. The centroid pairs form a grid of
cells that partitions the space far more finely than a single codebook of the same cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from digzone.llm.batches import ranges

KMEANS_ITERATIONS = 10
ROWS_PER_BATCH = 2048


def to_unit_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions`` and return L2-normalised float64 rows."""
    sizes = vectors.value_lengths().to_numpy().astype(np.int64)
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (sizes == dimensions).all():
        matrix = values.reshape(len(sizes), dimensions)
    else:
        matrix = np.zeros((len(sizes), dimensions))
        columns = ranges(np.zeros_like(sizes), sizes)
        in_bounds = columns < dimensions
        matrix[
            np.repeat(np.arange(len(sizes)), sizes)[in_bounds], columns[in_bounds]
        ] = values[in_bounds]
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)


def fit_codebooks(sample: np.ndarray, n_centroids: int, seed: int) -> list[np.ndarray]:
    """Fit one codebook for each half of the sample vectors using Lloyd's k-means."""
    rng, codebooks = np.random.default_rng(seed), []
    for half in _split_subvectors(sample):
        codebook = half[rng.choice(len(half), n_centroids, replace=False)]
        for _ in range(KMEANS_ITERATIONS):
            assignments = _nearest_centroids(half, codebook)
            counts = np.bincount(assignments, minlength=n_centroids)
            sums = np.zeros_like(codebook)
            np.add.at(sums, assignments, half)
            codebook[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
        codebooks.append(codebook)
    return codebooks


class MultiIndex:
    """A two-codebook index where cell ``i * side + j`` represents the centroid pair (i, j)."""

    def __init__(self, codebooks: list[np.ndarray]) -> None:
        self._codebooks = codebooks
        self.side = len(codebooks[0])
        self.dimensions = sum(codebook.shape[1] for codebook in codebooks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_codes, second_codes = map(
            _nearest_centroids, _split_subvectors(vectors), self._codebooks
        )
        return first_codes * self.side + second_codes

    def nearest_cells(self, vectors: np.ndarray, n_cells: int) -> np.ndarray:
        """Return the ``n_cells`` nearest cells for each vector, ordered by distance.

        Uses multi-sequence traversal with both codebooks sorted by distance. The frontier holds
        the next unvisited cell of each grid row. Each step selects the nearest one and advances
        its row. The traversal is vectorised across all input vectors.
        """
        dist_a, dist_b = map(
            _centroid_distances, _split_subvectors(vectors), self._codebooks
        )
        rows, columns = (
            np.argsort(dist, kind="stable")[:, :n_cells] for dist in (dist_a, dist_b)
        )
        dist_a, dist_b = np.take_along_axis(dist_a, rows, 1), np.take_along_axis(
            dist_b, columns, 1
        )
        dist_b = np.pad(dist_b, ((0, 0), (0, 1)), constant_values=np.inf)
        frontier = dist_a + dist_b[:, :1]
        next_column = np.zeros(dist_a.shape, np.int64)
        cells = np.empty((len(vectors), n_cells), np.int64)
        vector_idx = np.arange(len(vectors))
        for step in range(n_cells):
            row = frontier.argmin(axis=1)
            column = next_column[vector_idx, row]
            cells[:, step] = (
                rows[vector_idx, row] * self.side + columns[vector_idx, column]
            )
            next_column[vector_idx, row] = column + 1
            frontier[vector_idx, row] = (
                dist_a[vector_idx, row] + dist_b[vector_idx, column + 1]
            )
        return cells

    def steps_to(self, vector: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the number of traversal steps needed to reach each of ``cells`` from ``vector``."""
        (dist_a,), (dist_b,) = map(
            _centroid_distances, _split_subvectors(vector[None]), self._codebooks
        )
        distances = dist_a[cells // self.side] + dist_b[cells % self.side] + 1e-12
        return np.searchsorted(np.sort(dist_b), distances[:, None] - dist_a).sum(axis=1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _centroid_distances(halves: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each subvector's squared norm."""
    return (codebook * codebook).sum(axis=1) - 2 * halves @ codebook.T


def _nearest_centroids(halves: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    batches = np.array_split(halves, len(halves) // ROWS_PER_BATCH + 1)
    return np.concatenate(
        [_centroid_distances(batch, codebook).argmin(axis=1) for batch in batches]
    )
