"""The per-task clipping step of ``build_voronoi_cells``, for tiles with a few sites each."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CORNERS = {"x": ("min", "max", "max", "min"), "y": ("min", "min", "max", "max")}


def clip_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the Voronoi cell ``ring`` of each ``site`` in ``rivals``, clipped to its ``tile``."""
    for batch in batches:
        sites, site_counts = (
            batch["rivals"].flatten(),
            batch["rivals"].value_lengths().to_numpy(),
        )
        tile_idx = np.repeat(np.arange(len(site_counts)), site_counts)
        site_idx = np.arange(len(sites))
        tiles, first_site_idx = (
            batch["tile"].take(tile_idx),
            (site_counts.cumsum() - site_counts)[tile_idx],
        )
        coords = np.stack([sites.field(axis).to_numpy() for axis in CORNERS])
        corners = [
            np.stack(
                [tiles.field(f"{bound}_{axis}").to_numpy() for bound in bounds], axis=1
            ).ravel()
            for axis, bounds in CORNERS.items()
        ]
        vertices = np.stack(corners)
        ring_idx = np.repeat(site_idx, 4)
        for offset in range(site_counts.max(initial=0)):
            # Once a tile's sites are exhausted, clip each against itself, which is a no-op.
            other_idx = np.where(
                offset < site_counts[tile_idx], first_site_idx + offset, site_idx
            )
            vertices, ring_idx = _clip_rings(
                vertices,
                ring_idx,
                coords.take(ring_idx, 1),
                coords.take(other_idx[ring_idx], 1),
            )
        ring_offsets = pa.array(
            np.searchsorted(ring_idx, np.arange(len(sites) + 1)), pa.int32()
        )
        rings = pa.ListArray.from_arrays(
            ring_offsets, pa.StructArray.from_arrays(vertices, ["x", "y"])
        )
        yield pa.record_batch(
            {"tile": tiles, "site": sites.field("site"), "ring": rings}
        )


def _clip_rings(
    vertices: np.ndarray, ring_idx: np.ndarray, site: np.ndarray, other_site: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip rings to the half-plane nearer ``site`` than ``other_site`` (Sutherland-Hodgman)."""
    sq_dist_diff = (
        (site - other_site) * ((site - vertices) + (other_site - vertices))
    ).sum(axis=0)
    next_idx = np.arange(1, len(ring_idx) + 1)
    next_idx[np.diff(ring_idx, append=-1) != 0] = np.flatnonzero(
        np.diff(ring_idx, prepend=-1)
    )
    crosses = np.sign(sq_dist_diff) * np.sign(sq_dist_diff[next_idx]) < 0
    repeats = (sq_dist_diff <= 0).astype(np.int64) + crosses
    a, b = np.flatnonzero(crosses), next_idx[crosses]
    fraction = sq_dist_diff[a] / (sq_dist_diff[a] - sq_dist_diff[b])
    clipped = np.repeat(vertices, repeats, axis=1)
    clipped[:, repeats.cumsum()[a] - 1] = (
        vertices[:, a] + (vertices[:, b] - vertices[:, a]) * fraction
    )
    return clipped, np.repeat(ring_idx, repeats)
