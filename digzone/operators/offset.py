"""Builds a buffer polygon around each shape at a given distance.

A segment's buffer intersects any horizontal line in a single interval. Each shape is therefore
sampled with closely spaced scanlines, the intervals on each are merged, and their endpoints are
connected across scanlines. Merging islands and closing holes need no special handling. Shapes are
processed independently, in Arrow batches, because no built-in function can trace a ring.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from digzone.functions import shapes
from digzone.operators.grid import attributes

# Fractions of the tolerance allocated to scanline spacing and to ring simplification.
SCAN_SHARE, THINNING_SHARE = 0.7, 0.28

# Pickle the helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def offset_shapes(layer: DataFrame, distance: float, tolerance: float) -> DataFrame:
    """Replace each shape with its buffer polygon, dropping invalid shapes.

    The polygon contains every point within ``distance - tolerance`` of the shape, and no point
    farther from it than ``distance + tolerance``.
    """
    if not 0 < tolerance < distance:
        raise ValueError("The tolerance must lie between 0 and the distance")

    vertex_type = pa.struct({"x": pa.float64(), "y": pa.float64()})

    def buffer_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outlines = [
                _build_outline(
                    edges.values.to_numpy().reshape(-1, 4),
                    is_polygon.as_py(),
                    distance,
                    tolerance,
                )
                for edges, is_polygon in zip(batch["edges"], batch["filled"])
            ]
            paths = pa.array(outlines, pa.list_(pa.list_(vertex_type)))
            yield batch.drop_columns(["edges", "filled"]).append_column("paths", paths)

    passthrough_columns = [*attributes(layer), "shape.srid"]
    edges = shapes.map_segments(f"array({', '.join(shapes.SEGMENT)})")
    return (
        layer.filter(~shapes.is_invalid_shape())
        .selectExpr(
            *passthrough_columns,
            f"flatten({edges}) AS edges",
            "shape.kind = 'polygon' AS filled",
        )
        .mapInArrow(
            buffer_shapes, layer.select(*passthrough_columns, "shape.paths").schema
        )
        .withColumn("shape", shapes.make_shape("polygon", col("srid"), col("paths")))
        .select(layer.columns)
    )


def _build_outline(
    edges: np.ndarray, is_polygon: bool, distance: float, tolerance: float
) -> list[list[tuple]]:
    spacing = tolerance * SCAN_SHARE
    scanline, x = _merge_interval_endpoints(
        *_compute_scanline_intervals(edges, is_polygon, distance, spacing)
    )
    rings = (
        np.column_stack([x[ring], scanline[ring] * spacing])
        for ring in _trace_rings(scanline, x)
    )
    return [
        list(map(tuple, _simplify_ring(ring, tolerance * THINNING_SHARE)))
        for ring in rings
    ]


def _compute_scanline_intervals(
    edges: np.ndarray, is_polygon: bool, distance: float, spacing: float
) -> tuple:
    """Return the scanline index, left x and right x of each edge-buffer or interior interval."""
    first = np.ceil((edges[:, 1::2].min(axis=1) - distance) / spacing).astype(np.int64)
    counts = (
        np.floor((edges[:, 1::2].max(axis=1) + distance) / spacing).astype(np.int64)
        - first
        + 1
    )
    scanline = np.arange(counts.sum()) + np.repeat(
        first - np.cumsum(counts) + counts, counts
    )
    x1, y1, x2, y2 = np.repeat(edges.T, counts, axis=1)
    y, dx, dy = scanline * spacing, x2 - x1, y2 - y1

    def compute_bound(direction: int) -> np.ndarray:
        """Return the extreme x, where the edge's normal ends on the scanline or on an end cap."""
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (
                y - y1 + direction * distance * np.sign(dy) * dx / np.hypot(dx, dy)
            ) / dy
        t = np.where(dy == 0, direction * dx > 0, np.clip(t, 0, 1))
        half_chord = np.sqrt(np.maximum(distance**2 - (y1 + t * dy - y) ** 2, 0))
        return x1 + t * dx + direction * half_chord

    crossings = np.flatnonzero(is_polygon & ((y1 > y) != (y2 > y)))
    crossing_x = (
        x1[crossings] + dx[crossings] * (y[crossings] - y1[crossings]) / dy[crossings]
    )
    order = np.lexsort((crossing_x, scanline[crossings]))
    return (
        np.concatenate([scanline, scanline[crossings][order][::2]]),
        np.concatenate([compute_bound(-1), crossing_x[order][::2]]),
        np.concatenate([compute_bound(1), crossing_x[order][1::2]]),
    )


def _merge_interval_endpoints(
    scanline: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple:
    """Merge overlapping intervals and return the scanline index and x of their endpoints."""
    # Complex numbers sort by their real part first, which is faster than sorting by two keys.
    lefts = np.sort(scanline + 1j * left)
    rights = np.sort(scanline + 1j * right)
    has_gap = lefts[1:] > rights[:-1]
    endpoints = np.concatenate(
        [lefts[np.append(True, has_gap)], rights[np.append(has_gap, True)]]
    )
    return endpoints.real, endpoints.imag


def _trace_rings(scanline: np.ndarray, x: np.ndarray) -> list[list[int]]:
    """Trace closed rings by pairing interval endpoints on adjacent scanlines from left to right."""
    count = len(scanline)
    pairs = np.lexsort(
        (np.tile(x, 2), np.concatenate([scanline, scanline - 1]))
    ).reshape(-1, 2)
    partner = np.empty(2 * count, np.int64)
    partner[pairs] = pairs[:, ::-1]
    # Each endpoint has an upper and a lower port. Traversal enters by one and exits by the other.
    next_port = ((partner + count) % (2 * count)).tolist()
    rings, unvisited = [], set(range(count))
    while unvisited:
        start = min(unvisited)
        ring, port = [start], next_port[start]
        while port != start:
            ring.append(port % count)
            port = next_port[port]
        unvisited.difference_update(ring)
        rings.append([*ring, start])
    return rings


def _simplify_ring(ring: np.ndarray, tolerance: float) -> np.ndarray:
    """Simplify a ring to within ``tolerance`` using the Douglas-Peucker algorithm."""
    points = ring[:, 0] + 1j * ring[:, 1]
    indices = np.arange(len(ring) - 1)
    keep_indices = np.array([0, len(ring) - 1])
    while True:
        chord = np.repeat(np.arange(len(keep_indices) - 1), np.diff(keep_indices))
        offset = points[:-1] - points[keep_indices][chord]
        span = np.diff(points[keep_indices])[chord]
        t = (offset * span.conj()).real / np.maximum((span * span.conj()).real, 1e-300)
        error = np.abs(offset - np.clip(t, 0, 1) * span)
        is_split_point = (error > tolerance) & (
            error == np.maximum.reduceat(error, keep_indices[:-1])[chord]
        )
        if not is_split_point.any():
            return ring[keep_indices]
        keep_indices = np.union1d(
            keep_indices,
            np.maximum.reduceat(
                np.where(is_split_point, indices, 0), keep_indices[:-1]
            ),
        )
