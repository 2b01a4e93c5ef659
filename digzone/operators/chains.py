"""Split shapes into monotone chains, so that a spatial join compares many segments at a time.

Neither x nor y changes direction along a monotone chain. Its endpoints therefore define its
bounding box, and a ray cast from outside that box crosses the chain exactly when it crosses the
straight segment between them. A chain is stored as that segment, with the end vertices of its
original segments in ``xs`` and ``ys``. Both are null for a single-segment chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from digzone.functions.planar import Segment, as_columns, double_literal
from digzone.operators.grid import (
    SPINE_COLUMNS,
    Grid,
    attributes,
    explode_paths,
    with_spine,
)

# Paths are processed in runs of this many segments, whose direction changes fit in one bitmask.
RUN_SEGMENTS = 8
# A chain is indexed under every grid cell of its bounding box, so a run wider than this many cells
# is kept as individual segments.
RUN_CELLS = 8


def chain_pieces(layer: DataFrame, grid: Grid) -> DataFrame:
    """Split a layer like ``Grid.pieces``, merging consecutive segments into monotone chains."""
    is_open_ring = "on_ring AND get(path, 0) != get(path, size(path) - 1)"
    run_start_range = f"0, greatest(size(walk) - if(is_point, 1, 2), 0), if(is_point, 1, {RUN_SEGMENTS})"
    run_vertices = f"slice(walk, run_start + 1, if(is_point, 1, {RUN_SEGMENTS + 1}))"
    run_extent = (
        "greatest(array_max(xs) - array_min(xs), array_max(ys) - array_min(ys))"
    )
    turn_mask = "(rising_x ^ (rising_x << 1)) | (rising_y ^ (rising_y << 1))"
    split_mask = (
        f"if({run_extent} > {double_literal(RUN_CELLS * grid.size)}, -1, {turn_mask})"
    )
    endpoints = (
        f"coalesce(get({axis}s, {end}), 0D)"
        for end in ("first", "last")
        for axis in "xy"
    )
    vertices_template = (
        "if(last > first + 1, slice({0}, first + 2, last - first), NULL) AS {0}"
    )
    chains = (
        explode_paths(with_spine(grid.ordinary(layer)))
        .selectExpr(
            "*", f"if({is_open_ring}, concat(path, array(get(path, 0))), path) AS walk"
        )
        .selectExpr("*", f"explode(sequence({run_start_range})) AS run_start")
        .selectExpr(
            "*",
            f"inline(array(struct({run_vertices}.x AS xs, {run_vertices}.y AS ys)))",
        )
        # Codegen emits one method per generator, and short methods are JIT-compiled much sooner.
        .selectExpr("*", f"explode(array({_non_decreasing_mask('xs')})) AS rising_x")
        .selectExpr("*", f"explode(array({_non_decreasing_mask('ys')})) AS rising_y")
        # Bit n of ``chain_ends`` is set if a chain ends at vertex n of the run.
        .selectExpr(
            "*",
            f"explode(array({split_mask} & -2 | (1 << (size(xs) - 1)))) AS chain_ends",
        )
        .selectExpr("*", "posexplode_outer(xs) AS (last, head_x)")
        .filter("(chain_ends >> last) & 1 = 1")
        .selectExpr("*", "int(log2(chain_ends & ((1 << last) - 1) | 1)) AS first")
        .selectExpr(
            *attributes(layer),
            *SPINE_COLUMNS,
            "shape.srid",
            "on_ring",
            "if(is_point, run_start, path_no) AS path_no",
            "is_point OR run_start + first <=> 0 AS starts_path",
            *as_columns(Segment(*endpoints)),
            *map(vertices_template.format, ("xs", "ys")),
        )
    )
    return grid.filed(chains, is_straight="xs IS NULL")


def _non_decreasing_mask(array_col: str) -> str:
    """Build SQL for a bitmask with bit n set if ``array_col`` is non-decreasing on segment n."""
    bits = " | ".join(
        f"if(get({array_col}, {n}) <= get({array_col}, {n + 1}), {1 << n}, 0)"
        for n in range(RUN_SEGMENTS)
    )
    return f"if(size({array_col}) > 2, {bits}, 0)"
