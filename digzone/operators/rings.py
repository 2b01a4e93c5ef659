"""Validate polygon rings and compute their nesting, for formats that require explicit holes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    size,
    sort_array,
    struct,
)

from digzone.functions import planar, shapes
from digzone.operators.grid import CELL_COLUMNS, Grid, attributes, split_groups_by_scale
from digzone.operators.keyed import union_all
from digzone.operators.pairing import join_cells
from digzone.operators.spatial_join import (
    LEFT,
    RIGHT,
    SEGMENTS_INTERSECT,
    has_start_crossing,
)

# A polygon's rings without empty paths, consecutive duplicate vertices or a repeated closing vertex.
OPEN_RINGS = """transform(
    filter(shape.paths, path -> size(path) > 0),
    path -> filter(path, (vertex, place) -> vertex != path[(place + 1) % size(path)]))"""


def compute_ring_nesting(layer: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return the attributes and ring nesting of each polygon whose rings are valid.

    Rings are valid if each has at least three distinct vertices and none touches or crosses itself
    or another. For each of the ``OPEN_RINGS``, ``around`` holds an array with the indices of its
    enclosing rings. Edges are compared only within a grid cell.
    """
    keys = attributes(layer)
    polygons = layer.filter(shapes.is_polygon())
    rings = polygons.selectExpr(
        "*", f"posexplode({OPEN_RINGS}) AS (ring, vertices)"
    ).select(
        *keys,
        "ring",
        size("vertices").alias("corners"),
        col("shape").withField("paths", array("vertices")).alias("shape"),
    )
    comparisons = (
        _compare_rings(part_grid.pieces(part), keys, part_grid)
        for part, part_grid in split_groups_by_scale(
            rings.filter("corners >= 3"), keys, grid, polygons
        )
    )
    vertex_count_checks = rings.selectExpr(*keys, "ring", "corners < 3 AS faulty")
    return (
        union_all([vertex_count_checks, *comparisons])
        .groupBy(*keys, "ring")
        .agg(
            bool_or("faulty").alias("faulty"), collect_list("encloser").alias("around")
        )
        .groupBy(keys)
        .agg(
            bool_or("faulty").alias("faulty"),
            sort_array(collect_list(struct("ring", "around")))["around"].alias(
                "around"
            ),
        )
        .filter("NOT faulty")
        .drop("faulty")
    )


def _compare_rings(pieces: DataFrame, keys: list[str], grid: Grid) -> DataFrame:
    """Flag intersecting ring pairs and find each ``encloser`` containing the start of ``ring``."""
    vertex_offset = (
        "if(l.ring = r.ring, pmod(r.vertex_no - l.vertex_no, l.corners), NULL)"
    )
    # Adjacent edges always share a vertex; they overlap only if the second doubles back.
    is_opposite = f"{LEFT.dx} * {RIGHT.dx} + {LEFT.dy} * {RIGHT.dy} < 0"
    is_spike = f"{planar.side(LEFT, RIGHT.end)} = 0 AND {is_opposite}"
    is_invalid = f"""CASE {vertex_offset} WHEN 1 THEN {is_spike} WHEN 0 THEN false
        WHEN l.corners - 1 THEN false ELSE {SEGMENTS_INTERSECT} END"""
    flips_parity = f"(l.ring != r.ring AND {has_start_crossing('r.', 'l.', grid)})"
    return (
        join_cells(pieces, pieces, [*keys, *CELL_COLUMNS])
        .selectExpr(
            *keys,
            "r.ring",
            "l.ring AS other",
            f"{is_invalid} AS faulty",
            f"{flips_parity} AS flips",
        )
        .filter("faulty OR flips")
        .groupBy(*keys, "ring", "other")
        .agg(bool_or("faulty").alias("faulty"), count_if("flips").alias("flips"))
        .selectExpr(
            *keys, "ring", "faulty", "if(flips % 2 = 1, other, NULL) AS encloser"
        )
    )
