"""Tile oversized shapes into grid pieces, only in cells that another layer occupies.

A shape with one outlier vertex may cover too many cells to enumerate. Instead, the other layer's
occupied cells are rolled up into a quadtree, and the shape's segments descend it with one equi-join
per level. Each segment moves only into the occupied child cells relevant to it. The work scales
with the occupied cells the shape actually reaches, no join key has more than a few hundred
children, and the resulting pieces can be joined like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from digzone.functions import planar
from digzone.functions.planar import Segment, as_columns, double_literal
from digzone.operators.grid import (
    CELL_COLUMNS,
    CELL_SLACK,
    FAR_CELLS,
    CELL_KEY,
    SPINE_COLUMNS,
    SPINE_SEGMENT,
    Grid,
    attributes,
    explode_segments,
    with_points,
    with_spine,
)
from digzone.operators.keyed import lookup_join, spread
from digzone.operators.lineage import materialize

# Number of quadtree levels to descend in each step.
LEVELS_PER_STEP = 4

_PARENT_CELL = ["parent_x", "parent_y"]
_EDGE = Segment.named("edge.")
_SPINE = Segment.named("spine.")


def refined_pieces(
    oversized: DataFrame, other_pieces: DataFrame, grid: Grid, margin: float = 0.0
) -> DataFrame:
    """Return ``Grid.pieces`` for shapes of any size, limited to the cells of ``other_pieces``."""
    occupied = materialize(other_pieces.select(CELL_KEY).distinct())
    widths = ", ".join(f"max({axis}) - min({axis})" for axis in CELL_COLUMNS)
    levels = occupied.selectExpr(f"greatest({widths}, 1)").first()[0].bit_length()

    segments = explode_segments(
        with_spine(with_points(oversized)), [*attributes(oversized), *SPINE_COLUMNS]
    )
    df = segments.selectExpr(
        f"* EXCEPT ({', '.join(SPINE_COLUMNS)})",
        f"{_interpolate_from_nearer_end(Segment.named())} AS edge",
        f"if(on_ring AND y1 != y2, {_interpolate_from_nearer_end(SPINE_SEGMENT)}, NULL) AS spine",
    )
    segment_cols, join_key = df.columns, ["srid"]
    for level in reversed(range(0, levels, LEVELS_PER_STEP)):
        nodes = occupied.selectExpr(
            "srid", *_ancestor_cell_columns(level, CELL_COLUMNS)
        ).distinct()
        nodes = nodes.selectExpr(
            "*", *_ancestor_cell_columns(LEVELS_PER_STEP, _PARENT_CELL)
        )
        parent_df = spread(df, *df.columns).withColumnsRenamed(
            dict(zip(CELL_COLUMNS, _PARENT_CELL))
        )
        df = lookup_join(parent_df, nodes, join_key, "inner").select(
            *segment_cols, *CELL_COLUMNS
        )
        df = df.filter(_is_relevant_cell(Grid(grid.size * 2**level), margin))
        join_key = ["srid", *_PARENT_CELL]

    is_past_spine = f"{planar.x_nearest_y(_SPINE, grid.cell.max_y)} < {grid.cell.min_x}"
    return df.selectExpr(
        "* EXCEPT (edge, spine, starts_path)",
        f"starts_path AND {grid.holds(Segment.named().start)} AS starts_path",
        f"coalesce({grid.leaves_by_top} AND {is_past_spine}, false) AS past_spine",
    )


def _ancestor_cell_columns(levels: int, names: list[str]) -> list[str]:
    return [
        f"shiftright({axis}, {levels}) AS {name}"
        for axis, name in zip(CELL_COLUMNS, names)
    ]


def _interpolate_from_nearer_end(segment: Segment) -> str:
    """Return SQL for the segment oriented to start at the endpoint with the smaller absolute x.

    Points interpolated from there are as precise as their own x allows, however far the other end.
    """
    forward, backward = (
        f"struct({', '.join(as_columns(oriented))})"
        for oriented in (segment, Segment(*segment.end, *segment.start))
    )
    return f"if(abs({segment.x1}) <= abs({segment.x2}), {forward}, {backward})"


def _is_relevant_cell(grid: Grid, margin: float) -> str:
    """Return a SQL predicate for cells within ``margin`` of the edge, or between it and its spine.

    If the predicate holds for a cell, it also holds for all of that cell's ancestors.
    """
    cell, box = grid.cell, _EDGE.box
    low = f"greatest({box.min_y}, {cell.min_y} - {double_literal(margin)})"
    high = f"least({box.max_y}, {cell.max_y} + {double_literal(margin)})"
    xs = ", ".join(
        planar.x_nearest_y(segment, y, if_horizontal)
        for segment in (_EDGE, _SPINE)
        for y, if_horizontal in ((low, 0), (high, 1))
    )
    rounding_error = f"greatest(abs({_EDGE.x1}), abs({_SPINE.x1})) * {double_literal(CELL_SLACK / FAR_CELLS)}"
    tolerance = (
        f"({double_literal(margin + CELL_SLACK * grid.size)} + {rounding_error})"
    )
    return (
        f"{low} <= {high} AND least({xs}) <= {cell.max_x} + {tolerance}"
        f" AND greatest({xs}) >= {cell.min_x} - {tolerance}"
    )
