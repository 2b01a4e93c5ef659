"""Explodes shapes into flat rows on a square grid, so that Spark can join and group them by cell.

A *piece* is one segment of a shape, assigned to one cell. Pieces are small, fixed-width rows
regardless of the size of their shape, and are built without a shuffle. A cell's pieces are enough
to evaluate any spatial predicate in that cell, including point-in-polygon tests.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from digzone.functions import planar, shapes
from digzone.functions.planar import BoundingBox, Point, Segment, double_literal
from digzone.operators.keyed import lookup_join

CELL_COLUMNS = ["cell_x", "cell_y"]
CELL_KEY = [*CELL_COLUMNS, "srid"]
# Columns a piece may have in addition to its layer's attributes.
PIECE_COLUMNS = [
    *CELL_KEY,
    *Segment._fields,
    *(
        "on_ring",
        "path_no",
        "vertex_no",
        "starts_path",
        "past_spine",
        "xs",
        "ys",
        "lane",
    ),
]
# A polygon's spine is the segment from its lowest to its highest vertex.
SPINE_COLUMNS = ["lowest", "highest"]
SPINE_SEGMENT = Segment(*Point.named("lowest."), *Point.named("highest."))

# Padding for computed search ranges, in feet and in cells, so rounding never drops a candidate.
ROUNDING_SLACK, CELL_SLACK = 1e-5, 2.0**-16

# A shape is oversized ("vast") if it spans more than VAST_CELLS, usually due to one outlier
# coordinate, or lies beyond FAR_CELLS, where doubles are close to losing cell-level precision.
VAST_CELLS, FAR_CELLS = 256, 2**31
# Pieces in one cell lie within 2**26 lattice steps of each other, so their products fit a double.
LATTICE_STEPS = 2**26 // (2 * VAST_CELLS)
# A group with an oversized shape is processed on a grid where that shape spans this many cells.
COARSE_CELLS = 64
# No shape is oversized at this cell size.
MAX_CELL_SIZE = 2**1016


def attributes(layer: DataFrame) -> list[str]:
    """Return the layer's column names, excluding ``shape``."""
    return [name for name in layer.columns if name != "shape"]


def extract_segments(layer: DataFrame) -> DataFrame:
    """Return one row per segment of every valid shape.

    Each row has the layer's attributes, ``srid``, ``on_ring`` (the shape is a polygon),
    ``path_no``, ``vertex_no``, ``starts_path`` and the endpoints ``x1``, ``y1``, ``x2``, ``y2``.
    Every path is connected, since each vertex of a point shape is numbered as a separate path.
    """
    return explode_segments(with_points(layer), attributes(layer))


def with_points(layer: DataFrame) -> DataFrame:
    """Filter to valid shapes and add a ``points`` column with all their vertices.

    Exploding a single-element array stops the optimiser from inlining the element's expression at
    each use. The generated code is then less than half as long, and is compiled far sooner.
    """
    return (
        layer.selectExpr("*", f"explode(array({shapes.VERTICES})) AS points")
        .selectExpr("*", "explode(array(concat(points.x, points.y))) AS numbers")
        .filter(
            f"{shapes.HAS_KNOWN_KIND} AND size(points) > 0 AND {shapes.are_finite('numbers')}"
        )
        .selectExpr(
            "*",
            "shape.kind <=> 'point' AS is_point",
            "shape.kind <=> 'polygon' AS on_ring",
        )
    )


def explode_paths(points_df: DataFrame) -> DataFrame:
    """Explode ``with_points`` output to one row per ``path``. A point shape counts as one path."""
    paths = "if(is_point, array(points), shape.paths)"
    return points_df.selectExpr("*", f"posexplode({paths}) AS (path_no, path)")


def explode_segments(points_df: DataFrame, kept: list[str]) -> DataFrame:
    """Explode ``with_points`` output to one row per segment, retaining the ``kept`` columns."""
    # Coordinates are never null here; coalesce marks them non-nullable to avoid later null checks.
    endpoints = Segment(
        *(f"coalesce({name}, 0D)" for name in ("tail.x", "tail.y", "head.x", "head.y"))
    )
    return (
        explode_paths(points_df)
        .selectExpr("*", "posexplode(path) AS (vertex_no, tail)")
        .filter("is_point OR on_ring OR vertex_no = 0 OR vertex_no + 1 < size(path)")
        .selectExpr(
            "*",
            "get(path, if(is_point, vertex_no, (vertex_no + 1) % size(path))) AS head",
        )
        .selectExpr(
            *kept,
            "shape.srid",
            "on_ring",
            "if(is_point, vertex_no, path_no) AS path_no",
            "if(is_point, 0, vertex_no) AS vertex_no",
            "is_point OR vertex_no = 0 AS starts_path",
            *planar.as_columns(endpoints),
        )
    )


def with_spine(points_df: DataFrame) -> DataFrame:
    """Add each polygon's ``lowest`` and ``highest`` vertices, the endpoints of its spine."""

    def vertex_at(extremum_func: str) -> str:
        return (
            f"get(points, int(array_position(heights, {extremum_func}(heights))) - 1)"
        )

    return points_df.selectExpr(
        "*", "if(on_ring, points.y, NULL) AS heights"
    ).selectExpr(
        "*",
        f"{vertex_at('array_min')} AS lowest",
        f"{vertex_at('array_max')} AS highest",
    )


def _effective_span(vertices: str) -> str:
    """Return SQL for a shape's span, increased if its distance from the origin needs wider cells."""
    first_vertex = Point.named(f"get({vertices}, 0).")
    distance = f"greatest(abs({first_vertex.x}), abs({first_vertex.y})) * {double_literal(VAST_CELLS / FAR_CELLS)}"
    return planar.clamp(
        shapes.extent(vertices).span, distance, double_literal(sys.float_info.max)
    )


def _next_power_of_two(at_least: float) -> float:
    return 2.0 ** math.ceil(math.log2(at_least))


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, each inclusive of its left and bottom borders.

    The cell size affects an operator's cost, never its result. It works best near the width of a
    typical polygon, and must be a power of two so that cell borders are exact in floating point.
    ``on_lattice`` means all coordinates are known to be multiples of ``size / LATTICE_STEPS``.
    """

    size: float = 512.0
    on_lattice: bool = False

    def __post_init__(self) -> None:
        if math.frexp(self.size)[0] != 0.5:
            raise ValueError(f"The cell size must be a power of two, not {self.size}")

    def is_vast(self) -> Column:
        """Return whether a row's shape is oversized, spanning too many cells to be indexed."""
        return expr(self._is_vast(shapes.VERTICES)) & ~shapes.is_invalid_shape()

    def ordinary(self, layer: DataFrame) -> DataFrame:
        """Apply ``with_points`` and filter out oversized shapes."""
        return with_points(layer).filter(f"NOT {self._is_vast('points')}")

    def irregularity(self, layer: DataFrame) -> str | None:
        """Report any oversized shape (``vast``), or else any unaligned vertex (``off_lattice``)."""
        is_oversized = f"{self._is_vast('points')} AND NOT {shapes.IS_INVALID_SHAPE}"
        lattice_coords = (
            f"{axis} * {double_literal(LATTICE_STEPS / self.size)}"
            for axis in Point.named()
        )
        worst_violation = (
            layer.selectExpr("shape", f"{shapes.VERTICES} AS points")
            .selectExpr("points", f"if({is_oversized}, 'vast', 'off_lattice') AS fault")
            .selectExpr("fault", "inline_outer(points)")
            .filter(
                " OR ".join(
                    [
                        "fault = 'vast'",
                        *(f"{coord} != rint({coord})" for coord in lattice_coords),
                    ]
                )
            )
            .orderBy(desc("fault"))
            .first()
        )
        return worst_violation and worst_violation.fault

    def coarser(self, factor: int, *oversized_dfs: DataFrame) -> Grid:
        """Return a grid at least ``factor`` times coarser that fits the smallest oversized shape."""
        min_span = min(
            df.selectExpr(f"min({_effective_span(shapes.VERTICES)})").first()[0]
            for df in oversized_dfs
        )
        scaled_size = min(math.ceil(self.size) * factor, MAX_CELL_SIZE)
        return Grid(_next_power_of_two(max(min_span / VAST_CELLS, scaled_size)))

    def coarse_enough_for(self, *layers: DataFrame) -> Grid:
        """Return a grid that fits all the layers' oversized shapes, or this one if there are none."""
        max_span_expr = F.max(expr(_effective_span(shapes.VERTICES)))
        max_span = max(
            layer.filter(self.is_vast()).agg(max_span_expr).first()[0] or 0
            for layer in layers
        )
        return Grid(_next_power_of_two(max_span / COARSE_CELLS)) if max_span else self

    def index(self, coordinate: str, shift: float = 0.0) -> str:
        """Return SQL for the cell index of a coordinate, after shifting it by ``shift`` cells."""
        scaled = f"({coordinate}) * {double_literal(1 / self.size)}"
        return (
            f"floor({scaled} + {double_literal(shift)})"
            if shift
            else f"floor({scaled})"
        )

    @property
    def cell(self) -> BoundingBox:
        """The bounding box of the cell identified by the ``cell_x`` and ``cell_y`` columns."""
        corners = ("cell_x", "cell_y", "(cell_x + 1D)", "(cell_y + 1D)")
        return BoundingBox(
            *(f"({corner} * {double_literal(self.size)})" for corner in corners)
        )

    def holds(self, point: Point) -> str:
        """Return a SQL predicate for whether the row's cell contains the point."""
        return f"({self.index(point.x)} = cell_x AND {self.index(point.y)} = cell_y)"

    def locate(self, df: DataFrame, point: Point, margin: float = 0.0) -> DataFrame:
        """Assign each row to the cell containing its point and to all cells within ``margin``."""
        for name, value in zip(CELL_COLUMNS, point):
            cell_expr = (
                self._each(value, value, margin) if margin else self.index(value)
            )
            df = df.selectExpr("*", f"{cell_expr} AS {name}")
        return df

    @property
    def leaves_by_top(self) -> str:
        """SQL predicate for whether the segment is a ring edge crossing the top of its grid row."""
        return f"(on_ring AND (y1 >= {self.cell.max_y}) != (y2 >= {self.cell.max_y}))"

    def pieces(self, layer: DataFrame, margin: float = 0.0) -> DataFrame:
        """Split shapes into segments and assign those to cells, skipping oversized shapes."""
        return self.filed(self.edges(layer), margin)

    def edges(self, layer: DataFrame) -> DataFrame:
        """Return the layer's segments with their ``SPINE_COLUMNS``, skipping oversized shapes."""
        return explode_segments(
            with_spine(self.ordinary(layer)), [*attributes(layer), *SPINE_COLUMNS]
        )

    def spans(
        self, edges: DataFrame, margin: float = 0.0, is_straight: str = "true"
    ) -> DataFrame:
        """Assign each edge to every grid row that it passes within ``margin`` of.

        In grid row ``cell_y`` the edge covers columns ``first_x`` to ``last_x``; a non-straight
        edge may pass anywhere in its bounding box. A ring edge that crosses the top of the row also
        gets ``spine_x``, the column where its polygon's spine crosses it.
        """
        segment = Segment.named()
        cell = self.cell
        margin_sql = double_literal(margin)
        rise = f"if({is_straight}, {segment.dy}, 0D)"
        padding = margin / self.size + CELL_SLACK
        bottom_x = planar.x_nearest_y(segment, f"{cell.min_y} - {margin_sql}", 0, rise)
        top_x = planar.x_nearest_y(segment, f"{cell.max_y} + {margin_sql}", 1, rise)
        spine_x = self.index(planar.x_nearest_y(SPINE_SEGMENT, cell.max_y))
        grid_rows = self._each(segment.box.min_y, segment.box.max_y, margin)
        return edges.selectExpr("*", f"{grid_rows} AS cell_y").selectExpr(
            f"* EXCEPT ({', '.join(SPINE_COLUMNS)})",
            f"{self.index(f'least({bottom_x}, {top_x})', -padding)} AS first_x",
            f"{self.index(f'greatest({bottom_x}, {top_x})', padding)} AS last_x",
            f"if({self.leaves_by_top}, {spine_x}, NULL) AS spine_x",
        )

    def filed(
        self, edges: DataFrame, margin: float = 0.0, is_straight: str = "true"
    ) -> DataFrame:
        """Assign each edge to every cell in its ``spans``.

        A ring edge that crosses the top of a grid row also represents the polygon's interior: it
        is assigned to the cells between itself and the polygon's spine, and is flagged
        ``past_spine`` to the right of the spine. The piece count therefore scales with the area a
        shape covers rather than its bounding box, which keeps long diagonal shapes cheap.
        ``starts_path`` stays true only in the cell containing the start point.
        """
        grid_columns = (
            "sequence(least(first_x, spine_x + 1L), greatest(last_x, spine_x))"
        )
        spans = self.spans(edges, margin, is_straight)
        return spans.selectExpr("*", f"explode({grid_columns}) AS cell_x").selectExpr(
            "* EXCEPT (first_x, last_x, spine_x, starts_path)",
            f"starts_path AND {self.holds(Segment.named().start)} <=> true AS starts_path",
            "coalesce(cell_x > spine_x, false) AS past_spine",
        )

    def flips(self, prefix: str, point: Point) -> str:
        """Return a SQL predicate for whether a piece flips the point's ray-crossing parity.

        A polygon contains the point if this is true for an odd number of its pieces in that cell.
        The ``flips_at_border`` terms make the test local to the cell. ``prefix`` is the piece's
        column prefix. The result is undefined for points on a ring.
        """
        crosses = planar.left_ray_crosses_edge(Segment.named(prefix), point)
        return f"({prefix}on_ring AND {crosses} != {self.flips_at_border(prefix, point.y)})"

    def flips_at_border(self, prefix: str, y: str) -> str:
        """Return SQL for a piece's contribution to the crossing parity left of its cell at ``y``.

        These terms cancel over a whole polygon, since every vertex is shared by two edges and an
        even number of edges cross the top of a grid row. For an edge not assigned to the cell,
        they cancel that edge's own crossing, so it can be omitted.
        """
        cell, edge = self.cell, Segment.named(prefix)
        start_flips, end_flips = (
            f"({vertex.x} < {cell.min_x} AND {vertex.y} > {y} AND {vertex.y} < {cell.max_y})"
            for vertex in (edge.start, edge.end)
        )
        return f"({prefix}past_spine != ({start_flips} != {end_flips}))"

    def _is_vast(self, vertices: str) -> str:
        return f"({_effective_span(vertices)} * {double_literal(1 / self.size)} > {double_literal(VAST_CELLS)})"

    def _each(self, low: str, high: str, margin: float) -> str:
        margin_sql = double_literal(margin)
        first = self.index(f"{low} - {margin_sql}")
        last = self.index(f"{high} + {margin_sql}")
        return f"explode(sequence({first}, {last}))"


def split_groups_by_scale(
    df: DataFrame, keys: Sequence[str], grid: Grid, *sources: DataFrame
) -> list[tuple[DataFrame, Grid]]:
    """Split rows into (DataFrame, grid) pairs, giving groups with oversized shapes a coarse grid.

    Pass the shapes' source layers as ``sources`` if they are cheaper to scan than ``df``.
    """
    coarse_grid = grid.coarse_enough_for(*sources or [df])
    if coarse_grid == grid:
        return [(df, grid)]
    oversized_keys = df.filter(grid.is_vast()).select(*keys).distinct()
    return [
        (lookup_join(df, oversized_keys, keys, "left_anti"), grid),
        (lookup_join(df, oversized_keys, keys, "left_semi"), coarse_grid),
    ]
