"""Compute polygon, union and intersection areas using the even-odd rule.

By Green's theorem, an area is a sum over its boundary segments, so polygons never need to be
clipped or merged. Each edge is compared with the other edges of its group in the same grid cell to
find which parts of it bound the region. This handles holes, islands and self-intersecting rings,
and distributes a large group over as many tasks as it has cells.

The shapes in a group are its *members*. Their edges are clipped to a single cell and oriented
upwards, from y = ``low`` to y = ``high``. Horizontal edges contribute no area and are not summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    lead,
    pmod,
    row_number,
    xxhash64,
)

from digzone.functions import planar, shapes
from digzone.functions.planar import Point, Segment, as_columns
from digzone.operators.grid import CELL_COLUMNS, Grid, attributes, split_groups_by_scale
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.pairing import join_cells
from digzone.operators.spatial_join import sites

WALL = Segment.named("r.")
OTHER = Segment.named("l.")
EDGE_KEY = ["member", "path_no", "vertex_no"]

# Approximate number of shapes from the densest cell in a union's first batch, and the growth factor.
FIRST_SHARE, SHARE_GROWTH = 16, 8

# Sum relative to an x origin near the shapes to avoid losing precision on large coordinates.
_ORIGIN = f"{shapes.FIRST_VERTEX.x} AS origin"


def compute_areas(layer: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return the attributes and ``area`` of each shape. Zero-area shapes may be omitted."""
    keys = attributes(layer)
    edges = _build_classified_edges(
        _filter_polygons(layer).selectExpr("*", "0 AS member", _ORIGIN), keys, grid
    )
    return edges.groupBy(keys).agg(_sum_signed_area().alias("area"))


@scoped
def union_areas(
    layer: DataFrame, keys: Sequence[str], member: str, grid: Grid = Grid()
) -> DataFrame:
    """Return the ``area`` of the union of each group of shapes with the same ``keys``.

    Where many shapes overlap, edges are compared with a small random batch of them first, then
    with larger batches. Each batch eliminates most remaining edges, so the work is near linear.
    """
    parts = split_groups_by_scale(_filter_polygons(layer), keys, grid)
    return union_all(
        _compute_union_areas(polygons, keys, member, part_grid)
        for polygons, part_grid in parts
    )


def _compute_union_areas(
    polygons: DataFrame, keys: Sequence[str], member: str, grid: Grid
) -> DataFrame:
    distinct_shapes = sites(polygons, member, by=keys, key="member")
    origins = polygons.groupBy(*keys).agg(
        expr(f"min({shapes.FIRST_VERTEX.x}) AS origin")
    )
    pieces = _build_upward_pieces(
        lookup_join(distinct_shapes, origins, keys, "inner"), keys, grid
    )
    member_counts = pieces.groupBy(*keys, *CELL_COLUMNS).agg(
        count_distinct("member").alias("members")
    )
    max_members = member_counts.selectExpr("greatest(max(members), 1)").first()[0]

    # Each batch is a range of hash buckets whose upper bound grows by a factor of SHARE_GROWTH.
    bucket = pmod(xxhash64("member"), max_members)
    batch_end = FIRST_SHARE
    batch_start = 0
    edges = _extract_rising_edges(pieces, grid)
    while batch_start < max_members:
        batch = pieces.filter(bucket.between(batch_start, batch_end - 1))
        remaining_edges = materialize(edges) if batch_start else edges
        edges = _classify_edges(remaining_edges, batch, keys, grid).filter(
            "in_others = 0"
        )
        batch_start = batch_end
        batch_end = batch_end * SHARE_GROWTH
    return edges.groupBy(*keys).agg(_sum_signed_area().alias("area"))


def compute_overlap_areas(
    pairs: DataFrame, left: DataFrame, right: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Return the intersection ``area`` and total ``left_area`` for ``pairs`` of attributes.

    Pairs whose left shape has zero area may be omitted.
    """
    keys = attributes(left) + attributes(right)
    left_polygons = _filter_polygons(left).selectExpr(
        "* EXCEPT (shape)", "shape AS first", _ORIGIN
    )
    with_left = lookup_join(pairs, left_polygons, attributes(left), "inner")
    with_both = lookup_join(with_left, _filter_polygons(right), attributes(right))
    members = with_both.selectExpr(
        *keys, "origin", "posexplode(array(first, shape)) AS (member, shape)"
    )
    edges = _build_classified_edges(members, keys, grid, left, right)
    return edges.groupBy(keys).agg(
        _sum_signed_area("in_others = 1").alias("area"),
        _sum_signed_area("member = 0").alias("left_area"),
    )


def compute_areas_within_rings(
    pairs: DataFrame, polygons: DataFrame, rings: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Return the intersection ``area`` for ``pairs`` of attributes; zero areas may be omitted.

    Each shape in ``rings`` must be one simple anticlockwise ring with few edges. A polygon's edges
    are then clipped only once, however many rings it is paired with: each shape is a signed sum of
    the regions left of its edges, and the intersection is the product of the two sums.
    """
    keys = attributes(polygons)
    ring_keys = attributes(rings)
    members = _filter_polygons(polygons).selectExpr("*", "0 AS member", _ORIGIN)
    polygon_edges = _build_classified_edges(members, keys, grid).selectExpr(
        *keys, "struct(x1, y1, x2, y2, low, high, 2 * in_own - 1 AS sign) AS r"
    )
    ring_edges = shapes.map_segments(f"struct({', '.join(as_columns(shapes.SEGMENT))})")
    outlines = rings.selectExpr(
        *ring_keys, *as_columns(shapes.EXTENT), f"{ring_edges} AS edges"
    )

    def relative_x(edge: Segment, y: str) -> str:
        shifted = Segment(
            f"({edge.x1} - min_x)", edge.y1, f"({edge.x2} - min_x)", edge.y2
        )
        return planar.x_at_y(shifted, y)

    # Mean x offset of the ring edge from the polygon edge, counting negative offsets as zero.
    mean_positive_offset = """CASE WHEN below >= 0 AND above >= 0 THEN (below + above) / 2
        WHEN below <= 0 AND above <= 0 THEN 0D
        ELSE pow(greatest(below, above), 2) / (2 * abs(below - above)) END"""
    return (
        lookup_join(
            lookup_join(pairs, outlines, ring_keys, "inner"),
            materialize(polygon_edges),
            keys,
            "inner",
        )
        .filter("r.low < max_y AND r.high > min_y AND greatest(r.x1, r.x2) > min_x")
        .selectExpr(*keys, *ring_keys, "min_x", "r", "explode(edges) AS l")
        .selectExpr(
            "*",
            "greatest(r.low, least(l.y1, l.y2)) AS bottom",
            "least(r.high, greatest(l.y1, l.y2)) AS top",
        )
        .filter("bottom < top")
        .selectExpr(
            *keys,
            *ring_keys,
            "r.sign * sign(l.y2 - l.y1) * (top - bottom) AS height",
            f"({relative_x(OTHER, 'bottom')} + {relative_x(OTHER, 'top')}) / 2 AS width",
            f"{relative_x(OTHER, 'bottom')} - {relative_x(WALL, 'bottom')} AS below",
            f"{relative_x(OTHER, 'top')} - {relative_x(WALL, 'top')} AS above",
        )
        .groupBy(*keys, *ring_keys)
        .agg(expr(f"sum(height * (width - {mean_positive_offset})) AS area"))
    )


def _filter_polygons(layer: DataFrame) -> DataFrame:
    return layer.filter(shapes.is_polygon())


def _build_classified_edges(
    members: DataFrame, keys: list[str], grid: Grid, *sources: DataFrame
) -> DataFrame:
    """Build each member's clipped edges and run ``_classify_edges`` against its whole group."""
    edges = []
    for part, part_grid in split_groups_by_scale(members, keys, grid, *sources):
        pieces = _build_upward_pieces(part, keys, part_grid)
        edges.append(
            _classify_edges(
                _extract_rising_edges(pieces, part_grid), pieces, keys, part_grid
            )
        )
    return union_all(edges)


def _build_upward_pieces(
    members: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    upward = Segment(
        "if(y1 < y2, x1, x2)",
        "least(y1, y2)",
        "if(y1 < y2, x2, x1)",
        "greatest(y1, y2)",
    )
    passthrough_cols = [*keys, *CELL_COLUMNS, *EDGE_KEY, "origin", "past_spine"]
    return materialize(
        grid.pieces(members).selectExpr(*passthrough_cols, *as_columns(upward))
    )


def _extract_rising_edges(pieces: DataFrame, grid: Grid) -> DataFrame:
    """Return one clipped edge for each piece with a nonzero y extent within its cell."""
    edge, cell = Segment.named(), grid.cell
    border_ys = f"{planar.y_at_x(edge, cell.min_x)}, {planar.y_at_x(edge, cell.max_x)}"
    return pieces.selectExpr(
        "* EXCEPT (past_spine)",
        f"greatest(y1, {cell.min_y}, least({border_ys})) AS low",
        f"least(y2, {cell.max_y}, greatest({border_ys})) AS high",
        "0L AS in_own",
    ).filter(f"low < high AND (x1 != x2 OR {grid.index('x1')} = cell_x)")


def _classify_edges(
    edges: DataFrame, pieces: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Split edges where the point just to their left enters or leaves a member of ``pieces``.

    For each resulting segment, ``in_own`` indicates whether the edge's own member contains that
    point, and ``in_others`` counts the other members that do.
    """
    edge_key = [*keys, *CELL_COLUMNS, *EDGE_KEY, "low"]
    start_events = edges.withColumn("y", col("low"))
    events = union_all(
        [start_events, _find_crossings(edges, pieces, keys, grid)]
    ).repartition(*edge_key)

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    member_window = Window.partitionBy(*edge_key, "flipped").orderBy("y")
    edge_window = Window.partitionBy(*edge_key).orderBy("y")
    crossing_sign = row_number().over(member_window) % 2 * 2 - 1
    own_delta = expr("if(flipped = member, enters, 0)")
    others_delta = expr("if(flipped != member, enters, 0)")
    segments = events.withColumn("enters", crossing_sign).withColumns(
        {
            "in_own": col("in_own")
            + F.sum(own_delta).over(edge_window.rowsBetween(*running_frame)),
            "in_others": F.sum(others_delta).over(
                edge_window.rowsBetween(*running_frame)
            ),
            "high": coalesce(lead("y").over(edge_window), "high"),
            "low": col("y"),
        }
    )
    return segments.filter("low < high").select(
        *edges.drop("in_others").columns, "in_others"
    )


def _find_crossings(
    edges: DataFrame, pieces: DataFrame, keys: Sequence[str], grid: Grid
) -> DataFrame:
    """Return a row for each edge and ``y`` at which it enters or leaves the member ``flipped``."""
    y_ranges = (
        join_cells(pieces, edges, [*keys, *CELL_COLUMNS])
        .selectExpr(
            "*",
            f"{_horizontal_offset(WALL.start, OTHER.start, 'l.y1 >= r.y1')} AS lead_below",
            f"{_horizontal_offset(WALL.end, OTHER.end, 'l.y2 <= r.y2')} AS lead_above",
        )
        .selectExpr(
            "r.*",
            "l.member AS flipped",
            f"inline(array({', '.join(_crossing_ranges(grid))}))",
        )
        .filter("first IS NOT NULL AND greatest(first, low) < least(last, high)")
    )
    # Where consecutive edges meet, their two parity flips cancel, which avoids a needless split.
    return (
        y_ranges.selectExpr("*", "explode(array(greatest(first, low), last)) AS y")
        .filter("y < high")
        .groupBy(*edges.columns, "flipped", "y")
        .count()
        .filter("count % 2 = 1")
    )


def _sum_signed_area(condition: str = "true") -> Column:
    """Sum the area left of each edge: positive where a region ends, negative where it begins."""
    shifted = Segment("(x1 - origin)", "y1", "(x2 - origin)", "y2")
    mid_x = planar.x_at_y(shifted, "(low + high) / 2")
    return expr(f"sum(if({condition}, (2 * in_own - 1) * (high - low) * {mid_x}, 0D))")


def _horizontal_offset(edge_end: Point, other_end: Point, use_other_end: str) -> str:
    """Return SQL for the x offset of ``OTHER`` from ``WALL``, at a vertex so the sign is exact."""
    at_other_end = f"try_divide(-{planar.side(WALL, other_end)}, {WALL.dy})"
    at_edge_end = f"try_divide({planar.side(OTHER, edge_end)}, {OTHER.dy})"
    return f"if({use_other_end}, {at_other_end}, {at_edge_end})"


def _crossing_ranges(grid: Grid) -> list[str]:
    """Return SQL for the y ranges where a piece flips the parity just left of a clipped edge.

    These are the terms of ``Grid.flips`` as functions of y. When two edges coincide, the one that
    sorts first by ``EDGE_KEY`` is treated as the left one.
    """
    cell = grid.cell
    edge_order, other_order = (
        f"({', '.join(side + name for name in EDGE_KEY)})" for side in ("r.", "l.")
    )

    def build_range(condition: str, first: str, last: str) -> str:
        return (
            f"struct(CASE WHEN {condition} THEN {first} END AS first, {last} AS last)"
        )

    bottom = "greatest(l.y1, r.y1)"
    top = "least(l.y2, r.y2)"
    crossing_y = f"{bottom} + ({top} - {bottom}) * try_divide(lead_below, lead_below - lead_above)"
    coincides_first = (
        f"lead_below = 0 AND lead_above = 0 AND {other_order} < {edge_order}"
    )
    return [
        build_range(
            f"{bottom} < {top} AND (lead_below < 0 OR lead_above < 0 OR {coincides_first})",
            f"if(lead_below <= 0, {bottom}, {crossing_y})",
            f"if(lead_above <= 0, {top}, {crossing_y})",
        ),
        build_range("l.past_spine", "low", "high"),
        build_range(f"l.x1 < {cell.min_x} AND l.y1 < {cell.max_y}", "low", "l.y1"),
        build_range(f"l.x2 < {cell.min_x} AND l.y2 < {cell.max_y}", "low", "l.y2"),
    ]
