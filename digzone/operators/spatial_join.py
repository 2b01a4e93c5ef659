"""Exact spatial joins of two layers that hold any mix of points, lines and polygons.

A *layer* is a DataFrame with a ``shape`` column. Its other columns, the attributes, are carried
into the result and must uniquely identify each row; use ``sites`` to deduplicate a table with
repeated rows or shapes. The two layers of a join must not share an attribute name.

Both layers are tiled into grid pieces and equi-joined on SRID and cell (``pairing``), and the
piece-level results are then aggregated once per pair of shapes (``meeting``).

A join first scans both layers for oversized shapes and skewed cells, which triggers Spark jobs
eagerly. Pass the sparser layer on the left, and materialize a layer first if it is expensive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from digzone.functions import planar, shapes
from digzone.functions.planar import Segment, double_literal
from digzone.operators.grid import (
    CELL_KEY,
    ROUNDING_SLACK,
    Grid,
    attributes,
    extract_segments,
)
from digzone.operators.keyed import lookup_join, spread, estimate_task_count, union_all
from digzone.operators.lineage import materialize
from digzone.operators.meeting import meeting_shapes, crossing_parity_hash
from digzone.operators.pairing import TiledLayer, Measure, JoinStrategy, join_cells

LEFT = Segment.named("l.")
RIGHT = Segment.named("r.")
SEGMENTS_INTERSECT = planar.segments_intersect(LEFT, RIGHT)

# About 40 MB for a layer with a few attributes, and at most 90 MB if every piece is a full chain.
BROADCAST_PIECES = 250_000

# Approximate number of pieces and candidates sorted per nearest-neighbour query.
ROWS_PER_SEARCH = 8


def measure_pairs(
    left: DataFrame,
    right: DataFrame,
    grid: Grid,
    measure: Measure,
    margin: float = 0.0,
    tasks: int = 1,
) -> DataFrame:
    """Apply ``measure`` to segment pairs that share a cell, buffering ``right`` by ``margin``."""
    return JoinStrategy(grid, margin, tasks).join(left, right, measure)


def has_start_crossing(prefix: str, other_prefix: str, grid: Grid | None) -> str:
    """Build a SQL predicate for a ray crossing in the point-in-polygon test of a path's start.

    It is true if the segment at ``prefix`` starts a path and the one at ``other_prefix`` flips that
    start point's parity. The column prefixes refer to pieces on ``grid``, or to whole segments if
    ``grid`` is None.
    """
    start = Segment.named(prefix).start
    if grid:
        flips_parity = grid.flips(other_prefix, start)
    else:
        flips_parity = f"{other_prefix}on_ring AND {planar.left_ray_crosses_edge(Segment.named(other_prefix), start)}"
    return f"({prefix}starts_path AND {flips_parity})"


def start_parity_hash(prefix: str, other_prefix: str, grid: Grid | None) -> str:
    """Build a SQL aggregate that is non-zero if any path start at ``prefix`` has odd parity."""
    return crossing_parity_hash(
        has_start_crossing(prefix, other_prefix, grid), f"{prefix}path_no"
    )


def _either_has_crossing(grid: Grid | None) -> str:
    return f"{has_start_crossing('r.', 'l.', grid)} OR {has_start_crossing('l.', 'r.', grid)}"


def _either_enclosed(grid: Grid | None) -> str:
    return f"{start_parity_hash('r.', 'l.', grid)} != 0 OR {start_parity_hash('l.', 'r.', grid)} != 0"


def spatial_join(
    left: DataFrame | TiledLayer, right: DataFrame | TiledLayer, grid: Grid = Grid()
) -> DataFrame:
    """Return one row per pair of intersecting shapes with the same SRID, using exact predicates.

    The result has the attributes of both layers and ``edges_meet``, which is false when one
    shape lies inside the other without touching its rings. Pass the denser layer as ``right``.
    If it comes from a ``PieceStore`` with the same grid, it is joined without a shuffle. The
    store's ``zones`` can be passed as ``left`` to avoid scanning and tiling them again.
    """
    return JoinStrategy(grid).join(left, right, meeting_shapes)


class ProbedLayer:
    """The left side of a ``spatial_join`` against typically small inputs, such as new records.

    Set ``reused`` to tile the layer once and materialize its pieces for multiple joins.
    """

    def __init__(
        self, layer: DataFrame | TiledLayer, grid: Grid = Grid(), reused: bool = False
    ) -> None:
        self._pairing = JoinStrategy(grid)
        self._own = self._pairing.cut_left(layer)
        if reused:
            self._own = replace(self._own, pieces=materialize(self._own.pieces))

    def join(self, probes: DataFrame) -> DataFrame:
        """Join with ``probes``, counting their pieces and broadcasting up to ``BROADCAST_PIECES``.

        Broadcasting avoids shuffling the layer. Falls back to the regular join above that
        threshold, or if either side has an oversized shape.
        """
        left, right = self._own, self._pairing.cut(probes)
        if (
            left.vast is None
            and right.vast is None
            and right.pieces.count() <= BROADCAST_PIECES
        ):
            pairs = left.pieces.alias("l").join(
                broadcast(right.pieces.alias("r")), CELL_KEY
            )
            grid = replace(
                self._pairing.grid, on_lattice=left.on_lattice and right.on_lattice
            )
            return meeting_shapes(pairs, left.attributes + right.attributes, grid)
        return self._pairing.measured(left, right, left.crowds, meeting_shapes)


def spatial_left_join(
    left: DataFrame, right: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Return the ``spatial_join`` result plus a null-padded row for each unmatched ``left`` row.

    Each pair also emits a match marker for its left row. Markers are combined map-side before being
    grouped with that row, so the pairs of one huge shape are never collected in a single task.
    """
    left_cols = attributes(left)
    pairs = spatial_join(left, right, grid)
    match_cols = [name for name in pairs.columns if name not in left_cols]
    pairs_and_markers = pairs.selectExpr(
        "*", "explode(array(true, false)) AS is_pair"
    ).selectExpr(
        *left_cols,
        *(f"if(is_pair, {name}, NULL) AS {name}" for name in match_cols),
        "is_pair",
        "NOT is_pair AS is_mark",
    )
    left_rows = left.selectExpr(*left_cols, "false AS is_pair", "false AS is_mark")
    return (
        union_all([pairs_and_markers, left_rows])
        .groupBy(*pairs.columns, "is_pair")
        .agg(F.expr("bool_or(is_mark) AS is_mark"))
        .filter("NOT is_mark")
        .drop("is_pair", "is_mark")
    )


def spatial_anti_join(
    left: DataFrame, right: DataFrame, key: str, grid: Grid = Grid()
) -> DataFrame:
    """Return the rows of ``left``, unique by ``key``, that intersect nothing in ``right``."""
    matched_keys = (
        spatial_join(left.select(key, "shape"), right, grid).select(key).distinct()
    )
    return left.join(matched_keys, key, "left_anti")


def distance_join(
    left: DataFrame, right: DataFrame, max_distance: float, grid: Grid = Grid()
) -> DataFrame:
    """Return one row per pair of shapes with the same SRID at most ``max_distance`` apart.

    The result has the attributes of both layers, ``meets``, and the unrounded ``distance``
    between the nearest points of the two shapes, which is 0 if they intersect.
    """
    reach = max_distance + ROUNDING_SLACK
    distances = measure_pairs(
        left,
        right,
        grid,
        partial(_aggregate_distances, in_reach=_boxes_within_distance(reach)),
        reach,
    )
    return distances.filter(
        f"{planar.round_for_comparison('distance')} <= {double_literal(max_distance)}"
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    max_distance: float,
    grid: Grid = Grid(),
    where: str = "true",
) -> DataFrame:
    """Join each ``right`` shape to the nearest ``left`` shape that satisfies ``where``.

    The result has the attributes of both layers and the unrounded ``distance``. If nothing matches
    within ``max_distance``, all but the ``right`` attributes are null. Ties are broken by the lowest
    attribute values, and ``right`` may contain duplicate rows.

    Each task keeps only its best candidate per shape, so candidate pairs are never shuffled. Queries
    are deduplicated by shape and by the columns referenced in ``where``.
    """
    right_cols = attributes(right)
    filter_cols = [name for name in right_cols if name.lower() in where.lower()]
    queries = right.select(*right_cols, struct(*filter_cols, "shape").alias("spot"))
    unique_queries = queries.select("spot").distinct()
    unique_queries = materialize(
        unique_queries.withColumn("spot_id", monotonically_increasing_id())
    )
    nearest = _find_nearest_candidates(
        left, unique_queries.select("spot_id", "spot.*"), max_distance, grid, where
    )
    matches = lookup_join(queries, unique_queries.join(nearest, "spot_id"), ["spot"])
    within_distance = (
        F.expr(planar.round_for_comparison("min(nearest).distance")) <= max_distance
    )
    return (
        spread(matches, *right_cols, at_least=estimate_task_count(right.count()))
        .groupBy(right_cols)
        .agg(when(within_distance, F.min("nearest")).alias("nearest"))
        .select(*right_cols, "nearest.target.*", "nearest.distance")
    )


def _find_nearest_candidates(
    left: DataFrame, right: DataFrame, max_distance: float, grid: Grid, where: str
) -> DataFrame:
    """Return the ``nearest`` candidate for each ``spot_id`` of ``right`` that has one in range."""
    reach = max_distance + ROUNDING_SLACK
    distance_expr = f"if({SEGMENTS_INTERSECT}, 0D, least({', '.join(planar.endpoint_distances(LEFT, RIGHT))}))"

    def compute_segment_distances(
        pairs: DataFrame, keys: list[str], _: Grid
    ) -> DataFrame:
        nearby_pairs = pairs.filter(where).filter(_boxes_within_distance(reach))
        return nearby_pairs.selectExpr(
            *keys, f"explode(array({distance_expr})) AS distance"
        )

    # Cells several times wider than the search radius limit the replication of buffered shapes.
    coarse_grid = Grid(2.0 ** math.ceil(math.log2(max(grid.size, 4 * reach))))
    # Only a polygon can intersect another shape without any of their segments touching.
    polygon_matches = (
        spatial_join(outer.filter(shapes.is_polygon()), inner, grid)
        .filter(where)
        .withColumn("distance", lit(0.0))
        for outer, inner in ((left, right), (right, left))
    )
    target = f"struct({', '.join(attributes(left))}) AS target"
    candidate = f"struct({planar.round_for_comparison('distance')}, {target}, distance)"
    tasks = estimate_task_count(left.count() + right.count() * ROWS_PER_SEARCH)
    return (
        union_all(
            [
                measure_pairs(
                    left, right, coarse_grid, compute_segment_distances, reach, tasks
                ),
                *polygon_matches,
            ]
        )
        .filter(f"distance <= {double_literal(reach)}")
        .groupBy("spot_id")
        .agg(F.expr(f"min({candidate}) AS nearest"))
    )


def _boxes_within_distance(reach: float) -> str:
    return f"{planar.box_distance(LEFT.box, RIGHT.box)} <= {double_literal(reach)}"


def compute_pair_distances(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """Compute ``meets`` and ``distance`` as in ``distance_join``, for given pairs at any distance.

    ``pairs`` must have the attributes of both layers and no duplicate pairs.
    """
    left_keys = attributes(left)
    right_keys = attributes(right)
    right_segments = lookup_join(pairs, extract_segments(right), right_keys, "inner")
    segment_pairs = join_cells(
        extract_segments(left), right_segments, [*left_keys, "srid"]
    )
    return _aggregate_distances(
        segment_pairs, left_keys + right_keys, grid=None, in_reach="true"
    )


def _aggregate_distances(
    pairs: DataFrame, keys: list[str], grid: Grid | None, in_reach: str
) -> DataFrame:
    distance_exprs = planar.endpoint_distances(LEFT, RIGHT)
    return (
        pairs.filter(f"{in_reach} OR {_either_has_crossing(grid)}")
        .groupBy(keys)
        .agg(
            F.expr(f"bool_or({SEGMENTS_INTERSECT}) OR {_either_enclosed(grid)}").alias(
                "meets"
            ),
            least(*(F.expr(f"min({expr})") for expr in distance_exprs)).alias("gap"),
        )
        .selectExpr(*keys, "meets", "if(meets, 0D, gap) AS distance")
    )


def sites(
    df: DataFrame,
    id_col: str,
    *measures: Column,
    by: Sequence[str] = (),
    key: str = "site_id",
) -> DataFrame:
    """Return a layer with one row per distinct shape and ``by`` values, aggregating ``measures``.

    Rows that share a shape are combined before the shuffle, and joins then test their geometry only
    once. The ``key`` is the group's minimum ``id_col``; it is unique as long as rows with the same
    ID are exact duplicates.
    """
    # String measures force a sort-based aggregation; a leading hash column keeps the sort cheap.
    groups = df.groupBy(xxhash64("shape").alias("shape_hash"), "shape", *by)
    return groups.agg(F.min(id_col).alias(key), *measures).drop("shape_hash")
