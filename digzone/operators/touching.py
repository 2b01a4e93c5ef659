"""Finds intersecting shapes within a layer without comparing all pairs of co-located shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, xxhash64

from digzone.functions import shapes
from digzone.operators.components import connected_components
from digzone.operators.grid import CELL_COLUMNS, Grid
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.meeting import meeting_shapes
from digzone.operators.pairing import join_cells
from digzone.operators.ranking import top_per_group
from digzone.operators.spatial_join import spatial_join

# Of the shapes that start in a cell, at most this many are sampled and joined with the full layer.
LEADERS_PER_CELL = 24


@scoped
def touching_groups(layer: DataFrame, key: str, grid: Grid = Grid()) -> DataFrame:
    """Assign each shape a ``group``: the minimum bigint ``key`` in its connected component.

    Shapes are connected if they intersect. Oversized shapes and a small sample from each cell are
    joined with the full layer, which covers every shape in sparse cells and links most in dense
    ones. The remaining shapes are then compared exactly, except that a cell's largest group is never
    compared with itself. Shapes that are void or have no SRID are omitted.
    """
    georeferenced = layer.filter(shapes.is_georeferenced()).selectExpr(
        f"{key} AS a", "shape"
    )
    hash_order = [xxhash64("a"), "a"]
    start_cells = grid.locate(
        georeferenced.filter(~grid.is_vast()), shapes.FIRST_VERTEX
    )
    sampled = top_per_group(
        start_cells, CELL_COLUMNS, hash_order, LEADERS_PER_CELL, "rank"
    ).select("a", "shape")
    leaders = materialize(sampled.union(georeferenced.filter(grid.is_vast())))
    links = spatial_join(leaders, georeferenced.toDF("b", "shape"), grid).select(
        "a", "b"
    )
    groups = _components(links.union(georeferenced.select("a", "a")))

    remaining = georeferenced.join(leaders, "a", "left_anti")
    if not remaining.isEmpty():
        groups = materialize(groups)
        cross_group_links = _links_between_groups(remaining.join(groups, "a"), grid)
        groups = _components(cross_group_links.union(groups))
    return groups.withColumnRenamed("a", key)


@scoped
def touching_rivals(layer: DataFrame, key: str, grid: Grid = Grid()) -> DataFrame:
    """Return key pairs ``a`` <= ``b`` of intersecting shapes, close in time, with different owners.

    Shapes are close in time if their integer ``period`` differs by at most one. A null ``owner``
    differs from every owner, including itself. Time is part of the join key, and the owner with the
    most pieces in a cell and time slot is never compared with itself, so a single-owner hotspot
    generates no pairs.
    """
    rows = layer.selectExpr(f"{key} AS a", "owner", "period", "shape")
    # Bucket each shape into its own period and the next; a pair matches in its later period.
    pieces = grid.pieces(rows)
    pieces = pieces.selectExpr("*", "stack(2, period, period + 1) AS slot")
    cell_key = [*CELL_COLUMNS, "srid"]
    multi_owner_slots = materialize(
        pieces.groupBy(*cell_key, "slot", "owner")
        .count()
        .groupBy(*cell_key, "slot")
        .agg(max_by("owner", "count").alias("largest"), count("*").alias("owners"))
        .filter("owners > 1 OR largest IS NULL")
    )
    candidates = materialize(
        lookup_join(pieces, multi_owner_slots, [*cell_key, "slot"], "inner").selectExpr(
            *pieces.columns, "(owner = largest) IS TRUE AS is_largest"
        )
    )
    pairs = join_cells(
        candidates.filter("NOT is_largest"),
        candidates.withColumnRenamed("a", "b"),
        [*cell_key, "slot"],
    ).filter(
        "slot = greatest(l.period, r.period) AND (l.owner = r.owner) IS NOT TRUE"
        " AND (r.is_largest OR a <= b)"
    )
    matches = [meeting_shapes(pairs, ["a", "b"], grid, chained=False)]
    if not (oversized := rows.filter(grid.is_vast())).isEmpty():
        oversized_pairs = spatial_join(
            oversized, rows.toDF("b", "b_owner", "b_period", "shape"), grid
        )
        matches.append(
            oversized_pairs.filter(
                "abs(period - b_period) <= 1 AND (owner = b_owner) IS NOT TRUE"
            )
        )
    return (
        union_all(matches)
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).selectExpr("node AS a", "component AS group")


def _links_between_groups(members: DataFrame, grid: Grid) -> DataFrame:
    pieces = grid.pieces(members)
    cell_key = [*CELL_COLUMNS, "srid"]
    largest_groups = (
        pieces.groupBy(*cell_key, "group")
        .count()
        .groupBy(cell_key)
        .agg(max_by("group", "count").alias("group"))
    )
    other_group_pieces = lookup_join(
        pieces, materialize(largest_groups), [*cell_key, "group"], "left_anti"
    )
    pairs = join_cells(other_group_pieces, pieces.withColumnRenamed("a", "b"), cell_key)
    cross_group_pairs = pairs.filter("l.group != r.group")
    return meeting_shapes(cross_group_pairs, ["a", "b"], grid, chained=False).select(
        "a", "b"
    )
