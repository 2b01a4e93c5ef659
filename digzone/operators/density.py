"""Exact density clustering (DBSCAN) that avoids pairwise comparisons in dense regions.

Cells are small enough that all points in a cell are neighbours. If a cell holds enough points, they
are all core points without any comparison, and clusters are built from cells rather than from
points. See Gunawan, "A Faster Algorithm for DBSCAN" (2013).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from digzone.functions import planar
from digzone.functions.planar import BoundingBox, Point, as_columns, double_literal
from digzone.operators.components import connected_components
from digzone.operators.grid import CELL_COLUMNS, ROUNDING_SLACK, Grid
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize
from digzone.operators.pairing import join_cells

# Two boxes are compared point by point once one of them has at most this many points.
MAX_SPARSE_POINTS = 32

# Otherwise, both boxes are subdivided into this many parts along each axis.
SPLIT_FACTOR = 4


def cluster_by_density(
    records: DataFrame, radius: float, min_neighbours: int
) -> DataFrame:
    """Cluster records that have a unique bigint ``id`` and coordinates ``x`` and ``y``.

    A record ``is_core`` if at least ``min_neighbours`` records, itself included, are within
    ``radius``. Connected core records form a ``cluster``, identified by its minimum core id.
    Any other record gets the minimum cluster id among its core neighbours, or null if it has none.
    """
    fine_grid = Grid(2.0 ** math.floor(math.log2(radius / math.sqrt(2))))
    records = materialize(records)
    points = records.groupBy("x", "y").agg(
        F.min("id").alias("id"), count("*").alias("weight")
    )
    points = materialize(
        _mark_core(materialize(points), fine_grid, radius, min_neighbours)
    )

    core_points = points.filter("is_core").select("x", "y", "id")
    cells = materialize(_aggregate_cell_bounds(core_points, fine_grid))
    components = connected_components(
        _build_cell_edges(core_points, cells, fine_grid, radius)
    )
    cell_clusters = cells.selectExpr("cell", "first.id AS node").join(
        components, "node", "left"
    )
    cell_clusters = cell_clusters.selectExpr(
        "cell", "coalesce(component, node) AS cluster"
    )
    core_points = materialize(
        lookup_join(
            _assign_cells(core_points, fine_grid), cell_clusters, ["cell"], "inner"
        ).select("x", "y", "cluster")
    )

    border_points = (
        _find_neighbour_pairs(points.filter("NOT is_core"), core_points, radius)
        .groupBy("l.x", "l.y")
        .agg(F.min("r.cluster").alias("cluster"))
    )
    clustered = union_all([core_points.withColumn("is_core", lit(True)), border_points])
    labelled = lookup_join(records, clustered, ["x", "y"])
    return labelled.selectExpr("id", "coalesce(is_core, false) AS is_core", "cluster")


def _within_radius(prefix_a: str, prefix_b: str, radius: float) -> str:
    return f"{planar.squared_distance(Point.named(prefix_a), Point.named(prefix_b))} <= {double_literal(radius**2)}"


def _cell_expr(grid: Grid, point: Point = Point.named()) -> str:
    return f"struct({grid.index(point.x)} AS x, {grid.index(point.y)} AS y)"


def _assign_cells(points: DataFrame, grid: Grid) -> DataFrame:
    return points.selectExpr("*", f"{_cell_expr(grid)} AS cell")


def _find_neighbour_pairs(
    sparse_points: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Return the point pairs within ``radius``.

    Each cell has few ``sparse_points``, which bounds the number of pairs per point.
    """
    grid = Grid(2.0 ** math.ceil(math.log2(2 * radius)))
    search_cells = grid.locate(sparse_points, Point.named(), radius + ROUNDING_SLACK)
    pairs = join_cells(search_cells, grid.locate(points, Point.named()), CELL_COLUMNS)
    return pairs.filter(_within_radius("l.", "r.", radius))


def _mark_core(
    points: DataFrame, fine_grid: Grid, radius: float, min_neighbours: int
) -> DataFrame:
    cell_points = _assign_cells(points, fine_grid)
    cell_flags = cell_points.groupBy("cell").agg(
        (F.sum("weight") >= min_neighbours).alias("is_core")
    )
    cell_points = lookup_join(cell_points, cell_flags, ["cell"], "inner").select(
        "x", "y", "id", "is_core"
    )
    sparse_point_flags = (
        _find_neighbour_pairs(cell_points.filter("NOT is_core"), points, radius)
        .groupBy("l.x", "l.y", "l.id")
        .agg((F.sum("r.weight") >= min_neighbours).alias("is_core"))
    )
    return cell_points.filter("is_core").unionByName(sparse_point_flags)


def _aggregate_cell_bounds(core_points: DataFrame, grid: Grid) -> DataFrame:
    """Return the count, bounding box and ``first`` (by id) of the core points in each cell."""
    bounds = as_columns(BoundingBox("x", "y", "x", "y").merged())
    first_point = (
        "struct(min(id) AS id, min_by(x, id) AS x, min_by(y, id) AS y) AS first"
    )
    return (
        _assign_cells(core_points, grid)
        .groupBy("cell")
        .agg(*map(expr, ["count(*) AS points", first_point, *bounds]))
    )


def _find_nearby_cell_pairs(cells: DataFrame, grid: Grid, radius: float) -> DataFrame:
    """Return each pair of boxes, ``one`` and ``two``, whose cells are within ``radius``."""
    max_offset = math.floor(radius / grid.size) + 1
    neighbour_cells = ", ".join(
        f"struct(cell.x + {dx} AS x, cell.y + {dy} AS y)"
        for dx in range(max_offset + 1)
        for dy in range(-max_offset, max_offset + 1)
        if (dx, dy) > (0, 0)
    )
    search_cells = cells.selectExpr(
        "struct(*) AS one", f"explode(array({neighbour_cells})) AS cell"
    )
    pairs = join_cells(
        cells.selectExpr("struct(*) AS two", "cell"), search_cells, ["cell"]
    )
    return pairs.selectExpr("one.first.id AS a", "two.first.id AS b", "one", "two")


def _build_cell_edges(
    core_points: DataFrame, cells: DataFrame, grid: Grid, radius: float
) -> DataFrame:
    """Build edges ``a``-``b`` between cells with neighbouring core points, using their minimum ids.

    Most cell pairs are resolved from their bounding boxes or first points. The rest are compared
    point by point if one side is sparse, and are otherwise subdivided and evaluated again.
    """
    box_distance = planar.box_distance(
        BoundingBox.named("one."), BoundingBox.named("two.")
    )
    verdict_expr = f"""CASE WHEN {_within_radius("one.first.", "two.first.", radius)} THEN 'linked'
        WHEN least(one.points, two.points) <= {MAX_SPARSE_POINTS} THEN 'compare'
        ELSE 'split' END AS verdict"""
    pairs = _find_nearby_cell_pairs(cells, grid, radius)
    edge_dfs = []
    while True:
        candidates = pairs.filter(
            f"{box_distance} <= {double_literal(radius)}"
        ).selectExpr("*", verdict_expr)
        pairs = materialize(candidates)
        unresolved = pairs.filter("verdict = 'split'")
        edge_dfs.append(pairs.filter("verdict = 'linked'").select("a", "b"))
        edge_dfs.append(
            _compare_cell_points(
                pairs.filter("verdict = 'compare'"),
                _assign_cells(core_points, grid),
                radius,
            )
        )
        if unresolved.isEmpty():
            return union_all(edge_dfs).distinct()
        edge_dfs = [materialize(union_all(edge_dfs).distinct())]
        unresolved = unresolved.join(edge_dfs[0], ["a", "b"], "left_anti")
        finer_grid = Grid(grid.size / SPLIT_FACTOR)
        subcells = _aggregate_cell_bounds(core_points, finer_grid).selectExpr(
            "struct(*) AS item", f"{_cell_expr(grid, Point.named('first.'))} AS cell"
        )
        pairs = _expand_cell_pairs(unresolved, subcells)
        grid = finer_grid


def _compare_cell_points(
    pairs: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    cell_items = points.selectExpr("struct(x, y) AS item", "cell")
    return (
        _expand_cell_pairs(pairs, cell_items)
        .filter(_within_radius("one.", "two.", radius))
        .select("a", "b")
    )


def _expand_cell_pairs(pairs: DataFrame, cell_items: DataFrame) -> DataFrame:
    """Replace the boxes ``one`` and ``two`` of each pair with every ``item`` in their cells."""
    for side in ("one", "two"):
        keyed_pairs = pairs.withColumn("cell", col(f"{side}.cell")).drop(side)
        pairs = lookup_join(
            cell_items, keyed_pairs, ["cell"], "inner"
        ).withColumnRenamed("item", side)
    return pairs.select("a", "b", "one", "two")
