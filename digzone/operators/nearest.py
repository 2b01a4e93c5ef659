"""K-nearest-neighbour search over shapes, with no distance limit.

A search radius suited to dense areas would miss matches in sparse ones, and one suited to sparse
areas would produce too many pairs in dense ones. Instead, targets are aggregated into a pyramid of
progressively finer grids, which all origins traverse together. At each level an origin keeps only
the cells that can still contain one of its nearest targets, which are few at any location (branch
and bound; Roussopoulos, Kelley and Vincent, 1995).
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from digzone.functions import planar, shapes
from digzone.functions.planar import BoundingBox, Point, as_columns, double_literal
from digzone.operators.grid import ROUNDING_SLACK, Grid, attributes
from digzone.operators.keyed import lookup_join, spread, estimate_task_count
from digzone.operators.lineage import materialize
from digzone.operators.ranking import top_per_group
from digzone.operators.spatial_join import compute_pair_distances

# Ratio of cell widths between consecutive pyramid levels.
FAN_OUT = 4

# Finer levels are added until no cell contains more targets than this.
TARGETS_PER_CELL = 256

# An origin keeps a few cells per level, so it evaluates about this many at the next level.
CELLS_PER_ORIGIN = 8 * FAN_OUT**2

# The pyramid ranges from globe scale down to one foot. These limits affect only performance.
WIDEST_SPAN, FINEST_CELL = 2.0**28, 1.0


def nearest(
    origins: DataFrame, targets: DataFrame, count: int, grid: Grid = Grid()
) -> DataFrame:
    """Return up to ``count`` nearest targets with the same SRID for each origin.

    The result has the attributes of both layers, the unrounded ``distance`` and a 1-based ``rank``.
    Ties are broken by the target's attributes in ascending order.
    """
    origin_keys = attributes(origins)
    target_keys = attributes(targets)
    origins = origins.filter(shapes.is_georeferenced())
    targets = targets.filter(shapes.is_georeferenced())
    # Among targets with identical shapes, only the first ``count`` can appear in the result.
    targets = materialize(top_per_group(targets, ["shape"], target_keys, count, "copy"))
    boxes = targets.selectExpr(*target_keys, "shape.srid", *as_columns(shapes.EXTENT))

    origin_fields = ", ".join(
        as_columns(shapes.FIRST_VERTEX) + as_columns(shapes.EXTENT)
    )
    frontier = origins.selectExpr(
        *origin_keys, "shape.srid", f"struct({origin_fields}) AS origin"
    )
    state_columns, parent_keys = frontier.columns, ["srid"]
    num_tasks = estimate_task_count(origins.count() * CELLS_PER_ORIGIN)

    def join_and_prune(
        frontier: DataFrame, cells: DataFrame, parent_keys: list[str]
    ) -> DataFrame:
        """Join the frontier to the cells and prune the resulting candidates.

        Partitions are sized by row count rather than bytes, since the rows are highly repetitive.
        Spark drops the second shuffle if it broadcasts the cells.
        """
        repartition = partial(spread, at_least=num_tasks)
        candidates = lookup_join(
            repartition(frontier, *origin_keys), cells, parent_keys, "inner"
        )
        return _prune_candidates(
            repartition(candidates, *origin_keys), origin_keys, count
        )

    for depth, level in enumerate(_levels(boxes, grid)):
        cell_keys = [f"x_{depth}", f"y_{depth}"]
        boxes = boxes.withColumns(
            {
                name: expr(level.index(bound))
                for name, bound in zip(cell_keys, ("min_x", "min_y"))
            }
        )
        box_aggs = [expr(bound) for bound in as_columns(BoundingBox.named().merged())]
        cells = boxes.groupBy(*parent_keys, *cell_keys).agg(
            F.count("*").alias("members"), *box_aggs
        )
        # Materialize each level so that one task does not hold the joins and sorts of all levels.
        frontier = materialize(
            join_and_prune(frontier, cells, parent_keys).select(
                *state_columns, *cell_keys
            )
        )
        parent_keys = ["srid", *cell_keys]

    leaf_boxes = boxes.withColumn("members", lit(1))
    pairs = join_and_prune(frontier, leaf_boxes, parent_keys).select(
        *origin_keys, *target_keys
    )
    distances_df = compute_pair_distances(pairs, origins, targets.drop("copy")).drop(
        "meets"
    )
    order_by = [expr(planar.round_for_comparison("distance")), *target_keys]
    return top_per_group(distances_df, origin_keys, order_by, count, "rank")


def _levels(boxes: DataFrame, grid: Grid) -> list[Grid]:
    """Return the pyramid's grids, from a few cells covering all targets to few targets per cell."""
    width = "max(min_x) - min(min_x)"
    height = "max(min_y) - min(min_y)"
    span = boxes.selectExpr(f"greatest({width}, {height}, 0D)").first()[0]
    levels = [Grid(grid.size * FAN_OUT**2)]
    while levels[0].size * FAN_OUT < min(span, WIDEST_SPAN):
        levels.insert(0, Grid(levels[0].size * FAN_OUT))
    while levels[-1].size > FINEST_CELL and _has_hot_cells(boxes, levels[-1]):
        levels.append(Grid(levels[-1].size / FAN_OUT))
    return levels


def _has_hot_cells(boxes: DataFrame, level: Grid) -> bool:
    cell_counts = boxes.groupBy(
        expr(level.index("min_x")), expr(level.index("min_y"))
    ).count()
    return not cell_counts.filter(col("count") > TARGETS_PER_CELL).isEmpty()


def _prune_candidates(
    candidates: DataFrame, origin_keys: list[str], count: int
) -> DataFrame:
    """Drop boxes whose minimum distance exceeds a radius known to contain ``count`` targets."""
    min_distance = planar.box_distance(
        BoundingBox.named("origin."), BoundingBox.named()
    )
    max_distance = planar.max_distance_to_box(
        Point.named("origin."), BoundingBox.named()
    )
    distance_window = Window.partitionBy(*origin_keys).orderBy("at_most")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumn("at_most", expr(max_distance))
        .withColumn("enough", F.sum("members").over(distance_window) >= count)
        .withColumn(
            "bound", F.min(when(col("enough"), col("at_most"))).over(unbounded_window)
        )
        .filter(
            f"bound IS NULL OR {min_distance} <= bound + {double_literal(ROUNDING_SLACK)}"
        )
    )
