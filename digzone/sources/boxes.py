"""A storage layout that uses Parquet statistics as a spatial index.

Rows are sorted along a Hilbert curve and store their bounding box in four columns. Parquet's
min/max statistics for each row group and page then form the nodes of a packed R-tree (Kamel and
Faloutsos, 1993), so predicate pushdown on those columns skips data outside the query area.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when, xxhash64

from digzone.functions import planar, shapes
from digzone.functions.hilbert import GRID_SIZE, hilbert_index
from digzone.functions.planar import BoundingBox, as_columns, double_literal
from digzone.operators.grid import ROUNDING_SLACK, VAST_CELLS, Grid, with_points
from digzone.operators.ranking import top_per_group

BOX = BoundingBox.named("box_")
# Readers skip data page by page, so pages are kept far smaller than Parquet's default.
WRITE_OPTIONS = {"parquet.page.row.count.limit": "512"}

# Cell size in feet of the Hilbert curve's grid, which is centred on the origin.
CURVE_CELL_SIZE = 64.0
# Maximum windows per filter, and the number of grid levels to try, each 4 times coarser.
MOST_WINDOWS, WINDOW_LEVELS = 32, 12

# Distinguishes the bounding box columns from unrelated columns with the same names.
_BOX_METADATA = {"bounds": "shape"}


def sort_spatially(layer: DataFrame, *leading_columns: str) -> DataFrame:
    """Add ``BOX`` columns, then range-partition and sort by ``leading_columns`` and Hilbert index.

    Invalid shapes get a null bounding box. Oversized shapes are sorted separately so they do not
    widen the page statistics of other rows.
    """
    with_bounds = layer.select(
        "*",
        *(
            when(~shapes.is_invalid_shape(), expr(bound)).alias(
                name, metadata=_BOX_METADATA
            )
            for bound, name in zip(shapes.EXTENT, BOX, strict=True)
        ),
    )
    midpoint = (
        f"({low} / 2 + {high} / 2) / {double_literal(CURVE_CELL_SIZE)} + {GRID_SIZE // 2}"
        for low, high in zip(BOX[:2], BOX[2:], strict=True)
    )
    cell = (
        f"floor({planar.clamp(coord, '0D', double_literal(GRID_SIZE - 1))})"
        for coord in midpoint
    )
    within_size_limit = expr(f"{BOX.span} <= {double_literal(VAST_CELLS * Grid.size)}")
    # The hash acts as a salt, so rows at the same location can be split across range partitions.
    sort_keys = [*leading_columns, "curve_position", xxhash64(layer.columns[0])]
    indexed = with_bounds.withColumn(
        "curve_position", when(within_size_limit, hilbert_index(*cell))
    )
    return (
        indexed.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("curve_position")
    )


def has_boxes(layer: DataFrame) -> bool:
    """Return whether a layer has the bounding box columns added by ``sort_spatially``."""
    return set(BOX) <= {
        column.name for column in layer.schema if column.metadata == _BOX_METADATA
    }


def build_pushdown_filter(zones: DataFrame, grid: Grid, margin: float = 0.0) -> Column:
    """Build a Parquet pushdown filter that keeps every bounding box within ``margin`` of a zone."""
    padding = double_literal(margin and margin + ROUNDING_SLACK)
    padded_windows = (
        BoundingBox(
            *(
                f"{double_literal(bound)} {sign} {padding}"
                for bound, sign in zip(window, "--++", strict=True)
            )
        )
        for window in compute_covering_windows(zones, grid)
    )
    return expr(
        " OR ".join(planar.boxes_intersect(BOX, window) for window in padded_windows)
        or "false"
    )


def compute_covering_windows(zones: DataFrame, grid: Grid) -> list[tuple[float, ...]]:
    """Return at most ``MOST_WINDOWS`` bounding boxes that together cover all zones.

    Zones are grouped by cell at several grid resolutions at once. The finest resolution within the
    limit is used, falling back to a single box around all zones.
    """
    box = BoundingBox.named()
    cells = (
        expr(
            f"if(level < {WINDOW_LEVELS}, {grid.index(f'{coord} / pow(4, level)')}, 0)"
        )
        for coord in box[:2]
    )
    cell_extents = (
        with_points(zones)
        .selectExpr(*as_columns(shapes.extent("points")))
        .selectExpr("*", f"explode(sequence(0, {WINDOW_LEVELS})) AS level")
        .groupBy("level", *cells)
        .agg(*map(expr, as_columns(box.merged())))
    )
    candidates = top_per_group(
        cell_extents, ["level"], list(box), MOST_WINDOWS + 1, "rank"
    )
    for _, level_rows in groupby(
        sorted(candidates.select("level", *box).collect()), lambda row: row.level
    ):
        if len(boxes := [row[1:] for row in level_rows]) <= MOST_WINDOWS:
            return boxes
    return []
