"""Detects hot grid cells and salts them to mitigate join skew.

Adaptive query execution splits join partitions by size in bytes, but many shapes at one location
are expensive to join despite their small size. The pieces in a hot cell are therefore assigned a
salt (the ``lane`` column), and the other layer's pieces are replicated for each salt value.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from digzone.functions import shapes
from digzone.functions.planar import BoundingBox, as_columns, double_literal
from digzone.operators.grid import CELL_COLUMNS, CELL_KEY, Grid

PIECES_PER_LANE = 2048
# Maximum number of cells to salt. Any other cell holds less than 1 / MAX_HOT_CELLS of its layer,
# and adaptive query execution still splits it if its size in bytes requires it.
MAX_HOT_CELLS = 4096


class HotCells:
    """Skewed cells, each stored as its ``CELL_KEY`` and salt count. Other cells have one salt."""

    def __init__(self, cells: Iterable[Iterable[int]] = ()) -> None:
        max_salts_by_cell = {
            tuple(cell_key): num_salts
            for *cell_key, num_salts in sorted(map(tuple, cells))
        }
        self.cells = [
            (*cell_key, num_salts) for cell_key, num_salts in max_salts_by_cell.items()
        ]

    def __bool__(self) -> bool:
        return bool(self.cells)

    @classmethod
    def of(cls, layer: DataFrame, grid: Grid) -> HotCells:
        """Estimate a layer's hottest cells from the bounding boxes of its shapes."""
        box = BoundingBox.named()
        boxes = grid.ordinary(layer.select("shape")).selectExpr(
            "shape.srid",
            "size(points) AS vertices",
            *as_columns(shapes.extent("points")),
        )
        for column, low, high in zip(CELL_COLUMNS, box[:2], box[2:], strict=True):
            cell_range = f"sequence({grid.index(low)}, {grid.index(high)})"
            boxes = boxes.selectExpr("*", f"explode({cell_range}) AS {column}")
        # Assume that a shape's vertices are evenly distributed along the cells it spans.
        estimated_pieces = (
            f"1 + vertices / (1 + {box.span} / {double_literal(grid.size)})"
        )
        num_salts = expr(f"ceil(sum({estimated_pieces}) / {PIECES_PER_LANE}) AS lanes")
        hot_cells = (
            boxes.groupBy(CELL_KEY)
            .agg(num_salts)
            .filter("lanes > 1 AND srid IS NOT NULL")
        )
        return cls(hot_cells.orderBy(desc("lanes")).take(MAX_HOT_CELLS))

    def dealt(self, pieces: DataFrame) -> DataFrame:
        """Assign each piece one of its cell's salt values (``lane``) by hash."""
        return self._with_lane(
            pieces, f"pmod(xxhash64({', '.join(pieces.columns)}), lanes)"
        )

    def repeated(self, pieces: DataFrame) -> DataFrame:
        """Replicate each piece for every salt value (``lane``) of its cell."""
        return self._with_lane(pieces, "explode(sequence(0L, lanes - 1))")

    def inside(self, pieces: DataFrame) -> DataFrame:
        """Return the pieces in hot cells."""
        return self._joined(pieces, "left_semi")

    def outside(self, pieces: DataFrame) -> DataFrame:
        """Return the pieces that are not in hot cells."""
        return self._joined(pieces, "left_anti") if self else pieces

    def _with_lane(self, pieces: DataFrame, salt_expr: str) -> DataFrame:
        if not self:
            # A literal 0 would be constant-folded out of the join key, which would then no longer
            # match the stored bucketing.
            return pieces.selectExpr("*", "explode(array(0L)) AS lane")
        with_salt_counts = self._joined(pieces, "left").fillna(1, ["lanes"])
        return with_salt_counts.selectExpr(*pieces.columns, f"{salt_expr} AS lane")

    def _joined(self, pieces: DataFrame, how: str) -> DataFrame:
        hot_cells = pa.table(
            list(map(list, zip(*self.cells, strict=True))), [*CELL_KEY, "lanes"]
        )
        return pieces.join(
            broadcast(pieces.sparkSession.createDataFrame(hot_cells)), CELL_KEY, how
        )
