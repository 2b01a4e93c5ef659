"""Join the pieces of two layers by grid cell, for shapes of any size.

Normal-sized shapes are tiled directly. Oversized (``vast``) shapes in either layer are tiled only
into cells occupied by the other layer's normal-sized shapes. If both layers have oversized shapes,
those are joined recursively on a coarser grid. Each pair is thus compared at the scale of its
smaller shape.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from operator import call

from pyspark.sql import DataFrame

from digzone.operators.chains import chain_pieces
from digzone.operators.crowds import HotCells
from digzone.operators.grid import PIECE_COLUMNS, CELL_KEY, VAST_CELLS, Grid
from digzone.operators.keyed import spread, union_all
from digzone.operators.lineage import materialize
from digzone.operators.quadtree import refined_pieces
from digzone.session import run_concurrently

SALTED_CELL_KEY = [*CELL_KEY, "lane"]

# Computes a result from the joined pieces, the attribute columns of both layers and the grid.
Measure = Callable[[DataFrame, list[str], Grid], DataFrame]


def join_cells(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Equi-join rows keyed by grid cell, aliasing the sides as ``l`` and ``r``.

    Spark estimates the size of exploded rows from their source files, so the hint prevents a
    broadcast based on that estimate. A sort-merge join can spill, and adaptive execution splits
    its skewed cells. It streams ``right`` and buffers one cell of ``left`` at a time.
    """
    return right.alias("r").join(left.alias("l").hint("merge"), on)


@dataclass(frozen=True)
class TiledLayer:
    """A layer tiled into grid pieces, ready to be joined.

    Attributes:
        pieces: The pieces of its normal-sized shapes.
        vast: The rows with oversized shapes, or None if there are none.
        on_lattice: Whether no shape is oversized and all vertices lie on the grid's lattice.
        stored_lanes: The salted cells, if the pieces are bucketed by ``SALTED_CELL_KEY``.
        crowds: The hot cells, if the pieces were stored for the left side of a join.
    """

    pieces: DataFrame
    vast: DataFrame | None = None
    on_lattice: bool = True
    stored_lanes: HotCells | None = None
    crowds: HotCells | None = None

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.pieces.columns if name not in PIECE_COLUMNS]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> TiledLayer:
        """Return the layer after applying ``func``, which filters on or modifies its attributes."""
        oversized = None if self.vast is None else func(self.vast)
        return replace(self, pieces=func(self.pieces), vast=oversized)

    @classmethod
    def stacked(cls, layers: Sequence[TiledLayer]) -> TiledLayer:
        """Union stored layers that have the same number of buckets."""
        oversized = [layer.vast for layer in layers if layer.vast is not None]
        return cls(
            union_all(layer.pieces for layer in layers),
            union_all(oversized) if oversized else None,
            all(layer.on_lattice for layer in layers),
            HotCells(cell for layer in layers for cell in layer.stored_lanes.cells),
        )


@dataclass(frozen=True)
class JoinStrategy:
    """How to join two layers: as chains, or as segments within ``margin`` if it is set.

    If ``tasks`` is above 1, the join uses at least that many. Otherwise Spark sizes it by bytes.
    """

    grid: Grid
    margin: float | None = None
    tasks: int = 1

    def cut(self, layer: DataFrame, widened: bool = False) -> TiledLayer:
        """Scan a layer for irregular shapes, then tile it."""
        return self._cut(layer, widened, self.grid.irregularity(layer))

    def cut_left(self, layer: DataFrame | TiledLayer) -> TiledLayer:
        """Tile a layer and find its hot cells, for reuse as the left side of multiple joins."""
        if isinstance(layer, TiledLayer):
            return layer
        return replace(self.cut(layer), crowds=HotCells.of(layer, self.grid))

    def join(
        self,
        left: DataFrame | TiledLayer,
        right: DataFrame | TiledLayer,
        measure: Measure,
    ) -> DataFrame:
        """Tile the layers if needed, then join them with ``measured``.

        The scans for irregular shapes and hot cells run while the join is planned speculatively
        for the common case of neither. The join is replanned if the scans find any.
        """
        if isinstance(left, TiledLayer):
            tiled_right = (
                right
                if isinstance(right, TiledLayer)
                else self.cut(right, widened=True)
            )
            return self.measured(left, tiled_right, left.crowds, measure)

        def plan_join(
            left_irregularity=None, right_irregularity=None, crowds=HotCells()
        ) -> DataFrame:
            sides = [
                (left, False, left_irregularity),
                (right, True, right_irregularity),
            ]
            tiled = run_concurrently(
                left.sparkSession, lambda side: self._cut(*side), sides
            )
            return self.measured(*tiled, crowds, measure)

        steps = [
            plan_join,
            lambda: self.grid.irregularity(left),
            lambda: (
                None if isinstance(right, TiledLayer) else self.grid.irregularity(right)
            ),
            lambda: HotCells.of(left, self.grid),
        ]
        default_plan, *scan_results = run_concurrently(left.sparkSession, call, steps)
        return plan_join(*scan_results) if any(scan_results) else default_plan

    def measured(
        self, left: TiledLayer, right: TiledLayer, crowds: HotCells, measure: Measure
    ) -> DataFrame:
        """Union the results of ``measure`` over ``pairs``. ``crowds`` holds the left hot cells."""
        keys = left.attributes + right.attributes
        return union_all(
            measure(df, keys, grid) for df, grid in self.pairs(left, right, crowds)
        )

    def pairs(
        self,
        left: TiledLayer,
        right: TiledLayer,
        crowds: HotCells,
        growth: int = VAST_CELLS,
    ) -> Iterator[tuple[DataFrame, Grid]]:
        """Yield DataFrames of joined pieces with their grids. Each shape pair is in only one."""
        grid = replace(self.grid, on_lattice=left.on_lattice and right.on_lattice)
        left_pieces = left.pieces
        if left.vast is not None:
            left_pieces = union_all(
                [left_pieces, refined_pieces(left.vast, right.pieces, grid)]
            )

        if right.stored_lanes is None:
            yield _shuffle_join(left_pieces, right.pieces, crowds, self.tasks), grid
        else:
            replicated_left = right.stored_lanes.repeated(crowds.outside(left_pieces))
            joined_dfs = [join_cells(replicated_left, right.pieces, SALTED_CELL_KEY)]
            if crowds:
                hot_right = crowds.inside(right.pieces).drop("lane")
                joined_dfs.append(
                    _shuffle_join(crowds.inside(left_pieces), hot_right, crowds)
                )
            yield _union_pairs(joined_dfs, left.attributes + right.attributes), grid

        if right.vast is not None:
            refined = refined_pieces(right.vast, left.pieces, grid, self.margin or 0.0)
            schema_aligned = union_all([right.pieces.drop("lane").limit(0), refined])
            yield _shuffle_join(left.pieces, schema_aligned, crowds), grid
            if left.vast is not None:
                coarser = replace(
                    self, grid=grid.coarser(growth, left.vast, right.vast)
                )
                tiled = coarser.cut(left.vast), coarser.cut(right.vast, widened=True)
                yield from coarser.pairs(
                    *tiled, HotCells.of(left.vast, coarser.grid), growth**2
                )

    def _cut(
        self, layer: DataFrame | TiledLayer, widened: bool, irregularity: str | None
    ) -> TiledLayer:
        if isinstance(layer, TiledLayer):
            return layer
        if self.margin is None:
            pieces = chain_pieces(layer, self.grid)
        else:
            pieces = self.grid.pieces(layer, self.margin if widened else 0.0)
        oversized = (
            materialize(layer.filter(self.grid.is_vast()))
            if irregularity == "vast"
            else None
        )
        return TiledLayer(pieces, oversized, on_lattice=irregularity is None)


def _shuffle_join(
    left: DataFrame, right: DataFrame, crowds: HotCells, min_tasks: int = 1
) -> DataFrame:
    join_key = SALTED_CELL_KEY if crowds else CELL_KEY
    if crowds:
        left, right = crowds.dealt(left), crowds.repeated(right)
    if min_tasks > 1:
        left, right = (
            spread(side, *join_key, at_least=min_tasks) for side in (left, right)
        )
    return join_cells(left, right, join_key)


def _union_pairs(joined_dfs: list[DataFrame], keys: list[str]) -> DataFrame:
    """Union join results, using structs ``l`` and ``r`` to replace the aliases a union drops."""
    if len(joined_dfs) == 1:
        return joined_dfs[0]
    fields = [name for name in PIECE_COLUMNS if joined_dfs[0].columns.count(name) == 2]
    side_structs = [
        f"struct({', '.join(f'{side}.{name}' for name in fields)}) AS {side}"
        for side in "lr"
    ]
    return union_all(
        df.selectExpr(*keys, *CELL_KEY, *side_structs) for df in joined_dfs
    )
