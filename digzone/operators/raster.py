"""Fast approximate spatial join: rasterize shapes and match those that share a pixel.

Each tile of 8 by 8 pixels is a 64-bit mask. A shape produces one narrow row per tile it touches,
however many vertices it has there, and each pair is tested with a single bitwise AND.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from digzone.functions import planar
from digzone.functions.planar import Segment
from digzone.operators.grid import CELL_KEY, Grid, attributes
from digzone.operators.keyed import union_all
from digzone.operators.pairing import join_cells
from digzone.operators.spatial_join import spatial_join
from digzone.session import run_concurrently


def near_join(left: DataFrame, right: DataFrame, tolerance: float) -> DataFrame:
    """Return the attributes of all intersecting pairs, plus some at most ``tolerance`` apart.

    Shapes too large to rasterize fall back to an exact spatial join.
    """
    tile_grid = Grid(8 * 2.0 ** math.floor(math.log2(tolerance / 1.5)))
    rasterized = (
        _merge_pixel_masks(_rasterize_segments(layer, tile_grid), attributes(layer))
        for layer in (left, right)
    )
    matches = [join_cells(*rasterized, CELL_KEY).filter("l.pixels & r.pixels != 0")]
    left_irregularity, right_irregularity = run_concurrently(
        left.sparkSession, tile_grid.irregularity, [left, right]
    )
    if left_irregularity == "vast":
        matches.append(spatial_join(left.filter(tile_grid.is_vast()), right))
    if right_irregularity == "vast":
        matches.append(
            spatial_join(
                right.filter(tile_grid.is_vast()), left.filter(~tile_grid.is_vast())
            )
        )
    keys = attributes(left) + attributes(right)
    return union_all(pairs.select(keys) for pairs in matches).distinct()


def _rasterize_segments(layer: DataFrame, tile_grid: Grid) -> DataFrame:
    """Return the ``outline`` and ``fill`` bitmasks for each segment, pixel row and tile.

    An edge that crosses the top of a row toggles the pixels between itself and its polygon's
    spine. Pixels toggled an odd number of times have their top left corner inside the polygon.
    """
    pixel_grid = Grid(tile_grid.size / 8)
    crossing_x = pixel_grid.index(planar.x_at_y(Segment.named(), pixel_grid.cell.max_y))

    def mask_after(pixel_x: str) -> str:
        return f"shiftleft(255L, int({planar.clamp(f'{pixel_x} - 8D * cell_x + 1', '0D', '8D')}))"

    def shift_to_row(bits: str) -> str:
        return f"shiftleft(({bits}) & 255, 8 * int(cell_y & 7))"

    tile_x_bounds = "shiftright(least(first_x, spine_x), 3), shiftright(greatest(last_x, spine_x), 3)"
    return (
        pixel_grid.spans(tile_grid.edges(layer))
        .selectExpr("*", f"explode(sequence({tile_x_bounds})) AS cell_x")
        .selectExpr(
            *attributes(layer),
            "srid",
            "on_ring",
            "cell_x",
            "shiftright(cell_y, 3) AS cell_y",
            f"{shift_to_row(f'{mask_after("first_x - 1D")} ^ {mask_after("last_x")}')} AS outline",
            f"if(spine_x IS NULL, 0, {shift_to_row(f'{mask_after(crossing_x)} ^ {mask_after("spine_x")}')}) AS fill",
        )
    )


def _merge_pixel_masks(segment_masks: DataFrame, keys: list[str]) -> DataFrame:
    return segment_masks.groupBy(*CELL_KEY, *keys).agg(
        expr("bit_or(outline) | bit_xor(fill) AS pixels")
    )
