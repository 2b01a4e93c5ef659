"""Matches two representations of the same lines by their endpoints."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from digzone.functions import planar, shapes
from digzone.functions.planar import Segment, as_columns, double_literal
from digzone.operators.grid import CELL_COLUMNS, ROUNDING_SLACK, Grid
from digzone.operators.pairing import join_cells
from digzone.operators.ranking import argmax_label
from digzone.operators.spatial_join import LEFT, RIGHT

START_CELL = ["start_x", "start_y"]


def match_by_endpoints(
    lines: DataFrame,
    key: str,
    other_lines: DataFrame,
    other_key: str,
    max_offset: float,
) -> DataFrame:
    """Return each matched line's number of ``candidates``, its best match and their ``offset``.

    The offset of two lines is the larger distance between corresponding endpoints, in whichever
    direction minimises it, and must not exceed ``max_offset``. Ties go to the smallest ``other_key``.
    The join key includes both endpoint cells, so lines that share only one endpoint are never paired.
    """
    grid = Grid(2.0 ** math.ceil(math.log2(8 * max_offset + 1)))
    targets = (
        _ends(other_lines, other_key)
        .groupBy("srid", *Segment._fields)
        .agg(F.min(other_key).alias(other_key), count("*").alias("copies"))
    )
    bidirectional_lines = _ends(lines, key).selectExpr(
        key,
        "srid",
        "stack(2, true, x1, y1, x2, y2, false, x2, y2, x1, y1) AS (as_drawn, x1, y1, x2, y2)",
    )
    pairs = join_cells(
        _assign_cells(targets, grid, 0.0),
        _assign_cells(bidirectional_lines, grid, max_offset + ROUNDING_SLACK),
        ["srid", *START_CELL, *CELL_COLUMNS],
    )
    offset = _endpoint_offset(LEFT, RIGHT)
    reversed_offset = _endpoint_offset(LEFT, Segment(*RIGHT.end, *RIGHT.start))
    closest = argmax_label(
        -expr(planar.round_for_comparison("offset")), col(other_key), "offset"
    )
    return (
        pairs.selectExpr(
            key,
            other_key,
            "copies",
            "as_drawn",
            f"{offset} AS offset",
            f"{reversed_offset} AS turned",
        )
        .filter("offset < turned OR offset = turned AND as_drawn")
        .filter(
            f"{planar.round_for_comparison('offset')} <= {double_literal(max_offset)}"
        )
        .groupBy(key)
        .agg(F.sum("copies").alias("candidates"), closest.alias("closest"))
        .selectExpr(
            key, "candidates", f"closest.label AS {other_key}", "closest.offset"
        )
    )


def _ends(layer: DataFrame, key: str) -> DataFrame:
    endpoints = Segment(*shapes.FIRST_VERTEX, *shapes.LAST_VERTEX)
    return layer.filter(~shapes.is_invalid_shape()).selectExpr(
        key, "shape.srid", *as_columns(endpoints)
    )


def _assign_cells(endpoints_df: DataFrame, grid: Grid, margin: float) -> DataFrame:
    line = Segment.named()
    start_cells_df = grid.locate(endpoints_df, line.start, margin).withColumnsRenamed(
        dict(zip(CELL_COLUMNS, START_CELL))
    )
    return grid.locate(start_cells_df, line.end, margin)


def _endpoint_offset(a: Segment, b: Segment) -> str:
    start_distance = planar.point_distance(a.start, b.start)
    end_distance = planar.point_distance(a.end, b.end)
    return f"greatest({start_distance}, {end_distance})"
