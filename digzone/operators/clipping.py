"""Computes the length of each line inside each zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from digzone.functions import planar
from digzone.functions.planar import Point, Segment
from digzone.operators.grid import Grid
from digzone.operators.spatial_join import (
    SEGMENTS_INTERSECT,
    measure_pairs,
    has_start_crossing,
    start_parity_hash,
)

EDGE = Segment.named("l.")
LINE = Segment.named("r.")

# Sweeps a segment from 0 to 1 and sums the fraction inside the zone. An interval counts if it is
# in the zone's interior or overlaps one or more of its edges.
_FRACTION_INSIDE = """aggregate(
    sort_array(flatten(transform(contacts, c -> array(
        struct(c.first AS at, c.crosses AS crosses, 1 AS along),
        struct(c.last AS at, false AS crosses, -1 AS along))))),
    struct(0D AS at, starts_inside AS inside, 0 AS along, 0D AS total),
    (walk, event) -> struct(
        event.at AS at,
        walk.inside != event.crosses AS inside,
        walk.along + event.along AS along,
        walk.total + if(walk.inside OR walk.along > 0, event.at - walk.at, 0D) AS total),
    walk -> walk.total + if(walk.inside, 1 - walk.at, 0D))"""


def length_inside(zones: DataFrame, lines: DataFrame, grid: Grid = Grid()) -> DataFrame:
    """Return one row per intersecting zone and line, with the line's length ``inside`` the zone.

    Zones include their boundary, so a section along a ring counts as inside. Collected arrays are
    limited to the intersections of one segment with one zone's edges.
    """
    return measure_pairs(zones, lines, grid, _lengths_inside)


def _lengths_inside(pairs: DataFrame, keys: list[str], grid: Grid) -> DataFrame:
    flips_parity = f"{grid.flips('l.', LINE.start)} AND {grid.holds(LINE.start)}"
    by_segment = (
        pairs.filter(
            f"{SEGMENTS_INTERSECT} OR {flips_parity} OR {has_start_crossing('l.', 'r.', grid)}"
        )
        .groupBy(*keys, "r.path_no", "r.vertex_no")
        .agg(
            expr(
                f"max({planar.point_distance(LINE.start, LINE.end)}) AS segment_length"
            ),
            expr(f"bool_or({SEGMENTS_INTERSECT}) AS touch"),
            expr(f"count_if({flips_parity}) % 2 = 1 AS starts_inside"),
            expr(f"{start_parity_hash('l.', 'r.', grid)} AS zone_marks"),
            # Deduplicate, because a segment may intersect the same edge in several cells.
            expr(
                f"collect_set(CASE WHEN {SEGMENTS_INTERSECT} THEN {_intersection_interval()} END) AS contacts"
            ),
        )
    )
    return (
        by_segment.withColumn("inside", expr(f"segment_length * {_FRACTION_INSIDE}"))
        .groupBy(keys)
        .agg(
            expr(
                "bool_or(touch OR starts_inside) OR bit_xor(zone_marks) != 0 AS meets"
            ),
            F.sum("inside").alias("inside"),
        )
        .filter("meets")
        .drop("meets")
    )


def _intersection_interval() -> str:
    """Build SQL for where a segment crosses or overlaps an edge, as fractions of the segment."""
    crossing_fraction = planar.crossing_fraction(LINE, EDGE)
    squared_length = planar.squared_distance(LINE.start, LINE.end)
    endpoint_fractions = ", ".join(
        planar.clamp(
            f"{planar.projection(LINE, endpoint)} / {squared_length}", "0D", "1D"
        )
        for endpoint in (EDGE.start, EDGE.end)
    )
    collinear = (
        f"{planar.side(LINE, EDGE.start)} = 0 AND {planar.side(LINE, EDGE.end)} = 0"
    )
    edge_key = "l.path_no AS path_no, l.vertex_no AS vertex_no"
    return f"""CASE
        WHEN l.on_ring AND {_crosses_when_perturbed()}
            THEN struct({crossing_fraction} AS first, {crossing_fraction} AS last, true AS crosses, {edge_key})
        WHEN {squared_length} > 0 AND {collinear}
            THEN struct(least({endpoint_fractions}) AS first, greatest({endpoint_fractions}) AS last, false AS crosses, {edge_key})
        END"""


def _crosses_when_perturbed() -> str:
    """Build a SQL predicate for whether the segment crosses the edge under symbolic perturbation.

    The segment is shifted infinitesimally left, and up by a much smaller amount. The ray-casting
    test resolves points on a ring with the same perturbation, so a segment that starts on a ring
    or passes through a vertex needs no special case.
    """

    def points_up(segment: Segment) -> str:
        return f"({segment.dy} > 0 OR {segment.dy} = 0 AND {segment.dx} > 0)"

    def is_left(segment: Segment, point: Point, if_collinear: str) -> str:
        side = planar.side(segment, point)
        return f"if({side} = 0, {if_collinear}, {side} > 0)"

    line_end_sides = [
        is_left(EDGE, end, points_up(EDGE)) for end in (LINE.start, LINE.end)
    ]
    edge_end_sides = [
        is_left(LINE, end, f"NOT {points_up(LINE)}") for end in (EDGE.start, EDGE.end)
    ]
    return f"{' != '.join(line_end_sides)} AND {' != '.join(edge_end_sides)}"
