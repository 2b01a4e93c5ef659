"""Planar geometry on points, segments and bounding boxes, as Spark SQL expression strings.

A geometric predicate has on the order of a hundred terms. A SQL string reaches the JVM in one call,
whereas building it from ``Column`` operators adds about a second of planning time per join.

Predicates subtract before they multiply and never divide, so they are exact as long as the products
fit in a double. For coordinates in sixteenths of a foot, that holds up to 800 miles apart. See the
``orientation`` module for a predicate that is exact for arbitrary coordinates.
"""

from __future__ import annotations

from typing import NamedTuple

COMPARISON_DECIMALS = 6


class Point(NamedTuple):
    x: str
    y: str

    @classmethod
    def named(cls, prefix: str = "") -> Point:
        """Build a point from the columns or fields ``x`` and ``y`` with the given prefix."""
        return cls(*(prefix + name for name in cls._fields))


class BoundingBox(NamedTuple):
    min_x: str
    min_y: str
    max_x: str
    max_y: str

    @classmethod
    def named(cls, prefix: str = "") -> BoundingBox:
        """Build a box from the columns or fields ``min_x`` to ``max_y`` with the given prefix."""
        return cls(*(prefix + name for name in cls._fields))

    @property
    def span(self) -> str:
        """The greater of width and height."""
        return f"greatest({self.max_x} - {self.min_x}, {self.max_y} - {self.min_y})"

    def merged(self) -> BoundingBox:
        """Return aggregate expressions for the bounding box of all boxes in a group."""
        return BoundingBox(
            f"min({self.min_x})",
            f"min({self.min_y})",
            f"max({self.max_x})",
            f"max({self.max_y})",
        )


class Segment(NamedTuple):
    x1: str
    y1: str
    x2: str
    y2: str

    @classmethod
    def named(cls, prefix: str = "") -> Segment:
        """Build a segment from the columns or fields ``x1`` to ``y2`` with the given prefix."""
        return cls(*(prefix + name for name in cls._fields))

    @property
    def start(self) -> Point:
        return Point(self.x1, self.y1)

    @property
    def end(self) -> Point:
        return Point(self.x2, self.y2)

    @property
    def dx(self) -> str:
        return f"({self.x2} - {self.x1})"

    @property
    def dy(self) -> str:
        return f"({self.y2} - {self.y1})"

    @property
    def box(self) -> BoundingBox:
        xs = f"({self.x1}, {self.x2})"
        ys = f"({self.y1}, {self.y2})"
        return BoundingBox(f"least{xs}", f"least{ys}", f"greatest{xs}", f"greatest{ys}")


def as_columns(geometry: Point | BoundingBox | Segment) -> list[str]:
    """Return select expressions that alias the coordinates to the names ``named`` expects."""
    return [f"{value} AS {name}" for name, value in geometry._asdict().items()]


def double_literal(value: float) -> str:
    """Format a SQL double literal. Without the suffix, Spark would parse it as a decimal."""
    return f"{float(value)!r}D"


def round_for_comparison(measure: str) -> str:
    """Round a length or distance so that summation order cannot affect a comparison."""
    return f"round({measure}, {COMPARISON_DECIMALS})"


def clamp(value: str, low: str, high: str) -> str:
    return f"least(greatest({value}, {low}), {high})"


def side(segment: Segment, point: Point) -> str:
    """Return the cross product: positive left of the segment's line, negative right, zero on it."""
    to_point = Segment(*segment.start, *point)
    return f"({segment.dx} * {to_point.dy} - {segment.dy} * {to_point.dx})"


def projection(segment: Segment, point: Point) -> str:
    """Return the dot product: 0 at the segment's start, its squared length at its end."""
    to_point = Segment(*segment.start, *point)
    return f"({segment.dx} * {to_point.dx} + {segment.dy} * {to_point.dy})"


def boxes_intersect(a: BoundingBox, b: BoundingBox) -> str:
    return (
        f"({a.min_x} <= {b.max_x} AND {b.min_x} <= {a.max_x}"
        f" AND {a.min_y} <= {b.max_y} AND {b.min_y} <= {a.max_y})"
    )


def _endpoint_side_product(line: Segment, other: Segment) -> str:
    """Multiply the ``side`` values of both endpoints of ``other`` relative to ``line``.

    The result is positive if they are on the same side and negative if on opposite sides.
    """
    return f"{side(line, other.start)} * {side(line, other.end)}"


def segments_intersect(a: Segment, b: Segment) -> str:
    """Check whether two closed segments share a point. Either may have zero length."""
    return f"({boxes_intersect(a.box, b.box)} AND {_endpoint_side_product(a, b)} <= 0 AND {_endpoint_side_product(b, a)} <= 0)"


def segments_cross(a: Segment, b: Segment) -> str:
    """Check whether two segments intersect at exactly one point that is interior to both."""
    return (
        f"({_endpoint_side_product(a, b)} < 0 AND {_endpoint_side_product(b, a)} < 0)"
    )


def crossing_fraction(segment: Segment, other: Segment) -> str:
    """Return where the line through ``other`` intersects ``segment`` (0 to 1); null if parallel."""
    start_side = side(other, segment.start)
    return f"try_divide({start_side}, {start_side} - {side(other, segment.end)})"


def spans_y(segment: Segment, y: str) -> str:
    """Check whether ``y`` is in the segment's half-open range ``[min_y, max_y)``."""
    return f"(({segment.y1} > {y}) != ({segment.y2} > {y}))"


def x_at_y(segment: Segment, y: str) -> str:
    """Return the x coordinate of the segment's line at ``y``; null if the segment is horizontal."""
    return f"({segment.x1} + try_divide({segment.dx} * ({y} - {segment.y1}), {segment.dy}))"


def x_nearest_y(
    segment: Segment, y: str, default_fraction: float = 0, dy: str | None = None
) -> str:
    """Interpolate the x coordinate at ``y``, clamped to the segment. The result cannot overflow.

    If the segment's ``dy`` is 0, use the point at ``default_fraction`` of its length.
    """
    unclamped = f"try_divide({y} - {segment.y1}, {dy or segment.dy})"
    fraction = clamp(
        f"coalesce({unclamped}, {double_literal(default_fraction)})", "0D", "1D"
    )
    return f"({segment.x1} * (1D - {fraction}) + {segment.x2} * {fraction})"


def y_at_x(segment: Segment, x: str) -> str:
    """Return the y coordinate of the segment's line at ``x``; null if the segment is vertical."""
    return f"({segment.y1} + try_divide({segment.dy} * ({x} - {segment.x1}), {segment.dx}))"


def left_ray_crosses_edge(edge: Segment, point: Point) -> str:
    """Check whether a ray cast left from the point crosses the edge. An odd count means inside."""
    return f"({spans_y(edge, point.y)} AND {side(edge, point)} * {edge.dy} < 0)"


def squared_distance(a: Point, b: Point) -> str:
    dx, dy = f"({a.x} - {b.x})", f"({a.y} - {b.y})"
    return f"({dx} * {dx} + {dy} * {dy})"


def point_distance(a: Point, b: Point) -> str:
    return f"sqrt{squared_distance(a, b)}"


def distance_to_segment(point: Point, segment: Segment) -> str:
    """Return the distance to the nearest point of the segment; exactly 0 for a point on it."""
    dot_product = projection(segment, point)
    squared_length = squared_distance(segment.start, segment.end)
    return (
        f"CASE WHEN {dot_product} <= 0 THEN {point_distance(point, segment.start)}"
        f" WHEN {dot_product} >= {squared_length} THEN {point_distance(point, segment.end)}"
        f" ELSE abs{side(segment, point)} / sqrt{squared_length} END"
    )


def endpoint_distances(a: Segment, b: Segment) -> list[str]:
    """Return the distance from each endpoint to the other segment.

    The minimum is the distance between the segments, unless they cross.
    """
    return [
        distance_to_segment(endpoint, other)
        for segment, other in ((a, b), (b, a))
        for endpoint in (segment.start, segment.end)
    ]


def box_distance(a: BoundingBox, b: BoundingBox) -> str:
    """Return the minimum distance between two boxes, or 0 if they intersect."""
    dx = f"greatest({a.min_x} - {b.max_x}, {b.min_x} - {a.max_x}, 0D)"
    dy = f"greatest({a.min_y} - {b.max_y}, {b.min_y} - {a.max_y}, 0D)"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"


def max_distance_to_box(point: Point, box: BoundingBox) -> str:
    """Return the maximum distance from a point to any point of a box."""
    dx = f"greatest({point.x} - {box.min_x}, {box.max_x} - {point.x})"
    dy = f"greatest({point.y} - {box.min_y}, {box.max_y} - {point.y})"
    return f"sqrt({dx} * {dx} + {dy} * {dy})"
