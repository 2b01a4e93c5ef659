"""Expressions on the ``shape`` column of a layer.

A shape is ``struct<kind, srid, paths: array<array<struct<x, y>>>>``. A ``point`` consists of its
vertices, a ``line`` of the segments of each path, and a ``polygon`` of its rings and their interior
under the even-odd rule. Anything else is *invalid*: it intersects nothing and has no
measurements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from digzone.functions import planar
from digzone.functions.planar import BoundingBox, Point, Segment


def extent(vertices: str) -> BoundingBox:
    """Return the bounding box of an array of vertices."""
    return BoundingBox(
        *(
            f"array_{bound}({vertices}.{axis})"
            for bound in ("min", "max")
            for axis in "xy"
        )
    )


VERTICES = "flatten(shape.paths)"
FIRST_VERTEX = Point.named(f"get({VERTICES}, 0).")
LAST_VERTEX = Point.named(f"try_element_at({VERTICES}, -1).")
EXTENT = extent(VERTICES)
HAS_KNOWN_KIND = "shape.kind IN ('point', 'line', 'polygon')"

# The current segment in an expression passed to `map_segments`.
SEGMENT = Segment("a.x", "a.y", "b.x", "b.y")


def are_finite(values: str) -> str:
    """Check whether all array elements are finite; null if the array or an element is null."""
    non_finite = "array(double('NaN'), double('Infinity'), double('-Infinity'))"
    return f"NOT arrays_overlap({values}, {non_finite})"


_IS_FINITE = are_finite(f"concat({VERTICES}.x, {VERTICES}.y)")
IS_INVALID_SHAPE = (
    f"(({HAS_KNOWN_KIND} AND size({VERTICES}) > 0 AND {_IS_FINITE}) IS NOT TRUE)"
)


def is_invalid_shape() -> Column:
    """Check for a null or empty shape, an unknown kind, or a null or non-finite component."""
    return F.expr(IS_INVALID_SHAPE)


def is_georeferenced() -> Column:
    """Check whether the shape is valid and has an SRID, as required to intersect other shapes."""
    return ~is_invalid_shape() & col("shape.srid").isNotNull()


def is_polygon() -> Column:
    """Check whether the shape is valid and is a polygon."""
    return (col("shape.kind") == "polygon") & ~is_invalid_shape()


def with_srid(srid: int) -> Column:
    """Set the shape's SRID without reprojecting its coordinates. A null shape stays null."""
    return col("shape").withField("srid", lit(srid))


def vertex_count() -> Column:
    """Count the non-null vertices, even if the shape is invalid."""
    return F.expr(
        "coalesce(array_size(array_compact(flatten(array_compact(shape.paths)))), 0)"
    )


def map_segments(expr: str) -> str:
    """Return an array with ``expr`` evaluated for the ``SEGMENT`` starting at each vertex.

    Polygon rings are closed implicitly. Points and a line's last vertex give zero-length segments.
    """
    last_end = "slice(path, if(shape.kind = 'polygon', 1, -1), 1)"
    ends = f"if(shape.kind = 'point', path, concat(slice(path, 2, size(path)), {last_end}))"
    return f"flatten(transform(shape.paths, path -> zip_with(path, {ends}, (a, b) -> {expr})))"


def length() -> Column:
    """Sum the segment lengths, excluding gaps between paths; null if the shape is invalid."""
    lengths = map_segments(planar.point_distance(SEGMENT.start, SEGMENT.end))
    return when(
        ~is_invalid_shape(),
        F.expr(f"aggregate({lengths}, 0D, (total, step) -> total + step)"),
    )


def distance_from(point: Point) -> Column:
    """Return the minimum distance from a point to the shape, which must be valid."""
    crossings = f"array_remove({map_segments(planar.left_ray_crosses_edge(SEGMENT, point))}, false)"
    min_distance = (
        f"array_min({map_segments(planar.distance_to_segment(point, SEGMENT))})"
    )
    return F.expr(
        f"if(shape.kind = 'polygon' AND size({crossings}) % 2 = 1, 0D, {min_distance})"
    )


def make_shape(kind: str, srid: Column, paths: Column) -> Column:
    return struct(lit(kind).alias("kind"), srid.alias("srid"), paths.alias("paths"))


def single_path(*points: Point) -> Column:
    """Build a ``paths`` array containing one path through the given points."""
    vertices = ", ".join(
        f"named_struct('x', {point.x}, 'y', {point.y})" for point in points
    )
    return F.expr(f"array(array({vertices}))")
