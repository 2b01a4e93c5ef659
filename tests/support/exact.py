"""Brute-force reference geometry using exact fractions and different algorithms from the library."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations, pairwise

Vertex = tuple[Fraction, Fraction]
Edge = tuple[Vertex, Vertex]


class ExactGeometry:
    """The exact point set of a shape. Empty or invalid shapes have no edges."""

    def __init__(self, shape: dict | None) -> None:
        self.srid = shape and shape["srid"]
        self.filled = bool(shape) and shape["kind"] == "polygon"
        self.edges: list[Edge] = []
        if _is_empty_or_invalid(shape):
            return
        for path in filter(None, shape["paths"]):
            points = [(Fraction(v["x"]), Fraction(v["y"])) for v in path]
            if shape["kind"] == "point" or len(points) == 1:
                self.edges += zip(points, points)
            else:
                self.edges += pairwise(points + points[:1] if self.filled else points)

    def holds(self, p: Vertex) -> bool:
        if any(_is_on_edge(p, edge) for edge in self.edges):
            return True
        return self.filled and sum(y > p[1] for y in self.heights_at(p[0])) % 2 == 1

    def heights_at(self, x: Fraction) -> list[Fraction]:
        return [
            a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
            for a, b in self.edges
            if (a[0] <= x) != (b[0] <= x)
        ]

    def touches(self, other: ExactGeometry) -> bool:
        return any(
            _find_intersection_positions(e, f) for e in self.edges for f in other.edges
        )

    def meets(self, other: ExactGeometry) -> bool:
        if (
            self.srid is None
            or self.srid != other.srid
            or not _bboxes_intersect(self.edges, other.edges)
        ):
            return False
        return (
            self.touches(other)
            or any(self.holds(a) for a, _ in other.edges)
            or any(other.holds(a) for a, _ in self.edges)
        )

    def length_inside(self, zone: ExactGeometry) -> float:
        total = 0.0
        for edge in self.edges:
            split_positions = sorted(
                {
                    Fraction(0),
                    Fraction(1),
                    *(
                        t
                        for f in zone.edges
                        for t in _find_intersection_positions(edge, f)
                    ),
                }
            )
            fraction_inside = sum(
                b - a
                for a, b in pairwise(split_positions)
                if zone.holds(_interpolate(edge, (a + b) / 2))
            )
            total += fraction_inside * math.dist(*edge)
        return total

    @property
    def length(self) -> float:
        return sum(math.dist(*edge) for edge in self.edges)


def compute_area(
    geometries: Sequence[ExactGeometry],
    predicate: Callable[[Iterable[bool]], bool] = any,
) -> float:
    """Compute the union (``any``) or intersection (``all``) area by summing vertical strips."""
    edges = [edge for geom in geometries for edge in geom.edges]
    xs = {p[0] for edge in edges for p in edge}
    xs |= {
        _interpolate(e, t)[0]
        for e, f in combinations(edges, 2)
        for t in _find_intersection_positions(e, f)
    }
    total = Fraction(0)
    for left, right in pairwise(sorted(xs)):
        mid_x, inside = (left + right) / 2, [False] * len(geometries)
        crossings = sorted(
            (y, i)
            for i, geom in enumerate(geometries)
            if geom.filled
            for y in geom.heights_at(mid_x)
        )
        for (y, geom_index), (next_y, _) in pairwise(crossings):
            inside[geom_index] = not inside[geom_index]
            total += (next_y - y) * (right - left) * predicate(inside)
    return float(total)


def _is_empty_or_invalid(shape: dict | None) -> bool:
    if shape is None or shape["kind"] not in ("point", "line", "polygon"):
        return True
    if shape["paths"] is None or None in shape["paths"]:
        return True
    coords = [v and v[axis] for path in shape["paths"] for v in path for axis in "xy"]
    return not coords or any(
        coord is None or not math.isfinite(coord) for coord in coords
    )


def _bboxes_intersect(edges_a: Sequence[Edge], edges_b: Sequence[Edge]) -> bool:
    """Return whether the bounding boxes of two sets of edges intersect."""
    for axis in (0, 1):
        a, b = (
            [float(p[axis]) for edge in edges for p in edge]
            for edges in (edges_a, edges_b)
        )
        if not a or not b or max(a) < min(b) or max(b) < min(a):
            return False
    return True


def _interpolate(edge: Edge, t: Fraction) -> Vertex:
    (x1, y1), (x2, y2) = edge
    return x1 + t * (x2 - x1), y1 + t * (y2 - y1)


def _project_onto_edge(p: Vertex, edge: Edge) -> Fraction:
    """Return the position along the edge, from 0 to 1, of the point closest to ``p``."""
    (x1, y1), (x2, y2) = edge
    dot = (p[0] - x1) * (x2 - x1) + (p[1] - y1) * (y2 - y1)
    return dot and min(
        max(dot / ((x2 - x1) ** 2 + (y2 - y1) ** 2), Fraction(0)), Fraction(1)
    )


def _is_on_edge(p: Vertex, edge: Edge) -> bool:
    return (
        _bboxes_intersect([(p, p)], [edge])
        and _interpolate(edge, _project_onto_edge(p, edge)) == p
    )


def _find_intersection_positions(e: Edge, f: Edge) -> list[Fraction]:
    """Return the positions along ``e`` where its intersection with ``f`` starts or ends."""
    if not _bboxes_intersect([e], [f]):
        return []
    (ex, ey), (fx, fy) = ((b[0] - a[0], b[1] - a[1]) for a, b in (e, f))
    candidates = [*e, *f]
    if determinant := ex * fy - ey * fx:
        candidates = [
            _interpolate(
                e, ((f[0][0] - e[0][0]) * fy - (f[0][1] - e[0][1]) * fx) / determinant
            )
        ]
    return [
        _project_onto_edge(p, e)
        for p in candidates
        if _is_on_edge(p, e) and _is_on_edge(p, f)
    ]
