"""Exact orientation predicate (which side of a line a point is on) as a Spark SQL expression.

The floating-point determinant is used when its magnitude exceeds the rounding error bound. Other
cases fall back to exact arithmetic on an expansion, a sum of non-overlapping doubles. This is exact
unless a product underflows, which requires coordinates to differ by about 140 orders of magnitude
from each other or from 1. See Shewchuk, "Adaptive Precision Floating-Point Arithmetic and Fast
Robust Geometric Predicates" (1997).
"""

from __future__ import annotations

from collections.abc import Sequence

from digzone.functions import planar
from digzone.functions.planar import Point, Segment, double_literal

# Upper bound on the determinant's rounding error, relative to the sum of its two products.
RELATIVE_ERROR_BOUND = 2.0**-51
# Multiplier used to split a double into two 26-bit halves.
SPLITTER = 2.0**27 + 1
# If any coordinate's magnitude exceeds HUGE, scale them all by SHRINKING so no product overflows.
HUGE, SHRINKING = 2.0**500, 2.0**-516


def exact_orientations(pairs: Sequence[tuple[Segment, Point]]) -> str:
    """Return an array with the exact sign of ``planar.side`` for each (line, point) pair."""
    all_certain = " AND ".join(_is_sign_certain(*pair) for pair in pairs)
    fast_signs = ", ".join(f"signum{planar.side(*pair)}" for pair in pairs)
    coords = ", ".join(f"array({', '.join([*line, *point])})" for line, point in pairs)
    pair = _unpack_coordinates("given")
    sign = f"if({_is_sign_certain(*pair)}, signum{planar.side(*pair)}, {_exact_sign('given')})"
    return f"if({all_certain}, array({fast_signs}), transform(array({coords}), given -> {sign}))"


def _unpack_coordinates(coords: str) -> tuple[Segment, Point]:
    values = [f"{coords}[{index}]" for index in range(6)]
    return Segment(*values[:4]), Point(*values[4:])


def _is_sign_certain(line: Segment, point: Point) -> str:
    """Check whether the determinant is large enough that rounding cannot change its sign.

    On overflow the difference is NaN, which Spark orders above every number, so the check fails.
    """
    to_point = Segment(*line.start, *point)
    magnitude = f"abs({line.dx} * {to_point.dy} + {line.dy} * {to_point.dx})"
    return f"{magnitude} * {double_literal(RELATIVE_ERROR_BOUND)} - abs{planar.side(line, point)} <= 0D"


def _exact_sign(coords: str) -> str:
    """Compute the determinant's exact sign from its six x * y products, each as two doubles."""
    (x1, y1, x2, y2), (x, y) = _unpack_coordinates(coords)
    max_abs = f"greatest(array_max({coords}), -array_min({coords}))"
    scale = f"if({max_abs} > {double_literal(HUGE)}, {double_literal(SHRINKING)}, 1D)"
    xs, ys = (
        f"transform(array({values}), value -> value * {scale})"
        for values in (
            f"{x1}, {x2}, {x}, -{x1}, -{x2}, -{x}",
            f"{y2}, {y}, {y1}, {y}, {y1}, {y2}",
        )
    )
    terms = f"flatten(zip_with({xs}, {ys}, (u, v) -> array(u * v, {_product_error('u', 'v')})))"
    # Components increase in magnitude and the last exceeds the rest combined, so it sets the sign.
    return f"""aggregate({terms}, array(0D), (parts, term) -> {_grow_expansion("parts", "term")},
        parts -> signum(coalesce(try_element_at(parts, -1), 0D)))"""


def _product_error(u: str, v: str) -> str:
    """Return the rounding error of ``u * v`` (Dekker, 1971)."""

    def split_double(value: str) -> tuple[str, str]:
        scaled = f"{value} * {double_literal(SPLITTER)}"
        high = f"({scaled} - ({scaled} - {value}))"
        return high, f"({value} - {high})"

    (u_high, u_low), (v_high, v_low) = split_double(u), split_double(v)
    return (
        f"{u_high} * {v_high} - {u} * {v} + {u_high} * {v_low} + {u_low} * {v_high}"
        f" + {u_low} * {v_low}"
    )


def _grow_expansion(expansion: str, term: str) -> str:
    """Add a term to an expansion, keeping each nonzero rounding error as a component."""
    total = "(so_far.carry + part)"
    virtual_part = f"({total} - so_far.carry)"
    error = f"(so_far.carry - ({total} - {virtual_part})) + (part - {virtual_part})"
    return f"""aggregate({expansion}, struct({term} AS carry, array(0D) AS left),
        (so_far, part) -> struct({total} AS carry, concat(so_far.left, array({error})) AS left),
        so_far -> array_remove(concat(so_far.left, array(so_far.carry)), 0D))"""
