"""Orientation and touch predicates stay exact off the lattice, where double precision fails."""

from __future__ import annotations

import math
import random
from fractions import Fraction
from itertools import product

from digzone.functions.orientation import exact_orientations
from digzone.functions.planar import Point, Segment
from digzone.operators.grid import Grid
from digzone.operators.spatial_join import spatial_anti_join, spatial_join
from tests.support.exact import ExactGeometry
from tests.support.tables import assert_same_rows, box, layer, line, point, rows, shape


def exact_orientation(x1, y1, x2, y2, x, y) -> int:
    determinant = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return (determinant > 0) - (determinant < 0)


def sample_point_near_segment(
    rng: random.Random, a: tuple, b: tuple
) -> tuple[float, ...]:
    """Return a random point on the segment, rounded to doubles and perturbed by up to one ULP."""
    fraction = rng.random()
    rounded = (p + fraction * (q - p) for p, q in zip(a, b, strict=True))
    return tuple(value + rng.randint(-1, 1) * math.ulp(value) for value in rounded)


def test_orientations_match_rational_arithmetic(spark):
    rng, ulp = random.Random(1), math.ulp(0.5)
    cases = [
        (0.5 + i * ulp, 0.5 + j * ulp, 12.0, 12.0, 24.0, 24.0)
        for i, j in product(range(24), repeat=2)
    ]
    for scale, origin in rng.choices(
        [(1, 0), (1e-30, 0), (1e6, 0), (900, 7.3e6)], k=3000
    ):
        a, b = ([origin + rng.uniform(-scale, scale) for _ in "xy"] for _ in "ab")
        cases.append(
            (*a, *b, *rng.choice([sample_point_near_segment(rng, a, b)] * 9 + [b]))
        )
    for extreme, offset in product([2e12, -3.4e38, -1.7e308], [-1e-9, 0, 1e-9]):
        cases.append((extreme, extreme, 0.1, 0.1, -700.3, -700.3 + offset))

    expected = [exact_orientation(*map(Fraction, case)) for case in cases]
    assert (
        sum(exact_orientation(*case) != sign for case, sign in zip(cases, expected))
        > 500
    )
    df = spark.createDataFrame(cases, [*Segment._fields, *Point._fields])
    result = df.selectExpr(
        f"{exact_orientations([(Segment.named(), Point.named())])}[0]"
    )
    assert [sign for (sign,) in rows(result)] == expected


def test_spatial_join_is_exact_within_rounding_error_of_edge(spark):
    rng, zones, features = random.Random(2), [], []
    for _ in range(6):
        a, b, c = ([rng.uniform(-900, 900) for _ in "xy"] for _ in "abc")
        zones.append(shape("polygon", [a, b, c]))
        outside = [p + q - r for p, q, r in zip(a, b, c, strict=True)]
        for _ in range(15):
            features += [
                point(*sample_point_near_segment(rng, a, b)),
                line(outside, sample_point_near_segment(rng, a, b)),
                shape(
                    "polygon",
                    [
                        sample_point_near_segment(rng, a, b),
                        outside,
                        sample_point_near_segment(rng, a, b),
                    ],
                ),
            ]
    pairs = product(
        enumerate(map(ExactGeometry, zones)), enumerate(map(ExactGeometry, features))
    )
    expected = [
        (a, b, zone.touches(feature))
        for (a, zone), (b, feature) in pairs
        if zone.meets(feature)
    ]
    left = layer(spark, "a", zones)
    right = layer(spark, "b", features)
    assert_same_rows(rows(spatial_join(left, right)), expected)
    unmatched_ids = {
        b for (b,) in rows(spatial_anti_join(right, left, "b").drop("shape"))
    }
    assert unmatched_ids == set(range(len(features))) - {b for _, b, _ in expected}


def test_grid_detects_shapes_unsafe_for_floating_point_arithmetic(spark):
    def detect_irregularity(*shapes) -> str | None:
        return Grid().irregularity(layer(spark, "id", shapes))

    regular_shapes = [
        box(0, 0, 90.0625, 100_000),
        None,
        shape("line"),
        line((0, 0), (math.inf, math.nan)),
    ]
    assert detect_irregularity(*regular_shapes) is None
    assert detect_irregularity(*regular_shapes, point(0.1, 0)) == "off_lattice"
    assert (
        detect_irregularity(*regular_shapes, point(0.1, 0), line((0, 0), (0, 200_000)))
        == "vast"
    )
