"""Test that monotone chains preserve segments exactly and avoid most segment comparisons."""

from __future__ import annotations

import math
from itertools import pairwise, product

from digzone.operators.chains import chain_pieces
from digzone.operators.grid import Grid
from digzone.operators.meeting import segment_pairs
from digzone.operators.pairing import JoinStrategy
from digzone.operators.spatial_join import measure_pairs, spatial_join
from digzone.sources import views
from digzone.sources.catalog import Catalog
from tests.support.exact import ExactGeometry
from tests.support.tables import assert_same_rows, layer, records, rows, shape
from tests.support.untidy import DirtyDataGenerator


def generate_arcs(seed: int, count: int) -> list[dict]:
    """Generate curved shapes on a coarse grid, so their chains are long and often only touch."""
    rng, shapes = DirtyDataGenerator(seed), []
    for kind in rng.choices(["point", "line", "polygon", "polygon"], k=count):
        x, y, radius = (
            rng.randint(-30, 30),
            rng.randint(-30, 30),
            rng.choice([2, 9, 25]),
        )
        angles = [
            n * rng.choice([0.3, 0.31])
            for n in range(rng.choice([1, 2, 9, 10, 17, 21]))
        ]
        path = [
            (x + round(radius * math.cos(t)), y + round(radius * math.sin(t)))
            for t in angles
        ]
        shapes.append(shape(kind, path[:: rng.choice([1, -1])]))
    return shapes


def test_chains_are_monotone_and_preserve_segments(spark):
    shapes = [geom for geom in generate_arcs(1, 60) if geom["kind"] != "point"]
    actual = [set() for _ in shapes]
    for piece in records(chain_pieces(layer(spark, "id", shapes), Grid(4))):
        xs, ys = ([piece[f"{a}1"], *(piece[f"{a}s"] or [piece[f"{a}2"]])] for a in "xy")
        assert all(
            values in (sorted(values), sorted(values)[::-1]) for values in (xs, ys)
        )
        assert (xs[-1], ys[-1]) == (piece["x2"], piece["y2"])
        actual[piece["id"]] |= {
            (a, b) for a, b in pairwise(zip(xs, ys, strict=True)) if a != b
        }
    assert actual == [
        {(a, b) for a, b in ExactGeometry(geom).edges if a != b} for geom in shapes
    ]


def test_spatial_join_of_arcs_matches_brute_force(spark):
    left = generate_arcs(2, 35)
    right = generate_arcs(3, 35)
    pairs = product(
        enumerate(map(ExactGeometry, left)), enumerate(map(ExactGeometry, right))
    )
    expected = [
        (a, b, lhs.touches(rhs)) for (a, lhs), (b, rhs) in pairs if lhs.meets(rhs)
    ]
    actual = spatial_join(layer(spark, "a", left), layer(spark, "b", right), Grid(8))
    assert {touches for *_, touches in expected} == {True, False}
    assert_same_rows(rows(actual), expected)


def test_polygon_join_prunes_over_75_percent_of_segment_pairs(spark, town):
    catalog = Catalog(spark, town)
    layers = views.buffer_shapes(catalog), catalog.layer("project_boundaries")
    same_cell_pairs = measure_pairs(
        *layers, Grid(), lambda pairs, keys, _: pairs.select(keys)
    )
    assert (
        4 * JoinStrategy(Grid()).join(*layers, segment_pairs).count()
        < same_cell_pairs.count()
    )
