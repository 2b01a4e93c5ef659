"""Check the grid-based spatial join and related operators against brute-force results."""

from __future__ import annotations

import math
from itertools import product

import pytest

from digzone.operators import touching
from digzone.operators.grid import Grid
from digzone.operators.nearest import nearest
from digzone.operators.raster import near_join
from digzone.operators.spatial_join import distance_join, nearest_join, spatial_join
from tests.support.exact import ExactGeometry
from tests.support.tables import (
    assert_same_rows,
    box,
    layer,
    line,
    point,
    ring,
    rows,
    shape,
)
from tests.support.untidy import DirtyDataGenerator

GEOMETRY_TYPES = ("point", "line", "polygon")
POLYGON_WITH_HOLE = shape(
    "polygon", ring(0, 0, 3000, 3000), ring(1000, 1000, 2000, 2000)
)


@pytest.mark.parametrize(
    ("seed", "cell_size"), [(1, 16), (2, 64), (3, 512), (4, 2**20)]
)
def test_spatial_join_handles_mixed_geometry_types_at_any_cell_size(
    spark, seed, cell_size
):
    rng = DirtyDataGenerator(seed)
    left, right = (
        [s for kind in GEOMETRY_TYPES for s in rng.shapes(kind, 45, reach=12)]
        for _ in "lr"
    )
    pairs = product(
        enumerate(map(ExactGeometry, left)), enumerate(map(ExactGeometry, right))
    )
    expected = [(a, b, g1.touches(g2)) for (a, g1), (b, g2) in pairs if g1.meets(g2)]
    actual = spatial_join(
        layer(spark, "a", left), layer(spark, "b", right), Grid(cell_size)
    )
    assert len(expected) > 500
    assert_same_rows(rows(actual), expected)


@pytest.mark.parametrize("tolerance", [3, 50])
def test_near_join_finds_all_intersections_and_respects_tolerance(spark, tolerance):
    rng = DirtyDataGenerator(tolerance)
    left, right = (
        layer(
            spark,
            key,
            [s for kind in GEOMETRY_TYPES for s in rng.shapes(kind, 45, reach=12)],
        )
        for key in "ab"
    )
    nearby = rows(distance_join(left, right, tolerance))
    actual = rows(near_join(left, right, tolerance))
    assert len(actual) == len(set(actual))
    assert (
        {(a, b) for a, b, intersects, _ in nearby if intersects}
        <= set(actual)
        <= {row[:2] for row in nearby}
    )


def test_nearest_join_matches_distance_join_for_all_geometry_types(spark):
    rng = DirtyDataGenerator(8)
    left, right = (
        layer(
            spark,
            key,
            [s for kind in GEOMETRY_TYPES for s in rng.shapes(kind, count, reach=40)],
        )
        for key, count in (("a", 12), ("b", 45))
    )
    expected = {b: (b, None, None) for b in range(right.count())}
    pairs = rows(distance_join(left, right, 60))
    for a, b, _, distance in sorted(
        pairs, key=lambda row: (round(row[3], 6), row[0]), reverse=True
    ):
        expected[b] = (b, a, distance)
    assert_same_rows(
        rows(nearest_join(left, right.union(right), 60)), expected.values()
    )


def test_spatial_join_handles_holes_boundary_touches_and_near_misses(spark):
    cases = [
        (point(1500, 1500), None),
        (point(1000, 1500), True),
        (point(600, 600), False),
        (point(3000.0625, 0), None),
        (line((3000, 3000), (4000, 5000)), True),
        (line((-9, 5), (5, -9)), None),
        (shape("line", [(-9, 5), (-1, 5)], [(3001, 5), (3009, 5)]), None),
        (box(1100, 1100, 1900, 1900), None),
        (box(-5000, -5000, 9000, 9000), False),
        (shape("point", [(-1, -1), (1, 1)]), False),
        (point(600, 600, srid=2269), None),
    ]
    actual = spatial_join(
        layer(spark, "a", [POLYGON_WITH_HOLE]),
        layer(spark, "b", [geom for geom, _ in cases]),
    )
    assert dict(rows(actual.drop("a"))) == {
        n: touches for n, (_, touches) in enumerate(cases) if touches is not None
    }


def test_distance_is_measured_to_edges_and_limit_is_inclusive(spark):
    shapes = [
        line((1050, 1400), (1060, 1600)),
        point(3030, 3040),
        point(3030, 3040.0625),
        point(600, 600),
    ]
    actual = distance_join(
        layer(spark, "a", [POLYGON_WITH_HOLE]), layer(spark, "b", shapes), 50
    )
    assert sorted(rows(actual.drop("a"))) == [
        (0, False, 50.0),
        (1, False, 50.0),
        (3, True, 0.0),
    ]


def test_first_sixty_path_hashes_are_linearly_independent_under_xor(spark):
    basis = []
    for (path_hash,) in rows(spark.range(60).selectExpr("xxhash64(int(id))")):
        path_hash %= 2**64
        for vector in basis:
            path_hash = min(path_hash, path_hash ^ vector)
        assert path_hash
        basis.append(path_hash)


def test_long_diagonal_polygon_is_not_tiled_over_its_full_bounding_box(spark):
    corridor = shape(
        "polygon", [(0, 0), (200, 0), (512_200, 512_000), (512_000, 512_000)]
    )
    assert Grid(512).pieces(layer(spark, "id", [corridor])).count() < 10_000


def test_cell_sizes_must_be_powers_of_two():
    with pytest.raises(ValueError, match="power of two"):
        Grid(500)


def test_nearest_handles_dense_and_sparse_regions(spark, monkeypatch):
    monkeypatch.setattr("digzone.operators.nearest.TARGETS_PER_CELL", 40)
    rng = DirtyDataGenerator(6)

    def generate_points(count: int) -> list[tuple]:
        return [
            (rng.randint(-r, r), rng.randint(-r, r))
            for r in rng.choices([3, 900, 80_000, 7_000_000], k=count)
        ]

    origins = generate_points(80)
    targets = generate_points(400)
    expected = [
        (a, b, distance, rank)
        for a, origin in enumerate(origins)
        for rank, (distance, b) in enumerate(
            sorted((math.dist(origin, t), b) for b, t in enumerate(targets))[:4], 1
        )
    ]
    layers = (
        layer(spark, key, [point(*p) for p in points])
        for key, points in zip("ab", (origins, targets))
    )
    assert_same_rows(rows(nearest(*layers, count=4)), expected)


def test_touching_groups_match_connected_components_with_one_leader_per_cell(
    spark, monkeypatch
):
    monkeypatch.setattr(touching, "LEADERS_PER_CELL", 1)
    shapes = DirtyDataGenerator(7).shapes("line", 150, reach=45)
    geometries = {
        n: geom for n, geom in enumerate(map(ExactGeometry, shapes)) if geom.meets(geom)
    }
    groups = {n: n for n in geometries}
    for (a, g1), (b, g2) in product(geometries.items(), repeat=2):
        if groups[a] != groups[b] and g1.meets(g2):
            min_id, max_id = sorted([groups[a], groups[b]])
            groups = {
                n: min_id if group == max_id else group for n, group in groups.items()
            }
    assert 5 < len(set(groups.values())) < len(groups) - 50
    assert (
        dict(
            rows(touching.touching_groups(layer(spark, "id", shapes), "id", Grid(1024)))
        )
        == groups
    )
