"""Spatial joins are exact for geometries of any size, and an outlier vertex causes no task skew."""

from __future__ import annotations

from collections import Counter
from itertools import product
from statistics import median

import pytest

from digzone.operators.chains import chain_pieces
from digzone.operators.clipping import length_inside
from digzone.operators.grid import Grid
from digzone.operators.pairing import JoinStrategy
from digzone.operators.quadtree import refined_pieces
from digzone.operators.spatial_join import distance_join, spatial_join
from digzone.sources import views
from digzone.sources.catalog import Catalog
from tests.support.exact import ExactGeometry
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import assert_same_rows, box, layer, point, ring, rows, shape
from tests.support.untidy import DirtyDataGenerator

GEOMETRY_TYPES = ("point", "line", "polygon")


def generate_shapes_with_outliers(
    seed: int, distances: tuple[float, ...]
) -> list[dict]:
    """Generate small shapes near the origin, plus shapes with outlier vertices at each distance."""
    rng = DirtyDataGenerator(seed)

    def generate_path() -> list[tuple]:
        x, y = rng.randint(-40, 40), rng.randint(-40, 40)
        steps = range(rng.randint(2, 6))
        return [
            (8 * (x + rng.randint(-9, 9)), 8 * (y + rng.randint(-9, 9))) for _ in steps
        ]

    shapes = [shape(kind, generate_path()) for kind in GEOMETRY_TYPES * 25]
    for d, kind in product(distances, GEOMETRY_TYPES * 2):
        path = generate_path()
        outlier = rng.choice([(d, 0), (0, -d), (d, d), (-d, d / 4)])
        path.insert(rng.randint(0, len(path)), outlier)
        shapes += [shape(kind, path), point(*outlier)]
    for d in distances:
        shapes.append(shape("polygon", ring(-d, -d, d, d), ring(-99, -99, 200, 200)))
    return shapes


@pytest.mark.parametrize(
    ("own", "others"),
    [((1e5, 2e12), ()), ((), (3e4, 1e300)), ((1e4, 3.4e38), (1e4, 3.4e38))],
)
def test_spatial_join_is_exact_with_outliers_on_either_side(
    spark, request, own, others
):
    def check(own: tuple, others: tuple) -> None:
        left = generate_shapes_with_outliers(1, own)
        right = generate_shapes_with_outliers(2, others)
        pairs = product(
            enumerate(map(ExactGeometry, left)), enumerate(map(ExactGeometry, right))
        )
        expected = [
            (a, b, g1.touches(g2)) for (a, g1), (b, g2) in pairs if g1.meets(g2)
        ]
        actual = spatial_join(
            layer(spark, "a", left), layer(spark, "b", right), Grid(16)
        )
        assert_same_rows(rows(actual), expected)

    run_cases_concurrently(request, check)


@pytest.mark.parametrize("measure", ["distance", "length"])
def test_measures_are_independent_of_oversized_shape_threshold(spark, request, measure):
    def check(measure: str) -> None:
        left, right = (
            layer(spark, key, generate_shapes_with_outliers(n, (9000,)))
            for n, key in enumerate("ab")
        )
        if measure == "distance":
            fine, coarse = (
                distance_join(left, right, 40, Grid(size)) for size in (16, 1024)
            )
        else:
            lines = right.filter("shape.kind = 'line'")
            fine, coarse = (
                length_inside(left, lines, Grid(size)) for size in (16, 1024)
            )
        assert_same_rows(rows(fine), rows(coarse))

    run_cases_concurrently(request, check)


def test_sliver_is_refined_along_its_length_not_over_its_bounding_box(spark):
    lattice = [point(512 * x + 9, 512 * y + 9) for x, y in product(range(60), repeat=2)]
    occupied = chain_pieces(layer(spark, "b", lattice), Grid())
    sliver = shape("polygon", [(3e38, 3e38), (0, 100), (100, 0)])
    pieces = refined_pieces(
        layer(spark, "a", [sliver, box(-1e9, -1e9, -1, -1)]), occupied, Grid()
    )
    assert 60 <= len(set(rows(pieces.select("a", "cell_x", "cell_y")))) <= 4 * 60


def test_outlier_buffer_vertex_does_not_skew_join(spark, town, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    catalog = Catalog(spark, town)
    outlier = shape(
        "polygon", [(7_300_000, 190_000), (7_300_000, 230_000), (2e12, 200_000)]
    )
    outlier_df = layer(spark, "buffer_id", [outlier]).selectExpr(
        "-1L AS buffer_id", "shape"
    )

    def with_partition_id(pairs, keys, _):
        return pairs.selectExpr(
            *keys, "cell_x", "cell_y", "spark_partition_id() AS task"
        )

    buffers = views.buffer_shapes(catalog).union(outlier_df)
    pipes = views.pipe_shapes(catalog)
    pairs = set(rows(JoinStrategy(Grid()).join(buffers, pipes, with_partition_id)))
    outlier_counts = Counter(task for buffer_id, *_, task in pairs if buffer_id == -1)
    assert outlier_counts.total() > 4000 and len(outlier_counts) == 16
    for rows_per_task in (outlier_counts, Counter(task for *_, task in pairs)):
        assert max(rows_per_task.values()) < 2 * median(rows_per_task.values())
