"""Check buffer area per inlet against full Voronoi cells computed with exact fractions."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from digzone.operators.overlay import compute_areas
from digzone.operators.territories import build_voronoi_cells
from digzone.plans.measures import buffer_runoff_by_inlet
from tests.support.exact import ExactGeometry, Vertex, compute_area
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import (
    SRID,
    assert_same_rows,
    box,
    layer,
    line,
    point,
    read_table,
    ring,
    rows,
    shape,
    write_tables,
)

RNG = random.Random(6)
EDGE_CASE_BUFFERS = [
    shape(
        "polygon",
        ring(0, 0, 700, 700),
        ring(200, 200, 500, 500),
        ring(300, 300, 350, 350),
    ),
    shape("polygon", [(100, 100), (900, 800), (900, 100), (100, 800)]),
    shape("polygon", ring(600, 600, 1000, 650)[::-1]),
    shape("polygon", ring(0, 0, 90, 90), ring(0, 0, 90, 90)),
    box(2500, 2500, 2600, 2600),
    box(10, 10, 10.5, 10.5),
    box(0, 0, 100, 100, srid=0),
    line((0, 0), (500, 0), (500, 500), (0, 0)),
    shape("polygon"),
    None,
]
COCIRCULAR_POINTS = [
    point(x, y)
    for x in range(-65, 66)
    for y in range(-65, 66)
    if math.hypot(x, y) == 65
]
SCENARIOS = {
    "scattered": (
        EDGE_CASE_BUFFERS,
        [
            *(
                point(RNG.randrange(16000) / 16, RNG.randrange(16000) / 16)
                for _ in range(70)
            ),
            *[point(400, 100)] * 3,
            line((50, 600), (900, 900)),
            point(2550, 2550, srid=0),
            None,
        ],
    ),
    "in a row": (
        [box(-3000, 0, 3000, 300)],
        [point(0, 5 * step) for step in range(60)],
    ),
    "on a circle": ([box(-50, -40, 70, 90)], COCIRCULAR_POINTS),
    "far away": ([box(0, 0, 100, 100)], [point(9e6, 0), point(9e6, 60)]),
    "no inlet": ([box(0, 0, 100, 100)], []),
}


def compute_voronoi_cell(
    site: Vertex, sites: list[Vertex], region: ExactGeometry
) -> ExactGeometry:
    """Return the site's Voronoi cell, clipped to the region's bounding box."""
    xs, ys = zip(*(start for start, _ in region.edges))
    vertices = ring(min(xs), min(ys), max(xs), max(ys))[:-1]
    for other_site in sites:
        sq_dist_diff = {
            v: sum(
                (c - own) ** 2 - (c - other) ** 2
                for c, own, other in zip(v, site, other_site)
            )
            for v in vertices
        }
        edges, vertices = pairwise(vertices + vertices[:1]), []
        for a, b in edges:
            if sq_dist_diff[a] <= 0:
                vertices.append(a)
            if sq_dist_diff[a] * sq_dist_diff[b] < 0:
                edge_fraction = sq_dist_diff[a] / (sq_dist_diff[a] - sq_dist_diff[b])
                vertices.append(
                    tuple(p + (q - p) * edge_fraction for p, q in zip(a, b))
                )
    paths = [[{"x": x, "y": y} for x, y in vertices]]
    return ExactGeometry({"kind": "polygon", "srid": SRID, "paths": paths})


def compute_exact_shares(buffers: list, inlets: list) -> list[tuple]:
    inlet_by_site: dict[tuple[Fraction, Fraction], int] = {}
    for key, inlet in enumerate(map(ExactGeometry, inlets)):
        if inlet.edges and inlet.srid == SRID:
            inlet_by_site.setdefault(inlet.edges[0][0], key)
    shares = [
        (
            key,
            inlet_id,
            compute_area(
                [region, compute_voronoi_cell(site, list(inlet_by_site), region)], all
            ),
        )
        for key, region in enumerate(map(ExactGeometry, buffers))
        if region.edges and region.srid == SRID
        for site, inlet_id in inlet_by_site.items()
    ]
    return [share for share in shares if round(share[2], 3) >= 1]


@pytest.mark.parametrize("scene", SCENARIOS)
def test_area_shares_match_exact_voronoi_cells(spark, request, tmp_path, scene):
    def check(scene: str) -> None:
        buffers, inlets = SCENARIOS[scene]
        structures = [
            (("Inlet", "Catch Basin ")[n % 2], inlet) for n, inlet in enumerate(inlets)
        ]
        structures += [
            (kind, point(20, 20)) for kind in ("inlet", " Inlet", "Manhole", None)
        ]
        input_dir = write_tables(
            tmp_path / scene.replace(" ", "_"),
            project_buffers=[
                {"buffer_id": n, "shape": geom} for n, geom in enumerate(buffers)
            ],
            storm_structures=[
                {"structure_id": n, "structure_type": kind, "shape": geom}
                for n, (kind, geom) in enumerate(structures)
            ],
        )
        actual = rows(buffer_runoff_by_inlet(spark, input_dir))
        assert_same_rows(actual, compute_exact_shares(buffers, inlets), tolerance=1e-6)

    run_cases_concurrently(request, check)


def test_shares_sum_to_buffer_area_and_are_exact_for_simplest_buffers(spark, town):
    actual = rows(buffer_runoff_by_inlet(spark, town, least_sqft=0))
    buffers_df = spark.read.parquet(f"{town}/project_buffers.parquet").filter(
        f"shape.srid = {SRID}"
    )
    areas = dict(rows(compute_areas(buffers_df.select("buffer_id", "shape"))))
    totals = Counter()
    for key, _, share in actual:
        totals[key] += share
    assert totals.keys() <= areas.keys()
    assert {key: totals[key] for key in areas} == pytest.approx(
        areas, rel=1e-9, abs=1e-4
    )

    inlets = {
        row["structure_id"]: ExactGeometry(row["shape"])
        for row in read_table(town, "storm_structures")
        if (row["structure_type"] or "").rstrip(" ") in ("Catch Basin", "Inlet")
    }
    sites = {
        key: g.edges[0][0] for key, g in inlets.items() if g.edges and g.srid == SRID
    }
    buffers = {
        row["buffer_id"]: row["shape"] for row in read_table(town, "project_buffers")
    }
    for key in sorted(
        areas, key=lambda key: (len(ExactGeometry(buffers[key]).edges), key)
    )[:20]:
        origin, *other_vertices = (
            start for start, _ in ExactGeometry(buffers[key]).edges
        )
        # By the triangle inequality, no inlet beyond this radius is nearest to any buffer point.
        radius = min(math.dist(origin, site) for site in sites.values())
        radius += 2 * max(math.dist(origin, vertex) for vertex in other_vertices)
        nearby = sorted(
            inlet for inlet in sites if math.dist(origin, sites[inlet]) <= radius
        )
        expected = compute_exact_shares(
            [buffers[key]], [point(*sites[inlet]) for inlet in nearby]
        )
        assert_same_rows(
            [row for row in actual if row[0] == key and round(row[2], 3) >= 1],
            [(key, nearby[index], share) for _, index, share in expected],
            tolerance=1e-5,
        )


def test_voronoi_tiles_are_clipped_in_arrow_batches(spark, executed):
    inlets = layer(spark, "inlet", [point(2, 5), point(6, 5), point(90, 5)])
    cells = build_voronoi_cells(inlets, layer(spark, "zone", [box(0, 0, 10, 10)]))
    actual = rows(cells.selectExpr("inlet", "inline(shape.paths[0])"))
    expected = {
        0: [(0, 0), (4, 0), (4, 10), (0, 10)],
        1: [(4, 0), (10, 0), (10, 10), (4, 10)],
    }
    assert actual == [
        (inlet, *vertex) for inlet in expected for vertex in expected[inlet]
    ]
    assert "MapInArrow" in executed(cells)
