"""Tests for areas, clipped lengths and generated buffers, checked against exact arithmetic."""

from __future__ import annotations

import random
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit

from digzone.operators.offset import offset_shapes
from digzone.operators.overlay import compute_areas, union_areas
from digzone.plans import measures
from digzone.settings import EXTRACT_SETTINGS
from digzone.sources.snapshots import SnapshotTable
from tests.support.exact import ExactGeometry, compute_area
from tests.support.tables import (
    SRID,
    assert_same_rows,
    box,
    layer,
    line,
    read_table,
    records,
    ring,
    rows,
    shape,
    write_tables,
)

CASES = [("untidy", 64), ("untidy", 512), ("village", 512)]


def load_geometries(
    folder: str, table: str, key: str, relabel: bool = False
) -> dict[int, ExactGeometry]:
    geometries = {
        row[key]: ExactGeometry(row["shape"]) for row in read_table(folder, table)
    }
    for geometry in geometries.values():
        geometry.srid = SRID if relabel else geometry.srid
    return geometries


def zero_if_negligible(value: float) -> float:
    return value if value >= 0.001 else 0.0


def test_areas_follow_even_odd_rule(spark):
    with_hole = shape("polygon", ring(0, 0, 2000, 2000), ring(500, 500, 1500, 1500))
    bow_tie = shape("polygon", [(0, 0), (10, 10), (10, 0), (0, 10)])
    duplicate_ring = shape("polygon", ring(0, 0, 10, 10), ring(0, 0, 10, 10))
    areas = dict(
        rows(
            compute_areas(
                layer(
                    spark,
                    "id",
                    [with_hole, bow_tie, duplicate_ring, line((0, 0), (5, 5))],
                )
            )
        )
    )
    assert [areas.get(shape_id, 0) for shape_id in range(4)] == [3_000_000, 50, 0, 0]


@pytest.mark.parametrize(("district", "cell_size"), CASES)
def test_capital_overlap_area(spark, districts, district, cell_size):
    folder = districts[district]
    capital_project_ids = {
        row["universal_project_id"]
        for row in read_table(folder, "project_registry")
        if (row["is_capital_project"] or "").rstrip(" ") == "Y"
    } - {None}
    boundaries = load_geometries(
        folder, "project_boundaries", "boundary_id", relabel=True
    )
    capital_boundary_ids = [
        r["boundary_id"]
        for r in read_table(folder, "project_boundaries")
        if r["universal_project_id"] in capital_project_ids
    ]
    expected = [
        (
            buffer_id,
            boundary_id,
            zero_if_negligible(compute_area([buffer, boundaries[boundary_id]], all)),
            zero_if_negligible(compute_area([buffer])),
        )
        for buffer_id, buffer in load_geometries(
            folder, "project_buffers", "buffer_id"
        ).items()
        for boundary_id in capital_boundary_ids
        if buffer.meets(boundaries[boundary_id])
    ]
    result = measures.capital_overlap_area(
        spark, folder, replace(EXTRACT_SETTINGS, cell_size=cell_size)
    )
    assert expected
    assert_same_rows(rows(result), expected, tolerance=1e-6)


@pytest.mark.parametrize(("district", "cell_size"), CASES)
def test_project_footprint_area(spark, districts, district, cell_size):
    folder = districts[district]
    buffers_by_project = defaultdict(list)
    for row in read_table(folder, "project_buffers"):
        geometry = ExactGeometry(row["shape"])
        if (
            None
            not in (
                row["project_id"],
                row["project_type"],
            )
            and geometry.edges
            and geometry.srid == SRID
        ):
            buffers_by_project[
                row["project_id"], row["project_type"].rstrip(" ")
            ].append(geometry)
    expected = [
        (
            *project,
            len(buffers),
            zero_if_negligible(sum(compute_area([b]) for b in buffers)),
            zero_if_negligible(compute_area(buffers)),
        )
        for project, buffers in buffers_by_project.items()
    ]
    result = measures.project_footprint_area(
        spark, folder, replace(EXTRACT_SETTINGS, cell_size=cell_size)
    )
    assert_same_rows(rows(result), expected, tolerance=1e-6)


def test_union_area_of_many_overlapping_polygons(spark):
    boxes = [box(n / 4, n / 4, n / 4 + 300, n / 4 + 300) for n in range(400)]
    overlapping_df = layer(spark, "id", boxes + boxes[:50]).withColumn("pile", lit(1))
    assert_same_rows(
        rows(union_areas(overlapping_df, ["pile"], "id")),
        [(1, 300**2 + 399 * (300**2 - 299.75**2))],
    )


@pytest.mark.parametrize(("district", "cell_size"), CASES)
def test_pipe_length_inside_buffers(spark, districts, district, cell_size):
    folder = districts[district]
    expected = []
    for network in ("sani", "storm"):
        pipes = load_geometries(folder, f"{network}_lines", "line_id").values()
        for buffer_id, buffer in load_geometries(
            folder, "project_buffers", "buffer_id"
        ).items():
            if intersecting := [pipe for pipe in pipes if buffer.meets(pipe)]:
                clipped_length = sum(
                    pipe.length_inside(buffer) for pipe in intersecting
                )
                expected.append(
                    (
                        buffer_id,
                        network,
                        len(intersecting),
                        sum(pipe.length for pipe in intersecting),
                        clipped_length,
                    )
                )
    result = measures.pipe_length_inside_buffers(
        spark, folder, replace(EXTRACT_SETTINGS, cell_size=cell_size)
    )
    assert_same_rows(rows(result), expected)


def test_clipped_length_includes_boundary_and_excludes_holes(spark, tmp_path):
    with_hole = shape("polygon", ring(0, 0, 100, 100), ring(40, 40, 60, 60))
    folder = write_tables(
        tmp_path,
        project_buffers=[{"buffer_id": 1, "shape": with_hole}],
        sani_lines=[{"line_id": 1, "shape": line((-50, 40), (150, 40))}],
        storm_lines=[{"line_id": 1, "shape": line((-50, 50), (150, 50))}],
    )
    actual = rows(measures.pipe_length_inside_buffers(spark, folder))
    assert_same_rows(
        actual, [(1, "sani", 1, 200.0, 100.0), (1, "storm", 1, 200.0, 80.0)]
    )


def compute_distances(geometry: ExactGeometry, points: np.ndarray) -> np.ndarray:
    """Return the distance from each point, encoded as a complex number, to the geometry."""
    a, b = (
        np.array([complex(*edge[end]) for edge in geometry.edges])[:, None]
        for end in (0, 1)
    )
    rotated = (points - a) * np.conj(b - a)
    projection = np.clip(rotated.real / np.maximum(np.abs(b - a) ** 2, 1e-30), 0, 1)
    ray_crossings = ((a.imag > points.imag) != (b.imag > points.imag)) & (
        rotated.imag * (b - a).imag > 0
    )
    inside = geometry.filled & (ray_crossings.sum(axis=0) % 2 == 1)
    return np.where(inside, 0, np.abs(points - a - projection * (b - a)).min(axis=0))


@pytest.mark.parametrize("district", ["untidy", "village"])
def test_generated_buffers_are_within_tolerance(spark, districts, tmp_path, district):
    folder = districts[district]
    rng = random.Random(5)
    result = records(
        measures.build_buffers_from_boundaries(spark, folder, output=str(tmp_path))
    )
    stored = {
        row["boundary_id"]: row["shape"]
        for row in records(SnapshotTable(spark, tmp_path).read())
    }
    boundaries = {
        n: g
        for n, g in load_geometries(folder, "project_boundaries", "boundary_id").items()
        if g.edges
    }
    assert (
        sorted(row["boundary_id"] for row in result)
        == sorted(stored)
        == sorted(boundaries)
    )

    for row in result:
        boundary, buffer = boundaries[row["boundary_id"]], ExactGeometry(
            stored[row["boundary_id"]]
        )
        assert buffer.filled and buffer.srid == SRID
        near_edge_points = [
            complex(*a)
            + rng.choice([0, rng.random()]) * (complex(*b) - complex(*a))
            + rng.uniform(90, 125) * np.exp(1j * rng.uniform(0, 7))
            for a, b in rng.choices(boundary.edges, k=4000)
        ]
        on_edge_points = [
            complex(*a) + t * (complex(*b) - complex(*a))
            for a, b in buffer.edges
            for t in (0, 0.5)
        ]
        bbox_points = [
            complex(
                rng.uniform(row["min_x"], row["max_x"]),
                rng.uniform(row["min_y"], row["max_y"]),
            )
            for _ in range(1000)
        ]
        samples = np.array(near_edge_points + bbox_points)
        distances = compute_distances(boundary, samples)
        in_buffer = compute_distances(buffer, samples) == 0
        assert in_buffer[distances <= 98].all() and not in_buffer[distances > 102].any()
        assert (
            np.abs(compute_distances(boundary, np.array(on_edge_points)) - 100).max()
            <= 2
        )

        xs, ys = zip(*(vertex for edge in boundary.edges for vertex in edge))
        margins = [
            min(xs) - row["min_x"],
            min(ys) - row["min_y"],
            row["max_x"] - max(xs),
            row["max_y"] - max(ys),
        ]
        assert all(98 <= margin <= 102 for margin in margins)
        assert row["area_sqft"] == pytest.approx(compute_area([buffer]), rel=1e-9)


def test_offset_merges_nearby_parts_and_fills_small_holes(spark):
    nearby_parts = shape("polygon", ring(0, 0, 50, 50), ring(200, 0, 250, 50))
    distant_parts = shape("polygon", ring(0, 0, 50, 50), ring(300, 0, 350, 50))
    small_hole = shape("polygon", ring(0, 0, 900, 900), ring(400, 400, 550, 550))
    large_hole = shape("polygon", ring(0, 0, 900, 900), ring(100, 100, 800, 800))
    buffers = offset_shapes(
        layer(spark, "id", [nearby_parts, distant_parts, small_hole, large_hole]),
        100,
        2,
    )
    assert sorted(rows(buffers.selectExpr("id", "size(shape.paths)"))) == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_offset_requires_tolerance_less_than_distance(spark):
    with pytest.raises(ValueError, match="tolerance"):
        offset_shapes(layer(spark, "id", [box(0, 0, 1, 1)]), 1, 2)
