"""Validate the published GeoJSON as a web map client would read it."""

from __future__ import annotations

import gzip
import json
import math
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from digzone.functions.planar import Point
from digzone.functions.projection import LambertConic
from digzone.plans.web_map import publish_web_map_layers
from digzone.sources.schemas import SPATIAL_TABLES
from digzone.sources.snapshots import SnapshotTable
from tests.support.exact import ExactGeometry
from tests.support.tables import (
    line,
    point,
    read_table,
    ring,
    rows,
    shape,
    write_tables,
)

ORIGIN_FT = 2_500_000 / 0.3048


def features(spark, path: str) -> list[dict]:
    return [json.loads(text) for (text,) in rows(SnapshotTable(spark, path).read())]


def signed_area(positions: list) -> float:
    x, y = positions[0]
    return sum(
        (a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y)
        for a, b in pairwise(positions)
    )


def has_valid_rings(polygon: dict) -> bool:
    """Check all edge pairs for intersections. Adjacent edges may share only their common vertex."""
    edges = []
    for ring_id, path in enumerate(filter(None, polygon["paths"])):
        coords = [(vertex["x"], vertex["y"]) for vertex in path]
        vertices = [a for a, b in zip(coords, coords[1:] + coords[:1]) if a != b]
        if len(set(vertices)) < 3:
            return False
        ring_edges = enumerate(pairwise(vertices + vertices[:1]))
        edges += [(ring_id, n, len(vertices), *edge) for n, edge in ring_edges]
    for (ring_id, n, edge_count, a, b), (other_ring_id, m, _, c, d) in combinations(
        edges, 2
    ):
        if ring_id == other_ring_id and m - n in (1, edge_count - 1):
            far_end, other_far_end = (a, d) if m - n == 1 else (b, c)
            pairs = [(point(*far_end), line(c, d)), (point(*other_far_end), line(a, b))]
        else:
            pairs = [(line(a, b), line(c, d))]
        if any(ExactGeometry(g1).meets(ExactGeometry(g2)) for g1, g2 in pairs):
            return False
    return True


def test_projection_matches_worked_example_from_reference_manual(spark):
    clarke_1866 = {
        "semi_major_axis": 6378206.4,
        "flattening": 1 - math.sqrt(1 - 0.00676866),
    }
    projection = LambertConic((33, 45), 23, -96, false_easting=0, **clarke_1866)
    actual = spark.range(1).selectExpr(
        *projection.to_degrees(Point("1894410.9D", "1564649.5D"))
    )
    assert rows(actual)[0] == pytest.approx((-75, 35), abs=1e-6)


def test_publish_validates_and_nests_rings_and_overwrites_on_rerun(
    spark, untidy, tmp_path, output
):
    published = publish_web_map_layers(spark, untidy, output=output)
    statuses = {row[:2]: row[2] for row in rows(published)}
    for name in SPATIAL_TABLES:
        quarantined = SnapshotTable(spark, f"{output}/{name}/quarantine").read().count()
        assert len(features(spark, f"{output}/{name}")) + quarantined == len(
            read_table(untidy, name)
        )
    for buffer in read_table(untidy, "project_buffers"):
        status = statuses["project_buffers", buffer["buffer_id"]]
        if (
            status in ("published", "bad_rings")
            and buffer["shape"]["kind"] == "polygon"
        ):
            assert (status == "published") == has_valid_rings(buffer["shape"])

    squares = [ring(n, n, 2000 - n, 2000 - n) for n in (300, 0, 900, 600)]
    polygons = [
        shape("polygon", *squares, [], [(5000, 0), (5000, 0), (5000, 9), (5009, 0)]),
        shape("polygon", squares[1], [(0, 5), (9, 9), (9, 1)]),
        shape("polygon", [(0, 0), (9, 0), (4, 0)]),
        shape("polygon", squares[1], srid=0),
        None,
    ]
    origin_call = {
        "request_id": 7,
        "description": 'a\n"b"',
        "shape": point(ORIGIN_FT, 0, srid=0),
    }
    input_dir = write_tables(
        tmp_path / "tables",
        project_buffers=[{"buffer_id": n, "shape": s} for n, s in enumerate(polygons)],
        work_requests=[origin_call, origin_call],
        sani_lines=[
            {"line_id": 1, "shape": shape("line", [(0, 0)], [], [(1, 1), (2, 2)])}
        ],
    )
    actual = {
        row[:2]: row[2:]
        for row in rows(publish_web_map_layers(spark, input_dir, output=output))
    }
    buffers = [actual["project_buffers", buffer_id] for buffer_id in range(5)]
    assert [(status, holes) for status, *_, holes in buffers] == [
        ("published", 2),
        ("bad_rings", None),
        ("bad_rings", None),
        ("foreign_srid", None),
        ("void_shape", None),
    ]
    assert actual["work_requests", 7][1:5] == pytest.approx(
        (-120.5, 43 + 2 / 3) * 2, abs=1e-11
    )
    assert len(actual) == 7 and features(spark, f"{output}/storm_lines") == []

    (multipolygon,) = features(spark, f"{output}/project_buffers")
    areas = [
        list(map(signed_area, rings))
        for rings in multipolygon["geometry"]["coordinates"]
    ]
    exterior_area = areas[0][0]
    assert [[round(area / exterior_area, 2) for area in rings] for rings in areas] == [
        [1, -0.49],
        [0.16, -0.01],
        [0],
    ]
    call = features(spark, f"{output}/work_requests")[0]
    assert (
        call["geometry"]["type"] == "Point"
        and call["properties"]["description"] == 'a\n"b"'
    )
    (pipe,) = features(spark, f"{output}/sani_lines")
    assert list(map(len, pipe["geometry"]["coordinates"])) == [2, 2]


def test_features_are_gzip_compressed(spark, tmp_path, output):
    calls = [{"request_id": n, "shape": point(ORIGIN_FT + n, n)} for n in range(500)]
    input_dir = write_tables(tmp_path / "tables", work_requests=calls)
    publish_web_map_layers(spark, input_dir, output=output)
    compressed = [
        file.read_bytes() for file in Path(output).glob("data/*/*=work_requests/part-*")
    ]
    text = b"".join(map(gzip.decompress, compressed))
    assert sorted(json.loads(feature)["id"] for feature in text.splitlines()) == list(
        range(500)
    )
    assert 4 * sum(map(len, compressed)) < len(text)
