"""Jobs handle extreme but finite coordinates without failing or dropping the geometry."""

from __future__ import annotations

from datetime import datetime

import pytest

from digzone.jobs import JOBS
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import (
    assert_same_rows,
    box,
    line,
    point,
    rows,
    shape,
    write_tables,
)

FAR, NO_DATA = 2e12, -3.4e38
PROJECT_DEFAULTS = {
    "project_type": "County",
    "anticipated_construction_start": datetime(2025, 1, 1),
}
CALL_DEFAULTS = {"request_date": datetime(2023, 1, 1), "line_of_business": "Sanitary"}

# Synthetic bad data: pipes with an outlier vertex, and a call located at the no-data sentinel.
FEATURES = {
    "sani_lines": [
        {"line_id": 1, "shape": line((50, 50), (FAR, 50))},
        {"line_id": 2, "shape": line((10, 10), (10, NO_DATA))},
        {"line_id": 3, "shape": line((5000, 9000), (5100, 9000))},
    ],
    "work_requests": [
        CALL_DEFAULTS | {"request_id": 1, "shape": point(NO_DATA, NO_DATA)},
        CALL_DEFAULTS | {"request_id": 2, "shape": point(80_050, 60)},
    ],
}
BUFFERS = [box(0, 0, 100, 100), box(80_000, 0, 80_100, 100)]
# The first buffer has one vertex with an extreme y; the second lies entirely at an extreme x.
OUTLIER_BUFFERS = [
    shape("polygon", [(5040, 0), (5060, 0), (5050, FAR)]),
    box(1e12, 0, 1e12 + 100, 100),
    box(5000, 20_000, 5100, 20_100),
]

# (job name, include outlier buffers) -> (columns to compare, expected rows)
CASES = {
    ("sani_line_count", False): ("*", [(0, 2), (1, 1)]),
    ("sani_line_count", True): ("*", [(0, 2), (1, 1), (2, 2), (3, 1), (4, 0)]),
    ("work_request_counts", False): ("*", [(0, 0, 0), (1, 1, 0)]),
    ("approx_buffer_pipe_counts", True): (
        "buffer_id sani_pipes_estimate",
        [(0, 2), (1, 1), (2, 2), (3, 1), (4, 0)],
    ),
    ("request_hotspot_grid", False): (
        "cell_x nearby_calls planned",
        [(-(2**63), 1, False), (160, 1, True)],
    ),
    ("request_density_clusters", False): (
        "request_id is_core",
        [(1, False), (2, False)],
    ),
    ("nearest_pipe_per_request", False): (
        "*",
        [(1, None, None, None), (2, "sani", 1, 10.0)],
    ),
    ("pipe_length_inside_buffers", False): ("buffer_id", [(0,), (1,)]),
    ("project_schedule_conflicts", True): ("buffer_id other_buffer_id", [(2, 4)]),
    ("overlapping_buffer_groups", True): (
        "group_id group_size",
        [(0, 1), (1, 1), (2, 2), (3, 1)],
    ),
    ("polygon_validity_report", True): (
        "feature_id edges_cross",
        [(n, False) for n in range(5)],
    ),
    ("project_footprint_area", True): ("project_id", [(n,) for n in range(5)]),
}


@pytest.mark.parametrize(("name", "stray_buffers"), CASES)
def test_job_processes_outlier_geometries_as_is(
    spark, request, tmp_path, name, stray_buffers
):
    def check(name: str, stray_buffers: bool) -> None:
        shapes = enumerate(BUFFERS + OUTLIER_BUFFERS * stray_buffers)
        buffers = [
            PROJECT_DEFAULTS | {"buffer_id": n, "project_id": n, "shape": s}
            for n, s in shapes
        ]
        input_dir = tmp_path / f"{name}-{stray_buffers}"
        result = JOBS[name](
            spark, write_tables(input_dir, project_buffers=buffers, **FEATURES)
        )
        columns, expected = CASES[name, stray_buffers]
        arrow_table = result.toArrow()
        actual = arrow_table if columns == "*" else arrow_table.select(columns.split())
        assert_same_rows(set(rows(actual)), expected)

    run_cases_concurrently(request, check)
