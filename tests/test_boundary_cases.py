"""Boundary cases for each job's rules, with manually calculated expected results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from digzone.jobs import JOBS
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import (
    assert_same_rows,
    box,
    line,
    point,
    ring,
    rows,
    shape,
    write_tables,
)

AS_OF = datetime(2024, 1, 15)
CUTOFF = datetime(2019, 1, 15)
TICK = timedelta(microseconds=1)
SIXTEENTH = 0.0625


def table(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def pipe(length: float, y: float = 5) -> dict:
    return line((0, y), (length, y))


# One project with two overlapping buffers and a null-geometry buffer, plus a buffer that belongs
# to no project because its project type is null.
PROJECT = table(
    "buffer_id project_id project_type shape",
    (1, 7, "County", box(0, 0, 10, 10)),
    (2, 7, "County  ", box(0, 0, 20, 10)),
    (3, 7, "County", None),
    (4, 7, None, box(0, 0, 10, 10)),
)


def srid_mismatch_losses():
    tables = {
        "project_buffers": table(
            "buffer_id shape", (1, box(0, 0, 9, 9)), (2, box(0, 0, 9, 9, srid=None))
        ),
        "sani_structures": table(
            "structure_id shape",
            (1, point(9, 9)),
            (2, point(5, 5, None)),
            (3, point(10, 5, 0)),
        ),
        "work_requests": table("request_id shape", *[(1, point(5, 5, srid=0))] * 2),
    }
    return tables, [
        (1, "sani_structures", 1, 1),
        (2, "sani_structures", 0, 2),
        (2, "work_requests", 0, 2),
    ]


def project_key_audit():
    storm = "High Priority Storm"
    tables = {
        "project_buffers": table(
            "buffer_id project_id project_type",
            *[
                (1, 1, "County "),
                (2, 1, None),
                (3, 2, storm),
                (4, 3, "county"),
                (5, 4, storm),
            ],
        ),
        "project_lists": table(
            "list_name project_id project_name anticipated_design_start_date",
            *[("county", 1, "A", None), ("county ", 1, "A", AS_OF)],
            *[("county", 3), ("county", None)],
            *[("storm", 2, None, None), ("storm", 2, None, AS_OF), ("Storm", 4)],
        ),
    }
    return tables, [
        ("county", 1, 1, 2, "conflict", True),
        ("county", 3, 0, 1, "no_buffer", True),
        ("storm", 2, 1, 2, "ok", False),
        ("storm", 4, 1, 0, "not_listed", False),
    ]


def project_distinct_assets():
    corner = point(20, 10, srid=0)
    tables = {
        "project_buffers": PROJECT,
        "sani_lines": table(
            "line_id shape", (1, pipe(5)), (2, pipe(5)), (3, pipe(5, y=11))
        ),
        "storm_structures": table(
            "structure_id shape", (1, point(20, 10)), (2, corner)
        ),
        "project_boundaries": table(
            "boundary_id universal_project_id shape",
            *[(i, 1 + i // 2, box(5, 5, 6, 6, srid=0)) for i in range(3)],
        ),
        "project_registry": table(
            "universal_project_id is_capital_project",
            (1, "Y "),
            (1, "Y"),
            (1, "N"),
            (2, "y"),
        ),
        "work_requests": table(
            "request_id request_date shape",
            (1, CUTOFF, corner),
            *[(2, CUTOFF + TICK, corner)] * 2,
        ),
    }
    return tables, [(7, "County", 3, 2, 0, 0, 1, 1, 1)]


def project_inspection_coverage():
    dates = [CUTOFF, CUTOFF - TICK, AS_OF, AS_OF + TICK, None]
    tables = {
        "project_buffers": PROJECT,
        "sani_lines": table("line_id shape", *[(n, pipe(10**n)) for n in range(5)]),
        "sani_inspections": table(
            "inspection_id line_id inspection_date",
            *[(n, n, day) for n, day in enumerate(dates)],
        ),
        "storm_inspections": table(
            "inspection_id line_id inspection_date", (1, 4, AS_OF)
        ),
    }
    return tables, [(7, "County", "sani", 5, 2, 1, 11_010.0, 101.0)]


def primary_attributes_by_pipe():
    columns = "line_id maintenance material shape"
    tables = {
        "project_buffers": PROJECT,
        "sani_lines": table(
            columns,
            *[
                (1, None, "PVC", pipe(30)),
                (2, " ", "CSP", pipe(50)),
                (3, "Unknown", None, pipe(1)),
            ],
            *[(4, "City", "PVC ", pipe(30)), (5, "City", "pvc", pipe(2))],
        ),
        "storm_lines": table(
            columns, (1, "a", "b", pipe(5 + 1e-8)), (2, "Z", "", pipe(5))
        ),
    }
    return tables, [
        (7, "County", "sani", "Unknown", 3, "PVC", 60.0),
        (7, "County", "storm", "Z", 1, "UNK", 5.0),
    ]


def priority_lines_outside_projects():
    tables = {
        "project_buffers": table(
            "buffer_id shape", (1, box(5, 0, 9, 9)), (2, box(0, 20, 9, 29, srid=0))
        ),
        "project_boundaries": table(
            "boundary_id universal_project_id shape",
            *[(1, 1, box(0, 40, 9, 49, srid=0)), (2, 2, box(0, 60, 9, 69))],
        ),
        "project_registry": table(
            "universal_project_id is_capital_project", (1, "Y"), (2, "N")
        ),
        "priority_lines": table(
            "conduit_id priority shape",
            *[
                (1, "HIGH", pipe(5)),
                (2, "HIGH ", pipe(5 - SIXTEENTH)),
                (3, "High", pipe(1)),
            ],
            *[(y, "HIGH", pipe(3, y)) for y in (25, 45, 65)],
            (4, "HIGH", None),
        ),
    }
    return tables, [(2, 4.9375), (25, 3.0), (65, 3.0), (4, None)]


def capital_project_call_effect():
    start = datetime(2020, 6, 1)
    finish = datetime(2023, 1, 15)
    year = timedelta(days=365)
    before = [start - year - TICK, start - year, start - TICK, start]
    after = [finish, finish + year, finish + year + TICK, None]
    calls = [(n, day, point(9, 9, srid=0)) for n, day in enumerate(before + after)]
    tables = {
        "project_registry": table(
            "universal_project_id is_capital_project start_date finish_date",
            *[
                (1, "Y", start, None),
                (1, "Y ", finish, finish),
                (1, "N", CUTOFF, AS_OF),
            ],
            *[
                (2, "Y", start, finish + TICK),
                (3, "Y", finish, start),
                (4, "Y", start, start),
            ],
        ),
        "project_boundaries": table(
            "boundary_id universal_project_id shape",
            *[(1, 1, box(0, 0, 9, 9)), (2, 1, box(5, 5, 20, 20, srid=None))],
        ),
        "work_requests": table("request_id request_date shape", *calls, *calls),
    }
    return tables, [(1, start, finish, 2, 1), (4, start, start, 0, 0)]


def sani_storm_crossings():
    line_with_gap = shape("line", [(0, 0), (4, 0)], [(6, 0), (9, 0)])
    tables = {
        "sani_lines": table("line_id shape", (1, line_with_gap)),
        "storm_lines": table(
            "line_id shape",
            (1, line((1, -1), (2, 1), (3, -1))),
            (2, line((5, -1), (5, 1))),
            (3, line((9, 0), (9, 9), (0, 9))),
            (4, line((8, 0), (7, 0))),
            (5, line((8, 0), (7, 0), srid=0)),
        ),
        "project_buffers": table(
            "buffer_id shape", (1, box(-5, 0, 0, 9)), (2, box(3, 8, 4, 9))
        ),
    }
    return tables, [(1, 1, 0), (1, 3, 1), (1, 4, 0)]


def match_conduits_to_pipes():
    tables = {
        "priority_lines": table(
            "conduit_id shape",
            (1, line((0, 0), (100, 0), srid=0)),
            (2, pipe(100, 50)),
            (3, None),
        ),
        "sani_lines": table(
            "line_id shape",
            (9, line((6, 8), (50, 500), (100, 0))),
            (8, shape("line", [(100, 10), (70, 0)], [(30, 0), (0, 1)])),
            (7, pipe(100, 10 + SIXTEENTH)),
            (6, line((0, 0), (100, 0), srid=0)),
        ),
    }
    return tables, [(1, 2, 8, 10.0), (2, 0, None, None), (3, 0, None, None)]


def request_hotspot_grid():
    calls = [(1, 7, AS_OF, point(0, 0, srid=0))] * 2 + [
        (2, 7, CUTOFF + TICK, line((500 - SIXTEENTH, 0), (9000, 0))),
        (3, None, AS_OF, point(-SIXTEENTH, -500)),
        (4, 8, AS_OF, point(500, 0)),
        (5, 9, CUTOFF, point(0, 0)),
    ]
    tables = {
        "work_requests": table("request_id address_id request_date shape", *calls),
        "project_buffers": table(
            "buffer_id shape",
            (1, box(1000, 500, 1100, 600)),
            (2, box(0, 0, 9, 9, srid=0)),
        ),
    }
    return tables, [
        (0, 0, 2, 1, 4, False),
        (-1, -1, 1, 0, 3, False),
        (1, 0, 1, 1, 3, True),
    ]


def project_schedule_conflicts():
    late_evening = datetime(2025, 1, 1, 23)
    square = box(0, 0, 10, 10)
    tables = {
        "project_buffers": table(
            "buffer_id project_id project_type anticipated_construction_start shape",
            (1, 1, "County", late_evening, square),
            (2, 1, "County ", late_evening, box(-5, -5, 0, 0)),
            (3, 1, "county", datetime(2026, 1, 1, 23, 59), box(10, 10, 20, 20)),
            (4, 2, "County", datetime(2026, 1, 2), box(2, 2, 3, 3)),
            (5, 3, "County", None, square),
            *[(n, 4, None, late_evening, box(50, 0, 60, 10)) for n in (6, 7)],
            (8, None, "County", datetime(2024, 12, 31, 23, 30), box(7, 7, 8, 8)),
        )
    }
    return tables, [(1, 3, 1, 1, 365), (1, 8, 1, None, 1), (6, 7, 4, 4, 0)]


def polygon_validity_report():
    geometries = [
        shape("polygon", [(0, 0), (4, 4), (4, 0), (0, 4)], srid=None),
        shape("polygon", ring(0, 0, 4, 4), [], [(0, 2), (2, 1), (2, 3), (0, 2)]),
        shape("polygon", [(0, 0), (4, 4), (0, 0), (4, 4)], [(9, 9)]),
        line((0, 0), (4, 4)),
    ]
    return {"project_buffers": table("buffer_id shape", *enumerate(geometries))}, [
        ("project_buffers", 0, 1, 4, 1, 0, True),
        ("project_buffers", 1, 2, 9, 0, 0, False),
        ("project_buffers", 2, 2, 5, 1, 2, False),
    ]


def pipe_end_topology_check():
    columns = "line_id upstream_structure_id downstream_structure_id shape"
    tables = {
        "sani_structures": table(
            "structure_id shape",
            *[(1, point(0, 6)), (2, point(9, 6 + SIXTEENTH)), (3, point(0, 5, srid=0))],
        ),
        "sani_lines": table(columns, (1, 1, 2, pipe(9)), (2, 3, None, pipe(9))),
        "storm_lines": table(columns, (1, None, 1, None)),
    }
    return tables, [
        ("sani", 1, "downstream", 2, "gap", 1.0625),
        ("sani", 2, "upstream", 3, "not_comparable", None),
        ("sani", 2, "downstream", None, "no_reference", None),
        ("storm", 1, "upstream", None, "no_reference", None),
        ("storm", 1, "downstream", 1, "unknown_structure", None),
    ]


def duplicate_assets():
    geometries = [
        pipe(9),
        line((9, 5), (0, 5)),
        line((0, 5), (4, 5), (9, 5)),
        None,
        None,
    ]
    tables = {
        "sani_lines": table(
            "line_id shape", *enumerate(geometries), (9, pipe(9) | {"srid": 0})
        ),
        "storm_lines": table("line_id shape", (8, pipe(9))),
        "storm_structures": table(
            "structure_id shape", *[(n, point(1, 1)) for n in (5, 3, 4)]
        ),
    }
    return tables, [
        ("sani_lines", 1, 0, 2),
        *[("storm_structures", n, 3, 3) for n in (4, 5)],
    ]


def misplaced_inspections():
    tables = {
        "sani_lines": table("line_id shape", (1, pipe(100))),
        "sani_inspections": table(
            "inspection_id line_id shape",
            (1, 1, line((40, 15), (60, 90), srid=0)),
            *[(2, 1, pipe(100, 15 + SIXTEENTH))] * 2,
            *[(3, 1, None), (4, None, pipe(100))],
        ),
        "storm_inspections": table("inspection_id line_id shape", (1, 1, pipe(100))),
    }
    return tables, [
        ("sani", 2, 1, "apart", 10.0625),
        ("sani", 3, 1, "not_comparable", None),
        ("sani", 4, None, "no_pipe", None),
        ("storm", 1, 1, "unknown_pipe", None),
    ]


def pipe_constrictions():
    edges = [
        (1, 2, 12),
        (9, 2, 8),
        (2, 3, 10),
        (2, 9, 6),
        (3, 4, 10),
        (4, 5, None),
        (9, 1, 4),
    ]
    tables = {
        "sani_lines": table(
            "line_id upstream_structure_id downstream_structure_id diameter_in",
            *[(n, *edge) for n, edge in enumerate(edges)],
        ),
        "sani_structures": table(
            "structure_id shape", *[(n, point(20, n)) for n in range(1, 6)]
        ),
        "project_buffers": PROJECT,
    }
    return tables, [("sani", 2, 12, 10, 1)]


def repair_pipe_connectivity():
    tables = {
        "sani_structures": table(
            "structure_id shape",
            *[
                (1, point(-6, 13)),
                (2, point(100, 6)),
                (3, point(100, 4)),
                (4, point(50, 15.0625)),
            ],
        ),
        "storm_structures": table("structure_id shape", (9, point(50, 5))),
        "sani_lines": table(
            "line_id upstream_structure_id downstream_structure_id shape",
            *[(1, 3, 1, pipe(100)), (2, None, 9, pipe(100))],
            *[(3, 4, 9, pipe(50)), (4, None, 1, None)],
        ),
    }
    return tables, [
        ("sani", 1, 1, 3, True, 0, 0),
        ("sani", 2, 1, 2, False, 2, 0),
        ("sani", 3, 4, 9, False, 0, 1),
        ("sani", 4, None, 1, False, 0, 1),
    ]


def project_schedule_history():
    days = [datetime(2023, 1, day) for day in range(1, 6)]
    planned = datetime(2025, 1, 1, 23)
    delayed = datetime(2025, 1, 2, 1)
    updates = [
        (0, "A", planned),
        (0, None, delayed),
        (1, "A", planned),
        (2, "A", delayed),
    ]
    updates += [(3, "A", planned), (4, "A ", None), (4, "A ", None)]
    tables = {
        "project_lists": table(
            "list_name project_id modified_at project_name anticipated_construction_start_date",
            *[
                ("county" + " " * day, 1, days[day], *values)
                for day, *values in updates
            ],
            *[
                ("county", 1, None, "undated"),
                ("county", None, AS_OF),
                ("storm", 1, AS_OF),
            ],
        )
    }
    return tables, [
        ("county", 1, 1, days[0], days[2], "A", None, planned, None),
        ("county", 1, 2, days[2], days[3], "A", None, delayed, 1),
        ("county", 1, 3, days[3], days[4], "A", None, planned, -1),
        ("county", 1, 4, days[4], None, "A ", None, None, None),
        ("storm", 1, 1, AS_OF, None, None, None, None, None),
    ]


def pipe_survival_by_material():
    ratings = [
        (1, 2010, "4100"),
        (1, 2020, "5100"),
        (2, 1999, "5100"),
        (2, 2010, "3100"),
    ]
    ratings += [(3, 2015, "0000"), (3, 2020, "5"), (4, 2020, "N/A"), (4, 2030, "5")]
    ratings += [(5, 2020, "5")]
    tables = {
        "sani_lines": table(
            "line_id material install_year",
            *[(n, "PVC" + " " * n, 2000) for n in range(5)],
            (5, "PVC", 0),
        ),
        "sani_inspections": table(
            "inspection_id line_id inspection_date quick_rating",
            *[
                (n, line_id, datetime(y, 1, 1), code)
                for n, (line_id, y, code) in enumerate(ratings)
            ],
        ),
    }
    return tables, [
        ("sani", "PVC", 10, 3, 1, 1, 2 / 3),
        ("sani", "PVC", 20, 1, 1, 0, 0.0),
    ]


CASES = {name: case for name, case in list(globals().items()) if name in JOBS}


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows_for_boundary_cases(spark, request, tmp_path, name):
    def check(name: str) -> None:
        tables, expected = CASES[name]()
        assert_same_rows(
            rows(JOBS[name](spark, write_tables(tmp_path / name, **tables))), expected
        )

    run_cases_concurrently(request, check)
