"""Tests for the output tables and rerun behaviour of the data cleaning and proposal jobs."""

from __future__ import annotations

from datetime import datetime

from digzone.plans.call_locations import repair_request_locations
from digzone.plans.renewal import propose_renewal_projects
from digzone.plans.spellings import CODED_TABLES, standardize_hand_typed_codes
from digzone.sources.catalog import Catalog, Locations
from digzone.sources.schemas import SCHEMAS
from digzone.sources.snapshots import SnapshotTable
from tests.support.tables import box, line, point, rows, shape, write_tables


def test_call_locations_are_repaired_from_address_or_quarantined(
    spark, tmp_path, output
):
    calls = [
        (1, 7, point(500, 9, srid=0)),
        (2, 7, point(400, 9)),
        (1, 7, point(500, 9, srid=0)),
        (3, 7, point(-180, 90)),
        (4, 7, None),
        (5, 8, point(0, 0, srid=0)),
    ]
    folder = write_tables(
        tmp_path,
        work_requests=[
            dict(zip(("request_id", "address_id", "shape"), call)) for call in calls
        ],
        project_buffers=[{"buffer_id": 1, "shape": box(0, 0, 400, 9)}],
    )
    assert sorted(rows(repair_request_locations(spark, folder, output=output))) == [
        (1, "kept", 500, 9, 0),
        (2, "kept", 400, 9, 1),
        (3, "repaired", 400, 9, 1),
        (4, "repaired", 400, 9, 1),
        (5, "unplaced", None, None, None),
    ]
    addresses_df, located_df, quarantine_df = (
        SnapshotTable(spark, f"{output}/{name}").read()
        for name in ("addresses", "calls", "quarantine")
    )
    assert (
        rows(addresses_df) == [(7, 400, 9)]
        and located_df.columns == SCHEMAS["work_requests"].names
    )
    assert dict(rows(located_df.select("request_id", "shape"))) == {
        n: point(500 if n == 1 else 400, 9) for n in (1, 2, 3, 4)
    }
    assert rows(quarantine_df.select("request_id", "shape")) == [
        (5, point(0, 0, srid=0))
    ]


def test_code_standardization_is_consistent_across_tables_and_idempotent(
    spark, tmp_path, output
):
    codes = {"material": "Pvc", "line_type": " force MAIN", "maintenance": " "}
    folder = write_tables(
        tmp_path,
        sani_lines=[{"line_id": 1, **codes}],
        storm_lines=[
            {"line_id": n, "material": m}
            for n, m in enumerate(["pvc", "pvc ", "pvc\t"])
        ],
    )
    standardize_hand_typed_codes(spark, folder, output=output)
    cleaned = Locations(folder, {name: f"{output}/{name}" for name in CODED_TABLES})
    pipes = Catalog(spark, cleaned).table("sani_lines")
    assert rows(pipes.select("material", "line_type", "maintenance")) == [
        ("pvc", "Force Main", "")
    ]
    rerun_rows = rows(standardize_hand_typed_codes(spark, cleaned, output=output))
    assert all(stored == standard for _, _, stored, standard, _ in rerun_rows)
    assert ("storm_lines", "material", "pvc", "pvc", 2) in rerun_rows


def test_proposals_cluster_defective_pipes_across_networks(spark, tmp_path, output):
    def make_inspections(*ratings: tuple[int, str]) -> list[dict]:
        defaults = {"inspection_date": datetime(2020, 1, 1)}
        return [
            defaults | {"inspection_id": n, "line_id": line_id, "quick_rating": rating}
            for n, (line_id, rating) in enumerate(ratings)
        ]

    start_x_by_id = {1: 0, 2: 300, 3: 450.0625, 4: 2000, 5: 3000}
    folder = write_tables(
        tmp_path,
        sani_lines=[
            {"line_id": n, "shape": line((x, 0), (x + 100, 0))}
            for n, x in start_x_by_id.items()
        ],
        storm_lines=[{"line_id": 1, "shape": line((150, 0), (250, 0))}],
        sani_inspections=make_inspections(
            *((n, "5100") for n in start_x_by_id), (1, "N/A"), (5, "3100")
        ),
        storm_inspections=make_inspections((1, "4100")),
        project_buffers=[{"buffer_id": 1, "shape": box(2100, 0, 2200, 9)}],
    )
    assert sorted(rows(propose_renewal_projects(spark, folder, output=output))) == [
        ("sani", 1, 5, 1, 3, 300),
        ("sani", 2, 5, 1, 3, 300),
        ("sani", 3, 5, 2, 1, 100),
        ("storm", 1, 4, 1, 3, 300),
    ]
    proposals = SnapshotTable(spark, f"{output}/proposals").read()
    assert sorted(rows(proposals)) == [(1, 3, 300), (2, 1, 100)]
    assert "shape" in SnapshotTable(spark, f"{output}/pipes").read().columns
