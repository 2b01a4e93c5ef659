"""Synthetic test data for five buffers, with hand-calculated expected values after a refresh."""

from __future__ import annotations

from datetime import datetime

from digzone.sources.schemas import LONG, SUMMARY_COLUMNS, TEXT, TIME
from tests.support.tables import box, line, point

STORED_VALUES = {
    column: {TEXT: "stored", LONG: -7, TIME: datetime(2001, 1, 1)}[data_type]
    for column, data_type in SUMMARY_COLUMNS.items()
}

PIPES = [
    [(10, 10), (40, 10)],
    [(10, 20), (40, 20)],
    [(90, 30), (140, 30)],
    [(10, 40), (15, 40)],
    [(100, 100), (103, 104)],
    [(260, 50), (290, 50)],
]
CULVERT = [(-10, 50), (110, 50)]


def make_rows_with_ids(
    key: str, columns: str, *values: tuple, **constants: object
) -> list[dict]:
    return [
        {key: row_id, **dict(zip(columns.split(), row)), **constants}
        for row_id, row in enumerate(values, 1)
    ]


LOAD_METADATA = {"loaded_at": datetime(2023, 7, 1)}
TABLES = {
    "project_buffers": make_rows_with_ids(
        "buffer_id",
        "project_id project_type shape",
        (1, "County", box(0, 0, 100, 100)),
        (2, "High Priority Storm", box(1000, 1000, 1100, 1100)),
        (3, "County", box(200, 0, 300, 100)),
        (3, "High Priority Storm", box(250, 0, 350, 100)),
        (None, "Other", box(0, 0, 100, 100)),
        **STORED_VALUES,
    ),
    "project_lists": make_rows_with_ids(
        "row",
        "list_name project_id project_name anticipated_design_start_date"
        " anticipated_construction_start_date",
        ("county", 1, "Main St", datetime(2024, 3, 1), None),
        ("county", 2, "Wrong type", None, None),
        ("county", 3, "Oak Ave", datetime(2024, 5, 1), datetime(2025, 5, 1)),
        ("storm", 3, "Culvert", None, None),
    ),
    "sani_lines": make_rows_with_ids(
        "line_id",
        "maintenance material line_type shape",
        ("City", "PVC", "Gravity", line(*PIPES[0])),
        ("District", "PVC", "Gravity", line(*PIPES[1])),
        ("District", "CSP", "Gravity", line(*PIPES[2])),
        ("City", "PVC", "Gravity", line(*PIPES[3])),
        ("City", "PVC", "Force Main", line(*PIPES[4])),
        ("", None, "Gravity", line(*PIPES[5])),
    ),
    "storm_lines": make_rows_with_ids(
        "line_id", "maintenance material shape", ("County", "CMP", line(*CULVERT))
    ),
    "sani_structures": make_rows_with_ids(
        "structure_id",
        "structure_type shape",
        ("Pump Station", point(50, 50)),
        ("Manhole", point(0, 50)),
        ("Pump Station", point(210, 10)),
    ),
    "storm_structures": make_rows_with_ids("structure_id", "shape", (point(340, 90),)),
    "sani_inspections": make_rows_with_ids(
        "inspection_id",
        "inspection_date quick_rating ini_observation_count structural_observation_count shape",
        (datetime(2019, 1, 15), "4131", 2, 3, line(*PIPES[0], srid=0)),
        (datetime(2019, 1, 14, 23, 59, 59), "5100", None, 1, line(*PIPES[1], srid=0)),
        (None, "3A21", 1, None, line(*PIPES[2], srid=0)),
        **LOAD_METADATA,
    ),
    "storm_inspections": make_rows_with_ids(
        "inspection_id",
        "inspection_date quick_rating shape",
        (datetime(2022, 3, 1), "2100", line(*CULVERT, srid=0)),
        **LOAD_METADATA,
    ),
    "project_boundaries": make_rows_with_ids(
        "boundary_id",
        "universal_project_id shape",
        (10, box(-50, -50, 150, 150, srid=0)),
        (11, box(10, 10, 20, 20, srid=0)),
    ),
    "project_registry": make_rows_with_ids(
        "row", "universal_project_id is_capital_project", (10, "Y"), (11, "N")
    ),
    "work_requests": make_rows_with_ids(
        "request_id",
        "request_date line_of_business shape",
        (datetime(2023, 6, 1), "Sanitary", point(20, 20, srid=0)),
        (datetime(2019, 1, 15), "Sanitary", point(30, 30, srid=0)),
        (datetime(2020, 1, 1), "Storm", point(40, 40, srid=0)),
        (datetime(2022, 1, 1), None, point(60, 60, srid=0)),
        (datetime(2022, 1, 1), None, point(61, 61, srid=0)),
        (datetime(2022, 1, 1), None, point(210, 20, srid=0)),
        **LOAD_METADATA,
    ),
    "priority_lines": make_rows_with_ids(
        "conduit_id",
        "priority shape",
        ("HIGH", line(*PIPES[0], srid=0)),
        ("LOW", line(*PIPES[1], srid=0)),
        ("MEDIUM", line(*PIPES[2], srid=0)),
        ("HIGH", line(*PIPES[5], srid=0)),
    ),
}

# Refreshed values per column, one for each buffer. An ellipsis means the stored value is unchanged.
REFRESHED_VALUES = {
    "project_name": ["Main St", ..., "Oak Ave", "Culvert", ...],
    "anticipated_design_start": [
        datetime(2024, 3, 1),
        ...,
        datetime(2024, 5, 1),
        ...,
        ...,
    ],
    "anticipated_construction_start": [None, ..., datetime(2025, 5, 1), ..., ...],
    "sani_max_quick_rating": ["5100", "0000", "0000", "0000", ...],
    "storm_max_quick_rating": ["2100", "0000", "0000", "0000", ...],
    "sani_no_inspection_count": [2, 1, 2, 2, ...],
    "storm_no_inspection_count": [0, 1, 2, 2, ...],
    "sani_observed_iandi_count": [3, 0, 0, 0, ...],
    "sani_structural_defect_count": [4, 0, 0, 0, ...],
    "sani_line_count": [5, 0, 2, 2, ...],
    "sani_structure_count": [2, 0, 1, 1, ...],
    "storm_line_count": [1, 0, 0, 0, ...],
    "storm_structure_count": [0, 0, 1, 1, ...],
    "cip_project_count": [1, 0, 0, 0, ...],
    "sani_fo_call_count": [1, 0, 1, 1, 0],
    "storm_fo_call_count": [1, 0, 1, 1, 0],
    "pcswmm_hi_priority_line_count": [1, 0, 2, 2, ...],
    "pcswmm_lo_priority_line_count": [1, 0, 0, 0, ...],
    "sani_primary_maintainer": ["District", "Unknown", "Unknown", "Unknown", ...],
    "sani_primary_material": ["CSP", "UNK", "UNK", "UNK", ...],
    "storm_primary_maintainer": ["County", "Unknown", "Unknown", "Unknown", ...],
    "storm_primary_material": ["CMP", "UNK", "UNK", "UNK", ...],
    "has_pump_station": ["Yes", "No", "Yes", "No", "Yes"],
    "has_force_main": ["Yes", "No", "No", "No", "Yes"],
} | {
    f"{network.lower()}_{asset.lower()}_detail_report": [
        f"https://reports.example/?/{network}{asset}Detail"
        f"&SharePointId={project_id}&ProjectType={project_type}"
        for project_id, project_type in zip(
            (1, 2, 3, 3), ("County", "High%20Priority%20Storm") * 2
        )
    ]
    + [None]
    for network in ("Sani", "Storm")
    for asset in ("Line", "Structure")
}

EXPECTED = {
    column: [STORED_VALUES[column] if value is ... else value for value in values]
    for column, values in REFRESHED_VALUES.items()
}
