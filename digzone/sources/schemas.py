"""Schema definitions for the twelve tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def _struct(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()
SHAPE = _struct(
    kind=TEXT, srid=INT, paths=ArrayType(ArrayType(_struct(x=DOUBLE, y=DOUBLE)))
)

# The table that the refresh jobs update.
BUFFERS = "project_buffers"

# The columns of the buffer table that a refresh maintains.
SUMMARY_COLUMNS = dict(
    project_name=TEXT,
    anticipated_design_start=TIME,
    anticipated_construction_start=TIME,
    sani_max_quick_rating=TEXT,
    storm_max_quick_rating=TEXT,
    sani_no_inspection_count=LONG,
    storm_no_inspection_count=LONG,
    sani_observed_iandi_count=LONG,
    sani_structural_defect_count=LONG,
    sani_line_count=LONG,
    sani_structure_count=LONG,
    storm_line_count=LONG,
    storm_structure_count=LONG,
    cip_project_count=LONG,
    sani_fo_call_count=LONG,
    storm_fo_call_count=LONG,
    pcswmm_hi_priority_line_count=LONG,
    pcswmm_lo_priority_line_count=LONG,
    sani_primary_maintainer=TEXT,
    sani_primary_material=TEXT,
    storm_primary_maintainer=TEXT,
    storm_primary_material=TEXT,
    has_pump_station=TEXT,
    has_force_main=TEXT,
    sani_line_detail_report=TEXT,
    sani_structure_detail_report=TEXT,
    storm_line_detail_report=TEXT,
    storm_structure_detail_report=TEXT,
)

_PIPE_CODES = dict(line_id=LONG, maintenance=TEXT, material=TEXT)
_PIPE_BUILD = dict(
    diameter_in=INT,
    install_year=INT,
    upstream_structure_id=LONG,
    downstream_structure_id=LONG,
    shape=SHAPE,
)
_INSPECTION = dict(
    inspection_id=LONG, line_id=LONG, inspection_date=TIME, quick_rating=TEXT
)
_STRUCTURE = _struct(structure_id=LONG, structure_type=TEXT, shape=SHAPE)

SCHEMAS = {
    "project_buffers": _struct(
        buffer_id=LONG,
        project_id=LONG,
        project_type=TEXT,
        shape=SHAPE,
        edited_at=TIME,
        **SUMMARY_COLUMNS,
    ),
    "project_lists": _struct(
        project_id=LONG,
        list_name=TEXT,
        project_name=TEXT,
        anticipated_design_start_date=TIME,
        anticipated_construction_start_date=TIME,
        modified_at=TIME,
    ),
    "project_registry": _struct(
        universal_project_id=LONG,
        is_capital_project=TEXT,
        project_title=TEXT,
        start_date=TIME,
        finish_date=TIME,
    ),
    "project_boundaries": _struct(
        boundary_id=LONG, universal_project_id=LONG, shape=SHAPE
    ),
    "sani_lines": _struct(**_PIPE_CODES, line_type=TEXT, **_PIPE_BUILD),
    "storm_lines": _struct(**_PIPE_CODES, **_PIPE_BUILD),
    "sani_structures": _STRUCTURE,
    "storm_structures": _STRUCTURE,
    "sani_inspections": _struct(
        **_INSPECTION,
        ini_observation_count=INT,
        structural_observation_count=INT,
        loaded_at=TIME,
        shape=SHAPE,
    ),
    "storm_inspections": _struct(**_INSPECTION, loaded_at=TIME, shape=SHAPE),
    "work_requests": _struct(
        request_id=LONG,
        request_date=TIME,
        line_of_business=TEXT,
        address_id=LONG,
        sani_line_id=LONG,
        description=TEXT,
        closed_date=TIME,
        loaded_at=TIME,
        shape=SHAPE,
    ),
    "priority_lines": _struct(conduit_id=LONG, priority=TEXT, shape=SHAPE),
}

SPATIAL_TABLES = tuple(
    name for name, schema in SCHEMAS.items() if "shape" in schema.names
)

# These tables' source systems use the district's coordinates but do not record a reliable SRID.
RELABELLED_TABLES = frozenset(
    {
        "sani_inspections",
        "storm_inspections",
        "project_boundaries",
        "work_requests",
        "priority_lines",
    }
)

# Event logs: they contain exact duplicate rows, and many records share the same location.
EVENT_TABLES = frozenset({"sani_inspections", "storm_inspections", "work_requests"})


def record_column(table: str) -> str:
    """Return the name of a spatial table's row key or record id column."""
    return SCHEMAS[table].names[0]


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` listing every declared column that is missing or has the wrong type."""
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in actual_schema
    }
    errors = [
        f"{column.name} should be {column.dataType.simpleString()}"
        f" but is {actual_types.get(column.name, 'missing')}"
        for column in SCHEMAS[table]
        if actual_types.get(column.name) != column.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
