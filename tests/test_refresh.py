"""Tests for the refresh jobs: output values, settings, failure recovery and reruns."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from digzone.plans.refresh import full, partial, resumable
from digzone.plans.refresh.incremental import incremental_inspection_refresh
from digzone.plans.refresh.resumable import SECTIONS, ResumableRefresh
from digzone.plans.refresh.tallies import LAYERS
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Locations
from digzone.sources.schemas import SCHEMAS, SchemaError
from digzone.sources.snapshots import SnapshotTable
from digzone.statements import render_statement
from tests.support.tables import (
    assert_matches_statement,
    assert_same_rows,
    line,
    rows,
    run_sql,
    write_file,
    write_tables,
)
from tests.support.untidy import translate_and_reverse_tables, generate_dirty_tables
from tests.support.worked_example import EXPECTED, STORED_VALUES, TABLES

UNCHANGED_COLUMNS = {column: [value] * 5 for column, value in STORED_VALUES.items()}


def values(buffers) -> dict[str, list]:
    return (
        buffers.orderBy("buffer_id").select(list(STORED_VALUES)).toArrow().to_pydict()
    )


def inject_write_failure(function):
    """Wrap a function so that the DataFrame it returns raises when Spark evaluates it."""
    return lambda *args: function(*args).filter(
        raise_error(col("buffer_id").cast("string")).isNull()
    )


def test_refresh_matches_worked_example_and_is_idempotent_in_place(
    spark, example, output
):
    refreshed_df = full.run_refresh(spark, example, output, EXTRACT_SETTINGS)
    assert refreshed_df.columns == SCHEMAS["project_buffers"].names
    assert values(refreshed_df) == EXPECTED
    shapes = refreshed_df.orderBy("buffer_id").toArrow()["shape"].to_pylist()
    assert shapes == [buffer["shape"] for buffer in TABLES["project_buffers"]]

    in_place = Locations(example, {"project_buffers": output})
    assert (
        values(full.run_refresh(spark, in_place, output, EXTRACT_SETTINGS)) == EXPECTED
    )
    assert full.refresh_change_log(spark, in_place).isEmpty()


def test_refresh_is_invariant_to_order_direction_translation_and_cell_size(
    spark, untidy, tmp_path
):
    transformed_folder = write_tables(
        tmp_path,
        **translate_and_reverse_tables(
            generate_dirty_tables(seed=1), -7_300_013, 200_001
        ),
    )
    result = full.refresh_project_buffers(
        spark, transformed_folder, replace(EXTRACT_SETTINGS, cell_size=128)
    )
    assert_matches_statement(result, untidy, "refresh_project_buffers")


def test_every_setting_takes_effect(spark, example, output):
    settings = Settings(
        as_of=datetime(2024, 2, 29),
        call_years=1,
        inspection_years=10,
        county_type="High Priority Storm",
        storm_type="County",
        report_root="r/",
    )
    actual = values(full.run_refresh(spark, example, output, settings))
    assert actual["project_name"] == [
        "stored",
        "Wrong type",
        "Culvert",
        "Oak Ave",
        "stored",
    ]
    assert actual["sani_no_inspection_count"][0] == 1
    assert actual["storm_fo_call_count"] == [0] * 5
    link = actual["sani_line_detail_report"][0]
    assert link == "r/SaniLineDetail&SharePointId=1&ProjectType=County"
    other_srid_counts = partial.capital_project_count(
        spark, example, replace(EXTRACT_SETTINGS, srid=2269)
    )
    assert dict(rows(other_srid_counts))[1] == 0


@pytest.mark.parametrize(
    "wrong", [{"call_years": -5}, {"as_of": datetime(2024, 1, 15, tzinfo=UTC)}]
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError):
        Settings(**wrong)


def test_failed_run_preserves_previous_snapshot(spark, example, output, monkeypatch):
    start_time = datetime.now()
    before = values(full.run_refresh(spark, example, output))
    table = SnapshotTable(spark, output)
    assert (
        start_time
        <= datetime.fromisoformat(table.properties["as_of"])
        <= datetime.now()
    )

    monkeypatch.setattr(full, "refreshed", inject_write_failure(full.refreshed))
    with pytest.raises(PySparkException):
        full.run_refresh(spark, example, output, EXTRACT_SETTINGS)
    assert table.version == 1 and values(table.read()) == before


@pytest.mark.parametrize("damage", ["missing", "mistyped"])
def test_schema_mismatch_fails_before_writing(spark, example, output, damage):
    path = f"{example}/storm_lines.parquet"
    table = pq.read_table(path).drop_columns("install_year")
    pq.write_table(
        (
            table.append_column("install_year", [["1999"]])
            if damage == "mistyped"
            else table
        ),
        path,
    )
    with pytest.raises(SchemaError, match="storm_lines: install_year should be int"):
        full.run_refresh(spark, example, output)
    assert not Path(output).exists()


def test_partial_refresh_preserves_other_columns(spark, example, output):
    partial.sani_line_count(spark, example, output=output)
    expected = UNCHANGED_COLUMNS | {"sani_line_count": EXPECTED["sani_line_count"]}
    assert values(SnapshotTable(spark, output).read()) == expected


def test_stored_flag_is_preserved_only_when_layer_has_no_candidates(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        project_buffers=TABLES["project_buffers"][:1],
        sani_structures=[{"structure_id": 1, "structure_type": "pump station"}],
        sani_lines=[{"line_id": 1, "line_type": "Force Main ", "shape": None}],
    )
    assert rows(partial.pump_station_force_main_flags(spark, folder)) == [
        (1, "stored", "No")
    ]


def test_change_log_overwrites_only_matching_as_of_time(spark, example, output):
    later_settings = replace(EXTRACT_SETTINGS, as_of=datetime(2030, 1, 1))
    counts = [
        full.refresh_change_log(spark, example, s, output).count()
        for s in (EXTRACT_SETTINGS, later_settings, EXTRACT_SETTINGS)
    ]
    num_changes = sum(
        new != STORED_VALUES[column]
        for column, new_values in EXPECTED.items()
        for new in new_values
    )
    assert counts[0] == counts[2] == num_changes
    assert SnapshotTable(spark, output).read().count() == counts[0] + counts[1]


def test_sections_cover_every_layer_exactly_once():
    assert sorted(layer for layers in SECTIONS.values() for layer in layers) == sorted(
        LAYERS
    )


def test_resumed_refresh_skips_completed_sections(spark, example, output, monkeypatch):
    first, second, third = SECTIONS
    ResumableRefresh(spark, example, output, EXTRACT_SETTINGS).advance(1)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(resumable, "tally", inject_write_failure(resumable.tally))
        ResumableRefresh(spark, example, output).advance(1)

    restarted = ResumableRefresh(spark, example, output)
    joined_layers = []
    original_tally = resumable.tally
    assert restarted.settings == EXTRACT_SETTINGS and restarted.pending == [
        second,
        third,
    ]
    assert values(restarted.current()) == UNCHANGED_COLUMNS
    monkeypatch.setattr(
        resumable,
        "tally",
        lambda c, layers: joined_layers.append(layers) or original_tally(c, layers),
    )
    assert values(restarted.finish()) == EXPECTED
    assert values(ResumableRefresh(spark, example, output).finish()) == EXPECTED
    assert sorted(joined_layers) == sorted([SECTIONS[second], SECTIONS[third]])
    assert SnapshotTable(spark, output).version == 1


def test_changed_settings_or_inputs_invalidate_completed_sections(
    spark, example, output
):
    ResumableRefresh(
        spark, example, output, replace(EXTRACT_SETTINGS, call_years=3)
    ).advance(1)
    default_settings_run = ResumableRefresh(spark, example, output)
    assert default_settings_run.pending == list(SECTIONS)
    default_settings_run.advance(1)
    write_file(
        Path(example, "sani_lines.parquet"), "sani_lines", TABLES["sani_lines"][:1]
    )
    assert ResumableRefresh(spark, example, output).pending == list(SECTIONS)


def test_in_place_refresh_stays_finished_until_input_changes(spark, example, output):
    SnapshotTable(spark, output).replace(
        spark.read.parquet(f"{example}/project_buffers.parquet")
    )
    in_place = Locations(example, {"project_buffers": output})
    resumable.resumable_refresh(spark, in_place, output, EXTRACT_SETTINGS)
    assert ResumableRefresh(spark, in_place, output).is_finished

    write_file(Path(example, "sani_lines.parquet"), "sani_lines", [])
    next_run = ResumableRefresh(spark, in_place, output)
    assert not next_run.is_finished and next_run.settings.as_of > EXTRACT_SETTINGS.as_of


def test_resume_after_stop_matches_full_refresh(spark, untidy):
    result = resumable.refresh_resume_after_stop(spark, untidy, stop_after=2)
    assert_matches_statement(result, untidy, "refresh_project_buffers")


def test_incremental_refresh_builds_on_previous_run(spark, example, output):
    def run_incremental(settings: Settings) -> list[tuple]:
        result = incremental_inspection_refresh(spark, example, settings, output)
        return rows(
            result.orderBy("buffer_id").select("refreshed", "sani_max_quick_rating")
        )

    expected_after_expiry = [(True, "5100")] + [(False, "stored")] * 4
    assert run_incremental(EXTRACT_SETTINGS) == expected_after_expiry
    assert run_incremental(EXTRACT_SETTINGS) == expected_after_expiry

    new_inspection = {
        "inspection_id": 9,
        "quick_rating": "1100",
        "loaded_at": datetime(2024, 1, 15, 1),
    }
    inspections = [
        *TABLES["sani_inspections"][1:],
        new_inspection | {"shape": line((210, 5), (220, 5))},
    ]
    write_file(
        Path(example, "sani_inspections.parquet"), "sani_inspections", inspections
    )
    next_day = run_incremental(replace(EXTRACT_SETTINGS, as_of=datetime(2024, 1, 16)))
    assert next_day == [
        (False, "5100"),
        (False, "stored"),
        (True, "1100"),
        (True, "1100"),
        (False, "stored"),
    ]
    with pytest.raises(ValueError, match="before the last run"):
        run_incremental(EXTRACT_SETTINGS)


def test_all_refresh_modes_share_table_at_default_location(spark, example):
    folder = Path(example, "project_buffers.parquet")
    stored = pq.read_table(folder)
    extra_columns = {"key_hash": [1, 2, None, 4, 5], "GIS `note`.x": [[{"a": 1.5}]] * 5}
    for name, column in extra_columns.items():
        stored = stored.add_column(1, name, [column])
    folder.unlink()
    pq.write_to_dataset(stored, folder)
    table_uri = f"file://{folder}/"

    def settings_as_of(*date: int) -> Settings:
        return replace(EXTRACT_SETTINGS, as_of=datetime(*date))

    def read_current_values() -> dict[str, list]:
        return values(Catalog(spark, example).table("project_buffers"))

    resumable.resumable_refresh(spark, example, table_uri, EXTRACT_SETTINGS)
    assert read_current_values() == EXPECTED
    incremental_inspection_refresh(spark, example, EXTRACT_SETTINGS, table_uri)
    partial.work_request_counts(spark, example, settings_as_of(2040, 1, 1), table_uri)
    without_calls = EXPECTED | {
        "sani_fo_call_count": [0] * 5,
        "storm_fo_call_count": [0] * 5,
    }
    assert read_current_values() == without_calls != EXPECTED

    table = SnapshotTable(spark, table_uri)
    resumable.resumable_refresh(spark, example, table_uri)
    assert table.version == 3 and read_current_values() == without_calls
    full.run_refresh(spark, example, table_uri, EXTRACT_SETTINGS)
    assert (
        read_current_values() == EXPECTED
        and ResumableRefresh(spark, example, table_uri).is_finished
    )
    incremental_inspection_refresh(
        spark, example, settings_as_of(2024, 1, 16), table_uri
    )
    assert (
        table.properties["inspection_period"][0] == EXTRACT_SETTINGS.as_of.isoformat()
    )

    final_table = (
        Catalog(spark, example)
        .whole_table("project_buffers")
        .toArrow()
        .sort_by("buffer_id")
    )
    passthrough_columns = [*extra_columns, "shape", "edited_at"]
    assert final_table.column_names == stored.column_names
    assert (
        final_table.select(passthrough_columns).to_pydict()
        == stored.select(passthrough_columns).to_pydict()
    )


def test_unpooled_summary_matches_refresh_with_one_project_per_buffer(
    spark, untidy, tmp_path
):
    tables = generate_dirty_tables(seed=1)
    ungrouped_buffers = [
        buffer | {"project_id": buffer["buffer_id"]}
        for buffer in tables["project_buffers"]
    ]
    folder = write_tables(tmp_path, **tables | {"project_buffers": ungrouped_buffers})
    actual = full.unpooled_buffer_summary(spark, untidy)
    expected = run_sql(folder, render_statement("refresh_project_buffers")).select(
        actual.columns
    )
    assert len(actual.columns) == 20
    assert_same_rows(rows(actual), rows(expected))
