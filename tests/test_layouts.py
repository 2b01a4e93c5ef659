"""Tests for storage layouts that reduce scans, shuffles and rewrites in subsequent runs."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from pathlib import Path

from pyspark.sql.functions import col, lit

from digzone.functions.hilbert import hilbert_index
from digzone.functions.times import format_month
from digzone.operators import pairing
from digzone.operators.grid import Grid
from digzone.operators.spatial_join import spatial_join
from digzone.plans import pairs, staging
from digzone.plans.refresh import full, partial
from digzone.plans.refresh.incremental import incremental_inspection_refresh
from digzone.plans.refresh.tallies import LAYERS, has_pieces, tally
from digzone.settings import EXTRACT_SETTINGS, EXTRACT_LAST_RUN
from digzone.sources import boxes, views
from digzone.sources.catalog import Catalog, Locations
from digzone.sources.pieces import PieceStore
from digzone.sources.ranges import RangePartitionedTable
from digzone.sources.snapshots import SnapshotTable
from tests.support.tables import (
    assert_matches_statement,
    assert_same_rows,
    box,
    layer,
    line,
    point,
    read_table,
    rows,
    shape,
    write_file,
    write_tables,
)
from tests.support.untidy import generate_dirty_tables


def count_scanned_rows(df) -> int:
    """Execute a simple query and return the output row count of its Parquet scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def get_plan_ancestors(plan: str, leaf_text: str, stop_text: str) -> list[list[str]]:
    """Return each plan node containing ``leaf_text`` with its ancestors below ``stop_text``."""
    ancestor_paths, path = [], []
    for text in plan.split("== Initial Plan ==")[0].splitlines():
        depth = len(re.match(r"[ :+-]*", text)[0])
        path = [node for node in path if node[0] < depth] + [(depth, text)]
        if leaf_text in text:
            nodes = [text for _, text in reversed(path)]
            ancestor_paths.append(
                nodes[: [stop_text in text for text in nodes].index(True)]
            )
    return ancestor_paths


def test_consecutive_hilbert_indices_map_to_adjacent_cells(spark):
    cells = spark.range(64 * 64).selectExpr(
        "id % 64 + 7040 AS x", "id div 64 + 133120 AS y"
    )
    sorted_cells = sorted(rows(cells.select(hilbert_index("x", "y"), "x", "y")))
    for (idx, *cell), (next_idx, *next_cell) in pairwise(sorted_cells):
        assert (
            next_idx - idx
            == sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True))
            == 1
        )


def test_covering_windows_contain_all_zones_and_exclude_gaps(spark):
    zones = [
        box(x + 600 * n, 0, x + 600 * n + 99, 99) for x in (0, 5e7) for n in range(50)
    ]
    windows = boxes.compute_covering_windows(layer(spark, "id", [*zones, None]), Grid())
    assert (
        len(windows) <= boxes.MOST_WINDOWS
        and sum(w[2] - w[0] for w in windows) < 60_000
    )
    min_xs = [zone["paths"][0][0]["x"] for zone in zones]
    assert all(any(w[0] <= x and x + 99 <= w[2] for w in windows) for x in min_xs)
    assert boxes.compute_covering_windows(layer(spark, "id", [None]), Grid()) == []


def test_bounding_box_pushdown_prunes_staged_layer_scan(
    spark, town, tmp_path, output, executed
):
    staging.stage_spatial_layers(spark, town, output=output)
    subset_path = tmp_path / "few.parquet"
    write_file(
        subset_path, "project_buffers", read_table(town, "project_buffers")[100:301:200]
    )
    raw = Locations(town, {"project_buffers": str(subset_path)})
    staged = replace(
        raw, elsewhere=raw.elsewhere | {n: f"{output}/{n}/ok" for n in LAYERS}
    )

    actual = pairs.buffer_structure_pairs(spark, staged)
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(box_min_x", executed(actual, "formatted")
    )
    assert len(rows(actual)) > 2
    assert_same_rows(rows(actual), rows(pairs.buffer_structure_pairs(spark, raw)))
    for job in (partial.work_request_counts, partial.pump_station_force_main_flags):
        assert_same_rows(rows(job(spark, staged)), rows(job(spark, raw)))

    catalog = Catalog(spark, staged)
    nearby_df = views.restrict_to_buffers(catalog).table("work_requests")
    assert 3 * count_scanned_rows(nearby_df) < count_scanned_rows(
        catalog.table("work_requests")
    )


def test_bounding_boxes_are_not_detected_by_column_name_alone(spark):
    assert not boxes.has_boxes(
        spark.range(1).withColumns(dict.fromkeys(boxes.BOX, lit(0.0)))
    )


def test_second_refresh_shuffles_only_changed_layers(spark, tmp_path, output, executed):
    def count_versions() -> dict[str, int]:
        return {
            name: len(list(Path(output, "_pieces", name).glob("*/pieces")))
            for name in LAYERS
        }

    tables = generate_dirty_tables(seed=2)
    input_dir = write_tables(tmp_path / "tables", **tables)
    first_df = full.refresh_project_buffers(spark, input_dir, output=output)
    assert_matches_statement(first_df, input_dir, "refresh_project_buffers")

    later_settings = replace(EXTRACT_SETTINGS, as_of=datetime(2024, 3, 31, 23))
    reused_df = tally(Catalog(spark, input_dir, later_settings, output), LAYERS)
    paths = get_plan_ancestors(executed(reused_df), "digzone_pieces_", "SortMergeJoin")
    assert len(paths) == len(LAYERS) and not any(
        "Exchange" in s for path in paths for s in path
    )
    recomputed_df = tally(Catalog(spark, input_dir, later_settings), LAYERS)
    assert_same_rows(rows(reused_df), rows(recomputed_df.select(reused_df.columns)))
    assert count_versions() == dict.fromkeys(LAYERS, 1)

    write_file(
        Path(input_dir, "sani_lines.parquet"), "sani_lines", tables["sani_lines"][::2]
    )
    second_df = full.refresh_project_buffers(spark, input_dir, output=output)
    assert_matches_statement(second_df, input_dir, "refresh_project_buffers")
    assert count_versions() == dict.fromkeys(LAYERS, 1) | {"sani_lines": 2}


def test_stored_pieces_handle_skew_and_oversized_shapes_on_both_sides(
    spark, output, monkeypatch
):
    monkeypatch.setattr("digzone.operators.crowds.PIECES_PER_LANE", 20)
    zones = [box(n, 0, 700 + n, 90) for n in range(30)] + [
        box(2000, 0, 2100, 9),
        box(0, 3, 1e6, 4),
    ]
    points = [point(2000.1 + n, 3) for n in range(60)] + [
        point(20 * n, 4) for n in range(50)
    ]
    left = layer(spark, "zone", zones)
    right = layer(
        spark, "id", [*points, line((400, 50), (800, 99)), line((9, 9), (9, -1e6))]
    )
    stored = PieceStore(spark, output, Grid()).layer("things", {}, lambda: right)
    assert stored.stored_lanes and stored.vast is not None
    assert_same_rows(
        rows(spatial_join(left, stored)), rows(spatial_join(left, right, Grid(2**14)))
    )


def test_next_quarter_incremental_run_splits_only_changed_shapes(
    spark, untidy, output, monkeypatch
):
    initial_settings = replace(EXTRACT_SETTINGS, as_of=datetime(2023, 10, 15))
    partial.sani_inspection_summary(spark, untidy, initial_settings, output)
    locations = Locations(untidy, {"project_buffers": output})
    expected = rows(incremental_inspection_refresh(spark, locations))

    captured_columns = []
    chain_pieces = pairing.chain_pieces

    def chain_pieces_spy(shapes, grid):
        captured_columns.append(sorted(shapes.columns))
        return chain_pieces(shapes, grid)

    monkeypatch.setattr(pairing, "chain_pieces", chain_pieces_spy)
    actual = incremental_inspection_refresh(
        spark, locations, EXTRACT_SETTINGS, output, EXTRACT_LAST_RUN
    )
    assert_same_rows(rows(actual), expected)
    assert any(row[1] for row in expected) and captured_columns == [
        ["shape", "site_id"]
    ]
    for as_of in (datetime(2023, 9, 30), datetime(2024, 4, 1)):
        out_of_range = Catalog(
            spark, locations, replace(EXTRACT_SETTINGS, as_of=as_of), output
        )
        assert not has_pieces(out_of_range, "sani_inspections")


def test_zone_pieces_are_rebuilt_only_when_geometry_changes(spark, output):
    def get_piece_files(*paths) -> list[str]:
        zones = layer(spark, "zone", [shape("line", *paths)])
        return (
            PieceStore(spark, output, Grid())
            .zones("zones", zones, "zone")
            .pieces.inputFiles()
        )

    path = [(x, 0) for x in range(4)]
    original_files = get_piece_files(path)
    assert original_files and set(get_piece_files(path)) == set(original_files)
    assert set(get_piece_files(path[:2], path[2:])).isdisjoint(original_files)


def test_monthly_call_partitions_before_cutoff_are_pruned(
    spark, untidy, output, executed
):
    calls_df = Catalog(spark, untidy).table("work_requests")
    monthly_df = calls_df.withColumn("request_month", format_month(col("request_date")))
    monthly_df.write.partitionBy("request_month").parquet(f"{output}/monthly")
    partitioned = Locations(untidy, {"work_requests": f"{output}/monthly"})
    actual = partial.work_request_counts(spark, partitioned)
    plan = executed(actual, "formatted")
    assert re.search(r"PartitionFilters: .*request_month#\d+ < 2019-01\b", plan)
    assert_matches_statement(actual, untidy, "work_request_counts")

    # Unless request_month is a partition column, it may hold anything and is unsafe to filter on.
    calls_df.withColumn("request_month", lit("1999-01")).write.parquet(f"{output}/flat")
    unpartitioned = Catalog(
        spark, Locations(untidy, {"work_requests": f"{output}/flat"})
    )
    recent_df = views.recent_calls(Catalog(spark, untidy))
    assert views.recent_calls(unpartitioned).count() == recent_df.count() > 0


def test_range_partitioning_handles_edge_case_keys_and_empty_update(
    spark, output, monkeypatch
):
    monkeypatch.setattr("digzone.sources.ranges.ROWS_PER_RANGE", 10)
    keys = [None, -(2**63), 2**63 - 1, *range(-20, 20), *[7] * 30]
    table = SnapshotTable(spark, output)
    range_table = RangePartitionedTable(table, "key")
    range_table.replace(
        spark.createDataFrame([(key, "old") for key in keys], "key bigint, part string")
    )
    assert range_table.is_laid_out and len(table.parts) > 4

    def apply_update(*changed_keys) -> dict:
        keys_df = spark.createDataFrame([(key,) for key in changed_keys], "key bigint")
        actual = rows(
            range_table.update(keys_df, lambda df: df.withColumn("part", lit("new")))
        )
        assert len(actual) == len(keys)
        return dict(actual)

    assert set(apply_update().values()) == {"old"}
    actual = apply_update(None, 2**63 - 1, 10**6)
    assert [actual[key] for key in (None, 2**63 - 1, -(2**63), 0)] == [
        "new",
        "new",
        "old",
        "old",
    ]
    table.replace(table.read())
    assert not range_table.is_laid_out


def test_growing_table_fills_range_partitions_before_adding_more(spark, output):
    table = SnapshotTable(spark, output)
    assert (
        RangePartitionedTable(table, "id").replace(spark.range(100_000)).count()
        == 100_000
    )
    assert len(table.parts) == 31


def test_incremental_refresh_rewrites_only_affected_partition(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr("digzone.sources.ranges.ROWS_PER_RANGE", 20)
    buffers = [
        {
            "buffer_id": n,
            "project_id": n // 2,
            "shape": box(200 * n, 0, 200 * n + 99, 99),
        }
        for n in range(200)
    ]
    new_inspection = {
        "inspection_id": 1,
        "quick_rating": "4100",
        "loaded_at": datetime(2024, 1, 1),
    }
    inspections = [new_inspection | {"shape": line((20_010, 5), (20_020, 5))}]
    input_dir = write_tables(
        tmp_path, project_buffers=buffers, sani_inspections=inspections
    )
    partial.detail_report_urls(spark, input_dir, output=output)
    files_before = set(SnapshotTable(spark, output).read().inputFiles())

    locations = Locations(input_dir, {"project_buffers": output})
    result = rows(
        incremental_inspection_refresh(spark, locations, EXTRACT_SETTINGS, output)
    )
    assert len(result) == 200
    assert sorted(row[:3] for row in result if row[2]) == [
        (100, True, "4100"),
        (101, True, "4100"),
    ]
    files_after = set(SnapshotTable(spark, output).read().inputFiles())
    assert (
        len(files_before) == len(files_after) == 10
        and len(files_after - files_before) == 1
    )
