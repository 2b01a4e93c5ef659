"""Tests for pump station catchments."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import input_file_name, spark_partition_id

from digzone.operators import keyed, systems
from digzone.operators.components import connected_components
from digzone.operators.lineage import materialize
from digzone.plans.network import pump_station_catchments
from tests.support.tables import assert_same_rows, line, rows, write_tables


def test_stations_on_a_long_chain_take_no_passes_of_joins(spark, tmp_path, jobs_run):
    links = [*pairwise(range(2000)), (1999, 1990), (None, 0), (5, None)]
    data_dir = write_tables(
        tmp_path,
        sani_lines=[
            {
                "line_id": n,
                "upstream_structure_id": start,
                "downstream_structure_id": end,
            }
            | {"shape": line((0, 0), (3, 4))}
            for n, (start, end) in enumerate(links)
        ],
        sani_structures=[
            {"structure_id": node, "structure_type": "Pump Station"}
            for node in (0, 70, 1995, 5000)
        ],
    )
    expected = [(0, 1, 5.0), (70, 71, 355.0), (1995, 2001, 10005.0), (5000, 0, 0.0)]
    assert_same_rows(rows(pump_station_catchments(spark, data_dir)), expected)
    assert jobs_run() < 40


def test_pipe_system_assignment_limits_rows_per_task(
    spark, tmp_path, jobs_run, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        stored_df = materialize(df)
        row_counts.extend(
            n for _, n in stored_df.groupBy(input_file_name()).count().collect()
        )
        return stored_df

    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(systems, "materialize", materialize_spy)
    test_stations_on_a_long_chain_take_no_passes_of_joins(spark, tmp_path, jobs_run)
    assert 0 < max(row_counts) <= 200


def test_multi_pass_label_merge_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 200)
    edges_df = spark.range(2000).selectExpr("id AS a", "id % 500 AS b")
    actual = rows(
        connected_components(edges_df, 1000).withColumn("task", spark_partition_id())
    )
    assert sorted(row[1:3] for row in actual) == [
        (node, node % 500) for node in range(2000)
    ]
    assert max(Counter(row[3] for row in actual).values()) <= 200


def test_lookup_with_high_row_count_and_small_size_is_not_broadcast(
    spark, executed, monkeypatch
):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 200)
    joined_df = keyed.sized_lookup_join(spark.range(300), spark.range(200), ["id"], 500)
    assert "Broadcast" not in executed(joined_df) and joined_df.count() == 300
