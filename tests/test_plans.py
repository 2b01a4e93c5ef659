"""Tests for the physical plan properties needed to scale on a large cluster."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from digzone.functions import shapes
from digzone.functions.planar import Point
from digzone.jobs import JOBS
from digzone.operators import touching
from digzone.operators.grid import Grid
from digzone.operators.keyed import Update, apply_updates
from digzone.operators.pairing import JoinStrategy
from digzone.operators.spatial_join import ProbedLayer, spatial_join, spatial_left_join
from tests.support.tables import box, layer, point, rows, write_tables

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )


@pytest.mark.parametrize(
    "name",
    [
        "buffer_line_pairs",
        "sani_inspection_summary",
        "pipes_near_buffers",
        "nearest_pipe_per_request",
        "approx_buffer_pipe_counts",
    ],
)
def test_spatial_join_uses_equi_join_with_whole_stage_codegen(
    spark, village, executed, name
):
    result = JOBS[name](spark, village)
    plan = executed(result)
    assert re.search(
        r"\*\(\d+\) SortMergeJoin \[cell_x#\d+L, cell_y#\d+L, srid#\d+\]", plan
    )
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|SinglePartition", plan
    )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", executed(result, "codegen"))
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, village, executed):
    plan = executed(JOBS["work_request_counts"](spark, village), "formatted")
    assert "GreaterThan(request_date,2019-01-15T00:00)" in plan
    assert "description" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, village, executed):
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed(JOBS["project_need_ranking"](spark, village)),
    )


def make_points_along_line(spark, count: int, x_expr: str):
    shape = shapes.make_shape(
        "point", lit(2913), shapes.single_path(Point(x_expr, "5D"))
    )
    return spark.range(count, numPartitions=8).withColumn("shape", shape)


def largest_partition_fraction(df) -> float:
    """Return the fraction of the DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        row[-1] for row in rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_hot_cell_triggers_skew_join(spark, executed, as_if_large):
    points = make_points_along_line(spark, 30_000, "if(id % 3 = 0, id / 100, id * 50D)")
    pairs = spatial_join(layer(spark, "zone", [box(0, 0, 90, 90)]), points)
    assert "SortMergeJoin(skew=true)" in executed(pairs)


def test_hot_cell_with_small_byte_size_is_salted(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr("digzone.operators.crowds.PIECES_PER_LANE", 20)
    zones = layer(spark, "zone", [box(0, 0, 90 + n, 90) for n in range(200)])
    points = make_points_along_line(spark, 50, "id + 0.5D")
    joined_df = JoinStrategy(Grid()).join(
        zones, points, lambda pairs, keys, _: pairs.select(keys)
    )
    assert largest_partition_fraction(joined_df) < 0.3
    assert spatial_join(zones, points).count() == 200 * 50


def test_left_join_spreads_large_zone_across_partitions(spark, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    zones = layer(spark, "zone", [box(0, 0, 300_000, 90), box(0, 900, 9, 909)])
    pairs = spatial_left_join(zones, make_points_along_line(spark, 6000, "id * 50D"))
    assert largest_partition_fraction(pairs) < 0.1 and pairs.count() == 6001


def test_overlapping_buffers_of_same_project_are_not_candidate_pairs(
    spark, tmp_path, monkeypatch
):
    defaults = {
        "project_type": "County",
        "anticipated_construction_start": datetime(2025, 1, 1),
    }
    overlapping_buffers = [
        defaults
        | {
            "buffer_id": n,
            "project_id": 1,
            "shape": box(0, 0, 50 + n % 200, 50 + n // 200),
        }
        for n in range(20_000)
    ]
    neighbour = defaults | {
        "buffer_id": -1,
        "project_id": 2,
        "shape": box(400, 400, 410, 410),
    }
    candidate_counts = []
    original_meeting_shapes = touching.meeting_shapes

    def spy_meeting_shapes(pairs, *args, **kwargs):
        candidate_counts.append(pairs.count())
        return original_meeting_shapes(pairs, *args, **kwargs)

    monkeypatch.setattr(touching, "meeting_shapes", spy_meeting_shapes)
    folder = write_tables(tmp_path, project_buffers=[*overlapping_buffers, neighbour])
    assert JOBS["project_schedule_conflicts"](spark, folder).isEmpty()
    assert candidate_counts == [25 * len(overlapping_buffers)]


def test_update_on_hot_key_triggers_skew_join(spark, executed, as_if_large):
    target = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS total"
    )
    summary = target.groupBy("key").agg(F.count("*").alias("total"))
    assert "SortMergeJoin(skew=true)" in executed(
        apply_updates(target, "key", Update(summary))
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_probes_are_broadcast_only_within_count_threshold(
    spark, executed, monkeypatch, limit, join
):
    monkeypatch.setattr("digzone.operators.spatial_join.BROADCAST_PIECES", limit)
    probes = layer(spark, "id", [point(5, 5), point(95, 5)])
    pairs = ProbedLayer(layer(spark, "zone", [box(0, 0, 90, 90)])).join(probes)
    assert join in executed(pairs) and rows(pairs) == [(0, 0, False)]
