"""Tests for nearest-neighbour search with many origins."""

from __future__ import annotations

import re

from digzone.operators import keyed
from digzone.operators.nearest import nearest
from tests.support.tables import assert_same_rows, layer, point, rows


def test_partition_count_scales_with_origin_count(spark, executed, monkeypatch):
    monkeypatch.setattr(keyed, "ROWS_PER_TASK", 256)
    targets = layer(spark, "target", [point(-1, 0), point(900, 0)])
    task_counts = []
    for num_origins in (20, 40):
        result = nearest(
            layer(spark, "zone", [point(n, 0) for n in range(num_origins)]), targets, 1
        )
        result = result.select("zone", "target", "distance")
        assert_same_rows(rows(result), [(n, 0, n + 1.0) for n in range(num_origins)])
        partition_counts = re.findall(
            r"hashpartitioning\(zone#\w+, (\d+)\)", executed(result)
        )
        task_counts.append(max(map(int, partition_counts)))
    assert task_counts[1] == 2 * task_counts[0]
