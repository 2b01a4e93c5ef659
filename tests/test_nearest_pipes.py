"""Tests for the nearest-pipe search when many calls share a location."""

from __future__ import annotations

from digzone.operators import spatial_join
from digzone.plans.proximity import nearest_pipe_per_request
from tests.support.tables import assert_same_rows, line, point, rows, write_tables


def test_colocated_calls_are_deduplicated_per_network_before_search(
    spark, tmp_path, monkeypatch
):
    row_counts = []
    original_measure_pairs = spatial_join.measure_pairs

    def spy_measure_pairs(left, right, *args):
        row_counts.append(right.count())
        return original_measure_pairs(left, right, *args)

    monkeypatch.setattr(spatial_join, "measure_pairs", spy_measure_pairs)
    calls = [
        {
            "request_id": n,
            "line_of_business": ("Sanitary", None)[n % 2],
            "shape": point(5, 0),
        }
        for n in range(600)
    ]
    folder = write_tables(
        tmp_path,
        work_requests=[*calls, calls[0], {"request_id": 600}],
        sani_lines=[{"line_id": 1, "shape": line((0, 30), (9, 30))}],
        storm_lines=[{"line_id": 2, "shape": line((0, 10), (9, 10))}],
    )
    expected = [
        (n, "storm", 2, 10.0) if n % 2 else (n, "sani", 1, 30.0) for n in range(600)
    ]
    actual = rows(nearest_pipe_per_request(spark, folder))
    assert_same_rows(actual, [*expected, (600, None, None, None)])
    assert row_counts == [3]
