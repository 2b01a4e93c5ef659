"""Tests for lookback counts at historical month ends."""

from __future__ import annotations

from datetime import date, datetime

from digzone.functions.times import month_ends
from digzone.plans.history import lookback_counts
from digzone.sources.catalog import Catalog
from tests.support.tables import assert_same_rows, box, point, rows, write_tables


def test_unchanged_months_are_forward_filled_after_aggregation(
    spark, tmp_path, executed
):
    call = {"request_date": datetime(2015, 5, 10), "loaded_at": datetime(2020, 3, 10)}
    input_dir = write_tables(
        tmp_path,
        project_buffers=[
            {"buffer_id": n, "project_id": n, "shape": box(100 * n, 0, 100 * n + 9, 9)}
            for n in (0, 1)
        ],
        work_requests=[call | {"request_id": 1, "shape": point(5, 5)}],
    )
    timestamps = month_ends(date(2020, 1, 1), date(2020, 6, 1))
    counts_df = lookback_counts(Catalog(spark, input_dir), timestamps)
    expected = [
        (n, ts, int(n == 0 and ts.month in (3, 4)), 0)
        for n in (0, 1)
        for ts in timestamps
    ]
    assert_same_rows(rows(counts_df), expected)
    plan = executed(counts_df)
    assert plan.index("Generate") < plan.index("Window") < plan.index("HashAggregate")
