"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from digzone.plans.calls import (
    QUANTILES,
    approx_closing_time_quantiles,
    approx_distinct_call_addresses,
)
from digzone.plans.pairs import approx_buffer_pipe_counts
from digzone.statements import render_statement
from tests.support.tables import read_table, rows, run_sql

MATCHED_CALLS_SQL = (
    f"(FROM ({render_statement('buffer_features')}) WHERE layer = 'work_requests')"
)


@pytest.mark.parametrize("district", ["untidy", "town"])
def test_approx_distinct_addresses_within_error_bounds(spark, districts, district):
    input_dir = districts[district]
    exact_sql = f"""
        SELECT rtrim(project_type, ' ') AS kind, year(request_date) AS call_year, count(*),
            count(DISTINCT address_id)
        FROM project_buffers JOIN {MATCHED_CALLS_SQL} USING (buffer_id)
        JOIN work_requests ON request_id = feature_id
        WHERE project_type IS NOT NULL AND request_date IS NOT NULL
        GROUP BY kind, ROLLUP (call_year)"""
    expected = {row[:2]: row[2:] for row in rows(run_sql(input_dir, exact_sql))}
    actual = rows(approx_distinct_call_addresses(spark, input_dir))
    assert len(actual) == len(expected)
    for project_type, year, pair_count, estimate in actual:
        pairs, addresses = expected[project_type, year]
        assert pair_count == pairs and abs(estimate - addresses) <= max(
            2, 0.05 * addresses
        )


@pytest.mark.parametrize("district", ["untidy", "town"])
def test_approx_closing_time_quantiles_within_error_bounds(spark, districts, district):
    input_dir = districts[district]
    exact_sql = f"""
        SELECT rtrim(line_of_business, ' '), request_id IN (SELECT feature_id FROM {MATCHED_CALLS_SQL}),
            list_sort(list((epoch_us(closed_date) - epoch_us(request_date)) / 3600e6))
        FROM (SELECT DISTINCT * FROM work_requests WHERE closed_date >= request_date)
        GROUP BY 1, 2"""
    expected = {row[:2]: row[2] for row in rows(run_sql(input_dir, exact_sql))}
    actual = rows(approx_closing_time_quantiles(spark, input_dir))
    assert len(actual) == len(expected)
    for line_of_business, in_buffer, count, *estimates in actual:
        hours = expected[line_of_business, in_buffer]
        assert count == len(hours)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]


@pytest.mark.parametrize("district", ["untidy", "town"])
def test_approx_pipe_counts_within_error_bounds(spark, districts, district):
    input_dir = districts[district]
    intersecting, nearby = (
        Counter(row[:2] for row in rows(run_sql(input_dir, render_statement(name))))
        for name in ("buffer_line_pairs", "pipes_near_buffers")
    )
    actual = rows(approx_buffer_pipe_counts(spark, input_dir))
    assert len(actual) == len(read_table(input_dir, "project_buffers"))
    for buffer_id, *estimates in actual:
        for network, estimate in zip(("sani", "storm"), estimates):
            assert (
                0
                <= estimate - intersecting[buffer_id, network]
                <= nearby[buffer_id, network]
            )
