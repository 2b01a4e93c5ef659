"""Jobs match their reference SQL statement where one exists, and all jobs handle empty input."""

from __future__ import annotations

import pytest

from digzone.jobs import JOBS
from digzone.statements import SQL_FILES
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import assert_matches_statement, write_tables


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("district", ["untidy", "village"])
@pytest.mark.parametrize("name", [name for name in JOBS if name in SQL_FILES])
def test_job_matches_reference_sql(spark, request, districts, name, district):
    def check(name: str, district: str) -> None:
        input_dir = districts[district]
        assert_matches_statement(JOBS[name](spark, input_dir), input_dir, name)

    run_cases_concurrently(request, check)


@pytest.mark.parametrize("name", sorted(set(JOBS) - {"resumable_refresh"}))
def test_job_runs_on_empty_tables(spark, request, empty, name):
    def check(name: str) -> None:
        has_grand_total_row = name == "network_length_rollup"
        assert JOBS[name](spark, empty).toArrow().num_rows == has_grand_total_row

    run_cases_concurrently(request, check)
