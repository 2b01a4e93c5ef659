"""Intermediate tables are cleaned up once no result depends on them."""

from __future__ import annotations

from pathlib import Path

import pytest

from digzone.jobs import JOBS
from digzone.operators.lineage import LoopState, materialize, scoped, get_shared_folder
from digzone.session import run_concurrently
from tests.support.tables import assert_matches_statement, rows


@pytest.fixture
def staged(spark):
    """Return a function that lists the intermediate tables created since the test began."""

    def list_tables() -> set[str]:
        folder = Path(get_shared_folder(spark).removeprefix("file:"))
        return {
            path.name
            for prefix in ("stage", "pass")
            for path in folder.glob(f"{prefix}-*")
        }

    existing_tables = list_tables()
    return lambda: list_tables() - existing_tables


def test_scope_keeps_only_tables_referenced_by_result(spark, staged):
    input_df = materialize(spark.range(5))

    @scoped
    def inner(count: int):
        return LoopState().advance(materialize(input_df.limit(count)))

    @scoped
    def outer():
        main_df, subquery_df, _ = run_concurrently(spark, inner, [2, 3, 4])
        assert len(staged()) == 4
        return main_df.select(subquery_df.groupBy().count().scalar())

    assert (
        rows(outer()) == [(3,), (3,)] and len(staged()) == 3 and input_df.count() == 5
    )


def test_scope_cleans_up_on_failure(spark, staged):
    @scoped
    def failing_job():
        materialize(spark.range(1))
        raise LookupError

    with pytest.raises(LookupError):
        failing_job()
    assert not staged()


def test_cleanup_is_skipped_when_plan_string_is_truncated(spark, staged, configure):
    configure({"spark.sql.maxPlanStringLength": "40"})
    assert scoped(lambda: materialize(spark.range(3)).filter("id >= 0"))().count() == 3


@pytest.mark.parametrize(
    "name", ["overlapping_buffer_groups", "incremental_inspection_refresh"]
)
def test_job_keeps_only_tables_referenced_by_result(spark, untidy, staged, name):
    result = JOBS[name](spark, untidy)
    assert staged() <= {Path(file).parent.name for file in result.inputFiles()}
    assert_matches_statement(result, untidy, name)


def test_every_job_is_scoped():
    assert all(hasattr(job, "__wrapped__") for job in JOBS.values())
