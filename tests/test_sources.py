"""Tests for reading file and JDBC sources and publishing results."""

from __future__ import annotations

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from digzone.cli import main
from digzone.operators.lineage import materialize, get_shared_folder
from digzone.plans import history, repair, reports, staging
from digzone.plans.refresh import partial
from digzone.sources import views
from digzone.sources.catalog import Catalog, JdbcTable, Locations
from digzone.sources.files import Folder, Journal
from digzone.sources.schemas import SCHEMAS, SPATIAL_TABLES
from digzone.sources.snapshots import SnapshotTable
from tests.support.tables import assert_matches_statement, read_table, rows


@pytest.fixture(scope="module")
def remote(spark, untidy) -> Locations:
    """Serve the project lists and registry over JDBC from in-memory Derby in Spark's JVM."""
    url = "jdbc:derby:memory:remote;create=true"
    tables = {}
    for name in ("project_lists", "project_registry"):
        df = Catalog(spark, untidy).table(name)
        df.write.jdbc(url, name)
        # Spark writes strings to Derby as CLOBs, which do not support comparisons.
        columns = [
            f'CAST("{c}" AS VARCHAR(99)) AS "{c}"' if dtype == "string" else f'"{c}"'
            for c, dtype in df.dtypes
        ]
        tables[name] = JdbcTable(
            url, f"(SELECT {', '.join(columns)} FROM {name}) AS entries"
        )
    return Locations(untidy, tables)


@pytest.mark.parametrize(
    "job", [staging.stage_capital_boundaries, partial.sync_project_information]
)
def test_jdbc_source_matches_file_source(spark, untidy, remote, job):
    assert_matches_statement(job(spark, remote), untidy, job.__name__)


def test_jdbc_source_supports_predicate_pushdown_and_fingerprints(
    spark, remote, capsys
):
    catalog = Catalog(spark, remote)
    views.capital_registry(catalog).explain("formatted")
    assert "*StringStartsWith(is_capital_project,Y)" in capsys.readouterr().out
    assert set(catalog.fingerprints()) == set(SCHEMAS)


def test_cli_reads_jdbc_table_in_parallel(spark, untidy, remote, monkeypatch):
    table = remote.of("project_lists")
    partition_counts = []
    original_read = JdbcTable.read

    def read_spy(*args):
        partition_counts.append(original_read(*args).rdd.getNumPartitions())
        return original_read(*args)

    monkeypatch.setattr(JdbcTable, "read", read_spy)
    options = "partitionColumn=project_id&lowerBound=0&upperBound=30&numPartitions=3"
    location = f"project_lists={table.url}#{table.table}?{options}"
    main(["sync_project_information", untidy, "--table", location])
    assert partition_counts == [3]


def test_cli_requires_last_run_when_none_is_recorded(spark, example, output):
    with pytest.raises(ValueError, match="last run"):
        main(["incremental_inspection_refresh", example, "--output", output])


def test_location_override_rejects_unknown_table():
    with pytest.raises(ValueError, match="sani_line"):
        Locations("tables", {"sani_line": "elsewhere"})


def test_journal_is_ordered_and_append_only(spark, output):
    journal = Journal(spark, output)
    assert journal.latest() is None
    for number in range(1, 12):
        journal.append({"number": number})
        assert len(journal) == journal.latest()["number"] == number
    with pytest.raises(FileExistsError):
        Folder(spark, output).create("0000000001.json", b"{}")


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, output):
    table = SnapshotTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    old_df = table.replace(spark.range(3))
    table.replace(spark.range(5), note="second")
    assert (old_df.count(), table.read().count(), table.properties) == (
        3,
        5,
        {"note": "second"},
    )


def test_staging_quarantines_invalid_rows_and_overwrites_on_rerun(
    spark, untidy, example, output
):
    staging.stage_spatial_layers(spark, example, output=output)
    staging.stage_spatial_layers(spark, untidy, output=output)
    for name in SPATIAL_TABLES:
        valid, invalid = (
            SnapshotTable(spark, f"{output}/{name}/{part}").read()
            for part in ("ok", "quarantine")
        )
        valid, invalid = (
            Counter(status for (status,) in rows(df.select("status")))
            for df in (valid, invalid)
        )
        assert set(valid) == {"ok"} and "ok" not in invalid
        assert valid.total() + invalid.total() == len(read_table(untidy, name))
    staged = Locations(untidy, {"work_requests": f"{output}/work_requests/ok"})
    assert_matches_statement(
        partial.work_request_counts(spark, staged), untidy, "work_request_counts"
    )


def test_report_overwrites_one_table_per_network(spark, untidy, example, output):
    reports.structure_detail_report(spark, untidy, output=output)
    reports.structure_detail_report(spark, example, output=output)
    assert [
        SnapshotTable(spark, f"{output}/{network}").read().count()
        for network in views.NETWORKS
    ] == [3, 1]


def test_pipe_repair_writes_full_tables_and_is_idempotent(spark, village, output):
    def count_changes() -> int:
        return SnapshotTable(spark, f"{output}/changes").read().count()

    first_run = rows(repair.repair_pipe_connectivity(spark, village, output=output))
    assert (
        count_changes()
        == sum(2 * swapped + filled for *_, swapped, filled, _ in first_run)
        > 0
    )
    repaired = Locations(
        village, {n: f"{output}/{n}" for n in ("sani_lines", "storm_lines")}
    )
    rerun = rows(repair.repair_pipe_connectivity(spark, repaired, output=output))
    assert count_changes() == 0 and {row[:4] for row in rerun} == {
        row[:4] for row in first_run
    }


def test_backfilling_one_month_preserves_other_months(spark, untidy, example, output):
    history.lookback_backfill(spark, example, output=output)
    month_args = ["--first-month", "2020-02-01", "--last-month", "2020-02-01"]
    main(["lookback_backfill", untidy, "--output", output, *month_args])
    project_counts = dict(
        rows(
            SnapshotTable(spark, output)
            .read()
            .groupBy(col("as_of").cast("string"))
            .count()
        )
    )
    assert project_counts.pop("2020-02-29 00:00:00") > 3
    assert list(project_counts.values()) == [3] * 47


def test_cli_applies_job_options_and_publishes_result(spark, untidy, example, output):
    override = f"project_buffers={example}/project_buffers.parquet"
    main(
        [
            "nearest_pump_stations",
            untidy,
            "--table",
            override,
            "--count",
            "2",
            "--output",
            output,
        ]
    )
    assert SnapshotTable(spark, output).read().count() == 10


def test_cli_prints_result_when_output_is_omitted(spark, example, capsys):
    main(["detail_report_urls", example, "--report-root", "r/"])
    assert "r/SaniLineDetail&SharePointId=1" in capsys.readouterr().out


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in file


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
