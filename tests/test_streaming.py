"""Final streaming results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from digzone.jobs import JOBS
from digzone.operators import pairing
from digzone.settings import Settings
from digzone.sources.catalog import Catalog, Locations
from digzone.sources.snapshots import SnapshotTable
from digzone.streaming import calls, inspections, project_lists
from digzone.streaming.runner import (
    StreamOptions,
    build_append_writer,
    for_each_batch,
    run_streams,
)
from digzone.streaming.totals import MergeRule, RunningTotals, read_totals
from tests.support.parallel import run_cases_concurrently
from tests.support.tables import (
    assert_matches_statement,
    point,
    read_table,
    rows,
    write_file,
)

STREAMING_TABLES = [
    "work_requests",
    "sani_inspections",
    "storm_inspections",
    "project_lists",
]


class FileStreamHarness:
    """A district dataset whose streaming tables start empty and are fed one file at a time."""

    def __init__(self, district: str, folder: Path) -> None:
        self.district = district
        self.folder = folder
        self.files = 0
        for table in STREAMING_TABLES:
            (folder / table).mkdir(parents=True)
        self.locations = Locations(
            district, {table: str(folder / table) for table in STREAMING_TABLES}
        )

    def receive(self, table: str, records: list[dict]) -> None:
        self.files += 1
        write_file(self.folder / table / f"{self.files}.parquet", table, records)

    def receive_third(self, offset: int) -> None:
        for table in STREAMING_TABLES:
            self.receive(table, read_table(self.district, table)[offset::3])


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_stream_restarted_between_file_arrivals_matches_reference_sql(
    spark, request, untidy, tmp_path, name
):
    def check(name: str) -> None:
        harness = FileStreamHarness(untidy, tmp_path / name)
        options = StreamOptions(files_per_batch=1)
        run_job = partial(
            JOBS[name],
            spark,
            harness.locations,
            output=f"{harness.folder}/out",
            options=options,
        )
        assert run_job().isEmpty()
        harness.receive_third(2)
        run_job()
        harness.receive_third(0)
        harness.receive_third(1)
        assert_matches_statement(run_job(), untidy, name)

    run_cases_concurrently(request, check)


def test_batch_replay_after_crash_is_idempotent(spark, untidy, output, monkeypatch):
    original_add = RunningTotals.add

    def add_then_crash(*args):
        original_add(*args)
        raise ConnectionError("made-up crash between storing a batch and committing it")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTotals, "add", add_then_crash)
        calls.stream_call_surges(spark, untidy, output=output)
    assert SnapshotTable(spark, output).version == 1
    assert_matches_statement(
        calls.stream_call_surges(spark, untidy, output=output),
        untidy,
        "stream_call_surges",
    )


def test_count_decreases_when_first_categorised_call_arrives(
    spark, example, tmp_path, output
):
    harness = FileStreamHarness(example, tmp_path)
    call = {
        "request_date": datetime(2023, 1, 1),
        "shape": point(5, 5),
    }
    harness.receive("work_requests", [call | {"request_id": n} for n in range(3)])
    assert rows(
        calls.stream_work_request_counts(spark, harness.locations, output=output)
    ) == [(1, 3, 3)]
    harness.receive(
        "work_requests", [call | {"request_id": 3, "line_of_business": "Storm "}]
    )
    assert rows(
        calls.stream_work_request_counts(spark, harness.locations, output=output)
    ) == [(1, 3, 1)]


def test_ingest_partitions_calls_by_month_and_preserves_columns(spark, example, output):
    calls.stream_request_ingest(spark, example, output=output)
    partitions = sorted(
        path.name for path in Path(output, "calls").glob("request_month=*")
    )
    assert partitions == [
        f"request_month={month}"
        for month in ("2019-01", "2020-01", "2022-01", "2023-06")
    ]
    assert set(read_table(example, "work_requests")[0]) <= set(
        spark.read.parquet(f"{output}/calls").columns
    )


def test_upsert_quarantines_rows_with_null_project_id(spark, untidy, output):
    project_lists.stream_project_list_upsert(spark, untidy, output=output)
    null_id_rows = [
        row for row in read_table(untidy, "project_lists") if row["project_id"] is None
    ]
    assert spark.read.parquet(f"{output}/quarantine").count() == len(null_id_rows) > 0


def test_rows_written_are_proportional_to_batch_size(spark, output):
    def count_written() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in Path(output).rglob("*.parquet")
        )

    rule = MergeRule(["id"], {"n": "sum"}, {"twice": "2 * n"})
    totals = RunningTotals(
        SnapshotTable(spark, output), lambda batch_df: batch_df, rule
    )
    totals.add(spark.range(100_000).withColumn("n", lit(1)), 0)
    totals.add(spark.range(100).withColumn("n", lit(1)), 1)
    assert count_written() == 100_000 + 100

    for batch_id in range(2, 10):
        totals.add(
            spark.range(batch_id, batch_id + 100).withColumn("n", lit(1)), batch_id
        )
    assert (
        count_written() < 100_000 + 2 * 900
        and len(totals.table.properties["part_weights"]) <= 5
    )
    totals_df = read_totals(spark, output)
    assert rows(totals_df.selectExpr("count(*)", "sum(n)", "max(twice)")) == [
        (100_000, 100_900, 20)
    ]


def test_buffers_are_tiled_once_across_batches(
    spark, example, tmp_path, output, monkeypatch
):
    harness = FileStreamHarness(example, tmp_path)
    tiling_counts = Counter()
    original = pairing.chain_pieces

    def chain_pieces_spy(layer, grid):
        tiling_counts["buffers" if "buffer_id" in layer.columns else "calls"] += 1
        return original(layer, grid)

    for offset in range(2):
        harness.receive_third(offset)
    monkeypatch.setattr(pairing, "chain_pieces", chain_pieces_spy)
    options = StreamOptions(files_per_batch=1)
    calls.stream_work_request_counts(
        spark, harness.locations, output=output, options=options
    )
    assert tiling_counts == {"buffers": 1, "calls": 2}


def test_future_dated_inspection_becomes_latest_once_its_date_passes(
    spark, example, tmp_path, output
):
    harness = FileStreamHarness(example, tmp_path)
    now = datetime.now()
    hour = timedelta(hours=1)
    harness.receive(
        "sani_inspections",
        [
            {"inspection_id": n, "line_id": 1, "inspection_date": now + n * hour}
            for n in (-1, 1, 9)
        ],
    )
    now_df = inspections.stream_pipe_latest_condition(
        spark, harness.locations, Settings(), output
    )
    later_df = inspections.pipe_condition(
        read_totals(spark, output), Settings(now + 2 * hour)
    )
    actual = [
        rows(df.select("inspection_count", "last_inspection_id"))
        for df in (now_df, later_df)
    ]
    assert actual == [[(3, -1)], [(3, 1)]]


def test_followup_join_spreads_hot_key_across_tasks(spark, example, tmp_path, output):
    harness = FileStreamHarness(example, tmp_path)
    day = datetime(2023, 5, 1)
    call = {"sani_line_id": 1, "request_date": day}
    harness.receive("work_requests", [call | {"request_id": n} for n in range(200)])
    harness.receive(
        "sani_inspections", [{"inspection_id": 1, "line_id": 1, "inspection_date": day}]
    )
    matches = calls.stream_call_followup_inspections(
        spark, harness.locations, output=output
    )
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(output).glob("matches/*.parquet")
    ]
    assert matches.count() == 200 and max(row_counts) < 150


def test_stateful_stream_batches_use_aqe_and_one_failure_stops_all_queries(
    spark, example, output, capsys
):
    stream_df = (
        Catalog(spark, example).stream("work_requests").dropDuplicates(["request_id"])
    )

    def explain_then_fail(batch_df, batch_id: int) -> None:
        batch_df.groupBy("address_id").count().explain()
        raise ConnectionError(
            "made-up failure that ends a stream which would run for good"
        )

    with pytest.raises(StreamingQueryException):
        run_streams(
            output,
            StreamOptions(interval="1 second"),
            healthy=build_append_writer(stream_df, f"{output}/copy"),
            failing=for_each_batch(stream_df, explain_then_fail),
        )
    assert "AdaptiveSparkPlan" in capsys.readouterr().out and not spark.streams.active


def test_snapshot_table_is_rejected_as_streaming_source(spark, example, output):
    SnapshotTable(spark, output).replace(Catalog(spark, example).table("work_requests"))
    with pytest.raises(ValueError, match="plain Parquet"):
        Catalog(spark, Locations(example, {"work_requests": output})).stream(
            "work_requests"
        )
