"""Streaming upserts for the project lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from digzone.functions.codes import code
from digzone.operators.lineage import scoped
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.streaming.runner import StreamOptions, build_append_writer
from digzone.streaming.totals import MergeRule, RunningTotals

KEY_COLUMNS = ["list_name", "project_id"]
VALUE_COLUMNS = [
    "project_name",
    "anticipated_design_start_date",
    "anticipated_construction_start_date",
]


@scoped
def stream_project_list_upsert(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the latest version of each entry into a local copy of the project lists.

    The row with the latest ``modified_at`` is kept in full. Ties are broken by the greatest values,
    so arrival order does not matter. Rows with a null project ID go to ``<output>/quarantine``.
    """
    catalog = Catalog(spark, source, settings)
    updates_df = catalog.stream("project_lists", options.files_per_batch)

    def prepare_updates(batch_df: DataFrame) -> DataFrame:
        version = struct("modified_at", *VALUE_COLUMNS).alias("version")
        return batch_df.select(
            code("list_name").alias("list_name"), "project_id", version
        )

    rule = MergeRule(KEY_COLUMNS, {"version": "max"})
    entries = RunningTotals(catalog.output_table(output), prepare_updates, rule)
    quarantine_writer = build_append_writer(
        updates_df.filter("project_id IS NULL"), f"{entries.table.root}/quarantine"
    )
    latest_df = entries.follow(
        updates_df.filter("project_id IS NOT NULL"),
        options,
        quarantine=quarantine_writer,
    )
    return latest_df.select(
        *KEY_COLUMNS, *(f"version.{name}" for name in [*VALUE_COLUMNS, "modified_at"])
    )
