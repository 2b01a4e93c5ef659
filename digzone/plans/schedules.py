"""The history of project names and planned dates, which a refresh overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from digzone.functions.codes import code
from digzone.operators.lineage import scoped
from digzone.operators.sequences import with_neighbours
from digzone.plans.refresh.columns import LISTED_COLUMNS
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source

ENTRY_KEY = ["list_name", "project_id"]


@scoped
def project_schedule_history(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 history of each project list entry, with its schedule slippage.

    Edits with the same timestamp are deduplicated by keeping the greatest content struct, without
    merging fields. An edit that changes nothing creates no new version. ``slip_days`` is how many
    days later construction starts than in the previous version.
    """
    catalog = Catalog(spark, source, settings)
    max_content = F.max(struct(*LISTED_COLUMNS["county"].values())).alias("content")
    edits = (
        catalog.table("project_lists")
        .dropna(subset=[*ENTRY_KEY, "modified_at"])
        .groupBy(code("list_name").alias("list_name"), "project_id", "modified_at")
        .agg(max_content)
        .select(*ENTRY_KEY, struct("modified_at", "content").alias("edit"))
    )
    changes = with_neighbours(edits, ENTRY_KEY, "edit").filter(
        "NOT edit.content <=> previous.content"
    )
    start_field = "content.anticipated_construction_start_date"
    versions = with_neighbours(
        changes.select(edits.columns), ENTRY_KEY, "edit"
    ).selectExpr(
        *ENTRY_KEY,
        "int(position) AS version_number",
        "edit.modified_at AS valid_from",
        "next.modified_at AS valid_to",
        "edit.content.*",
        f"datediff(date(edit.{start_field}), date(previous.{start_field})) AS slip_days",
    )
    return catalog.output_table(output).replace(versions)
