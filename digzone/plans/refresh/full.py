"""Full refresh of the buffer table and its dry-run change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, lit

from digzone.functions.times import format_timestamp
from digzone.operators.lineage import materialize, scoped
from digzone.plans.refresh.columns import (
    build_totals_update,
    build_primary_attributes_update,
    refreshed,
)
from digzone.plans.refresh.tallies import LAYERS, tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import BUFFERS, SPATIAL_TABLES, SUMMARY_COLUMNS, TIME
from digzone.sources.views import NETWORKS


@scoped
def run_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Refresh the buffer table, by default as of now, and return the full published table.

    ``output`` may be the buffer table's own directory. Publishing is atomic: readers see the
    previous version during the run and after a failure. Unrecognized columns are preserved.
    Layers are cached at ``output`` as bucketed pieces, so the next run shuffles only changed layers.
    """
    catalog = Catalog(spark, source, settings, output)
    catalog.check()
    buffers = catalog.table_to_update(BUFFERS)
    tallies = materialize(tally(catalog, LAYERS))
    return catalog.publish(BUFFERS, refreshed(catalog, buffers, tallies), output)


@scoped
def refresh_project_buffers(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh all 28 summary columns of the buffer table from all layers and project lists."""
    return select_summary_columns(run_refresh(spark, source, output, settings))


def select_summary_columns(buffers: DataFrame) -> DataFrame:
    return buffers.selectExpr(
        "buffer_id", "project_id", "project_type", *SUMMARY_COLUMNS
    )


@scoped
def unpooled_buffer_summary(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute counts, ratings and primary attributes per buffer instead of per project.

    This shows each buffer's contribution to its project and includes buffers with no project ID.
    """
    catalog = Catalog(spark, source, settings)
    catalog.check(SPATIAL_TABLES)
    rekeyed_buffers = catalog.table(BUFFERS).withColumn("project_id", col("buffer_id"))
    tallies = materialize(tally(catalog, LAYERS, rekeyed_buffers))
    totals = build_totals_update(tallies, LAYERS)
    primary = build_primary_attributes_update(tallies, NETWORKS)
    return totals.source.join(primary.source, "project_id").withColumnRenamed(
        "project_id", "buffer_id"
    )


@scoped
def refresh_change_log(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """List every field a refresh would change, with its old and new values as strings.

    The buffer table is not modified. The log is partitioned by as-of time, so a rerun overwrites
    only its own partition.
    """
    catalog = Catalog(spark, source, settings)
    catalog.check()
    summary_values = array(*map(_as_text, SUMMARY_COLUMNS))
    existing_buffers = catalog.table(BUFFERS).withColumn("old_value", summary_values)
    changes = (
        refreshed(catalog, existing_buffers, materialize(tally(catalog, LAYERS)))
        .withColumns(
            {"column_name": lit(list(SUMMARY_COLUMNS)), "new_value": summary_values}
        )
        .select(
            "buffer_id", inline(arrays_zip("column_name", "old_value", "new_value"))
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
    return catalog.output_table(output).replace_part(
        changes, catalog.settings.as_of.isoformat()
    )


def _as_text(name: str) -> Column:
    value = col(name)
    return (
        format_timestamp(value)
        if SUMMARY_COLUMNS[name] == TIME
        else value.cast("string")
    )
