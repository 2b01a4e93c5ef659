"""Jobs that refresh a subset of the buffer table's columns and leave the rest unchanged.

Each job returns ``buffer_id`` and its refreshed columns for every buffer. If ``output`` is set,
it also publishes the full merged table there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from digzone.operators.keyed import Update, apply_updates
from digzone.operators.lineage import scoped
from digzone.plans.refresh import columns
from digzone.plans.refresh.tallies import features, match_buffers_to_features, tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import BUFFERS
from digzone.sources.views import restrict_to_buffers


@scoped
def sync_project_information(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Copy names and planned dates from the county and storm project lists to their buffers."""
    catalog = Catalog(spark, source, settings)
    catalog.check([BUFFERS, "project_lists"])
    updates = columns.build_project_list_updates(catalog)
    merged = apply_updates(catalog.table_to_update(BUFFERS), "project_id", *updates)
    return _emit_result(catalog, merged, columns.LISTED_COLUMNS["county"], output)


@scoped
def sani_inspection_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh each project's worst sanitary rating, stale or missing inspections, leaks and defects."""
    return _refresh_totals(
        Catalog(spark, source, settings, output), "sani_inspections", output
    )


@scoped
def storm_inspection_summary(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh each project's worst storm pipe rating and count of stale or missing inspections."""
    return _refresh_totals(
        Catalog(spark, source, settings, output), "storm_inspections", output
    )


@scoped
def sani_line_count(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the sanitary pipes that intersect each project's buffers."""
    return _refresh_count(
        Catalog(spark, source, settings, output), "sani_lines", output
    )


@scoped
def sani_structure_count(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the sanitary structures that intersect each project's buffers."""
    return _refresh_count(
        Catalog(spark, source, settings, output), "sani_structures", output
    )


@scoped
def storm_line_count(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the storm pipes that intersect each project's buffers."""
    return _refresh_count(
        Catalog(spark, source, settings, output), "storm_lines", output
    )


@scoped
def storm_structure_count(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the storm structures that intersect each project's buffers."""
    return _refresh_count(
        Catalog(spark, source, settings, output), "storm_structures", output
    )


@scoped
def capital_project_count(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the capital project boundaries that intersect each project's buffers."""
    catalog = Catalog(spark, source, settings, output)
    return _refresh_count(catalog, "project_boundaries", output, "registry_rows")


@scoped
def work_request_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count recent sanitary and storm service calls per project; 0 if the project ID is null."""
    catalog = Catalog(spark, source, settings, output)
    return _refresh_count(catalog, "work_requests", output, "category")


@scoped
def priority_line_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Count the high- and low-priority conduits that intersect each project's buffers."""
    catalog = Catalog(spark, source, settings, output)
    return _refresh_count(catalog, "priority_lines", output, "category")


@scoped
def sani_primary_attributes(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the primary maintainer and material of the sanitary pipes each project intersects."""
    return _refresh_primary(Catalog(spark, source, settings, output), "sani", output)


@scoped
def storm_primary_attributes(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Refresh the primary maintainer and material of the storm pipes each project intersects."""
    return _refresh_primary(Catalog(spark, source, settings, output), "storm", output)


@scoped
def pump_station_force_main_flags(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Flag the buffers that intersect a sanitary pump station or a force main."""
    catalog = Catalog(spark, source, settings)
    catalog.check([BUFFERS, *(layer for layer, *_ in columns.FLAGS.values())])
    tallies = match_buffers_to_features(
        catalog, columns.flagged_features(restrict_to_buffers(catalog))
    )
    merged = columns.with_flags(catalog, catalog.table_to_update(BUFFERS), tallies)
    return _emit_result(catalog, merged, columns.FLAGS, output)


@scoped
def detail_report_urls(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Rebuild each buffer's four pipe and structure detail report URLs."""
    catalog = Catalog(spark, source, settings)
    merged = columns.with_report_links(
        catalog.table_to_update(BUFFERS), settings.report_root
    )
    return _emit_result(catalog, merged, columns.REPORTS, output)


def _refresh_totals(catalog: Catalog, layer: str, output: str | None) -> DataFrame:
    return _merge(
        catalog, columns.build_totals_update(tally(catalog, [layer]), [layer]), output
    )


def _refresh_count(
    catalog: Catalog, layer: str, output: str | None, *extra_cols: str
) -> DataFrame:
    """Refresh simple sums, pruning the layer to its ID, shape and ``extra_cols`` before the join."""
    if catalog.pieces:
        return _refresh_totals(catalog, layer, output)
    catalog.check([BUFFERS, layer])
    pruned = features(restrict_to_buffers(catalog), layer).selectExpr(
        "feature_id", "shape", *extra_cols
    )
    totals = columns.build_totals_update(
        match_buffers_to_features(catalog, {layer: pruned}), [layer]
    )
    return _merge(catalog, totals, output)


def _refresh_primary(catalog: Catalog, network: str, output: str | None) -> DataFrame:
    tallies = tally(catalog, [f"{network}_lines"])
    return _merge(
        catalog, columns.build_primary_attributes_update(tallies, [network]), output
    )


def _merge(catalog: Catalog, update: Update, output: str | None) -> DataFrame:
    merged = apply_updates(catalog.table_to_update(BUFFERS), "project_id", update)
    return _emit_result(
        catalog, merged, update.source.drop("project_id").columns, output
    )


def _emit_result(
    catalog: Catalog, merged: DataFrame, updated_cols: Iterable[str], output: str | None
) -> DataFrame:
    if output:
        merged = catalog.publish(BUFFERS, merged, output)
    return merged.select("buffer_id", *updated_cols)
