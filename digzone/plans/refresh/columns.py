"""Business rules for the 28 summary columns of the buffer table.

Spatial summaries are aggregated by project: all buffers that share a ``project_id`` get the same
totals regardless of type, and a feature that intersects two of them counts twice. A buffer with
a null ``project_id`` is excluded from the aggregation and keeps its existing values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from digzone.functions import planar
from digzone.functions.codes import (
    NO_DEFECT_RATING,
    code,
    maintainer_label,
    material_label,
)
from digzone.operators.keyed import Update, apply_updates
from digzone.operators.ranking import argmax_label
from digzone.plans.refresh.tallies import LAYERS
from digzone.settings import Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog
from digzone.sources.schemas import record_column

# Column mappings for each project list: target buffer column -> source list column.
LISTED_COLUMNS = {
    "county": {
        "project_name": "project_name",
        "anticipated_design_start": "anticipated_design_start_date",
        "anticipated_construction_start": "anticipated_construction_start_date",
    },
    "storm": {"project_name": "project_name"},
}

# Maps each Yes/No column to the (layer, column, code) of the features that set it.
FLAGS = {
    "has_pump_station": ("sani_structures", "structure_type", views.PUMP_STATION),
    "has_force_main": ("sani_lines", "line_type", views.FORCE_MAIN),
}

# Maps each URL column to its report name on the report server.
REPORTS = {
    "sani_line_detail_report": "SaniLineDetail",
    "sani_structure_detail_report": "SaniStructureDetail",
    "storm_line_detail_report": "StormLineDetail",
    "storm_structure_detail_report": "StormStructureDetail",
}

CALL_COUNTS = {
    f"{network}_fo_call_count": line for network, line in views.BUSINESS_LINES.items()
}


def refreshed(catalog: Catalog, buffers: DataFrame, tallies: DataFrame) -> DataFrame:
    """Recompute all 28 summary columns of the buffers, given materialized tallies of all layers."""
    project_updates = [
        *build_project_list_updates(catalog),
        build_totals_update(tallies, LAYERS),
        build_primary_attributes_update(tallies, views.NETWORKS),
    ]
    updated = with_flags(
        catalog, apply_updates(buffers, "project_id", *project_updates), tallies
    )
    return with_report_links(updated, catalog.settings.report_root)


def project_list_name(settings: Settings) -> Column:
    """Return the project list name for a buffer's project type, or null if there is none."""
    project_type = code("project_type")
    is_county = project_type == settings.county_type.rstrip(" ")
    return when(is_county, "county").when(
        project_type == settings.storm_type.rstrip(" "), "storm"
    )


def build_project_list_updates(catalog: Catalog) -> list[Update]:
    """Build name and date updates, deduplicating each list to its maximum row per project ID."""
    updates = []
    for list_name, column_mapping in LISTED_COLUMNS.items():
        entry = struct(
            *(col(source).alias(target) for target, source in column_mapping.items())
        )
        deduplicated = (
            catalog.table("project_lists")
            .filter(views.has_code("list_name", list_name))
            .groupBy("project_id")
            .agg(F.max(entry).alias("entry"))
            .select("project_id", "entry.*")
        )
        updates.append(
            Update(deduplicated, where=project_list_name(catalog.settings) == list_name)
        )
    return updates


def build_totals_update(tallies: DataFrame, layers: Iterable[str]) -> Update:
    """Build an update of the given layers' counts, sums and worst ratings in one aggregation."""
    aggregates = {
        name: expr
        for layer in layers
        for name, expr in build_summary_aggregates(layer).items()
    }
    totals = tallies.groupBy("project_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return Update(totals, defaults=dict.fromkeys(CALL_COUNTS, 0))


def build_summary_aggregates(layer: str) -> dict[str, Column]:
    """Map a layer's summary columns to aggregate expressions over a project's tallies."""
    in_layer = col("layer") == layer
    category = col("category")
    network = layer.partition("_")[0]

    def sum_measure(measure: str = "features", where: Column | bool = True) -> Column:
        return F.sum(when(in_layer & where, col(measure)).otherwise(0))

    match layer:
        case "sani_inspections" | "storm_inspections":
            max_rating = F.max(when(in_layer, col("quick_rating")))
            # A buffer with no inspections counts as one missing inspection.
            uninspected_count = count_if(in_layer & (col("features") == 0))
            aggregates = {
                f"{network}_max_quick_rating": coalesce(
                    max_rating, lit(NO_DEFECT_RATING)
                ),
                f"{network}_no_inspection_count": sum_measure("stale")
                + uninspected_count,
            }
            if network == "sani":
                aggregates["sani_observed_iandi_count"] = sum_measure(
                    "ini_observation_count"
                )
                aggregates["sani_structural_defect_count"] = sum_measure(
                    "structural_observation_count"
                )
            return aggregates
        case "sani_lines" | "storm_lines":
            return {f"{network}_line_count": sum_measure()}
        case "sani_structures" | "storm_structures":
            return {f"{network}_structure_count": sum_measure()}
        case "project_boundaries":
            return {"cip_project_count": sum_measure("registry_rows")}
        case "work_requests":
            uncategorised = sum_measure(where=category.isNull())
            return {
                name: _call_count(
                    sum_measure(where=category == business_line), uncategorised
                )
                for name, business_line in CALL_COUNTS.items()
            }
        case "priority_lines":
            return {
                "pcswmm_hi_priority_line_count": sum_measure(
                    where=category == views.HIGH_PRIORITY
                ),
                "pcswmm_lo_priority_line_count": sum_measure(
                    where=category == views.LOW_PRIORITY
                ),
            }
    raise ValueError(f"Unknown layer: {layer}")


def _call_count(categorised: Column, uncategorised: Column) -> Column:
    """Return a network's call count or, if zero, the count of calls with no line of business."""
    return when(categorised > 0, categorised).otherwise(uncategorised)


def aggregate_pipe_groups(tallies: DataFrame, networks: Iterable[str]) -> DataFrame:
    """Sum pipe counts and unclipped lengths by network, project, maintainer and material."""
    return (
        tallies.filter(col("layer").isin([f"{network}_lines" for network in networks]))
        .withColumn("network", substring_index("layer", "_", 1))
        .groupBy("network", "project_id", "maintenance", "material")
        .agg(
            F.sum("features").alias("pipe_count"), F.sum("length_ft").alias("length_ft")
        )
    )


def build_primary_attributes_update(
    tallies: DataFrame, networks: Iterable[str]
) -> Update:
    """Select the maintainer with the most pipe groups and the material of the longest group.

    Codes are mapped to labels after ``aggregate_pipe_groups``, so null, empty and literal
    ``Unknown`` maintainers count as three groups under the same label.
    """
    longest_group = argmax_label(
        F.expr(planar.round_for_comparison("length_ft")), material_label()
    )
    by_maintainer = (
        aggregate_pipe_groups(tallies, networks)
        .groupBy("network", "project_id", maintainer_label().alias("maintainer"))
        .agg(count("*").alias("groups"), longest_group.alias("longest"))
    )
    aggregates = []
    for network in networks:
        in_network = col("network") == network
        maintainer = argmax_label(col("groups"), col("maintainer"), where=in_network)
        material = F.min(when(in_network, col("longest")))
        aggregates += [
            maintainer["label"].alias(f"{network}_primary_maintainer"),
            material["label"].alias(f"{network}_primary_material"),
        ]
    return Update(by_maintainer.groupBy("project_id").agg(*aggregates))


def flagged_features(catalog: Catalog) -> dict[str, DataFrame]:
    """Return the features that set a flag, keyed by layer."""
    return {
        layer: catalog.layer(layer)
        .filter(views.has_code(column, value))
        .selectExpr(
            f"{record_column(layer)} AS feature_id", "shape", f"'{value}' AS category"
        )
        for layer, column, value in FLAGS.values()
    }


def with_flags(catalog: Catalog, buffers: DataFrame, tallies: DataFrame) -> DataFrame:
    """Set each buffer's flags from its own geometry, without aggregating by project.

    If no feature in a layer has the flag's code, the codes are probably missing from the source,
    so the existing flags are preserved instead of all being overwritten with ``No``.
    """
    candidates = flagged_features(catalog)
    aggregates = []
    flag_exprs = {}
    for flag, (layer, _, value) in FLAGS.items():
        is_match = (col("layer") == layer) & (col("category") == value)
        aggregates.append(bool_or(is_match).alias(f"found_{flag}"))
        fallback = when(candidates[layer].exists(), "No").otherwise(col(flag))
        flag_exprs[flag] = when(col(f"found_{flag}"), "Yes").otherwise(fallback)
    flag_tallies = tallies.filter(
        col("category").isin([value for *_, value in FLAGS.values()])
    )
    flagged = buffers.join(
        flag_tallies.groupBy("buffer_id").agg(*aggregates), "buffer_id", "left"
    )
    return flagged.withColumns(flag_exprs).selectExpr(*buffers.columns)


def with_report_links(buffers: DataFrame, base_url: str) -> DataFrame:
    """Rebuild the four report URLs. Only spaces are encoded; a null ID or type yields null."""
    query_params = concat(
        lit("&SharePointId="),
        col("project_id").cast("string"),
        lit("&ProjectType="),
        replace("project_type", lit(" "), lit("%20")),
    )
    return buffers.withColumns(
        {
            column: concat(lit(base_url + report), query_params)
            for column, report in REPORTS.items()
        }
    )
