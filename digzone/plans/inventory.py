"""Asset inventory reports, district-wide and per project."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from digzone.functions import planar
from digzone.functions.codes import maintainer_label, material_label
from digzone.operators.keyed import union_all
from digzone.operators.lineage import scoped
from digzone.operators.ranking import argmax_label
from digzone.plans.refresh.columns import aggregate_pipe_groups
from digzone.plans.refresh.tallies import tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import record_column
from digzone.sources.views import NETWORKS, PIPE_KEY, PROJECT_KEY

# Maps each output count column to its asset table.
ASSET_TABLES = {
    "sani_pipes": "sani_lines",
    "storm_pipes": "storm_lines",
    "sani_structures": "sani_structures",
    "storm_structures": "storm_structures",
}


def labelled_pipes(catalog: Catalog) -> DataFrame:
    """Return the pipe layer with lengths and with default labels for missing codes."""
    labels = [
        maintainer_label().alias("maintenance"),
        material_label().alias("material"),
    ]
    return views.pipes(catalog).select(*PIPE_KEY, *labels, "length_ft", "shape")


@scoped
def network_length_rollup(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Roll up all pipes by network, maintainer and material, with subtotals and a grand total."""
    group_cols = ["network", "maintenance", "material"]
    measures = {
        "pipe_count": count("*"),
        "void_count": count_if(col("length_ft").isNull()),
        "length_ft": F.sum("length_ft"),
    }
    pipes = labelled_pipes(Catalog(spark, source, settings))
    groups = pipes.groupBy(group_cols).agg(
        *(agg_expr.alias(name) for name, agg_expr in measures.items())
    )
    sums = [F.sum(name).alias(name) for name in measures]
    # Compute the grand total separately because rollup returns no rows for empty input.
    subtotals = groups.rollup(group_cols).agg(*sums).filter("network IS NOT NULL")
    return union_all([subtotals, groups.agg(*sums)]).fillna(0)


@scoped
def pipe_length_by_attributes(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Aggregate pipes intersecting each project id by network and raw maintainer and material.

    The refresh derives its primary maintainer and material from these groups.
    """
    pipe_stats = tally(
        Catalog(spark, source, settings), [f"{network}_lines" for network in NETWORKS]
    )
    return aggregate_pipe_groups(pipe_stats, NETWORKS)


@scoped
def primary_attributes_by_pipe(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Return the top maintainer by pipe count and top material by length per project and network.

    The two attributes are ranked independently; the refresh ranks maintainer-material groups.
    """
    catalog = Catalog(spark, source, settings)
    group_cols = [*PROJECT_KEY, "network"]
    totals = (
        views.join_projects_to_features(catalog, labelled_pipes(catalog))
        .groupingSets(
            [[*group_cols, "maintenance"], [*group_cols, "material"]],
            *group_cols,
            "maintenance",
            "material",
        )
        .agg(count("*").alias("pipes"), F.sum("length_ft").alias("length_ft"))
    )
    maintenance = col("maintenance")
    material = col("material")
    length = expr(planar.round_for_comparison("length_ft"))
    primary_attributes = totals.groupBy(group_cols).agg(
        argmax_label(
            col("pipes"), maintenance, "pipes", where=maintenance.isNotNull()
        ).alias("maintainer"),
        argmax_label(length, material, "length_ft", where=material.isNotNull()).alias(
            "material"
        ),
    )
    return primary_attributes.selectExpr(
        *group_cols,
        "maintainer.label AS primary_maintainer",
        "maintainer.pipes AS maintainer_pipes",
        "material.label AS primary_material",
        "material.length_ft AS material_length_ft",
    )


@scoped
def project_distinct_assets(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Count distinct assets, capital projects and recent calls for each project.

    Unlike the refresh, this neither groups buffers by id alone nor counts a feature per buffer.
    """
    catalog = Catalog(spark, source, settings)
    layers = {
        column: views.unit_weight_sites(catalog.layer(table), record_column(table))
        for column, table in ASSET_TABLES.items()
    }
    layers["recent_calls"] = views.aggregate_record_sites(
        views.recent_calls(catalog), "request_id"
    )
    capital_counts = (
        views.join_projects_to_features(catalog, views.capital_boundaries(catalog))
        .groupBy(PROJECT_KEY)
        .agg(count_distinct("universal_project_id").alias("capital_projects"))
    )
    totals = (
        views.project_totals(catalog, layers)
        .join(capital_counts, PROJECT_KEY, "left")
        .fillna(0)
    )
    return totals.select(
        *PROJECT_KEY, "buffer_count", *ASSET_TABLES, "capital_projects", "recent_calls"
    )
