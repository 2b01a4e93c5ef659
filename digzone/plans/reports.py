"""Build the detail reports that the buffer table links to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import scoped
from digzone.plans.inventory import labelled_pipes
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.snapshots import SnapshotTable
from digzone.sources.views import NETWORKS, PIPE_KEY, PROJECT_KEY, STRUCTURE_KEY


@scoped
def line_detail_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write each pipe a project intersects with its latest inspection, one table per network."""
    catalog = Catalog(spark, source, settings)
    inspection_summary = (
        views.union_networks(catalog, "inspections")
        .select(*PIPE_KEY, "inspection_id", "inspection_date", "quick_rating")
        .distinct()
        .groupBy(PIPE_KEY)
        .agg(
            count("*").alias("inspections"),
            views.latest_inspection(catalog.settings).alias("last"),
        )
    )
    project_pipes = views.join_projects_to_features(catalog, labelled_pipes(catalog))
    report = lookup_join(project_pipes, inspection_summary, PIPE_KEY).selectExpr(
        *project_pipes.columns,
        "coalesce(inspections, 0) AS inspection_count",
        "last.inspection_date AS last_inspection_date",
        "last.quick_rating AS last_quick_rating",
    )
    return _publish(catalog, report, output)


@scoped
def structure_detail_report(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write each structure a project intersects with its in/out pipe counts, one table per network."""
    catalog = Catalog(spark, source, settings)
    connections = (
        views.pipe_ends(catalog)
        .groupBy(STRUCTURE_KEY)
        .agg(
            count_if("flows_in").alias("pipes_in"),
            count_if(~col("flows_in")).alias("pipes_out"),
            F.max("diameter_in").alias("max_diameter_in"),
        )
    )
    project_structures = views.join_projects_to_features(
        catalog, views.union_networks(catalog, "structures")
    )
    report = (
        lookup_join(project_structures, connections, STRUCTURE_KEY)
        .fillna(0, ["pipes_in", "pipes_out"])
        .select(
            *PROJECT_KEY,
            *STRUCTURE_KEY,
            "structure_type",
            "pipes_in",
            "pipes_out",
            "max_diameter_in",
        )
    )
    return _publish(catalog, report, output)


def _publish(catalog: Catalog, report: DataFrame, output: str | None) -> DataFrame:
    folder = catalog.output_folder(output)
    tables = SnapshotTable.replace_split(report, folder, col("network"), NETWORKS)
    return union_all(table.read() for table in tables)
