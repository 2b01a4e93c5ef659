"""Propose renewal projects for severely rated pipes that no planned project covers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from digzone.functions import planar, shapes
from digzone.functions.codes import LEAST_SEVERE_GRADE, worst_defect_grade
from digzone.operators.components import connected_components
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.sequences import with_neighbours
from digzone.operators.spatial_join import distance_join, sites, spatial_anti_join
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PIPE_KEY

PROPOSAL_COLUMNS = ["proposal_rank", "proposal_pipes", "proposal_ft"]


@scoped
def propose_renewal_projects(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    within_ft: float = 50.0,
) -> DataFrame:
    """Cluster severely rated pipes that intersect no buffer into projects, ranked longest first.

    A pipe's ``grade`` comes from its latest graded inspection up to the as-of time. Pipes of either
    network belong to the same proposal if a chain of gaps of at most ``within_ft`` connects them.
    Writes the proposals to ``<output>/proposals`` and their pipes, with shapes, to
    ``<output>/pipes``. Returns each of these pipes with the rank and size of its proposal.
    """
    catalog = Catalog(spark, source, settings)
    folder = catalog.output_folder(output)
    severe_pipes = materialize(
        _severe_pipes(catalog).withColumn("row", monotonically_increasing_id())
    )

    # Deduplicate pipes with identical shapes into one site, so they are never paired in the join.
    pipe_sites = materialize(sites(severe_pipes, "row", key="a"))
    buffers = views.buffer_shapes(catalog)
    unplanned_sites = materialize(
        spatial_anti_join(pipe_sites, buffers, "a", catalog.grid)
    )
    edges = distance_join(
        unplanned_sites,
        unplanned_sites.withColumnRenamed("a", "b"),
        within_ft,
        catalog.grid,
    )
    components = connected_components(edges).selectExpr(
        "node AS a", "component AS bundle"
    )
    clustered_pipes = materialize(
        lookup_join(
            severe_pipes, unplanned_sites.join(components, "a"), ["shape"], "inner"
        )
    )

    proposals = materialize(_rank_bundles(clustered_pipes))
    catalog.output_table(f"{folder}/proposals").replace(proposals.drop("bundle"))
    pipes = lookup_join(clustered_pipes, proposals, ["bundle"]).select(
        *PIPE_KEY, "grade", *PROPOSAL_COLUMNS, "shape"
    )
    return catalog.output_table(f"{folder}/pipes").replace(pipes).drop("shape")


def _severe_pipes(catalog: Catalog) -> DataFrame:
    latest_grades = (
        views.union_networks(catalog, "inspections")
        .filter(worst_defect_grade().isNotNull())
        .groupBy(PIPE_KEY)
        .agg(
            views.latest_inspection(catalog.settings)["quick_rating"].alias(
                "quick_rating"
            )
        )
        .select(*PIPE_KEY, worst_defect_grade().alias("grade"))
    )
    has_usable_shape = ~shapes.is_invalid_shape() & (
        col("shape.srid") == catalog.settings.srid
    )
    pipes = views.pipe_shapes(catalog).filter(has_usable_shape)
    severe_pipes = pipes.join(
        latest_grades.filter(col("grade") >= LEAST_SEVERE_GRADE), PIPE_KEY
    )
    return severe_pipes.withColumn("length_ft", shapes.length())


def _rank_bundles(clustered_pipes: DataFrame) -> DataFrame:
    """Return one row per ``bundle``, ranked longest first, breaking ties by smallest pipe key."""
    totals = expr(
        f"""struct(-{planar.round_for_comparison("sum(length_ft)")} AS order, min((network, line_id)),
            count(*) AS pipes, sum(length_ft) AS length_ft) AS totals"""
    )
    return with_neighbours(
        clustered_pipes.groupBy("bundle").agg(totals), [], "totals"
    ).selectExpr(
        "bundle",
        "position AS proposal_rank",
        "totals.pipes AS proposal_pipes",
        "totals.length_ft AS proposal_ft",
    )
