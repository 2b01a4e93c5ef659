"""Project coordination reports: need ranking, coverage gaps, schedule conflicts and overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    floor,
    struct,
    unix_date,
    when,
)

from digzone.functions import shapes
from digzone.functions.codes import LEAST_SEVERE_GRADE, code, worst_defect_grade
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.ranking import top_per_group
from digzone.operators.spatial_join import sites, spatial_anti_join
from digzone.operators.touching import touching_groups, touching_rivals
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source


@scoped
def project_need_ranking(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    count: int = 20,
) -> DataFrame:
    """Return the top ``count`` projects of each type by need for sewer work.

    Need is ranked by severe inspections, then by high-priority conduits, then by recent calls.
    """
    catalog = Catalog(spark, source, settings)
    severe_inspections = catalog.layer("sani_inspections").filter(
        worst_defect_grade() >= LEAST_SEVERE_GRADE
    )
    indicators = {
        "severe_inspections": views.aggregate_record_sites(
            severe_inspections, "inspection_id"
        ),
        "high_conduits": views.unit_weight_sites(
            _high_priority_conduits(catalog), "conduit_id"
        ),
        "recent_calls": views.aggregate_record_sites(
            views.recent_calls(catalog), "request_id"
        ),
    }
    totals = views.project_totals(catalog, indicators)
    sort_order = [*map(desc, indicators), "project_id"]
    ranked = top_per_group(totals, ["project_type"], sort_order, count, "need_rank")
    return ranked.select("project_type", "project_id", "need_rank", *indicators)


@scoped
def priority_lines_outside_projects(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Return high-priority conduits that intersect no buffer or capital project boundary."""
    catalog = Catalog(spark, source, settings)
    boundaries = views.capital_boundaries(catalog).select("boundary_id", "shape")
    project_zones = union_all([views.buffer_shapes(catalog), boundaries])
    unmatched_conduits = spatial_anti_join(
        _high_priority_conduits(catalog), project_zones, "conduit_id", catalog.grid
    )
    return unmatched_conduits.select("conduit_id", shapes.length().alias("length_ft"))


@scoped
def project_schedule_conflicts(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    within_days: int = 365,
) -> DataFrame:
    """Pair intersecting buffers of different projects that start at most ``within_days`` apart."""
    catalog = Catalog(spark, source, settings)
    start_day = unix_date(col("anticipated_construction_start").cast("date"))
    project_key = struct("project_id", code("project_type").alias("project_type"))
    has_project_key = col("project_id").isNotNull() & col("project_type").isNotNull()
    scheduled_buffers = (
        catalog.layer("project_buffers")
        .filter("anticipated_construction_start IS NOT NULL")
        .select(
            "buffer_id",
            "project_id",
            start_day.alias("day"),
            floor(start_day / (within_days + 1)).alias("period"),
            when(has_project_key, project_key).alias("owner"),
            "shape",
        )
    )
    # Deduplicate buffers by project, period and geometry so each combination is tested once.
    distinct_sites = materialize(
        sites(scheduled_buffers, "buffer_id", by=["owner", "period"])
    )
    site_pairs = touching_rivals(distinct_sites, "site_id", catalog.grid).toDF(
        "site_id", "other_site_id"
    )
    site_key = struct("owner", "period", "shape").alias("place")
    buffer_sites = materialize(
        lookup_join(
            scheduled_buffers.select("buffer_id", "project_id", "day", site_key),
            distinct_sites.select("site_id", site_key),
            ["place"],
            "inner",
        ).drop("place")
    )
    other_buffer_sites = buffer_sites.toDF(
        *(f"other_{name}" for name in buffer_sites.columns)
    )
    return (
        lookup_join(
            lookup_join(site_pairs, buffer_sites, ["site_id"], "inner"),
            other_buffer_sites,
            ["other_site_id"],
            "inner",
        )
        .filter("site_id != other_site_id OR buffer_id < other_buffer_id")
        .selectExpr(
            "least(buffer_id, other_buffer_id) AS buffer_id",
            "greatest(buffer_id, other_buffer_id) AS other_buffer_id",
            "if(buffer_id < other_buffer_id, project_id, other_project_id) AS project_id",
            "if(buffer_id < other_buffer_id, other_project_id, project_id) AS other_project_id",
            "abs(day - other_day) AS days_apart",
        )
        .filter(col("days_apart") <= within_days)
    )


@scoped
def overlapping_buffer_groups(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Group buffers into work zones, the connected components of intersecting buffers."""
    catalog = Catalog(spark, source, settings)
    buffers = catalog.layer("project_buffers").select(
        "buffer_id", "project_id", "shape"
    )
    distinct_sites = materialize(sites(buffers, "buffer_id"))
    groups = distinct_sites.join(
        touching_groups(distinct_sites, "site_id", catalog.grid), "site_id"
    )
    members = materialize(
        lookup_join(buffers, groups, ["shape"]).selectExpr(
            "buffer_id", "project_id", "coalesce(group, buffer_id) AS group_id"
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        count_distinct("project_id").alias("project_id_count"),
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "buffer_id", *group_sizes.columns
    )


def _high_priority_conduits(catalog: Catalog) -> DataFrame:
    return catalog.layer("priority_lines").filter(
        views.has_code("priority", views.HIGH_PRIORITY)
    )
