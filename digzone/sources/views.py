"""Common views over the source tables, shared by many jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from digzone.functions import shapes
from digzone.functions.codes import code
from digzone.functions.times import timestamp_literal
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.spatial_join import sites, spatial_join
from digzone.settings import Settings
from digzone.sources.catalog import Catalog

NETWORKS = ("sani", "storm")

# A project is the set of buffers sharing an id and a type; ids are not unique across types.
PROJECT_KEY = ["project_id", "project_type"]
PIPE_KEY = ["network", "line_id"]
STRUCTURE_KEY = ["network", "structure_id"]

# Code values that jobs filter on.
BUSINESS_LINES = {"sani": "Sanitary", "storm": "Storm"}
CAPITAL = "Y"
HIGH_PRIORITY, LOW_PRIORITY = "HIGH", "LOW"
FORCE_MAIN = "Force Main"
PUMP_STATION = "Pump Station"
TREATMENT_PLANT = "Treatment Plant"
OUTLETS = {"sani": TREATMENT_PLANT, "storm": "Outfall"}
INLETS = ("Catch Basin", "Inlet")

EARLIEST_INSTALL_YEAR = 1800


def union_networks(catalog: Catalog, layer_type: str) -> DataFrame:
    """Union both networks' ``lines``, ``structures`` or ``inspections``, tagged by ``network``."""
    catalog.check(f"{network}_{layer_type}" for network in NETWORKS)
    return union_all(
        catalog.layer(f"{network}_{layer_type}").selectExpr(
            f"'{network}' AS network", "*"
        )
        for network in NETWORKS
    )


def buffer_shapes(catalog: Catalog) -> DataFrame:
    return catalog.layer("project_buffers").select("buffer_id", "shape")


def restrict_to_buffers(catalog: Catalog, margin: float = 0.0) -> Catalog:
    """Return a catalog for jobs that only need geometries within ``margin`` of the buffers."""
    return catalog.around(buffer_shapes(catalog), margin)


def pooled_shapes(catalog: Catalog) -> DataFrame:
    """Return the buffers that have a non-null ``project_id`` to group by."""
    buffers = catalog.layer("project_buffers").filter("project_id IS NOT NULL")
    return buffers.select("buffer_id", "project_id", "shape")


def pipe_shapes(catalog: Catalog) -> DataFrame:
    return union_networks(catalog, "lines").select(*PIPE_KEY, "shape")


def pipes(catalog: Catalog) -> DataFrame:
    """Return both networks' pipes with their total ``length_ft``, null for void geometries."""
    return union_networks(catalog, "lines").withColumn("length_ft", shapes.length())


def pipe_ends(catalog: Catalog) -> DataFrame:
    """Unpivot each pipe into two endpoint rows, with a ``structure_id`` and a ``flows_in`` flag."""
    endpoints_sql = (
        "stack(2, downstream_structure_id, true, upstream_structure_id, false)"
    )
    return union_networks(catalog, "lines").selectExpr(
        "*", f"{endpoints_sql} AS (structure_id, flows_in)"
    )


def plausible_install_year(settings: Settings) -> Column:
    """Return a pipe's installation year, or null for placeholders such as 0 and 9999."""
    year = col("install_year")
    return when(year.between(EARLIEST_INSTALL_YEAR, settings.as_of.year), year)


def project_shapes(catalog: Catalog) -> DataFrame:
    """Return the buffers whose project id and project type are both non-null."""
    return (
        catalog.layer("project_buffers")
        .filter("project_id IS NOT NULL AND project_type IS NOT NULL")
        .select(
            "project_id",
            code("project_type").alias("project_type"),
            "buffer_id",
            "shape",
        )
    )


def projects(catalog: Catalog) -> DataFrame:
    """Return one row per project, with its ``buffer_count``."""
    return (
        project_shapes(catalog)
        .groupBy(PROJECT_KEY)
        .agg(count("*").alias("buffer_count"))
    )


def join_projects_to_features(catalog: Catalog, layer: DataFrame) -> DataFrame:
    """Return one row per project and ``layer`` feature intersecting any of the project's buffers."""
    pairs = spatial_join(project_shapes(catalog), layer, catalog.grid)
    return pairs.drop("buffer_id", "edges_meet").distinct()


def project_totals(catalog: Catalog, layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``projects`` with one column per layer, counting each intersecting record once.

    Each layer has ``shape``, a unique ``site_id``, and the site's record count as ``weight``.
    """
    features = union_all(
        layer.withColumn("layer", lit(name)) for name, layer in layers.items()
    )
    agg_exprs = [
        F.sum(when(col("layer") == name, col("weight"))).alias(name) for name in layers
    ]
    totals = (
        join_projects_to_features(catalog, features)
        .groupBy(PROJECT_KEY)
        .agg(*agg_exprs)
    )
    return projects(catalog).join(totals, PROJECT_KEY, "left").fillna(0, list(layers))


def has_code(column: str, value: str) -> Column:
    """Test whether a code equals ``value``. The prefix check enables predicate pushdown."""
    return col(column).startswith(value) & (code(column) == value)


def sanitary_structures(catalog: Catalog, structure_type: str) -> DataFrame:
    """Return the ``structure_id`` and ``shape`` of sanitary structures of the given type."""
    structures = catalog.layer("sani_structures").filter(
        has_code("structure_type", structure_type)
    )
    return structures.select("structure_id", "shape")


def capital_registry(catalog: Catalog) -> DataFrame:
    """Return the registry rows that have a project id and are flagged as capital projects."""
    registry = catalog.table("project_registry").filter(
        "universal_project_id IS NOT NULL"
    )
    return registry.filter(has_code("is_capital_project", CAPITAL))


def capital_boundaries(catalog: Catalog) -> DataFrame:
    """Return each capital project boundary once, with its count of flagged ``registry_rows``."""
    registry_by_project = capital_registry(catalog).groupBy("universal_project_id")
    return lookup_join(
        catalog.layer("project_boundaries"),
        registry_by_project.agg(count("*").alias("registry_rows")),
        ["universal_project_id"],
        "inner",
    )


def is_recent_call(settings: Settings) -> Column:
    """Test whether a call is dated after the cutoff. Future dates match; null dates do not."""
    return col("request_date") > timestamp_literal(settings.call_cutoff)


def recent_calls(catalog: Catalog) -> DataFrame:
    """Return the service calls within the lookback window, including duplicates."""
    return catalog.calls_after(catalog.settings.call_cutoff)


def aggregate_record_sites(df: DataFrame, id_column: str) -> DataFrame:
    """Aggregate to one row per location, with the distinct record count as ``weight``."""
    return sites(df, id_column, count_distinct(id_column).alias("weight"))


def unit_weight_sites(df: DataFrame, key: str) -> DataFrame:
    """Return one site of weight 1 per row.

    A shuffle-free alternative to ``aggregate_record_sites`` for tables with a unique key.
    """
    return df.selectExpr("shape", f"{key} AS site_id", "1L AS weight")


def latest_inspection(settings: Settings) -> Column:
    """Aggregate to the date, id and rating of the latest inspection up to the as-of time, or null."""
    is_on_or_before_as_of = col("inspection_date") <= timestamp_literal(settings.as_of)
    return F.max(
        when(
            is_on_or_before_as_of,
            struct("inspection_date", "inspection_id", "quick_rating"),
        )
    )
