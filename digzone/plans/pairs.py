"""Spatial joins that find pairs of intersecting features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.raster import near_join
from digzone.operators.spatial_join import spatial_join, spatial_left_join
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import BUFFERS

LINE_TABLES = ["sani_lines", "storm_lines"]
STRUCTURE_TABLES = ["sani_structures", "storm_structures"]


@scoped
def buffer_structure_pairs(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Left join each buffer to the structures inside it or on its boundary."""
    catalog = _restrict_to_buffers(Catalog(spark, source, settings), STRUCTURE_TABLES)
    structures = views.union_networks(catalog, "structures").drop("structure_type")
    return _left_join_buffers(catalog, structures).withColumnRenamed(
        "edges_meet", "on_edge"
    )


@scoped
def buffer_line_pairs(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Left join each buffer to the pipes inside, crossing or touching it."""
    catalog = _restrict_to_buffers(Catalog(spark, source, settings), LINE_TABLES)
    pairs = _left_join_buffers(catalog, views.pipe_shapes(catalog))
    return pairs.withColumnRenamed("edges_meet", "meets_edge")


@scoped
def buffer_boundary_pairs(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Left join each buffer to the project boundaries that intersect it."""
    catalog = _restrict_to_buffers(
        Catalog(spark, source, settings), ["project_boundaries"]
    )
    return _left_join_buffers(catalog, catalog.layer("project_boundaries"))


def _restrict_to_buffers(catalog: Catalog, tables: list[str]) -> Catalog:
    catalog.check([BUFFERS, *tables])
    return views.restrict_to_buffers(catalog)


def _left_join_buffers(catalog: Catalog, layer: DataFrame) -> DataFrame:
    return spatial_left_join(views.buffer_shapes(catalog), layer, catalog.grid)


@scoped
def approx_buffer_pipe_counts(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    tolerance_ft: float = 50.0,
) -> DataFrame:
    """Estimate each buffer's pipe count per network, without aggregating by project.

    Geometries are rasterized for comparison. There are no false negatives, but a non-intersecting
    pipe within ``tolerance_ft`` of a buffer may also be counted.
    """
    catalog = _restrict_to_buffers(Catalog(spark, source, settings), LINE_TABLES)
    buffers = views.buffer_shapes(catalog)
    estimates = [
        count_if(col("network") == network).alias(f"{network}_pipes_estimate")
        for network in views.NETWORKS
    ]
    pairs = near_join(buffers, views.pipe_shapes(catalog), tolerance_ft)
    counts = pairs.groupBy("buffer_id").agg(*estimates)
    return buffers.drop("shape").join(counts, "buffer_id", "left").fillna(0)


@scoped
def sani_storm_crossings(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Find intersecting sanitary and storm pipes, and count the buffers that intersect both."""
    catalog = Catalog(spark, source, settings)
    sani, storm = (
        catalog.layer(f"{network}_lines").selectExpr(
            f"line_id AS {network}_line_id", "shape"
        )
        for network in views.NETWORKS
    )
    join_inputs = [
        (storm, sani),
        (views.buffer_shapes(catalog), views.pipe_shapes(catalog)),
    ]
    crossings, buffer_pipes = run_concurrently(
        spark,
        lambda layers: materialize(spatial_join(*layers, catalog.grid)),
        join_inputs,
    )
    sani_buffers, storm_buffers = (
        buffer_pipes.filter(col("network") == network).selectExpr(
            f"line_id AS {network}_line_id", "buffer_id"
        )
        for network in views.NETWORKS
    )
    candidates = lookup_join(crossings, sani_buffers, ["sani_line_id"])
    flagged = lookup_join(
        candidates,
        storm_buffers.withColumn("both", lit(True)),
        ["storm_line_id", "buffer_id"],
    )
    return flagged.groupBy("sani_line_id", "storm_line_id").agg(
        count("both").alias("buffer_count")
    )
