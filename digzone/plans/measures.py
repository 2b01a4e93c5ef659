"""Area and length measurements for project buffers and boundaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from digzone.functions import shapes
from digzone.functions.codes import code
from digzone.functions.planar import as_columns
from digzone.operators.clipping import length_inside
from digzone.operators.keyed import lookup_join, spread
from digzone.operators.lineage import materialize, scoped
from digzone.operators.offset import offset_shapes
from digzone.operators.overlay import compute_areas, compute_overlap_areas, union_areas
from digzone.operators.spatial_join import spatial_join
from digzone.operators.territories import areas_by_nearest
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PIPE_KEY, PROJECT_KEY

# Smaller values are floating-point error from geometries that only touch at their boundaries.
MIN_AREA_SQFT = 0.001
MIN_LENGTH_FT = 0.000001


@scoped
def capital_overlap_area(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute the overlap area of each intersecting buffer and capital project boundary pair."""
    catalog = Catalog(spark, source, settings)
    buffers = views.buffer_shapes(catalog)
    grid = catalog.grid
    capital_boundaries = views.capital_boundaries(catalog).select(
        "boundary_id", "shape"
    )
    pairs = materialize(
        spatial_join(buffers, capital_boundaries, grid).drop("edges_meet")
    )
    boundaries = catalog.layer("project_boundaries").select("boundary_id", "shape")
    return pairs.join(
        compute_overlap_areas(pairs, buffers, boundaries, grid), pairs.columns, "left"
    ).select(
        *pairs.columns,
        _zero_if_below("area", MIN_AREA_SQFT).alias("overlap_sqft"),
        _zero_if_below("left_area", MIN_AREA_SQFT).alias("buffer_sqft"),
    )


@scoped
def project_footprint_area(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute each project's footprint as the area of the union of its buffers."""
    catalog = Catalog(spark, source, settings)
    buffers = views.project_shapes(catalog).filter(
        ~shapes.is_invalid_shape() & (col("shape.srid") == settings.srid)
    )
    counts = buffers.groupBy(PROJECT_KEY).agg(count("*").alias("buffer_count"))
    summed_areas = (
        compute_areas(buffers, catalog.grid)
        .groupBy(PROJECT_KEY)
        .agg(F.sum("area").alias("summed_sqft"))
    )
    buffers_to_union = lookup_join(
        buffers, counts.filter("buffer_count > 1"), PROJECT_KEY, "left_semi"
    )
    return (
        counts.join(summed_areas, PROJECT_KEY, "left")
        .join(
            union_areas(buffers_to_union, PROJECT_KEY, "buffer_id", catalog.grid),
            PROJECT_KEY,
            "left",
        )
        .withColumn("footprint_sqft", expr("if(buffer_count > 1, area, summed_sqft)"))
        .select(
            *counts.columns,
            _zero_if_below("summed_sqft", MIN_AREA_SQFT),
            _zero_if_below("footprint_sqft", MIN_AREA_SQFT),
        )
    )


@scoped
def pipe_length_inside_buffers(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute pipe length clipped to each buffer, alongside the full length the refresh uses."""
    catalog = Catalog(spark, source, settings)
    pipes = views.pipes(catalog).select(*PIPE_KEY, "length_ft", "shape")
    return (
        length_inside(views.buffer_shapes(catalog), pipes, catalog.grid)
        .groupBy("buffer_id", "network")
        .agg(
            count("*").alias("pipe_count"),
            F.sum("length_ft").alias("whole_ft"),
            F.sum("inside").alias("inside_ft"),
        )
        .withColumn("inside_ft", _zero_if_below("inside_ft", MIN_LENGTH_FT))
    )


@scoped
def buffer_runoff_by_inlet(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    least_sqft: float = 1.0,
) -> DataFrame:
    """Allocate each buffer's area to the nearest storm inlets, which receive the site's runoff.

    These inlets need protection during the work, and may lie any distance outside the buffer.
    Areas below ``least_sqft`` after rounding to three decimals are omitted.
    """
    catalog = Catalog(spark, source, settings)
    matches_srid = col("shape.srid") == settings.srid
    inlets = catalog.layer("storm_structures").filter(
        code("structure_type").isin(*views.INLETS)
    )
    inlet_areas = areas_by_nearest(
        views.buffer_shapes(catalog).filter(matches_srid),
        inlets.filter(matches_srid).select("structure_id", "shape"),
        catalog.grid,
    )
    return inlet_areas.filter(F.round("area", 3) >= least_sqft).withColumnRenamed(
        "area", "area_sqft"
    )


@scoped
def build_buffers_from_boundaries(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    distance_ft: float = 100.0,
    tolerance_ft: float = 2.0,
) -> DataFrame:
    """Build and write a buffer around each project boundary, and return its area and extent."""
    catalog = Catalog(spark, source, settings)
    # Buffering costs far more than reading, so repartition rather than rely on file splits.
    boundaries = spread(catalog.layer("project_boundaries"), "boundary_id")
    buffers = offset_shapes(boundaries, distance_ft, tolerance_ft)
    saved_buffers = catalog.output_table(output).replace(buffers)
    areas = compute_areas(saved_buffers.select("boundary_id", "shape"), catalog.grid)
    return saved_buffers.join(areas, "boundary_id").selectExpr(
        "boundary_id",
        "universal_project_id",
        "area AS area_sqft",
        *as_columns(shapes.EXTENT),
    )


def _zero_if_below(column: str, threshold: float) -> Column:
    return when(col(column) >= threshold, col(column)).otherwise(0.0).alias(column)
