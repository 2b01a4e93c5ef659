"""Service call reports: spatial distribution, frequency and time to close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from digzone.functions import shapes
from digzone.functions.codes import code
from digzone.functions.planar import Point, as_columns, double_literal
from digzone.functions.times import (
    HOUR,
    to_micros,
    micros_between,
    timestamp_literal,
    years_before,
)
from digzone.operators.density import cluster_by_density
from digzone.operators.grid import Grid
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.sequences import sessionize
from digzone.operators.spatial_join import sites, spatial_join
from digzone.plans.refresh.tallies import tally
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source

# A sketch of 2**16 buckets has a standard error of 0.4%, and counts small sets exactly.
SKETCH_BITS = 16

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

LOCATION_KEY = ["at_point", "place_x", "place_y", "own_place"]


@scoped
def request_counts_by_business_line(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Count recent calls by project id and line of business, with uncategorised calls separate."""
    return (
        tally(Catalog(spark, source, settings), ["work_requests"])
        .groupBy("project_id", col("category").alias("line_of_business"))
        .agg(F.sum("features").alias("request_count"))
    )


@scoped
def repeat_call_episodes(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    gap_hours: int = 168,
) -> DataFrame:
    """Return sessions of two or more calls per address, with gaps of at most ``gap_hours``."""
    calls = (
        Catalog(spark, source, settings)
        .table("work_requests")
        .filter("address_id IS NOT NULL AND request_date IS NOT NULL")
        .select(
            "request_id",
            "address_id",
            "request_date",
            code("line_of_business").alias("line"),
        )
        .distinct()
    )
    episodes = sessionize(
        calls,
        "address_id",
        "request_date",
        gap_hours * HOUR,
        call_count=lit(True),
        sanitary_calls=col("line") == views.BUSINESS_LINES["sani"],
        storm_calls=col("line") == views.BUSINESS_LINES["storm"],
    )
    return episodes.filter("call_count >= 2").withColumnsRenamed(
        {"first": "first_call", "last": "last_call"}
    )


@scoped
def capital_project_call_effect(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Count calls in each capital project's boundaries in the 365 days before and after the work.

    Only projects that finished at least a year before the as-of time are compared.
    """
    catalog = Catalog(spark, source, settings)
    project_key = "universal_project_id"
    finished_projects = (
        views.capital_registry(catalog)
        .groupBy(project_key)
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("finish_date").alias("finish_date"),
        )
        .filter("start_date <= finish_date")
        .filter(
            col("finish_date")
            <= timestamp_literal(years_before(catalog.settings.as_of, 1))
        )
    )
    calls = _with_location_key(
        catalog.layer("work_requests").filter("request_date IS NOT NULL")
    )
    boundaries = materialize(
        lookup_join(
            catalog.layer("project_boundaries"),
            finished_projects,
            [project_key],
            "inner",
        )
    )
    project_locations = (
        _join_zones_to_locations(boundaries, calls, catalog.grid)
        .drop("boundary_id")
        .distinct()
    )

    in_year_before = (
        "request_date >= start_date - INTERVAL 365 DAYS AND request_date < start_date"
    )
    in_year_after = (
        "request_date > finish_date AND request_date <= finish_date + INTERVAL 365 DAYS"
    )
    distinct_calls = calls.select(
        "request_id", "request_date", *LOCATION_KEY
    ).distinct()
    counts = (
        lookup_join(distinct_calls, project_locations, LOCATION_KEY, "inner")
        .groupBy(project_key)
        .agg(
            count_if(expr(in_year_before)).alias("calls_before"),
            count_if(expr(in_year_after)).alias("calls_after"),
        )
    )
    return finished_projects.join(counts, project_key, "left").fillna(
        0, ["calls_before", "calls_after"]
    )


@scoped
def request_hotspot_grid(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    square_ft: float = 500.0,
) -> DataFrame:
    """Count recent calls per grid cell and 3x3 neighbourhood; flag cells intersecting a buffer."""
    catalog = Catalog(spark, source, settings)
    cell_size = double_literal(square_ft)
    cell_key = ["east", "north"]
    cell_exprs = [
        f"floor({value} / {cell_size}) AS {name}"
        for name, value in zip(cell_key, shapes.FIRST_VERTEX)
    ]
    cell_counts = materialize(
        views.recent_calls(catalog)
        .filter(~shapes.is_invalid_shape())
        .selectExpr("request_id", "address_id", *cell_exprs)
        .distinct()
        .groupBy(cell_key)
        .agg(
            count("*").alias("call_count"),
            count_distinct("address_id").alias("address_count"),
        )
    )
    # No-data coordinates map to the minimum or maximum cell index, so use try_add to avoid overflow.
    x_neighbours, y_neighbours = (
        f"explode(array(try_add({name}, -1), {name}, try_add({name}, 1))) AS {name}"
        for name in cell_key
    )
    nearby_counts = (
        cell_counts.selectExpr(x_neighbours, "north", "call_count")
        .selectExpr("east", y_neighbours, "call_count")
        .groupBy(cell_key)
        .agg(F.sum("call_count").alias("nearby_calls"))
    )
    corners = [
        Point(f"(east + {dx}D) * {cell_size}", f"(north + {dy}D) * {cell_size}")
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1))
    ]
    cell_polygon = shapes.make_shape(
        "polygon", lit(settings.srid), shapes.single_path(*corners)
    )
    buffer_matches = spatial_join(
        views.buffer_shapes(catalog),
        cell_counts.select(*cell_key, cell_polygon.alias("shape")),
        catalog.grid,
    )
    return (
        cell_counts.join(nearby_counts, cell_key)
        .join(
            buffer_matches.groupBy(cell_key).agg(count("*").alias("buffers")),
            cell_key,
            "left",
        )
        .selectExpr(
            "east AS cell_x",
            "north AS cell_y",
            "call_count",
            "address_count",
            "nearby_calls",
            "buffers IS NOT NULL AS planned",
        )
    )


@scoped
def request_density_clusters(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    radius_ft: float = 100.0,
    min_calls: int = 10,
) -> DataFrame:
    """Find arbitrarily shaped hotspots by density-based clustering of recent calls."""
    calls = (
        views.recent_calls(Catalog(spark, source, settings))
        .filter(~shapes.is_invalid_shape())
        .selectExpr("request_id AS id", *as_columns(shapes.FIRST_VERTEX))
        .distinct()
    )
    clustered = cluster_by_density(calls, radius_ft, min_calls)
    return clustered.selectExpr("id AS request_id", "is_core", "cluster AS cluster_id")


@scoped
def approx_distinct_call_addresses(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Estimate distinct call addresses within each project type's buffers, by year and overall.

    Builds one HyperLogLog sketch per type and year, then merges them for each type's total.
    """
    catalog = Catalog(spark, source, settings)
    buffers = (
        catalog.layer("project_buffers")
        .filter("project_type IS NOT NULL")
        .select("buffer_id", code("project_type").alias("project_type"), "shape")
    )
    calls = catalog.layer("work_requests").filter("request_date IS NOT NULL")
    call_sites = sites(
        calls.withColumn("call_year", year("request_date")),
        "request_id",
        count("*").alias("calls"),
        by=["call_year", "address_id"],
    )
    buffer_count = count("*").alias("buffers")
    zones = sites(
        buffers, "buffer_id", buffer_count, by=["project_type"], key="zone_id"
    )
    group_cols = ["project_type", "call_year"]
    return (
        spatial_join(zones, call_sites, catalog.grid)
        .groupBy(group_cols)
        .agg(
            F.sum(col("buffers") * col("calls")).alias("pair_count"),
            hll_sketch_agg("address_id", SKETCH_BITS).alias("sketch"),
        )
        .groupingSets([group_cols, ["project_type"]], *group_cols)
        .agg(
            F.sum("pair_count").alias("pair_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses_estimate"),
        )
    )


@scoped
def approx_closing_time_quantiles(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Estimate quantiles of hours to close a call by line of business, in and outside buffers."""
    catalog = Catalog(spark, source, settings)
    hours = micros_between(col("request_date"), col("closed_date")) / to_micros(HOUR)
    closed_calls = _with_location_key(
        catalog.layer("work_requests")
        .filter("closed_date >= request_date")
        .select(
            "request_id",
            code("line_of_business").alias("line_of_business"),
            hours.alias("hours"),
            "shape",
        )
    )
    buffer_counts = (
        _join_zones_to_locations(
            views.buffer_shapes(catalog), closed_calls, catalog.grid
        )
        .groupBy(LOCATION_KEY)
        .count()
    )
    quantiles = percentile_approx("hours", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lookup_join(closed_calls.drop("shape").distinct(), buffer_counts, LOCATION_KEY)
        .groupBy("line_of_business", col("count").isNotNull().alias("in_buffer"))
        .agg(
            count("*").alias("call_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def _with_location_key(calls: DataFrame) -> DataFrame:
    """Add ``LOCATION_KEY``, a flat, non-null join key that identifies a call's geometry.

    Assumes a single SRID. Calls at the same valid single-vertex point share a key; any other
    call gets a unique key.
    """
    is_single_point = "shape.kind = 'point' AND size(shape.paths) = 1 AND size(get(shape.paths, 0)) = 1"
    is_valid_point = coalesce(
        ~shapes.is_invalid_shape() & expr(is_single_point), lit(False)
    )
    return calls.withColumn("at_point", is_valid_point).selectExpr(
        "*",
        f"if(at_point, {shapes.FIRST_VERTEX.x}, 0D) AS place_x",
        f"if(at_point, {shapes.FIRST_VERTEX.y}, 0D) AS place_y",
        "if(at_point, 0, request_id) AS own_place",
    )


def _join_zones_to_locations(
    zones: DataFrame, calls: DataFrame, grid: Grid
) -> DataFrame:
    """Join zones to each intersecting ``LOCATION_KEY``, testing each distinct location once."""
    return spatial_join(
        zones, calls.select(*LOCATION_KEY, "shape").distinct(), grid
    ).drop("edges_meet")
