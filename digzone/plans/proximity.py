"""Proximity queries: distance joins, nearest-neighbor searches and endpoint matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from digzone.functions.codes import code
from digzone.operators.lineage import materialize, scoped
from digzone.operators.matching import match_by_endpoints
from digzone.operators.nearest import nearest
from digzone.operators.spatial_join import distance_join, nearest_join, sites
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PIPE_KEY


@scoped
def pipes_near_buffers(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    within_ft: float = 50.0,
) -> DataFrame:
    """Find pipes near but not intersecting a buffer, which construction could still damage."""
    catalog = Catalog(spark, source, settings)
    nearby_pairs = distance_join(
        views.buffer_shapes(catalog),
        views.pipe_shapes(catalog),
        within_ft,
        catalog.grid,
    )
    return nearby_pairs.filter("NOT meets").selectExpr(
        "buffer_id", *PIPE_KEY, "distance AS distance_ft"
    )


@scoped
def nearest_pipe_per_request(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    within_ft: float = 200.0,
) -> DataFrame:
    """Match each work request to the nearest pipe in its network, or in either if unspecified."""
    catalog = Catalog(spark, source, settings)
    target_network = lit("any")
    for network, business_line in views.BUSINESS_LINES.items():
        target_network = when(
            code("line_of_business") == business_line, network
        ).otherwise(target_network)
    requests = catalog.layer("work_requests").select(
        "request_id", target_network.alias("wanted"), "shape"
    )
    pipes = materialize(
        sites(views.pipe_shapes(catalog), "line_id", by=["network"], key="line_id")
    )
    matches = nearest_join(
        pipes, requests, within_ft, catalog.grid, "wanted IN ('any', network)"
    )
    return matches.selectExpr("request_id", *PIPE_KEY, "distance AS distance_ft")


@scoped
def nearest_pump_stations(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    count: int = 3,
) -> DataFrame:
    """Find each buffer's nearest sanitary pump stations, at any distance, for bypass planning."""
    catalog = Catalog(spark, source, settings)
    stations = views.sanitary_structures(catalog, views.PUMP_STATION)
    matches = nearest(views.buffer_shapes(catalog), stations, count, catalog.grid)
    return matches.selectExpr(
        "buffer_id", "rank AS nearness_rank", "structure_id", "distance AS distance_ft"
    )


@scoped
def match_conduits_to_pipes(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    within_ft: float = 10.0,
) -> DataFrame:
    """Match priority conduits to sanitary pipes by endpoints, since conduits have no pipe ID."""
    catalog = Catalog(spark, source, settings)
    conduits = catalog.layer("priority_lines")
    matches = match_by_endpoints(
        conduits, "conduit_id", catalog.layer("sani_lines"), "line_id", within_ft
    )
    return conduits.join(matches, "conduit_id", "left").selectExpr(
        "conduit_id",
        "coalesce(candidates, 0) AS candidate_count",
        "line_id",
        "offset AS offset_ft",
    )
