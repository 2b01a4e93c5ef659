"""Graph analysis of the pipe networks: connectivity and flow tracing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    when,
)

from digzone.functions import shapes
from digzone.operators.closures import closure_impact
from digzone.operators.components import connected_components
from digzone.operators.drainage import upstream_totals
from digzone.operators.flow_order import compute_flow_stages
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.routes import find_shortest_routes
from digzone.operators.spatial_join import spatial_join
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import NETWORKS, PIPE_KEY, PROJECT_KEY


@scoped
def pipe_network_components(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Find each network's connected components, identified by their minimum pipe ID."""
    edges = views.union_networks(Catalog(spark, source, settings), "lines").select(
        *PIPE_KEY,
        _graph_id(),
        coalesce("upstream_structure_id", "downstream_structure_id").alias("a"),
        coalesce("downstream_structure_id", "upstream_structure_id").alias("b"),
    )
    components = connected_components(edges.filter("a IS NOT NULL")).withColumnRenamed(
        "node", "a"
    )
    members = materialize(
        lookup_join(edges, components, ["graph", "a"]).select(*PIPE_KEY, "component")
    )
    component_stats = members.groupBy("network", "component").agg(
        F.min("line_id").alias("least"), count("*").alias("pipes")
    )
    return lookup_join(members, component_stats, ["network", "component"]).selectExpr(
        *PIPE_KEY,
        "coalesce(least, line_id) AS component_id",
        "coalesce(pipes, 1) AS component_pipes",
    )


@scoped
def downstream_distance_to_plant(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Each sanitary structure's flow distance to a treatment plant; null if it is cut off."""
    catalog = Catalog(spark, source, settings)
    structures = catalog.table("sani_structures").withColumnRenamed(
        "structure_id", "node"
    )
    plants = views.sanitary_structures(catalog, views.TREATMENT_PLANT).toDF(
        "node", "shape"
    )
    routes = find_shortest_routes(
        _sanitary_flows(catalog).withColumnRenamed("length", "cost"), plants
    )
    return structures.join(routes, "node", "left").selectExpr(
        "node AS structure_id",
        "cost AS distance_ft",
        "hops AS pipe_hops",
        "target AS plant_id",
    )


@scoped
def project_upstream_pipes(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Compute the count and total length of sanitary pipes that drain through each project."""
    catalog = Catalog(spark, source, settings)
    flows = _sanitary_flows(catalog)
    project_pipes = materialize(views.join_projects_to_features(catalog, flows))
    upstream = upstream_totals(flows, project_pipes, PROJECT_KEY)
    return (
        views.projects(catalog)
        .join(
            project_pipes.groupBy(PROJECT_KEY).agg(count("*").alias("touched_pipes")),
            PROJECT_KEY,
            "left",
        )
        .join(upstream, PROJECT_KEY, "left")
        .selectExpr(
            *PROJECT_KEY,
            "touched_pipes",
            "pipes AS upstream_pipes",
            "length AS upstream_ft",
        )
        .fillna(0)
    )


@scoped
def pump_station_catchments(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Measure each pump station's upstream sanitary network, which backs up during an outage."""
    catalog = Catalog(spark, source, settings)
    stations = views.sanitary_structures(catalog, views.PUMP_STATION)
    # Model each station as a virtual outgoing pipe, which has the same upstream network.
    outlets = stations.selectExpr(
        "structure_id", "structure_id AS node", "bigint(NULL) AS next", "0D AS length"
    )
    upstream = upstream_totals(_sanitary_flows(catalog), outlets, ["structure_id"])
    return (
        stations.join(upstream, "structure_id", "left")
        .selectExpr("structure_id", "pipes AS upstream_pipes", "length AS upstream_ft")
        .fillna(0)
    )


@scoped
def pipe_flow_order(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Order each network's pipes topologically, from upstream to downstream, and detect cycles.

    Mutually reachable pipes form a loop, identified by its minimum pipe ID, and share one
    ``flow_stage``. Each stage is one more than the maximum stage of its external predecessors.
    """
    pipes = _pipe_links(Catalog(spark, source, settings))
    return compute_flow_stages(pipes).select(*PIPE_KEY, "loop_id", "flow_stage")


@scoped
def pipe_closure_impact(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """For each pipe, count the structures its closure disconnects from all plants and outfalls.

    A closure that disconnects any structure requires bypass pumping. A structure stays connected
    if there is a parallel pipe, an alternate path or a path to another outlet.
    """
    catalog = Catalog(spark, source, settings)
    is_outlet = lit(False)
    for network, outlet_type in views.OUTLETS.items():
        is_outlet |= (col("network") == network) & views.has_code(
            "structure_type", outlet_type
        )
    structures = views.union_networks(catalog, "structures").select(
        _node_key("structure_id").alias("node"),
        expr("1L AS weight"),
        is_outlet.alias("is_outlet"),
    )
    return closure_impact(_pipe_links(catalog), structures).selectExpr(
        *PIPE_KEY, "reaches_outlet", "cut_off AS cut_off_structures"
    )


@scoped
def pipe_constrictions(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Find structures whose widest outgoing pipe is narrower than their widest incoming pipe.

    These locations back up first, so they are worth upsizing during a project's excavation.
    ``buffer_count`` is the number of buffers that intersect the structure.
    """
    catalog = Catalog(spark, source, settings)
    join_keys = views.STRUCTURE_KEY
    diameters = (
        views.pipe_ends(catalog)
        .groupBy(join_keys)
        .agg(
            expr("max(diameter_in) FILTER (WHERE flows_in) AS widest_in"),
            expr("max(diameter_in) FILTER (WHERE NOT flows_in) AS widest_out"),
        )
        .filter("widest_out < widest_in")
    )
    constrictions = materialize(
        views.union_networks(catalog, "structures").join(diameters, join_keys)
    )
    matches = spatial_join(
        views.buffer_shapes(catalog),
        constrictions.select(*join_keys, "shape"),
        catalog.grid,
    )
    return constrictions.join(
        matches.groupBy(join_keys).count(), join_keys, "left"
    ).selectExpr(*diameters.columns, "coalesce(count, 0) AS buffer_count")


def _graph_id() -> Column:
    """Return the numeric graph ID of a row's network."""
    return (
        array_position(lit(list(NETWORKS)), col("network")).cast("int").alias("graph")
    )


def _node_key(id_col: str) -> Column:
    """Build a composite key of network and structure ID, since IDs overlap across networks."""
    return when(col(id_col).isNotNull(), struct(_graph_id(), col(id_col).alias("id")))


def _pipe_links(catalog: Catalog) -> DataFrame:
    return views.union_networks(catalog, "lines").select(
        *PIPE_KEY,
        _node_key("upstream_structure_id").alias("node"),
        _node_key("downstream_structure_id").alias("next"),
    )


def _sanitary_flows(catalog: Catalog) -> DataFrame:
    return catalog.layer("sani_lines").select(
        "line_id",
        col("upstream_structure_id").alias("node"),
        col("downstream_structure_id").alias("next"),
        coalesce(shapes.length(), lit(0.0)).alias("length"),
        "shape",
    )
