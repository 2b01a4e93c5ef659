"""Repair the structure ids of pipes using the pipes' geometry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, expr, lit, when

from digzone.functions import planar, shapes
from digzone.functions.planar import Point
from digzone.operators.keyed import Update, apply_updates, lookup_join
from digzone.operators.lineage import materialize, scoped
from digzone.operators.spatial_join import nearest_join, sites
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import NETWORKS, PIPE_KEY, STRUCTURE_KEY

PIPE_END_KEY = [*PIPE_KEY, "flows_in"]


@scoped
def repair_pipe_connectivity(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    within_ft: float = 10.0,
) -> DataFrame:
    """Repair missing, unknown and swapped structure ids so network traces can follow the pipes.

    A structure matches a pipe end if it lies within ``within_ft``. Two ids that each match only the
    opposite end are swapped, and a null or unknown id is replaced with that of the nearest matching
    structure. A known id is kept regardless of distance. Writes the repaired layers to
    ``<output>/sani_lines`` and ``<output>/storm_lines``, and every changed id to
    ``<output>/changes``. Returns each pipe's ids and its counts of filled and unresolved ends.
    """
    catalog = Catalog(spark, source, settings)
    folder = catalog.output_folder(output)
    structures = views.union_networks(catalog, "structures").select(
        *STRUCTURE_KEY, "shape"
    )
    pipe_ends = materialize(_classify_pipe_ends(catalog, structures, within_ft))

    end_shape = shapes.make_shape(
        "point", col("srid"), shapes.single_path(Point.named("own."))
    )
    structure_sites = sites(
        structures, "structure_id", by=["network"], key="nearest_id"
    )
    nearest_structures = nearest_join(
        materialize(structure_sites.withColumnRenamed("network", "its_network")),
        pipe_ends.filter("NOT is_known AND srid IS NOT NULL").select(
            *PIPE_END_KEY, end_shape.alias("shape")
        ),
        within_ft,
        catalog.grid,
        where="network = its_network",
    )
    pipe_ends = pipe_ends.join(nearest_structures, PIPE_END_KEY, "left")
    is_swapped = bool_and("fits_only_opposite")

    def get_end_value(flows_in: bool, expression: str) -> Column:
        return F.max(when(col("flows_in") == flows_in, expr(expression)))

    id_columns = {}
    for name, flows_in in (("upstream", False), ("downstream", True)):
        repaired_id = get_end_value(flows_in, "coalesce(nearest_id, structure_id)")
        opposite_id = get_end_value(not flows_in, "structure_id")
        id_columns[f"{name}_structure_id"] = when(is_swapped, opposite_id).otherwise(
            repaired_id
        )
        id_columns[f"old_{name}"] = get_end_value(flows_in, "structure_id")
    pipes = materialize(
        pipe_ends.groupBy(PIPE_KEY).agg(
            *(column.alias(name) for name, column in id_columns.items()),
            is_swapped.alias("swapped"),
            expr("int(count(nearest_id)) AS filled_ends"),
            expr("int(count_if(NOT is_known AND nearest_id IS NULL)) AS open_ends"),
        )
    )

    def publish_network(network: str) -> None:
        table = f"{network}_lines"
        network_pipes = pipes.filter(col("network") == network)
        update = Update(
            network_pipes.select(
                "line_id", "upstream_structure_id", "downstream_structure_id"
            )
        )
        repaired_lines = apply_updates(
            catalog.table_to_update(table), "line_id", update
        )
        catalog.publish(table, repaired_lines, f"{folder}/{table}")

    run_concurrently(spark, publish_network, NETWORKS)
    changes = pipes.selectExpr(
        *PIPE_KEY,
        """stack(2, 'upstream', old_upstream, upstream_structure_id,
            'downstream', old_downstream, downstream_structure_id) AS (pipe_end, old_id, new_id)""",
    )
    catalog.output_table(f"{folder}/changes").replace(
        changes.filter("NOT old_id <=> new_id")
    )
    return pipes.drop("old_upstream", "old_downstream")


def _classify_pipe_ends(
    catalog: Catalog, structures: DataFrame, within_ft: float
) -> DataFrame:
    """Return each pipe end with its ``own`` vertex and flags for the structure it references.

    The flags indicate whether the structure exists and whether it matches only the opposite end.
    """
    first_vertex, last_vertex = (
        f"struct({', '.join(planar.as_columns(vertex))})"
        for vertex in (shapes.FIRST_VERTEX, shapes.LAST_VERTEX)
    )
    usable_srid = when(~shapes.is_invalid_shape(), col("shape.srid"))
    pipe_ends = views.pipe_ends(catalog).select(
        *PIPE_END_KEY,
        "structure_id",
        usable_srid.alias("srid"),
        expr(f"if(flows_in, {last_vertex}, {first_vertex}) AS own"),
        expr(f"if(flows_in, {first_vertex}, {last_vertex}) AS opposite"),
    )
    matches_own, matches_opposite = (
        F.round(
            shapes.distance_from(Point.named(f"{end}.")), planar.COMPARISON_DECIMALS
        )
        <= within_ft
        for end in ("own", "opposite")
    )
    matches_only_opposite = when(
        usable_srid == col("srid"), matches_opposite & ~matches_own
    ).otherwise(False)
    return lookup_join(
        pipe_ends, structures.withColumn("is_known", lit(True)), STRUCTURE_KEY
    ).select(
        *PIPE_END_KEY,
        "structure_id",
        "srid",
        "own",
        col("is_known").isNotNull().alias("is_known"),
        matches_only_opposite.alias("fits_only_opposite"),
    )
