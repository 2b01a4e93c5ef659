"""Data quality checks for source table issues that silently corrupt refresh results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from digzone.functions import planar, shapes
from digzone.functions.codes import code
from digzone.functions.planar import Point
from digzone.operators.grid import CELL_COLUMNS, split_groups_by_scale
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.pairing import join_cells
from digzone.operators.spatial_join import LEFT, RIGHT, compute_pair_distances
from digzone.operators.zonal import compute_zonal_stats
from digzone.plans.inventory import ASSET_TABLES
from digzone.plans.refresh.columns import LISTED_COLUMNS, project_list_name
from digzone.plans.refresh.tallies import LAYERS
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import EVENT_TABLES, SPATIAL_TABLES, record_column
from digzone.sources.views import PIPE_KEY


@scoped
def srid_mismatch_losses(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Count features per buffer and layer that are missed only due to a wrong or missing SRID."""
    catalog = Catalog(spark, source, settings)
    catalog.check(SPATIAL_TABLES)

    def read_with_srid_override(
        table: str, id_alias: str, srid_alias: str
    ) -> DataFrame:
        columns = [
            f"{record_column(table)} AS {id_alias}",
            f"string(shape.srid) AS {srid_alias}",
            "shape",
        ]
        return catalog.relabel(catalog.layer(table).selectExpr(*columns))

    buffers = read_with_srid_override("project_buffers", "buffer_id", "buffer_srid")
    layers = {
        layer: read_with_srid_override(layer, "feature_id", "feature_srid")
        for layer in LAYERS
    }
    return (
        compute_zonal_stats(buffers, "buffer_id", layers, EVENT_TABLES, catalog.grid)
        .groupBy("buffer_id", "layer")
        .agg(
            expr("sum(if(buffer_srid = feature_srid, features, 0)) AS matched_count"),
            expr("sum(if(buffer_srid = feature_srid, 0, features)) AS missed_count"),
        )
        .filter("missed_count > 0")
    )


@scoped
def project_key_audit(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Reconcile the buffers with the two project lists.

    Flags list entries without a buffer, buffers without an entry, entries with conflicting rows,
    and ids that the refresh aggregates together with buffers of another project type.
    """
    catalog = Catalog(spark, source, settings)
    key_cols = ["list_name", "project_id"]
    buffers = (
        catalog.table("project_buffers")
        .filter("project_id IS NOT NULL")
        .select(
            project_list_name(settings).alias("list_name"),
            "project_id",
            lit(1).alias("buffers"),
        )
    )
    entry_versions = union_all(
        catalog.table("project_lists")
        .filter(views.has_code("list_name", name) & col("project_id").isNotNull())
        .groupBy(
            code("list_name").alias("list_name"), "project_id", *column_map.values()
        )
        .agg(count("*").alias("list_rows"))
        .select(*key_cols, "list_rows")
        for name, column_map in LISTED_COLUMNS.items()
    )
    return (
        union_all([buffers, entry_versions])
        .groupBy(key_cols)
        .agg(
            count("buffers").alias("buffer_count"),
            coalesce(F.sum("list_rows"), lit(0)).alias("list_row_count"),
            count("list_rows").alias("versions"),
        )
        .selectExpr(
            "* EXCEPT (versions)",
            """CASE WHEN buffer_count = 0 THEN 'no_buffer' WHEN list_row_count = 0 THEN 'not_listed'
                WHEN versions > 1 THEN 'conflict' ELSE 'ok' END AS status""",
            "sum(buffer_count) OVER (PARTITION BY project_id) > buffer_count AS id_shared",
        )
        .filter("list_name IS NOT NULL")
    )


@scoped
def polygon_validity_report(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Check buffers and boundaries for unclosed rings, degenerate rings and self-intersections."""
    catalog = Catalog(spark, source, settings)
    key_cols = ["layer", "feature_id"]
    tables = [
        _read_keyed_shapes(catalog, table)
        for table in ("project_buffers", "project_boundaries")
    ]
    polygons = union_all(tables).filter(shapes.is_polygon())

    edges_cross = expr(planar.segments_cross(LEFT, RIGHT)).alias("edges_cross")
    segments_by_scale = (
        grid.pieces(subset)
        for subset, grid in split_groups_by_scale(polygons, key_cols, catalog.grid)
    )
    self_intersections = (
        union_all(
            join_cells(segments, segments, [*key_cols, *CELL_COLUMNS]).select(
                *key_cols, edges_cross
            )
            for segments in segments_by_scale
        )
        .filter("edges_cross")
        .groupBy(key_cols)
        .agg(count("*").alias("crossings"))
    )
    rings = polygons.withColumn(
        "rings", expr("filter(shape.paths, ring -> size(ring) > 0)")
    )
    ring_stats = rings.selectExpr(
        *key_cols,
        "size(rings) AS ring_count",
        "size(flatten(rings)) AS vertex_count",
        "size(filter(rings, ring -> ring[0] != element_at(ring, -1))) AS unclosed_rings",
        # A short ring has fewer than three distinct vertices, so removing two leaves it empty.
        """size(filter(transform(rings, ring -> array_remove(ring, ring[0])),
            rest -> size(rest) = 0 OR size(array_remove(rest, rest[0])) = 0)) AS short_rings""",
    )
    return ring_stats.join(self_intersections, key_cols, "left").selectExpr(
        *ring_stats.columns, "crossings IS NOT NULL AS edges_cross"
    )


@scoped
def pipe_end_topology_check(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    tolerance_ft: float = 1.0,
) -> DataFrame:
    """Return pipe ends whose structure is missing, unknown, not comparable or too far away."""
    catalog = Catalog(spark, source, settings)
    join_key = views.STRUCTURE_KEY
    usable_srid = when(~shapes.is_invalid_shape(), col("shape.srid"))
    endpoint = Point(
        *(
            f"if(flows_in, {last}, {first})"
            for last, first in zip(shapes.LAST_VERTEX, shapes.FIRST_VERTEX)
        )
    )
    pipe_ends = views.pipe_ends(catalog).select(
        *join_key,
        "line_id",
        expr("if(flows_in, 'downstream', 'upstream') AS pipe_end"),
        usable_srid.alias("pipe_srid"),
        *map(expr, planar.as_columns(endpoint)),
    )
    structures = views.union_networks(catalog, "structures").select(
        *join_key,
        "shape",
        usable_srid.alias("structure_srid"),
        lit(True).alias("is_known"),
    )
    distance = when(
        col("pipe_srid") == col("structure_srid"), shapes.distance_from(Point.named())
    )
    problem = (
        when(col("structure_id").isNull(), "no_reference")
        .when(col("is_known").isNull(), "unknown_structure")
        .when(col("gap_ft").isNull(), "not_comparable")
        .otherwise("gap")
    )
    return (
        lookup_join(pipe_ends, structures, join_key)
        .withColumn("gap_ft", distance)
        .filter(coalesce(col("gap_ft") > tolerance_ft, lit(True)))
        .select(
            *PIPE_KEY, "pipe_end", "structure_id", problem.alias("problem"), "gap_ft"
        )
    )


@scoped
def duplicate_assets(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Return pipes and structures that duplicate another id's geometry and inflate the counts.

    Duplicates have the same kind, SRID and vertices, in forward or reverse order.
    ``original_id`` is the lowest id with that geometry.
    """
    catalog = Catalog(spark, source, settings)
    dedup_key = ["layer", "drawing"]
    canonical_paths = (
        "least(shape.paths, reverse(transform(shape.paths, path -> reverse(path))))"
    )
    assets = (
        union_all(_read_keyed_shapes(catalog, table) for table in ASSET_TABLES.values())
        .filter(shapes.is_georeferenced())
        .withColumn(
            "drawing",
            expr(f"struct(shape.kind, shape.srid, {canonical_paths} AS paths)"),
        )
    )
    duplicate_groups = (
        assets.groupBy(dedup_key)
        .agg(F.min("feature_id").alias("original_id"), count("*").alias("drawings"))
        .filter("drawings > 1")
    )
    duplicates = lookup_join(assets, duplicate_groups, dedup_key, "inner").filter(
        "feature_id != original_id"
    )
    return duplicates.select("layer", "feature_id", "original_id", "drawings")


@scoped
def misplaced_inspections(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    tolerance_ft: float = 10.0,
) -> DataFrame:
    """Return inspections that are not located on the pipe they reference.

    The refresh locates an inspection by geometry while the detail reports use its pipe id, so they
    disagree on these rows. ``problem`` is the first match among ``no_pipe``, ``unknown_pipe``,
    ``not_comparable`` (invalid geometry or SRID mismatch) and ``apart``.
    """
    catalog = Catalog(spark, source, settings)
    inspections = materialize(
        views.union_networks(catalog, "inspections")
        .select(*PIPE_KEY, "inspection_id", "shape")
        .distinct()
    )
    pipes = views.pipe_shapes(catalog)
    keyed_inspections = inspections.select(
        *PIPE_KEY, struct("network", "inspection_id").alias("inspection"), "shape"
    )
    distances = compute_pair_distances(
        keyed_inspections.drop("shape"),
        pipes,
        keyed_inspections.select("inspection", "shape"),
    )
    problem = (
        when(col("line_id").isNull(), "no_pipe")
        .when(col("is_known").isNull(), "unknown_pipe")
        .when(col("distance").isNull(), "not_comparable")
        .when(expr(planar.round_for_comparison("distance")) > tolerance_ft, "apart")
    )
    return (
        lookup_join(
            keyed_inspections,
            pipes.select(*PIPE_KEY, lit(True).alias("is_known")),
            PIPE_KEY,
        )
        .join(distances.select("inspection", "distance"), "inspection", "left")
        .select(
            "inspection.*",
            "line_id",
            problem.alias("problem"),
            col("distance").alias("distance_ft"),
        )
        .filter("problem IS NOT NULL")
    )


def _read_keyed_shapes(catalog: Catalog, table: str) -> DataFrame:
    """Read a table's raw geometries, keyed by ``layer`` name and ``feature_id``."""
    feature_id = col(record_column(table)).alias("feature_id")
    return catalog.table(table).select(lit(table).alias("layer"), feature_id, "shape")
