"""Prepare and write the staged layers for a refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, when

from digzone.functions import shapes
from digzone.functions.planar import as_columns
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import scoped
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.boxes import BOX, WRITE_OPTIONS, sort_spatially
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import RELABELLED_TABLES, SPATIAL_TABLES
from digzone.sources.snapshots import PARTITION_COLUMN, SnapshotTable


@scoped
def stage_spatial_layers(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Relabel SRIDs and validate the ten spatial tables, quarantining rows a refresh would miss.

    Writes each table's valid rows to ``<output>/<table>/ok`` and the rest, with their status, to
    ``<output>/<table>/quarantine``. Rows are sorted spatially and stored with their bounding boxes,
    so a job on a few buffers reads only the Parquet pages near them. Returns the counts and extent
    of the written rows, by table and status.
    """
    catalog = Catalog(spark, source, settings)
    catalog.check(SPATIAL_TABLES)
    folder = catalog.output_folder(output)

    def stage_layer(name: str) -> DataFrame:
        destination = expr("if(status = 'ok', 'ok', 'quarantine')")
        df = sort_spatially(
            _with_status(catalog, name).withColumn(PARTITION_COLUMN, destination),
            PARTITION_COLUMN,
        )
        tables = SnapshotTable.replace_split(
            df,
            f"{folder}/{name}",
            col(PARTITION_COLUMN),
            ["ok", "quarantine"],
            **WRITE_OPTIONS,
        )
        written = union_all(table.read() for table in tables)
        return written.selectExpr(
            f"'{name}' AS layer", "status", "was_relabelled", *BOX
        )

    return (
        union_all(run_concurrently(spark, stage_layer, SPATIAL_TABLES))
        .groupBy("layer", "status")
        .agg(
            count("*").alias("row_count"),
            count_if("was_relabelled").alias("relabelled_count"),
            *map(expr, as_columns(BOX.merged())),
        )
    )


def _with_status(catalog: Catalog, name: str) -> DataFrame:
    has_srid_mismatch = col("shape").isNotNull() & ~col("shape.srid").eqNullSafe(
        catalog.settings.srid
    )
    df = catalog.table(name).withColumn(
        "was_relabelled", has_srid_mismatch & (name in RELABELLED_TABLES)
    )
    status = (
        when(col("shape").isNull(), "null_shape")
        .when(shapes.is_invalid_shape(), "void_shape")
        .when(has_srid_mismatch, "foreign_srid")
        .otherwise("ok")
    )
    return (catalog.relabel(df) if name in RELABELLED_TABLES else df).withColumn(
        "status", status
    )


@scoped
def stage_capital_boundaries(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Write capital project boundaries with relabelled SRIDs, once per matching registry row.

    The registry may be a table in a remote database; see ``Locations``.
    """
    catalog = Catalog(spark, source, settings)
    boundaries = catalog.layer("project_boundaries")
    capital_registry = views.capital_registry(catalog)
    layer = lookup_join(
        boundaries, capital_registry, ["universal_project_id"], "inner"
    ).select(boundaries.columns)
    written = catalog.output_table(output).replace(layer)
    vertex_count = shapes.vertex_count().alias("vertex_count")
    return written.select(
        "boundary_id", "universal_project_id", "shape.srid", vertex_count
    )
