"""Impute missing or unusable service call coordinates from the call's address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from digzone.functions import shapes
from digzone.functions.planar import Point
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.ranking import argmax_label
from digzone.operators.spatial_join import spatial_join
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.snapshots import PARTITION_COLUMN, SnapshotTable


@scoped
def repair_request_locations(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Repair calls whose geometry is invalid or in degrees using other calls at the same address.

    Each address is assigned the most frequent point among its calls and written to
    ``<output>/addresses``. Deduplicated ``kept`` and ``repaired`` calls are written to
    ``<output>/calls``, which a refresh can read in place of the source layer. ``unplaced`` calls
    are written unchanged to ``<output>/quarantine``. Returns each call's status, coordinates and
    number of intersecting buffers.
    """
    catalog = Catalog(spark, source, settings)
    output_dir = catalog.output_folder(output)
    raw_calls = catalog.table("work_requests")
    calls = materialize(
        raw_calls.dropDuplicates(["request_id"]).select("*", *_call_point_columns())
    )

    located_calls = calls.filter("x IS NOT NULL")
    addresses = catalog.output_table(f"{output_dir}/addresses").replace(
        _most_common_address_points(located_calls)
    )
    imputed_calls = materialize(
        lookup_join(calls.filter("x IS NULL").drop("x", "y"), addresses, ["address_id"])
    )
    calls_with_status = union_all(
        [
            located_calls.selectExpr("*", "'kept' AS status"),
            imputed_calls.selectExpr(
                "*", "if(x IS NULL, 'unplaced', 'repaired') AS status"
            ),
        ]
    )

    srid = catalog.settings.srid
    status = col("status")
    point_shape = shapes.make_shape(
        "point", lit(srid), shapes.single_path(Point.named())
    )
    shape = when(status == "kept", shapes.with_srid(srid)).when(
        status == "repaired", point_shape
    )
    output_calls = calls_with_status.withColumn(
        "shape", shape.otherwise(col("shape"))
    ).selectExpr(
        *raw_calls.columns,
        f"if(status = 'unplaced', 'quarantine', 'calls') AS {PARTITION_COLUMN}",
    )
    SnapshotTable.replace_split(
        output_calls, output_dir, col(PARTITION_COLUMN), ["calls", "quarantine"]
    )

    # Address points come from located calls, so this also covers every imputed point.
    points = materialize(
        located_calls.select("x", "y").distinct().withColumn("shape", point_shape)
    )
    buffer_counts = (
        spatial_join(views.buffer_shapes(catalog), points, catalog.grid)
        .groupBy("x", "y")
        .count()
    )
    return lookup_join(calls_with_status, buffer_counts, ["x", "y"]).selectExpr(
        "request_id",
        "status",
        "x",
        "y",
        "if(x IS NULL, NULL, coalesce(count, 0)) AS buffer_count",
    )


def _call_point_columns() -> list[Column]:
    """Return the first vertex's x and y, or nulls if the geometry is invalid or may be lon/lat."""
    vertex = shapes.FIRST_VERTEX
    is_usable = ~shapes.is_invalid_shape() & expr(
        f"abs({vertex.x}) > 180 OR abs({vertex.y}) > 90"
    )
    return [
        when(is_usable, expr(value)).alias(name)
        for name, value in vertex._asdict().items()
    ]


def _most_common_address_points(located_calls: DataFrame) -> DataFrame:
    point_counts = (
        located_calls.filter("address_id IS NOT NULL")
        .groupBy("address_id", "x", "y")
        .count()
    )
    most_common = argmax_label(col("count"), struct("x", "y")).alias("commonest")
    return (
        point_counts.groupBy("address_id")
        .agg(most_common)
        .select("address_id", "commonest.label.*")
    )
