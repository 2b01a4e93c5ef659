"""Publish the layers as GeoJSON (RFC 7946) for planners to view on a web map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    format_string,
    from_json,
    lit,
    struct,
    to_json,
    when,
)

from digzone.functions import planar, shapes
from digzone.functions.planar import Point, Segment
from digzone.functions.projection import PROJECTIONS, LambertConic
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.rings import OPEN_RINGS, compute_ring_nesting
from digzone.session import run_concurrently
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources.catalog import Catalog, Source
from digzone.sources.schemas import RELABELLED_TABLES, SPATIAL_TABLES, record_column
from digzone.sources.snapshots import PARTITION_COLUMN, SnapshotTable

FEATURE_KEY = ["layer", "feature_id"]
EXTENT_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
FAST_GZIP = {"zlib.compress.level": "BEST_SPEED"}


@scoped
def publish_web_map_layers(
    spark: SparkSession,
    source: Source,
    settings: Settings = EXTRACT_SETTINGS,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write every spatial table as newline-delimited GeoJSON in longitude and latitude.

    A table's features are written to ``<output>/<table>``, with its other columns as properties.
    Rows whose shape is invalid, uses another coordinate system, or has rings that GeoJSON does not
    allow are written unchanged, with their status, to ``<output>/<table>/quarantine``. Returns each
    feature's status, plus the extent and hole count of published features.

    GeoJSON is many times larger than the tables, so the files are gzipped, as web servers would
    send them. Set ``compression`` to "none" for uncompressed files.
    """
    if settings.srid not in PROJECTIONS:
        raise ValueError(f"No projection is known for SRID {settings.srid}")
    catalog = Catalog(spark, source, settings)
    catalog.check(SPATIAL_TABLES)
    folder = catalog.output_folder(output)
    layers = {n: _rows(catalog, n) for n in SPATIAL_TABLES}
    polygons = union_all(df.drop("stored") for df in layers.values()).filter(
        shapes.is_polygon()
    )
    ring_nesting = materialize(
        compute_ring_nesting(materialize(polygons.distinct()), catalog.grid)
    )
    status = (
        when(shapes.is_invalid_shape(), "void_shape")
        .when(~col("shape.srid").eqNullSafe(settings.srid), "foreign_srid")
        .when(expr("shape.kind = 'polygon' AND around IS NULL"), "bad_rings")
        .otherwise("published")
    )

    def add_status(df: DataFrame) -> DataFrame:
        """Add ring nesting and status. Only polygons are joined, so other shapes avoid a shuffle."""
        is_polygon = expr("shape.kind <=> 'polygon'")
        subsets = [
            df.filter(~is_polygon),
            lookup_join(df.filter(is_polygon), ring_nesting, FEATURE_KEY),
        ]
        return union_all(subsets).withColumn("status", status)

    def quarantine_invalid_rows(name: str) -> DataFrame:
        invalid_rows = add_status(layers[name]).filter("status != 'published'")
        record = col("stored").withField("status", col("status")).alias("stored")
        table = SnapshotTable(spark, f"{folder}/{name}/quarantine")
        return table.replace(invalid_rows.select(record).select("stored.*")).selectExpr(
            f"'{name}' AS layer", f"{record_column(name)} AS feature_id", "status"
        )

    properties = to_json(col("stored").dropFields("shape"), JSON_OPTIONS)
    features = union_all(df.withColumn("stored", properties) for df in layers.values())
    geojson = _to_geojson_features(
        add_status(features).filter("status = 'published'"), PROJECTIONS[settings.srid]
    )
    quarantined = run_concurrently(spark, quarantine_invalid_rows, SPATIAL_TABLES)
    tables = SnapshotTable.replace_split(
        geojson,
        folder,
        col(PARTITION_COLUMN),
        SPATIAL_TABLES,
        "text",
        compression=compression,
        **FAST_GZIP,
    )
    written = union_all(
        table.read().withColumn("layer", lit(name))
        for name, table in zip(SPATIAL_TABLES, tables)
    )
    return union_all([_summarize_features(written), *quarantined]).distinct()


def _rows(catalog: Catalog, name: str) -> DataFrame:
    """Return each row's key, its shape (relabelled if needed) and the original row as ``stored``."""
    relabelled_shape = shapes.with_srid(catalog.settings.srid)
    shape = relabelled_shape if name in RELABELLED_TABLES else col("shape")
    return catalog.whole_table(name).select(
        lit(name).alias("layer"),
        col(record_column(name)).alias("feature_id"),
        shape.alias("shape"),
        struct("*").alias("stored"),
    )


def _to_geojson_features(df: DataFrame, projection: LambertConic) -> DataFrame:
    """Serialize each row to GeoJSON in ``value``, with its layer in the partition column ``part``."""
    is_hole = "size(around[{}]) % 2 = 1".format
    closed_rings = f"transform({OPEN_RINGS}, ring -> array_append(ring, ring[0]))"
    is_clockwise = _is_clockwise("ring")
    paths = f"""CASE shape.kind
        WHEN 'point' THEN array({shapes.VERTICES})
        WHEN 'line' THEN transform(filter(shape.paths, path -> size(path) > 0),
            path -> if(size(path) = 1, concat(path, path), path))
        ELSE transform({closed_rings},
            (ring, number) -> if(({is_clockwise}) = ({is_hole("number")}), ring, reverse(ring))) END"""
    position = f"array({', '.join(projection.to_degrees(Point.named('vertex.')))})"
    lon_lat_paths = f"transform({paths}, path -> transform(path, vertex -> {position}))"

    is_direct_child = "array_except(around[hole], around[shell]) = array(shell)"
    polygons = f"""transform(filter(sequence(0, size(paths) - 1), shell -> NOT {is_hole("shell")}),
        shell -> concat(array(paths[shell]), filter(paths, (ring, hole) -> {is_direct_child})))"""
    geometry = (
        when(col("shape.kind") == "point", _to_geojson_geometry("Point", "paths[0]"))
        .when(col("shape.kind") == "line", _to_geojson_geometry("LineString", "paths"))
        .otherwise(_to_geojson_geometry("Polygon", polygons))
    )
    extent = [
        expr(f"array_{bound}(transform(flatten(paths), position -> position[{axis}]))")
        for bound in ("min", "max")
        for axis in (0, 1)
    ]
    feature_json = format_string(
        '{"type":"Feature","id":%d,"bbox":%s,"geometry":%s,"properties":%s}',
        "feature_id",
        to_json(array(*extent)),
        geometry,
        "stored",
    )
    return df.withColumn("paths", expr(lon_lat_paths)).select(
        feature_json.alias("value"), col("layer").alias(PARTITION_COLUMN)
    )


def _to_geojson_geometry(geometry_type: str, members: str) -> Column:
    """Serialize a geometry to GeoJSON, using the ``Multi`` type if it has several members."""
    single_json, multi_json = (
        f"to_json(named_struct('type', '{name}', 'coordinates', {coordinates}))"
        for name, coordinates in (
            (geometry_type, "members[0]"),
            (f"Multi{geometry_type}", "members"),
        )
    )
    geometry_json = f"if(size(members) = 1, {single_json}, {multi_json})"
    return expr(f"transform(array({members}), members -> {geometry_json})[0]")


def _is_clockwise(ring: str) -> str:
    """Build a SQL predicate that checks whether a closed ring has a negative signed area."""
    first, previous, current = (
        Point.named(f"{ring}[{index}].") for index in (0, "corner - 1", "corner")
    )
    cross_product = planar.side(Segment(*first, *previous), current)
    return f"aggregate(sequence(1, size({ring}) - 1), 0D, (area, corner) -> area + {cross_product}) < 0"


def _summarize_features(geojson: DataFrame) -> DataFrame:
    """Parse the written GeoJSON and return each feature's extent and hole count."""
    geometry_schema = "struct<type: string, coordinates: array<string>>"
    feature_schema = f"id bigint, bbox array<double>, geometry {geometry_schema}"
    coordinates = "feature.geometry.coordinates"
    hole_count = f"""CASE feature.geometry.type
        WHEN 'Polygon' THEN size({coordinates}) - 1
        WHEN 'MultiPolygon'
            THEN aggregate({coordinates}, 0, (holes, rings) -> holes + json_array_length(rings) - 1)
        ELSE 0 END"""
    return geojson.withColumn("feature", from_json("value", feature_schema)).selectExpr(
        "layer",
        "feature.id AS feature_id",
        "'published' AS status",
        *(
            f"feature.bbox[{index}] AS {name}"
            for index, name in enumerate(EXTENT_COLUMNS)
        ),
        f"{hole_count} AS hole_count",
    )
