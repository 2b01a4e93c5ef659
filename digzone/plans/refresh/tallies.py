"""The spatial stage of a refresh: zonal statistics of each layer per buffer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when

from digzone.functions import shapes
from digzone.functions.codes import code
from digzone.functions.times import SECOND, quarter_bounds, timestamp_literal
from digzone.operators.lineage import materialize
from digzone.operators.pairing import TiledLayer
from digzone.operators.zonal import (
    with_feature_count,
    compute_stored_zonal_stats,
    zonal_matches,
    compute_zonal_stats,
)
from digzone.session import run_concurrently
from digzone.settings import Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog
from digzone.sources.schemas import BUFFERS, EVENT_TABLES, SPATIAL_TABLES, record_column

LAYERS = tuple(name for name in SPATIAL_TABLES if name != BUFFERS)
# Measures that are aggregated with max in the zonal statistics.
MAX_AGG_COLUMNS = ["quick_rating"]


def tally(
    catalog: Catalog, layers: Iterable[str], buffers: DataFrame | None = None
) -> DataFrame:
    """Compute zonal statistics of the named layers, for all buffers or the given subset.

    If the catalog has a tile cache (``catalog.pieces``), only layers that changed since the last
    run are tiled and shuffled. Otherwise every layer goes through ``compute_zonal_stats``, with
    reads pruned to the area around the buffers where possible.
    """
    layers = list(layers)
    catalog.check([BUFFERS, *_get_source_tables(layers)])
    zones = _select_zones(catalog, buffers)
    if catalog.pieces is None:
        pruned_catalog = catalog.around(zones)
        features_by_layer = {name: features(pruned_catalog, name) for name in layers}
        return compute_zonal_stats(
            zones,
            "buffer_id",
            features_by_layer,
            EVENT_TABLES,
            catalog.grid,
            MAX_AGG_COLUMNS,
        )
    load_layer = partial(
        _get_or_build_pieces, catalog, catalog.fingerprints(_get_source_tables(layers))
    )
    tiled_layers = dict(
        zip(layers, run_concurrently(catalog.spark, load_layer, layers), strict=True)
    )
    tiled_buffers = catalog.cut_buffers
    if buffers is not None:
        buffer_ids = zones.select("buffer_id")
        tiled_buffers = tiled_buffers.transform(
            lambda df: df.join(buffer_ids, "buffer_id", "left_semi")
        )
    return compute_stored_zonal_stats(
        zones, "buffer_id", tiled_layers, catalog.grid, MAX_AGG_COLUMNS, tiled_buffers
    )


def has_pieces(catalog: Catalog, layer: str) -> bool:
    """Return whether the layer has up-to-date cached tiles that ``tally`` can reuse."""
    if catalog.pieces is None or not catalog.pieces.version(layer):
        return False
    fingerprints = catalog.fingerprints(_get_source_tables([layer]))
    return catalog.pieces.has_layer(
        layer, _get_cache_version(catalog, fingerprints, layer)
    )


def match_buffers_to_features(
    catalog: Catalog, layers: Mapping[str, DataFrame]
) -> DataFrame:
    """Run ``zonal_matches`` for all buffers against the given ``features`` DataFrames."""
    return zonal_matches(
        _select_zones(catalog, None), layers, EVENT_TABLES, catalog.grid
    )


def features(catalog: Catalog, layer: str) -> DataFrame:
    """Return the layer's rows that a refresh uses, with only the columns the summaries need."""
    dated = _dated_features(catalog, layer, catalog.settings.call_cutoff)
    return _apply_cutoff(dated, layer, catalog.settings, weight=lit(1).cast("bigint"))


def _select_zones(catalog: Catalog, buffers: DataFrame | None) -> DataFrame:
    buffers = catalog.layer(BUFFERS) if buffers is None else buffers
    return buffers.selectExpr("buffer_id", "project_id", "shape")


def _get_source_tables(layers: list[str]) -> list[str]:
    return layers + ["project_registry"] * ("project_boundaries" in layers)


def _get_or_build_pieces(
    catalog: Catalog, fingerprints: Mapping[str, str], layer: str
) -> TiledLayer:
    """Load a layer's ``features`` from the tile cache, rebuilding the tiles if they are stale.

    Events are pre-aggregated by location, except those dated within ``_get_unaggregated_period``,
    so the cached tiles are valid for every run whose cutoff falls in that period.
    """
    settings = catalog.settings
    version = _get_cache_version(catalog, fingerprints, layer)
    start, end = _get_unaggregated_period(catalog, layer)

    def build_features() -> DataFrame:
        dated = _dated_features(catalog, layer, start)
        date = col("date")
        if layer in EVENT_TABLES:
            clamped_date = least(
                greatest(date, timestamp_literal(start - SECOND)),
                timestamp_literal(end),
            )
            dated = dated.withColumn("date", clamped_date)
        counted = with_feature_count(dated, layer in EVENT_TABLES, MAX_AGG_COLUMNS)
        is_shuffled = layer in EVENT_TABLES or layer == "project_boundaries"
        return (
            counted if dated.inputFiles() and not is_shuffled else materialize(counted)
        )

    tiled_layer = catalog.pieces.layer(layer, version, build_features)
    return tiled_layer.transform(
        partial(_apply_cutoff, layer=layer, settings=settings, weight=col("features"))
    )


def _get_cache_version(
    catalog: Catalog, fingerprints: Mapping[str, str], layer: str
) -> dict:
    version = {name: fingerprints.get(name) for name in _get_source_tables([layer])}
    period = layer in EVENT_TABLES and [
        bound.isoformat() for bound in _get_unaggregated_period(catalog, layer)
    ]
    return version | {"srid": catalog.settings.srid, "period": period}


def _get_unaggregated_period(catalog: Catalog, layer: str) -> tuple[datetime, datetime]:
    """Return the cached period if it contains the cutoff, else the cutoff's quarter and the next.

    This keeps cached tiles usable for at least three months, even if built late in a quarter.
    """
    cutoff = _get_cutoff(layer, catalog.settings)
    if cached_period := catalog.pieces.version(layer).get("period"):
        start, end = map(datetime.fromisoformat, cached_period)
        if start <= cutoff < end:
            return start, end
    start, next_quarter_start = quarter_bounds(cutoff)
    return start, quarter_bounds(next_quarter_start)[1]


def _get_cutoff(layer: str, settings: Settings) -> datetime:
    return (
        settings.call_cutoff if layer == "work_requests" else settings.inspection_cutoff
    )


def _dated_features(catalog: Catalog, layer: str, calls_after: datetime) -> DataFrame:
    """Select a layer's feature columns, keeping the ``date`` column for events."""
    if layer == "project_boundaries":
        df = views.capital_boundaries(catalog)
    elif layer == "work_requests":
        df = catalog.calls_after(calls_after)
    else:
        df = catalog.layer(layer)
    return df.select(
        col(record_column(layer)).alias("feature_id"), "shape", *_detail_columns(layer)
    )


def _apply_cutoff(
    dated: DataFrame, layer: str, settings: Settings, weight: Column
) -> DataFrame:
    """Filter to recent calls, and count outdated or undated inspections as ``stale``."""
    if layer not in EVENT_TABLES:
        return dated
    date = col("date")
    cutoff = timestamp_literal(_get_cutoff(layer, settings))
    if layer == "work_requests":
        return dated.filter(date > cutoff).drop("date")
    return dated.withColumn("stale", when(date >= cutoff, 0).otherwise(weight)).drop(
        "date"
    )


def _detail_columns(layer: str) -> list[Column | str]:
    match layer:
        case "sani_lines":
            return [
                *_pipe_detail_columns(),
                _category_if("line_type", views.FORCE_MAIN),
            ]
        case "storm_lines":
            return _pipe_detail_columns()
        case "sani_structures":
            return [_category_if("structure_type", views.PUMP_STATION)]
        case "sani_inspections":
            observation_columns = [
                "ini_observation_count",
                "structural_observation_count",
            ]
            return [*_inspection_detail_columns(), *observation_columns]
        case "storm_inspections":
            return _inspection_detail_columns()
        case "project_boundaries":
            return ["registry_rows"]
        case "work_requests":
            return [
                code("line_of_business").alias("category"),
                col("request_date").alias("date"),
            ]
        case "priority_lines":
            return [code("priority").alias("category")]
    return []


def _category_if(column: str, value: str) -> Column:
    """Return ``value`` as the category where the column's code matches it, otherwise null."""
    return when(code(column) == value, value).alias("category")


def _pipe_detail_columns() -> list[Column]:
    return [
        code("maintenance").alias("maintenance"),
        code("material").alias("material"),
        shapes.length().alias("length_ft"),
    ]


def _inspection_detail_columns() -> list[Column | str]:
    return ["quick_rating", col("inspection_date").alias("date")]
