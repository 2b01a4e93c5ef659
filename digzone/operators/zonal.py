"""Computes zonal statistics for any number of layers in a single spatial join."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StructType

from digzone.operators.grid import Grid, attributes
from digzone.operators.keyed import union_all
from digzone.operators.pairing import TiledLayer
from digzone.operators.spatial_join import sites, spatial_join


def compute_zonal_stats(
    zones: DataFrame,
    key: str,
    layers: Mapping[str, DataFrame],
    layers_with_duplicates: Collection[str] = (),
    grid: Grid = Grid(),
    max_cols: Collection[str] = (),
) -> DataFrame:
    """Aggregate the features that intersect each zone into one row per zone, layer and category.

    Each layer has ``feature_id`` and ``shape``. Its other numeric columns are measures to sum, and
    those named in ``max_cols`` are measures to take the maximum of; the rest are categories to
    group by. Layers named in ``layers_with_duplicates`` are pre-aggregated by shape, with every
    duplicate row counted. In the other layers, ``feature_id`` must be unique.

    The result has the attributes of ``zones``, the ``layer`` name, the categories, the measures and
    the ``features`` count. A zone with no matches in a layer gets one row for that layer, with null
    categories and maxima, and totals of 0.
    """
    pairs = spatial_join(
        zones.select(key, "shape"),
        _union_layers(layers, layers_with_duplicates, max_cols),
        grid,
    )
    return _aggregate_by_zone(zones, key, pairs, list(layers), max_cols)


def zonal_matches(
    zones: DataFrame,
    layers: Mapping[str, DataFrame],
    layers_with_duplicates: Collection[str] = (),
    grid: Grid = Grid(),
) -> DataFrame:
    """Return rows that sum to ``compute_zonal_stats``, saving a shuffle in jobs that only sum them.

    Each zone has one row per intersecting feature, and always one placeholder row per layer.
    """
    pairs = spatial_join(zones, _union_layers(layers, layers_with_duplicates, ()), grid)
    excluded_cols = [*attributes(zones), "layer", "feature_id", "edges_meet"]
    categories, measures = _classify_columns(pairs.schema, excluded_cols, ())
    return union_all([pairs, _placeholder_rows(zones, list(layers))]).selectExpr(
        *attributes(zones),
        _layer_name(list(layers)),
        *categories,
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
    )


def compute_stored_zonal_stats(
    zones: DataFrame,
    key: str,
    layers: Mapping[str, TiledLayer],
    grid: Grid = Grid(),
    max_cols: Collection[str] = (),
    tiled_zones: TiledLayer | None = None,
) -> DataFrame:
    """Compute the same result as ``compute_zonal_stats`` for layers in a ``PieceStore``.

    The layers must have been passed through ``with_feature_count`` before being stored.
    ``tiled_zones`` holds the stored pieces of the zones, with ``key`` as their only attribute.
    """
    indexed_layers = [
        layer.transform(partial(_with_layer_index, number=number))
        for number, layer in enumerate(layers.values())
    ]
    pairs = spatial_join(
        tiled_zones or zones.select(key, "shape"),
        TiledLayer.stacked(indexed_layers),
        grid,
    )
    return _aggregate_by_zone(zones, key, pairs, list(layers), max_cols)


def with_feature_count(
    features: DataFrame, has_duplicates: bool, max_cols: Collection[str] = ()
) -> DataFrame:
    """Add a ``features`` count column, aggregating by shape and category if ``has_duplicates``."""
    rows = features.selectExpr("*", "1L AS features")
    if not has_duplicates:
        return rows
    categories, agg_funcs = _classify_columns(
        rows.schema, ["feature_id", "shape"], max_cols
    )
    return sites(
        rows,
        "feature_id",
        *_build_aggregates(agg_funcs),
        by=categories,
        key="feature_id",
    )


def _union_layers(
    layers: Mapping[str, DataFrame],
    layers_with_duplicates: Collection[str],
    max_cols: Collection[str],
) -> DataFrame:
    indexed_layers = {
        name: _with_layer_index(rows, number)
        for number, (name, rows) in enumerate(layers.items())
    }
    return union_all(
        with_feature_count(union_all(layer_group), has_duplicates, max_cols)
        for has_duplicates in (False, True)
        if (
            layer_group := [
                rows
                for name, rows in indexed_layers.items()
                if (name in layers_with_duplicates) == has_duplicates
            ]
        )
    )


def _placeholder_rows(zones: DataFrame, layer_names: list[str]) -> DataFrame:
    indices = ", ".join(map(str, range(len(layer_names))))
    return zones.selectExpr(*attributes(zones), f"explode(array({indices})) AS layer")


def _layer_name(layer_names: list[str]) -> str:
    return f"get(array({', '.join(map(repr, layer_names))}), layer) AS layer"


def _with_layer_index(rows: DataFrame, number: int) -> DataFrame:
    """Add the ``layer`` index, which is more compact to carry through the join than the name."""
    return rows.selectExpr("*", f"{number} AS layer")


def _classify_columns(
    schema: StructType, excluded_cols: list[str], max_cols: Collection[str]
) -> tuple[list[str], dict[str, str]]:
    """Return the category columns and a mapping from each measure to its aggregate function."""
    columns = [column for column in schema if column.name not in excluded_cols]
    agg_funcs = {c.name: "sum" for c in columns if isinstance(c.dataType, NumericType)}
    agg_funcs |= {c.name: "max" for c in columns if c.name in max_cols}
    agg_funcs.pop("layer", None)
    return [
        column.name for column in columns if column.name not in agg_funcs
    ], agg_funcs


def _build_aggregates(agg_funcs: Mapping[str, str]) -> list[Column]:
    return [expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]


def _aggregate_by_zone(
    zones: DataFrame,
    key: str,
    pairs: DataFrame,
    layer_names: list[str],
    max_cols: Collection[str],
) -> DataFrame:
    categories, agg_funcs = _classify_columns(
        pairs.schema, [key, "feature_id", "edges_meet"], max_cols
    )
    zone_cols = [name for name in zones.columns if name not in (key, "shape")]

    # A placeholder row per zone and layer supplies the zone attributes, and is kept if nothing matched.
    window = f"OVER (PARTITION BY {key}, layer)"
    return (
        union_all([pairs, _placeholder_rows(zones, layer_names)])
        .groupBy(key, *categories)
        .agg(*_build_aggregates(agg_funcs | dict.fromkeys(zone_cols, "max")))
        .selectExpr(
            key,
            _layer_name(layer_names),
            *(name for name in categories if name != "layer"),
            *(
                name if name in max_cols else f"coalesce({name}, 0) AS {name}"
                for name in agg_funcs
            ),
            *(f"max({name}) {window} AS {name}" for name in zone_cols),
            f"features IS NOT NULL OR count(features) {window} = 0 AS stays",
        )
        .filter("stays")
        .drop("stays")
    )
