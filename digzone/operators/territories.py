"""Assigns areas to their nearest site using a tiled Voronoi diagram.

The extent starts as a single tile, with every site as a candidate. A tile with too many candidates
is split into child tiles. In each child, the site nearest to the centre is the *leader*, and any
site that is not closer than the leader somewhere in the tile is pruned (the filtering algorithm of
Kanungo et al., 2002). No search radius is needed, and tile size adapts to site density.

Candidates remain separate rows, distributed across all tasks, until their tile has few enough.
Only then are they collected, and each clips the tile by its bisectors with the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from digzone.functions import shapes
from digzone.functions.planar import BoundingBox, as_columns, clamp, double_literal
from digzone.operators.grid import Grid, attributes
from digzone.operators.keyed import lookup_join, spread, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.overlay import compute_areas_within_rings
from digzone.operators.plots import clip_tiles
from digzone.operators.spatial_join import spatial_join

SITES_PER_TILE = 24

# The Voronoi cells of cocircular sites all meet at the centre, however finely it is subdivided.
# A tile smaller than this area is therefore assigned entirely to its leader.
MIN_TILE_SCALE = 1e-9

# Beyond this coordinate, double precision cannot distinguish neighbouring sites.
MAX_COORDINATE = 1e15


@scoped
def areas_by_nearest(
    polygons: DataFrame, sites: DataFrame, grid: Grid = Grid()
) -> DataFrame:
    """Return the ``area`` of each polygon nearest to each site, with the attributes of both.

    A site is located at its first vertex and applies to polygons with the same SRID at any distance.
    Among coincident sites, the one with the lowest attribute values gets the whole area. Areas
    follow the even-odd rule and sum to the polygon's area within ``MAX_COORDINATE``. A Voronoi cell
    that only touches a polygon may produce a row whose area is zero up to rounding error.
    """
    polygons = polygons.filter(shapes.is_polygon())
    voronoi_cells = materialize(build_voronoi_cells(sites, polygons))
    pairs = materialize(spatial_join(polygons, voronoi_cells, grid).drop("edges_meet"))
    return (
        compute_areas_within_rings(pairs, polygons, voronoi_cells, grid)
        .groupBy(attributes(polygons) + attributes(sites))
        .agg(F.sum("area").alias("area"))
    )


def build_voronoi_cells(sites: DataFrame, region: DataFrame) -> DataFrame:
    """Cover the bounding box of ``region`` with convex polygons, each assigned to its nearest site.

    Each polygon has its site's attributes. A site may have several, distinguished by ``plot``.
    Rings are open and anticlockwise.
    """
    points = (
        sites.filter(shapes.is_georeferenced())
        .selectExpr("*", "shape.srid", *as_columns(shapes.FIRST_VERTEX))
        .groupBy("srid", "x", "y")
        .agg(F.min(struct(*attributes(sites))).alias("site"))
    )
    candidates = lookup_join(
        points, materialize(_build_root_tiles(region)), ["srid"], "inner"
    ).selectExpr("tile", "site", "x", "y", "named_struct('x', 0D, 'y', 0D) AS leader")
    candidates = _refine_candidates(materialize(spread(candidates, "x", "y")))
    tiles = spread(candidates, "tile").groupBy("tile")
    ring_expr = "CAST(NULL AS array<struct<x: double, y: double>>) AS ring"
    return (
        tiles.agg(sort_array(collect_list(struct("x", "y", "site"))).alias("rivals"))
        .mapInArrow(
            clip_tiles,
            candidates.selectExpr("tile", "site", ring_expr).schema.toNullable(),
        )
        .filter("size(ring) > 2")
        .select(
            "site.*",
            xxhash64("tile").alias("plot"),
            shapes.make_shape("polygon", col("tile.srid"), array("ring")).alias(
                "shape"
            ),
        )
    )


def _build_root_tiles(region: DataFrame) -> DataFrame:
    """Return the root ``tile`` for each ``srid`` whose bounding box has a positive area."""
    bounds = [
        clamp(bound, double_literal(-MAX_COORDINATE), double_literal(MAX_COORDINATE))
        for bound in shapes.EXTENT
    ]
    return (
        region.filter(shapes.is_georeferenced())
        .selectExpr("shape.srid", *as_columns(BoundingBox(*bounds)))
        .groupBy("srid")
        .agg(*map(expr, as_columns(BoundingBox.named().merged())))
        .filter("min_x < max_x AND min_y < max_y")
        .selectExpr("srid", "struct(srid, min_x, min_y, max_x, max_y) AS tile")
    )


def _refine_candidates(candidates: DataFrame) -> DataFrame:
    """Split tiles and prune their candidates until no tile needs further splitting."""
    centre_diff = _squared_distance_diff(
        "leader", "(tile.min_x + tile.max_x) / 2", "(tile.min_y + tile.max_y) / 2"
    )
    best_corner = [
        f"if({axis} > leader.{axis}, tile.max_{axis}, tile.min_{axis})" for axis in "xy"
    ]
    corner_diff = _squared_distance_diff("leader", *best_corner)
    below_min_area = f"(tile.max_x - tile.min_x) * (tile.max_y - tile.min_y) < {double_literal(MIN_TILE_SCALE)}"
    may_be_nearest = f"(x = leader.x AND y = leader.y) OR ({corner_diff} < 0 AND NOT {below_min_area})"
    # Two scalar min_by calls avoid a sort-based aggregation, and both pick the same row on ties.
    leader = expr(
        f"struct(min_by(x, {centre_diff}) AS x, min_by(y, {centre_diff}) AS y)"
    )
    leaf_candidates = []
    while True:
        splits = materialize(_split_tiles(candidates))
        if splits.isEmpty():
            return union_all([*leaf_candidates, candidates])
        leaf_candidates.append(lookup_join(candidates, splits, ["tile"], "left_anti"))
        child_candidates = lookup_join(
            candidates, splits, ["tile"], "inner"
        ).selectExpr("part AS tile", "site", "x", "y", "leader")
        leaders = materialize(
            child_candidates.groupBy("tile").agg(leader.alias("leader"))
        )
        candidates = materialize(
            lookup_join(
                child_candidates.drop("leader"), leaders, ["tile"], "inner"
            ).filter(may_be_nearest)
        )


def _split_tiles(candidates: DataFrame) -> DataFrame:
    """Split each ``tile`` that has too many candidates, returning one row per child ``part``.

    An axis along which the candidates barely vary is not split, so collinear sites divide distant
    regions into strips rather than an ever-growing number of squares.
    """
    axis_scores = [
        expr(
            f"(max({axis}) - min({axis})) * (tile.max_{axis} - tile.min_{axis}) AS along_{axis}"
        )
        for axis in "xy"
    ]
    tiles = candidates.groupBy("tile").agg(count("*").alias("sites"), *axis_scores)
    tiles = tiles.filter(col("sites") > SITES_PER_TILE)
    for axis, other_axis in ("xy", "yx"):
        num_parts = f"if(4 * along_{axis} < along_{other_axis}, 1, if(sites > {2 * SITES_PER_TILE}, 4, 2))"
        tiles = tiles.withColumn(f"parts_{axis}", expr(num_parts)).withColumn(
            f"step_{axis}", expr(f"explode(sequence(0, parts_{axis} - 1))")
        )

    def build_bound_expr(axis: str, offset: int) -> str:
        low, high = f"tile.min_{axis}", f"tile.max_{axis}"
        fraction = f"((step_{axis} + {offset}) / parts_{axis})"
        return f"if({fraction} = 1, {high}, {low} + ({high} - {low}) * {fraction})"

    child_box = BoundingBox(
        *(build_bound_expr(axis, offset) for offset in (0, 1) for axis in "xy")
    )
    splits = tiles.selectExpr(
        "tile", f"struct(tile.srid, {', '.join(as_columns(child_box))}) AS part"
    )
    return splits.filter(
        "part.min_x < part.max_x AND part.min_y < part.max_y AND part != tile"
    )


def _squared_distance_diff(other_site: str, point_x: str, point_y: str) -> str:
    """Build SQL for a point's squared distance to site (``x``, ``y``) minus that to ``other_site``.

    The expression is factored to avoid computing large squares for distant points.
    """
    terms = [
        f"({axis} - {other_site}.{axis}) * (({axis} - {coord}) + ({other_site}.{axis} - {coord}))"
        for axis, coord in (("x", point_x), ("y", point_y))
    ]
    return f"({' + '.join(terms)})"
