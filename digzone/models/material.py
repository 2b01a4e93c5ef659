"""Impute a pipe's material from similar and nearby pipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    nullif,
    trim,
    upper,
    when,
    xxhash64,
)

from digzone.functions import shapes
from digzone.functions.codes import UNKNOWN_MATERIAL, material_label
from digzone.operators.grid import Grid
from digzone.operators.keyed import lookup_join, spread, estimate_task_count, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.ranking import argmax_label
from digzone.settings import EXTRACT_SETTINGS, Settings
from digzone.sources import views
from digzone.sources.catalog import Catalog, Source
from digzone.sources.views import PIPE_KEY

# Peer group definitions: (name, grouping columns, vote weight).
BROAD_GROUPS = (
    ("era_and_size", ("era", "diameter_in", "line_type"), 1.0),
    ("size", ("diameter_in", "line_type"), 0.1),
    ("network", ("network",), 0.01),
)
LOCAL_GROUPS = (
    ("block", ("block",), 1.0),
    ("structure", ("upstream_structure_id",), 1.0),
    ("structure", ("downstream_structure_id",), 1.0),
)
GROUP_KEY = ["network", "peers"]
ERA_YEARS = 5
BLOCK_GRID = Grid(1024.0)

# Added to every group's size to down-weight the votes of small groups.
SMOOTHING_COUNT = 2


@scoped
def impute_pipe_material(
    spark: SparkSession, source: Source, settings: Settings = EXTRACT_SETTINGS
) -> DataFrame:
    """Predict the material of every pipe from its age, size and neighbouring pipes.

    Each peer group votes with its leave-one-out material frequencies. A pipe's own material never
    leaks into its prediction, so accuracy on pipes of known material is a fair evaluation.
    """
    catalog = Catalog(spark, source, settings)
    vertex = shapes.FIRST_VERTEX
    grid_cell = expr(
        f"struct(shape.srid, {BLOCK_GRID.index(vertex.x)}, {BLOCK_GRID.index(vertex.y)})"
    )
    pipes = views.union_networks(catalog, "lines").withColumns(
        {
            "known_material": nullif(material_label(), lit(UNKNOWN_MATERIAL)),
            "era": floor(views.plausible_install_year(catalog.settings) / ERA_YEARS),
            "line_type": coalesce(upper(trim("line_type")), lit("")),
            "block": when(~shapes.is_invalid_shape(), grid_cell),
        }
    )
    pipe_cols = [*PIPE_KEY, "known_material"]
    pipes = materialize(
        pipes.selectExpr(
            *pipe_cols,
            f"{_peer_groups(BROAD_GROUPS)} AS broad",
            f"{_peer_groups(LOCAL_GROUPS)} AS local",
        ).withColumn("kind", xxhash64("network", "known_material", "broad"))
    )
    num_tasks = estimate_task_count(pipes.count() * len(BROAD_GROUPS + LOCAL_GROUPS))
    counts = _count_materials(pipes, num_tasks)
    score = F.round("score", 9)
    best_material = argmax_label(score, col("material"), where=score.isNotNull())[
        "label"
    ]

    # Broad groups contain most materials, but their votes are identical for all pipes with the
    # same ``kind``, so compute them once per ``kind``.
    kinds = pipes.select("kind", "network", "known_material", "broad").distinct()
    priors = materialize(
        _votes_of_others(_explode_memberships(kinds, "broad", "kind"), counts)
        .groupBy("kind", "material")
        .agg(F.sum("vote").alias("score"))
    )
    # A material absent from all of a pipe's local groups can win only if it has the highest prior.
    top_prior_materials = materialize(
        priors.groupBy("kind").agg(best_material.alias("material"))
    )
    votes = union_all(
        [
            _votes_of_others(
                _explode_memberships(pipes, "local", "line_id", "kind"), counts
            ),
            lookup_join(
                pipes.select(*pipe_cols, "kind"), top_prior_materials, ["kind"]
            ),
        ]
    )
    return (
        spread(
            lookup_join(votes, priors, ["kind", "material"]),
            *PIPE_KEY,
            at_least=num_tasks,
        )
        .groupBy(*pipe_cols, "material")
        .agg(expr("coalesce(sum(vote) + max(score), sum(vote), max(score)) AS score"))
        .groupBy(pipe_cols)
        .agg(best_material.alias("predicted_material"))
    )


def _peer_groups(groups: tuple) -> str:
    """Build SQL for an array with the key hash (``peers``) and ``weight`` of a pipe's groups."""
    elements_sql = ", ".join(
        f"""CASE WHEN {" AND ".join(f"{column} IS NOT NULL" for column in key_cols)}
        THEN struct(xxhash64('{name}', {", ".join(key_cols)}) AS peers, {weight}D AS weight) END"""
        for name, key_cols, weight in groups
    )
    return f"array_distinct(array({elements_sql}))"


def _explode_memberships(pipes: DataFrame, groups_expr: str, *kept: str) -> DataFrame:
    """Explode the array ``groups_expr`` into one row per pipe and peer group."""
    members = pipes.selectExpr(
        "network", "known_material", *kept, f"inline({groups_expr})"
    )
    return members.filter("peers IS NOT NULL")


def _count_materials(pipes: DataFrame, num_tasks: int) -> DataFrame:
    """Count ``pipes`` per peer group and known ``material``, with the group total as ``known``."""
    counts = (
        _explode_memberships(
            pipes.filter("known_material IS NOT NULL"), "concat(broad, local)"
        )
        .groupBy(*GROUP_KEY, col("known_material").alias("material"))
        .agg(count("*").alias("pipes"))
    )
    group_total = "sum(pipes) OVER (PARTITION BY network, peers) AS known"
    return materialize(
        spread(counts, *GROUP_KEY, at_least=num_tasks).selectExpr("*", group_total)
    )


def _votes_of_others(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the weighted leave-one-out ``vote`` per group membership and ``material``."""
    peer_count = "nullif(pipes - int(material <=> known_material), 0)"
    frequency = (
        f"{peer_count} / (known - int(known_material IS NOT NULL) + {SMOOTHING_COUNT})"
    )
    return lookup_join(members, counts, GROUP_KEY).selectExpr(
        *members.columns, "material", f"weight * {frequency} AS vote"
    )
