"""Aggregates the network upstream of given pipes without enumerating it.

Enumerating the pipes upstream of many locations is quadratic in a large network. Instead, each node
keeps one downstream link, which gives a spanning forest. In an Euler tour of a tree, a node's
upstream subtree is a contiguous interval, and running totals give its size (Tarjan and Vishkin,
1985). Only the few *cross links* outside the forest, caused by splits and loops, are traversed.
Systems that fit in a single task are traced locally, and larger ones with joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize, scoped
from digzone.operators.pairing import join_cells
from digzone.operators.routes import follow_chains
from digzone.operators.sequences import with_preceding_max
from digzone.operators.systems import trace_systems
from digzone.operators.traces import upstream_sums

# Bucket size, in Euler tour steps, for the range join between intervals and cross links.
BUCKET_STEPS = 1024

# Lengths are stored as fixed-point values (billionths) so that subtraction is exact.
LENGTH_SCALE = 1e9
EXACT_DECIMAL_TYPE = "decimal(38, 0)"


@scoped
def upstream_totals(
    pipes: DataFrame, chosen: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each group of ``chosen`` pipes, aggregate the other pipes that drain into any of them.

    A pipe flows from ``node`` to ``next``, either of which may be null, and has a ``length``.
    ``chosen`` has the same columns plus the grouping ``keys``, with each pipe once per group.
    The result has the ``keys``, the number of upstream ``pipes`` and their total ``length``, with
    each pipe counted once. Groups with no upstream pipes may be omitted.
    """
    flow_columns = [
        "node",
        "next",
        (col("length") * LENGTH_SCALE).cast(EXACT_DECIMAL_TYPE).alias("length"),
    ]
    pipes = materialize(pipes.select(*flow_columns))
    combined = union_all(
        [pipes, chosen.select(*flow_columns, struct(*keys).alias("group"))]
    )
    output_template = combined.selectExpr("group", "0L AS pipes", "length")

    def trace_with_joins(large_systems: DataFrame) -> DataFrame:
        is_pipe = col("group").isNull()
        return _compute_contributions(
            large_systems.filter(is_pipe).drop("group"), large_systems.filter(~is_pipe)
        )

    return (
        trace_systems(
            combined, pipes, upstream_sums, trace_with_joins, output_template.schema
        )
        .groupBy("group")
        .agg(
            F.sum("pipes").alias("pipes"),
            (F.sum("length") / LENGTH_SCALE).alias("length"),
        )
        .select("group.*", "pipes", "length")
    )


def _compute_contributions(pipes: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return signed contributions that sum to the totals of each ``group``."""
    links = pipes.filter("node != next").select("node", "next")
    forest = materialize(_build_spanning_forest(links))
    intervals = materialize(_compute_subtree_intervals(pipes, forest))
    seeds = lookup_join(
        chosen.select("group", "node").distinct(), intervals, ["node"], "inner"
    )
    reached = _traverse_cross_links(seeds, _find_cross_links(links, intervals))

    # A chosen pipe that drains to a reached node is included in that node's totals, so subtract it.
    deductions = lookup_join(
        chosen, intervals.selectExpr("node AS next", "tree", "start"), ["next"], "inner"
    )
    deductions = deductions.selectExpr(
        "group", "tree", "start", "true AS is_own", "-1L AS pipes", "-length AS length"
    )
    contributions = union_all(
        [reached.drop("node").withColumn("is_own", lit(False)), deductions]
    )
    contributions = with_preceding_max(
        contributions, ["group", "tree"], ["start", "is_own"], col("end"), "covered_to"
    )
    return contributions.filter("is_own = coalesce(start < covered_to, false)").select(
        "group", "pipes", "length"
    )


def _build_spanning_forest(links: DataFrame) -> DataFrame:
    """Select at most one ``parent`` per node from its successors, without forming a cycle."""
    parents = links.groupBy("node").agg(F.min("next").alias("parent"))
    ranked_links = parents.selectExpr(
        "node", "parent AS next", "xxhash64(node) AS rank"
    )
    cyclic_chains = follow_chains(ranked_links, least=["rank"]).filter(
        "next IS NOT NULL"
    )
    # These include every cycle's lowest-ranked node. Cutting a few more only adds cross links.
    min_rank_nodes = cyclic_chains.filter("rank = xxhash64(node)")
    cycle_roots = min_rank_nodes.join(
        cyclic_chains.selectExpr("next AS node").distinct(), "node", "left_semi"
    )
    return parents.join(cycle_roots, "node", "left_anti")


def _compute_subtree_intervals(pipes: DataFrame, forest: DataFrame) -> DataFrame:
    """Return each node's ``tree``, Euler tour ``start`` and ``end``, and subtree totals."""
    previous_sibling = with_preceding_max(
        forest, ["parent"], ["node"], col("node"), "sibling"
    )
    nodes = (
        union_all(
            [
                pipes.select("node"),
                pipes.selectExpr("next AS node", "length"),
                previous_sibling,
                forest.selectExpr("parent AS node", "node AS child"),
            ]
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            expr("count(length) AS pipes"),
            expr("coalesce(sum(length), 0) AS length"),
            *(F.max(name).alias(name) for name in ("parent", "sibling", "child")),
        )
    )

    def visit_expr(node: str, is_leaving: str) -> str:
        return f"CASE WHEN {node} IS NOT NULL THEN struct({node} AS id, {is_leaving} AS leaving) END"

    entry_visit = visit_expr("node", "false")
    exit_visit = visit_expr("node", "true")
    after_entry = f"coalesce({visit_expr('child', 'false')}, {exit_visit})"
    after_exit = (
        f"coalesce({visit_expr('sibling', 'false')}, {visit_expr('parent', 'true')})"
    )
    euler_tour = nodes.selectExpr(
        f"{entry_visit} AS node",
        f"{after_entry} AS next",
        "1L AS steps",
        "pipes",
        "length",
    ).union(nodes.selectExpr(exit_visit, after_exit, "1L", "0L", "0"))

    # Totals are suffix sums over the tour, so a subtree's total is the entry minus the exit value.
    sign = "if(node.leaving, -1, 1)"
    return (
        follow_chains(euler_tour, summed=["steps", "pipes", "length"])
        .groupBy(col("node.id").alias("id"), col("last.id").alias("tree"))
        .agg(
            expr("min(-steps) AS start"),
            expr("max(-steps) AS end"),
            expr(f"sum({sign} * pipes) AS pipes"),
            expr(f"sum({sign} * length) AS length"),
        )
        .withColumnRenamed("id", "node")
    )


def _find_cross_links(links: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the tour position and source subtree of each link entering a subtree from outside."""
    targets = intervals.selectExpr("node AS next", "tree", "start", "end")
    sources = intervals.select("node", struct("*").alias("source"))
    link_intervals = lookup_join(
        lookup_join(links.distinct(), targets, ["next"], "inner"),
        sources,
        ["node"],
        "inner",
    )
    return materialize(
        link_intervals.filter(
            "source.tree != tree OR source.start NOT BETWEEN start AND end"
        ).selectExpr(
            "tree", f"start div {BUCKET_STEPS} AS bucket", "start AS joins_at", "source"
        )
    )


def _traverse_cross_links(seeds: DataFrame, cross_links: DataFrame) -> DataFrame:
    """Return the intervals of the seeds and of all nodes that reach them through cross links.

    Each pass materializes only the new frontier and the visited nodes of groups that are still
    active, so finished groups add no cost to later passes.
    """
    visited = materialize(seeds.withColumn("is_new", lit(True)))
    frontiers = []
    bucket_expr = (
        f"explode(sequence(start div {BUCKET_STEPS}, end div {BUCKET_STEPS})) AS bucket"
    )
    while True:
        frontier = visited.filter("is_new").drop("is_new")
        frontiers.append(frontier)
        if frontier.isEmpty():
            return union_all(frontiers)
        upstream_intervals = (
            join_cells(
                frontier.selectExpr("*", bucket_expr), cross_links, ["tree", "bucket"]
            )
            .filter("joins_at BETWEEN start AND end")
            .filter("source.tree != tree OR source.start NOT BETWEEN start AND end")
            .selectExpr("group", "source.*", "true AS is_new")
        )
        active_visited = lookup_join(
            visited, frontier.select("group").distinct(), ["group"], "left_semi"
        )
        combined = upstream_intervals.unionByName(
            active_visited.withColumn("is_new", lit(False))
        )
        visited = materialize(
            combined.groupBy(frontier.columns).agg(F.min("is_new").alias("is_new"))
        )
