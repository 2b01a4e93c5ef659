"""Computes, for every link in a network, the weight that closing it disconnects from all outlets.

A node's *immediate dominator* is the first node that all its routes to an outlet pass through.
These form a forest (the dominator tree of the reversed graph), in which a node's subtree contains
all nodes that depend on it. Closing a link disconnects that subtree if the link is the node's only
*exit*: the only link that does not lead back into the subtree. Other links disconnect nothing.

Systems that fit in a single task are traced locally. For larger ones, the forest is built with
joins. It is initialised to the shortest-path forest, which is already correct except at forks.
Each fork is then reparented to the common ancestor of its successors, until convergence
(Georgiadis, Tarjan and Werneck, "Finding Dominators in Practice", 2006). Extra iterations are
needed only where one bypass enables another, regardless of route length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from digzone.operators.forests import ForestIndex
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import LoopState, materialize, scoped
from digzone.operators.routes import find_shortest_routes
from digzone.operators.systems import trace_systems
from digzone.operators.traces import cut_offs

EDGE_KEY = ["node", "next"]


@scoped
def closure_impact(pipes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add to each pipe whether it ``reaches_outlet``, and the weight ``cut_off`` by closing it.

    A pipe is directed from ``node`` to ``next``, and connects nothing if either is null. ``nodes``
    has at most one row per ``node``, with its ``weight`` and ``is_outlet`` flag. Routes may pass
    through nodes that have no row. A node is cut off if it can reach an outlet only through the
    pipe. Weights are integers, and nodes have the same format as in ``trace_systems``.
    """
    node_rows = nodes.selectExpr("node", "weight", "is_outlet", "false AS is_pipe")
    network = union_all([pipes.selectExpr("*", "true AS is_pipe"), node_rows])
    output_template = network.selectExpr(
        *pipes.columns, "true AS reaches_outlet", "0L AS cut_off"
    )

    def trace_with_joins(large_systems: DataFrame) -> DataFrame:
        return _with_joins(
            large_systems.filter("is_pipe").select(pipes.columns),
            large_systems.filter("NOT is_pipe"),
        )

    return trace_systems(
        network, pipes, cut_offs, trace_with_joins, output_template.schema
    )


def _with_joins(pipes: DataFrame, nodes: DataFrame) -> DataFrame:
    outlets = nodes.filter("is_outlet").select("node")
    links = materialize(pipes.filter("node != next").groupBy(EDGE_KEY).count())
    routes = find_shortest_routes(links.withColumn("cost", lit(0.0)), outlets).select(
        "node", "hops"
    )
    successor_hops = routes.toDF("next", "hops_on")
    routable_links = materialize(
        lookup_join(
            lookup_join(links, routes.filter("hops > 0"), ["node"], "inner"),
            successor_hops,
            ["next"],
            "inner",
        )
    )
    dominator_forest, back_links = _build_gate_forest(routable_links, outlets)
    critical_links = (
        routable_links.join(back_links, EDGE_KEY, "left_anti")
        .groupBy("node")
        .agg(F.min("next").alias("next"), F.sum("count").alias("exits"))
        .filter("exits = 1")
        .join(dominator_forest.subtree_totals(nodes.select("node", "weight")), "node")
        .selectExpr(*EDGE_KEY, "weight AS cut_off")
    )
    return lookup_join(
        lookup_join(pipes, successor_hops, ["next"]), critical_links, EDGE_KEY
    ).selectExpr(
        *pipes.columns,
        "node IS NOT NULL AND hops_on IS NOT NULL AS reaches_outlet",
        "coalesce(cut_off, 0) AS cut_off",
    )


def _build_gate_forest(
    links: DataFrame, outlets: DataFrame
) -> tuple[ForestIndex, DataFrame]:
    """Return the dominator forest and the links that lead from a node back into its own subtree."""
    successors = materialize(
        links.groupBy("node").agg(
            expr("min(struct(hops_on, next)).next AS parent"),
            expr("count(*) > 1 AS forks"),
        )
    )
    forks = successors.filter("forks").select("node")
    fork_links = materialize(
        lookup_join(links.select(EDGE_KEY), forks, ["node"], "left_semi")
    )
    parents = union_all([successors.drop("forks"), outlets])
    forest_state = LoopState()
    ancestor_state = LoopState()
    while True:
        forest = ForestIndex(parents, forest_state)
        ancestors = ancestor_state.advance(
            forest.common_ancestors(fork_links, *EDGE_KEY)
        )
        candidate_dominators = (
            ancestors.filter("NOT ancestor <=> node")
            .groupBy("node")
            .agg(expr("min(struct(depth, ancestor)) AS gate"))
        )
        parents = forest.parents.join(candidate_dominators, "node", "left")
        if not parents.filter("gate.depth < depth - 1").count():
            return forest, ancestors.filter("ancestor = node").select(EDGE_KEY)
        parents = parents.selectExpr(
            "node", "if(gate IS NULL, parent, gate.ancestor) AS parent"
        )
