"""Find routes through directed graphs with long chains, such as pipe networks.

Traversing one edge at a time would take one Spark job per edge of the longest route. Instead, each
row merges in the state of the row it points to, so the distance covered multiplies with each pass
(pointer jumping; Wyllie, 1979).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from digzone.operators.keyed import lookup_join, sized_lookup_join, union_all
from digzone.operators.lineage import LoopState

# Each pass ends with a write, so amortize it over several jumps.
JUMPS_PER_PASS = 3


def follow_chains(
    nodes: DataFrame, summed: Sequence[str] = (), least: Sequence[str] = ()
) -> DataFrame:
    """Follow ``next`` from every ``node`` until it is null.

    ``nodes`` has one row per node, and a ``next`` with no matching row ends the chain. The
    ``summed`` and ``least`` columns become sums and minima from the node to the end, and ``last``
    is the final node. Rows that lead into a cycle keep a non-null ``next`` and partial aggregates.
    """
    state_cols = ["next", "last", *summed, *least]
    jump_exprs = [
        "node",
        "onward_next AS next",
        "coalesce(onward_last, last) AS last",
        *(f"coalesce({name} + onward_{name}, {name}) AS {name}" for name in summed),
        *(f"least({name}, onward_{name}) AS {name}" for name in least),
    ]
    state = LoopState()
    df = state.advance(nodes.withColumn("last", col("node")))
    prev_active_count = 0
    node_count = df.count()
    while (active_count := df.filter("next IS NOT NULL").count()) not in (
        0,
        prev_active_count,
    ):
        successors = df.selectExpr(
            "node AS next", *(f"{name} AS onward_{name}" for name in state_cols)
        )
        for _ in range(JUMPS_PER_PASS):
            df = sized_lookup_join(df, successors, ["next"], 2 * node_count).selectExpr(
                *jump_exprs
            )
        df = state.advance(df)
        prev_active_count = active_count
    return df


def find_shortest_routes(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Find shortest routes to any of ``targets`` over edges ``node`` to ``next`` with a ``cost``.

    Returns one row per ``node`` that has a route: the minimum total ``cost``, the fewest ``hops``
    on any route, and the smallest ``target`` at that hop count. Costs must be non-negative.

    Each edge remains a single row holding the best result found through it. Its pointer skips
    nodes with only one successor, so the number of passes depends on branching rather than on
    chain length. A target is represented as a row with a null ``next``.
    """
    df = union_all(
        [
            edges.filter("node != next").select("node", "next", "cost"),
            targets.select("node"),
        ]
    )
    state, next_hops_state = LoopState(), LoopState()
    df = state.advance(
        df.selectExpr(
            "node",
            "next",
            "cost AS stretch_cost",
            "1 AS stretch_hops",
            "CASE WHEN next IS NULL THEN 0D END AS cost",
            "CASE WHEN next IS NULL THEN struct(0 AS hops, node AS target) END AS arrival",
        )
    )
    converged = False
    while not converged:
        next_hops = next_hops_state.advance(_get_next_hops(df))
        df = df.withColumn("improved", lit(False))
        for _ in range(JUMPS_PER_PASS):
            df = _jump_pointers(df, next_hops)
        df = state.advance(df)
        converged = df.filter("improved").isEmpty()
    routable = next_hops.filter("onward_cost IS NOT NULL")
    return routable.selectExpr(
        "next AS node", "onward_cost AS cost", "onward_arrival.*"
    )


def _get_next_hops(df: DataFrame) -> DataFrame:
    """Return each node's best result so far, and the jump to take from it unless it branches."""
    return (
        df.groupBy("node")
        .agg(
            expr("min(cost) AS onward_cost"),
            expr("min(arrival) AS onward_arrival"),
            expr("min(next) < max(next) AS forks"),
            expr("min(next) AS onward_next"),
            expr(
                "min(stretch_cost) FILTER (WHERE next IS NOT NULL) AS onward_stretch_cost"
            ),
            expr(
                "min(stretch_hops) FILTER (WHERE next IS NOT NULL) AS onward_stretch_hops"
            ),
        )
        .withColumnRenamed("node", "next")
    )


def _jump_pointers(df: DataFrame, next_hops: DataFrame) -> DataFrame:
    best_cost = "least(cost, stretch_cost + onward_cost)"
    best_arrival = """least(arrival, CASE WHEN onward_arrival IS NOT NULL THEN
        struct(stretch_hops + onward_arrival.hops AS hops, onward_arrival.target AS target) END)"""
    return lookup_join(df, next_hops, ["next"]).selectExpr(
        "node",
        "if(forks, next, nullif(onward_next, node)) AS next",
        "stretch_cost + if(forks, 0, onward_stretch_cost) AS stretch_cost",
        "try_add(stretch_hops, if(forks, 0, onward_stretch_hops)) AS stretch_hops",
        f"{best_cost} AS cost",
        f"{best_arrival} AS arrival",
        f"improved OR NOT ({best_cost} <=> cost AND {best_arrival} <=> arrival) AS improved",
    )
