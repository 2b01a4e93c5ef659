"""Loop detection and longest paths in high-diameter directed graphs, such as pipe networks.

Systems that fit in a single task are traced locally. For larger ones, both algorithms propagate the
maximum value along the links until convergence. Advancing one link per step would take as many
steps as the longest path has links. Each node therefore first selects one successor, and pointer
doubling turns the selected links into shortcuts. Propagation then needs a logarithmic number of
steps for each fork at which the best path diverges from the selected one.

Links run from ``node`` to ``next``. A node is a struct with a bigint ``id`` and an int ``graph``,
which distinguishes graphs with overlapping ids.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, xxhash64

from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import LoopState, materialize
from digzone.operators.systems import trace_systems
from digzone.operators.traces import stages
from digzone.session import run_concurrently

# Each propagation pass ends with a write, so batch several steps to amortize its cost.
STEPS_PER_PASS = 4


def compute_flow_stages(pipes: DataFrame) -> DataFrame:
    """Return each pipe with ``loop_id`` and ``flow_stage`` in place of ``node`` and ``next``.

    A loop is identified by its minimum ``line_id``. Either endpoint of a pipe may be null.
    """
    passthrough_columns = pipes.drop("node", "next").columns
    output_template = pipes.selectExpr(
        *passthrough_columns, "0L AS loop_id", "0 AS flow_stage"
    )
    return trace_systems(
        pipes,
        pipes,
        stages,
        partial(_compute_stages_with_joins, kept=passthrough_columns),
        output_template.schema,
    )


def _compute_stages_with_joins(pipes: DataFrame, kept: list[str]) -> DataFrame:
    # Contract each loop to a single node, so that the pipes within it become self-loops.
    loops = find_loops(pipes)
    for endpoint in ("node", "next"):
        pipes = lookup_join(pipes, loops.toDF(endpoint, "loop"), [endpoint])
        pipes = pipes.withColumn(endpoint, coalesce("loop", endpoint)).drop("loop")
    pipes = materialize(pipes)
    loop_ids = (
        pipes.filter("node = next")
        .groupBy("node")
        .agg(F.min("line_id").alias("loop_id"))
    )
    pipes = materialize(
        lookup_join(pipes, loop_ids, ["node"]).selectExpr(
            "*",
            "(node = next) IS TRUE AS circles",
            # A pipe that leaves a loop comes after the loop's own stage.
            "if(loop_id IS NULL OR circles, 1, 2) AS weight",
        )
    )
    inflows = pipes.filter("next IS NOT NULL AND NOT circles")
    node_stages = compute_longest_paths(
        inflows.filter("node IS NOT NULL"),
        inflows.selectExpr("next AS node", "weight AS value"),
    )
    return lookup_join(pipes, node_stages, ["node"]).selectExpr(
        *kept,
        "if(circles, loop_id, NULL) AS loop_id",
        "coalesce(value, 0) + weight AS flow_stage",
    )


def find_loops(links: DataFrame) -> DataFrame:
    """Find strongly connected components, mapping nodes to a representative ``loop`` node.

    Two nodes have the same ``loop`` if and only if they are mutually reachable. A node missing
    from the result is a singleton component.

    Every cycle contains a fork or consists of selected successor links, and those nodes propagate
    a random label forwards and backwards. Nodes that receive the same label from both directions
    form that label's component. No cycle connects nodes with different labels, so the next
    iteration keeps only the few links whose endpoint labels match (Fleischer, Hendrickson and
    Pinar, 2000).
    """
    links = links.filter("node != next").select("node", "next").distinct()
    links = materialize(links.withColumn("weight", lit(0)))
    component_dfs = []
    while True:
        shortcuts, longest_shortcuts = _with_shortcuts(links)
        forks = links.groupBy("node").count().filter("count > 1").select("node")
        # Hashing a single bigint is collision-free, so a label identifies one node of its graph.
        seeds = forks.union(longest_shortcuts.select("next")).withColumn(
            "value", xxhash64("node.id")
        )
        reversed_shortcuts = shortcuts.selectExpr(
            "next AS node", "node AS next", "weight"
        )
        forward_labels, backward_labels = run_concurrently(
            links.sparkSession,
            partial(_propagate_max_values, seeds=seeds),
            [shortcuts, reversed_shortcuts],
        )
        labels = forward_labels.toDF("node", "above").join(
            backward_labels.toDF("node", "below"), "node"
        )
        label = col("node").withField("id", col("above")).alias("label")
        component_dfs.append(labels.filter("above = below").select("node", label))

        unresolved = labels.filter("above != below")
        links = lookup_join(links, unresolved, ["node"], "inner")
        targets = unresolved.withColumnRenamed("node", "next")
        links = materialize(
            lookup_join(links, targets, targets.columns, "inner").drop("above", "below")
        )
        if links.isEmpty():
            members = materialize(union_all(component_dfs))
            representatives = members.groupBy("label").agg(F.min("node").alias("loop"))
            return lookup_join(members, representatives, ["label"]).select(
                "node", "loop"
            )


def compute_longest_paths(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the maximum of seed ``value`` plus total path ``weight`` for each reachable ``node``.

    The links must be acyclic.
    """
    return _propagate_max_values(
        _with_shortcuts(materialize(links.select("node", "next", "weight")))[0], seeds
    )


def _with_shortcuts(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links with all pointer-doubling shortcuts added, and the longest shortcuts.

    Every cycle of selected links contains the target of a longest shortcut. Each shortcut tracks
    the minimum hash along its path. Once doubling no longer lowers any of these, the shortcuts
    cover every cycle and span all but a few steps of every chain.
    """
    selected_link = F.min(struct(xxhash64("next").alias("lowest"), "next", "weight"))
    shortcuts = (
        links.groupBy("node").agg(selected_link.alias("way")).select("node", "way.*")
    )
    levels = [links]
    while True:
        successors = shortcuts.selectExpr(
            "node AS next", "struct(next, weight, lowest) AS onward"
        )
        shortcuts = materialize(
            lookup_join(shortcuts, successors, ["next"], "inner").selectExpr(
                "node",
                "onward.next",
                "weight + onward.weight AS weight",
                "least(lowest, onward.lowest) AS lowest",
                "onward.lowest < lowest AS lowered",
            )
        )
        levels.append(shortcuts.select("node", "next", "weight"))
        if shortcuts.filter("lowered").isEmpty():
            return materialize(union_all(levels).hint("rebalance")), shortcuts


def _propagate_max_values(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate maximum values along the links, adding link weights, until convergence.

    Only nodes whose value increased in the previous pass send updates.
    """
    node_values = seeds.selectExpr("node", "value", "true AS rose")
    loop_state = LoopState()
    while True:
        frontier = node_values.filter("rose")
        candidates = [node_values.selectExpr("node", "value", "value AS before")]
        for _ in range(STEPS_PER_PASS):
            by_target = lookup_join(frontier, links, ["node"], "inner").groupBy(
                col("next").alias("node")
            )
            frontier = by_target.agg(F.max(col("value") + col("weight")).alias("value"))
            candidates.append(frontier)
        node_values = loop_state.advance(
            union_all(candidates)
            .groupBy("node")
            .agg(
                F.max("value").alias("value"),
                expr("NOT max(value) <=> max(before) AS rose"),
            )
        )
        if node_values.filter("rose").isEmpty():
            return node_values.drop("rose")
