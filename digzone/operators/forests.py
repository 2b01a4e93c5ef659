"""Lowest common ancestors and subtree totals in forests of any depth.

Each node stores jump pointers to its ancestors at distances 1, 2, 3, 4, 8, 12, 16, 32 and so on.
Reaching any ancestor takes one jump per base-4 digit of its distance, so row size and join count
grow logarithmically with depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at

from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import LoopState

# Each level ends with a write, so batch several jumps to amortize its cost.
JUMPS_PER_LEVEL = 3


class ForestIndex:
    """Ancestor index over ``parents``, which has one row per ``node`` and null ``parent`` at roots.

    The index is materialized in ``state``, replacing any previous index stored there.
    """

    def __init__(self, parents: DataFrame, state: LoopState | None = None) -> None:
        state = state or LoopState()
        farthest_ancestor = element_at("up", -1)
        jump_table = state.advance(
            parents.selectExpr(
                "node", "array(parent) AS up", "bigint(parent IS NOT NULL) AS depth"
            )
        )
        self._strides, self._levels = [1], 0
        while jump_table.filter(farthest_ancestor.isNotNull()).count():
            longest_jumps = jump_table.select("node", farthest_ancestor, "depth").toDF(
                "far", "farther", "climbed"
            )
            stride = self._strides[-1]
            for _ in range(JUMPS_PER_LEVEL):
                jump_table = lookup_join(
                    jump_table.withColumn("far", farthest_ancestor),
                    longest_jumps,
                    ["far"],
                ).selectExpr(
                    "node",
                    "concat(up, array(farther)) AS up",
                    "depth + coalesce(climbed, 0) AS depth",
                )
                self._strides.append(self._strides[-1] + stride)
            jump_table = state.advance(jump_table)
            self._levels += 1
        self._rows = jump_table

    @property
    def parents(self) -> DataFrame:
        """Each ``node`` with its ``parent`` and its ``depth``, which is 0 at a root."""
        return self._rows.selectExpr("node", "up[0] AS parent", "depth")

    def common_ancestors(
        self, pairs: DataFrame, first_column: str, second_column: str
    ) -> DataFrame:
        """Add the lowest common ``ancestor`` of each pair of nodes, and its ``depth``.

        The ancestor may be one of the two nodes. For nodes in different trees, ``ancestor`` is
        null and ``depth`` is -1.
        """
        passthrough_columns = pairs.columns
        strides = ", ".join(map(str, self._strides))
        # Lift the deeper node to the other's depth, then lift both while their ancestors differ.
        jump_index = f"""if(a_depth = b_depth,
            greatest(size(array_except(a_up, b_up)), 1),
            size(filter(array({strides}), stride -> stride <= abs(a_depth - b_depth))))"""
        jump_exprs = [
            f"if(a <=> b OR {side}_depth < {other}_depth, {side}, element_at({side}_up, {jump_index})) AS {side}"
            for side, other in ("ab", "ba")
        ]
        a_jumps, b_jumps = (
            self._rows.toDF(side, f"{side}_up", f"{side}_depth") for side in "ab"
        )
        pairs = pairs.selectExpr("*", f"{first_column} AS a", f"{second_column} AS b")
        for _ in range(2 * self._levels + 1):
            pairs = lookup_join(
                lookup_join(pairs, a_jumps, ["a"]), b_jumps, ["b"]
            ).selectExpr(*passthrough_columns, *jump_exprs)
        return lookup_join(pairs, a_jumps, ["a"]).selectExpr(
            *passthrough_columns, "a AS ancestor", "coalesce(a_depth, -1) AS depth"
        )

    def subtree_totals(self, weights: DataFrame) -> DataFrame:
        """Sum ``weight`` over each ``node`` and its descendants, omitting subtrees with no weights.

        ``weights`` has at most one row per node. Nodes outside the forest are ignored.
        """
        for level in range(max(self._levels, 1)):
            ancestors = f"slice(up, {level * JUMPS_PER_LEVEL + 1}, {JUMPS_PER_LEVEL})"
            target_nodes = f"array_compact(array_append({ancestors}, node))"
            weights = (
                weights.join(self._rows, "node")
                .selectExpr(f"explode({target_nodes}) AS node", "weight")
                .groupBy("node")
                .agg(F.sum("weight").alias("weight"))
            )
        return weights
