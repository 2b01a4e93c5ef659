"""Candidate generation for a set similarity join using Chosen Path trees.

Each tree partitions the sets by a MinHash token. Large nodes are split recursively on further
tokens, sampled by hashing the node's path, and small nodes get an all-pairs sketch comparison.
Similar sets stay together on some path, while sets that only share a passage are soon separated.
See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).

All trees are expanded together, one level per round of shuffles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from digzone.llm.learning import uniform
from digzone.llm.shingles import SKETCH_BYTES, sketch_matrix, sketch_test
from digzone.llm.tiles import link_tiles, assign_tiles
from digzone.operators.keyed import lookup_join, union_all
from digzone.operators.lineage import materialize

# Expected number of child nodes that retain a pair at the similarity threshold. Above 1, the
# pair's probability of reaching a leaf does not decay to zero with tree depth.
EXPECTED_SURVIVING_CHILDREN = 1.125
# How many standard deviations a sketch may underestimate a similarity before the pair is missed.
SKETCH_DEVIATIONS = 3.7
SKETCHES_PER_BLOCK = 256


@dataclass(frozen=True)
class ChosenPath:
    """Search parameters for finding pairs at exactly ``similarity`` with at least ``recall``.

    The recall bound holds at any depth. Most pairs are isolated at the root or exceed the
    threshold, and are missed far less often. Nodes with at most ``leaf_rows`` sets are not split.
    """

    similarity: float = 0.75
    recall: float = 0.99
    leaf_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1 and 0 < self.recall < 1 and self.leaf_rows > 0
        ):
            raise ValueError(
                "Similarity and recall must lie between 0 and 1; leaves need a row"
            )

    @property
    def branching(self) -> float:
        """Average number of tokens sampled per node."""
        return EXPECTED_SURVIVING_CHILDREN / self.similarity

    @property
    def trees(self) -> int:
        """Tree count for the target recall, from the branching process's survival probability."""
        whole, frac = divmod(self.branching, 1)
        p_survival = 1.0
        for _ in range(500):
            p_branch_miss = 1 - self.similarity * p_survival
            p_survival = 1 - p_branch_miss**whole * (1 - frac + frac * p_branch_miss)
        p_tree_miss = max(1 - self.similarity * p_survival, 1e-9)
        return math.ceil(math.log(1 - self.recall) / math.log(p_tree_miss))

    @property
    def agreement(self) -> float:
        """Minimum fraction of matching sketch positions for a candidate pair."""
        stddev = math.sqrt(self.similarity * (1 - self.similarity) / SKETCH_BYTES)
        return self.similarity - SKETCH_DEVIATIONS * stddev


def find_candidate_edges(sets: DataFrame, search: ChosenPath) -> DataFrame:
    """Return edges ``a``-``b`` connecting the ids of all potentially similar sets.

    ``sets`` has columns ``id``, ``roots`` (the root token for each tree) and ``sketch``. Every
    similar pair found by the trees is connected, but not necessarily by a direct edge.
    """
    sketches = sets.select("id", "sketch")
    members = sets.select("id", explode("roots").alias("group"))
    leaves, tiles, star_edges = [], [], []
    while True:
        nodes = members.groupBy("group").agg(
            count("*").alias("size"), F.min("id").alias("pivot")
        )
        members = materialize(
            lookup_join(members, nodes.filter("size > 1"), ["group"], "inner")
        )
        is_leaf = col("size") <= search.leaf_rows
        leaves.append(members.filter(is_leaf).select("id", col("group").alias("tile")))
        if members.filter(~is_leaf).isEmpty():
            break
        classified = _compare_to_pivots(members.filter(~is_leaf), sketches, search)
        links_to_pivot = "(is_crowd AND NOT loose OR is_alike) AND id != pivot"
        star_edges.append(
            classified.filter(links_to_pivot).selectExpr("id AS a", "pivot AS b")
        )
        # Replicate a dense node's few outliers to each core block, sized to at least their count.
        core_blocks = expr(f"ceil((size - far) / greatest(far, {SKETCHES_PER_BLOCK}))")
        tiled = assign_tiles(
            classified.filter("is_crowd"), expr("least(far, 1)"), core_blocks
        )
        tiles.append(tiled.select("id", "tile", "sketch"))
        members = _expand_to_children(
            classified.filter("NOT is_crowd AND NOT is_alike"), search
        )

    all_tiles = union_all([union_all(leaves).join(sketches, "id"), *tiles])
    edges = link_tiles(
        all_tiles, "sketch", partial(sketch_test, agreement=search.agreement)
    )
    return union_all([edges, *star_edges]).distinct()


def _compare_to_pivots(
    members: DataFrame, sketches: DataFrame, search: ChosenPath
) -> DataFrame:
    """Compare each large node's members with its pivot to decide whether splitting can help.

    Members similar to the pivot are its candidates, and the rest are outliers (``loose``).
    ``is_crowd`` flags a dense node with few outliers. Otherwise, ``is_alike`` flags a node whose
    outliers are still so similar that its children would total more rows than the node itself.
    Sketches cannot separate such members, so they are emitted as one candidate cluster.
    """

    def match_rate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array((sketch_matrix(left) == sketch_matrix(right)).mean(axis=1))

    pivot_ids = members.select("pivot").distinct()
    pivots = sketches.toDF("pivot", "pivot_sketch").join(pivot_ids, "pivot")
    scored = materialize(
        lookup_join(members.join(sketches, "id"), pivots, ["pivot"], "inner")
        .withColumn(
            "agreement", arrow_udf(match_rate, "double")("sketch", "pivot_sketch")
        )
        .withColumn("loose", col("agreement") < search.agreement)
        .drop("pivot_sketch")
    )
    n_outliers = count_if("loose")
    is_similar = avg(when(col("loose"), col("agreement"))) >= 1 / (
        2 * search.branching - 1
    )
    is_dense = n_outliers <= search.leaf_rows
    node_stats = scored.groupBy("group").agg(
        n_outliers.alias("far"),
        is_dense.alias("is_crowd"),
        (~is_dense & is_similar).alias("is_alike"),
    )
    return lookup_join(scored, materialize(node_stats), ["group"], "inner")


def _expand_to_children(members: DataFrame, search: ChosenPath) -> DataFrame:
    """Assign each member to one child node per token sampled by its current node."""
    n_tokens = floor(uniform("group") + search.branching).cast("int")
    sketch_index = pmod(xxhash64("group", "choice"), SKETCH_BYTES).cast("int")
    child_id = xxhash64("group", "choice", substring("sketch", sketch_index + 1, 1))
    return members.select(
        "*", explode(sequence(lit(1), n_tokens)).alias("choice")
    ).select("id", child_id.alias("group"))
