"""Connected components by repeated contraction.

Each task labels the components within its partition of the edges. Nodes that appear in several
partitions produce the edges of a smaller graph, which is contracted in turn. The number of passes
depends on the size of the graph, not on its diameter, and the number of edges per task is bounded
regardless of component size. See Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale
via Local Contractions" (2018).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from digzone.operators.in_task import label_components
from digzone.operators.keyed import sized_lookup_join, spread, estimate_task_count
from digzone.operators.lineage import LoopState, materialize, scoped

# Maximum number of edges that one task may hold in memory.
EDGES_PER_TASK = 2_000_000


@scoped
def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node id of its connected ``component``.

    Edges ``a``-``b`` are undirected, and nodes are non-null bigints. An optional int column
    ``graph`` distinguishes graphs with overlapping node ids; it defaults to 0.
    """
    if "graph" not in edges.columns:
        edges = edges.withColumn("graph", lit(0))
    edge_state = LoopState()
    edges = edge_state.advance(edges.select("graph", "a", "b"))
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    mappings = []
    label_counts = []
    while num_partitions:
        labels = materialize(
            _label_local_components(edges, num_partitions, seed=len(mappings))
        )
        if num_partitions == 1:
            mappings.append(labels.withColumnRenamed("label", "component"))
            break
        # Nodes are unique within a partition, so map-side aggregation would only waste memory.
        label_counts.append(labels.count())
        labels = spread(
            labels, "graph", "node", at_least=estimate_task_count(label_counts[-1])
        )
        mappings.append(
            labels.groupBy("graph", "node").agg(F.min("label").alias("component"))
        )
        edges = edge_state.advance(_find_label_conflicts(labels))
        num_partitions = math.ceil(edges.count() / edges_per_task)

    result = mappings.pop()
    for mapping, label_count in reversed(list(zip(mappings, label_counts))):
        merged = result.selectExpr("graph", "node AS component", "component AS merged")
        result = sized_lookup_join(
            mapping, merged, ["graph", "component"], 2 * label_count
        ).selectExpr("graph", "node", "coalesce(merged, component) AS component")
    return result


def _label_local_components(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    """Partition the edges by one endpoint and label the components within each partition.

    The endpoint is chosen by a hash that is reseeded on each pass, which shrinks any graph by a
    constant factor. Range partitioning colocates neighbouring ids, which usually shrinks it far
    more, and splits the edges of a high-degree node across several tasks.
    """
    should_swap = f"xxhash64(a, {seed}) > xxhash64(b, {seed})"
    oriented = edges.selectExpr(
        "graph", f"if({should_swap}, b, a) AS a", f"if({should_swap}, a, b) AS b"
    )
    partitioned = (
        oriented.repartitionByRange(num_partitions, "graph", "a", "b")
        if num_partitions > 1
        else oriented.coalesce(1)
    )
    return partitioned.mapInArrow(
        label_components, "graph int, node bigint, label bigint"
    )


def _find_label_conflicts(labels: DataFrame) -> DataFrame:
    """Return edges between the labels that different tasks assigned to the same node."""
    min_label = F.min("label").over(Window.partitionBy("graph", "node"))
    return (
        labels.select("graph", col("label").alias("a"), min_label.alias("b"))
        .filter("a != b")
        .distinct()
    )
