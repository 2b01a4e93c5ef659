"""Partitions network tracing by connected component (a *system*).

Nothing flows between systems, and most are small. Tracing all of them with joins would shuffle
every row in every iteration, for as many iterations as the most complex system needs. Instead,
small systems are shuffled once into partitions of bounded size, and each partition is traced
locally. A system that is too large for a single task is still traced with joins.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, xxhash64
from pyspark.sql.types import StructType

from digzone.operators.components import connected_components
from digzone.operators.keyed import sized_lookup_join, spread
from digzone.operators.lineage import materialize, scoped
from digzone.operators.traces import Trace, trace_share

# Target average rows per partition, and the maximum size of a system that is traced locally.
ROWS_PER_SHARE = 250_000

SYSTEM_KEY = ["graph", "system"]


@scoped
def trace_systems(
    rows: DataFrame,
    links: DataFrame,
    in_task: Trace,
    with_joins: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """Trace the ``rows`` of small systems with ``in_task`` and of large ones with ``with_joins``.

    The ``links`` are edges between ``node`` and ``next``, which are bigints or structs of an int
    ``graph`` and a bigint ``id``. A row belongs to the system of its ``node``, falling back to its
    ``next``. Both functions receive complete systems and must return rows matching ``schema``.
    """
    edges = _with_endpoint_ids(links).filter("a != b")
    components = connected_components(edges).withColumnRenamed("node", "anchor")
    join_key = coalesce("a", "b", xxhash64(*rows.columns))
    row_count = rows.count()
    keyed_rows = _with_endpoint_ids(rows).withColumn("anchor", join_key)
    system_id = coalesce("component", "anchor").alias("system")
    system_rows = materialize(
        sized_lookup_join(
            keyed_rows, components, ["graph", "anchor"], 2 * row_count
        ).select(*rows.columns, "graph", "a", "b", system_id)
    )
    large_systems = materialize(
        system_rows.groupBy(SYSTEM_KEY).count().filter(col("count") > ROWS_PER_SHARE)
    )
    # There are fewer large systems than partitions, so their keys are safe to broadcast.
    small_system_rows = system_rows.join(
        broadcast(large_systems), SYSTEM_KEY, "left_anti"
    )
    partitioned = spread(
        small_system_rows, *SYSTEM_KEY, at_least=math.ceil(row_count / ROWS_PER_SHARE)
    )
    traced = partitioned.mapInArrow(
        partial(trace_share, in_task, schema.names), schema.toNullable()
    )
    if large_systems.isEmpty():
        return traced
    large_system_rows = system_rows.join(
        broadcast(large_systems), SYSTEM_KEY, "left_semi"
    ).select(rows.columns)
    return traced.unionByName(with_joins(materialize(large_system_rows)))


def _with_endpoint_ids(rows: DataFrame) -> DataFrame:
    """Add the ``graph`` column and the endpoint IDs ``a`` and ``b``."""
    if isinstance(rows.schema["node"].dataType, StructType):
        graph_expr = "coalesce(node.graph, next.graph, 0) AS graph"
        return rows.selectExpr("*", graph_expr, "node.id AS a", "next.id AS b")
    return rows.selectExpr("*", "0 AS graph", "bigint(node) AS a", "bigint(next) AS b")
