"""Sharding by consistent hashing with bounded loads.

Each shard owns many points (virtual nodes) on a hash ring, and a key maps to the next point
clockwise. Once a shard is full, further rows overflow clockwise to the next shard with spare
capacity. This guarantees balance, and few rows are reassigned when a shard or rows are added. See
Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).

Overflow is planned from per-arc row counts alone, so the ring size bounds the planning input. Each
row is then assigned to a shard by its rank within its arc. No input rows pass through Python.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    inline,
    lag,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

from digzone.llm.ranks import compute_block_offsets, hash_block, with_rank
from digzone.llm.rows import pack_rows, unpack_rows
from digzone.operators.lineage import materialize

# Capped because the ring and the placements (about one per point) are broadcast.
MAX_RING_POINTS = 1 << 20


class Placement(NamedTuple):
    """Assignment of an arc's rows ranked in ``[first, end)`` to a shard, starting at ``slot``."""

    arc: int
    first: int
    end: int
    shard: int
    slot: int


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    tie_break: Sequence[str] = ("text",),
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean
    by that fraction, so fewer rows overflow from the shard they hash to.

    Every row is assigned, and null is treated like any other key. Rows with the same key are
    ordered and distributed across tasks by a hash of the ``tie_break`` columns, and overflow like
    any others; rows that also tie on those columns get consecutive ranks. Existing ``shard`` and
    ``slot`` columns are replaced. Empty input produces empty output.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"A ring needs 1 to {MAX_RING_POINTS} points and a slack of 0 or more"
        )
    spark = df.sparkSession
    ring = _build_hash_ring(spark, n_shards, virtual_nodes)
    sort_key = xxhash64(lit("order"), key, *tie_break)
    keyed = pack_rows(
        df, position=xxhash64(key), order=sort_key, block=hash_block(spark, sort_key)
    )
    with_arcs = _with_arc(keyed, ring, n_shards * virtual_nodes)
    counts = materialize(with_arcs.groupBy("arc", "block").count())

    loads = dict(counts.groupBy("arc").sum("count").collect())
    owners = [shard for _, shard in sorted(ring.select("arc", "shard").collect())]
    capacities = compute_shard_capacities(sum(loads.values()), n_shards, slack)
    plan = plan_placements(
        owners, [loads.get(arc, 0) for arc in range(len(owners))], capacities
    )

    ranked = with_rank(
        with_arcs,
        compute_block_offsets(counts, ["arc"], ["block"]),
        ["arc", "block"],
        "order",
    )
    assigned = ranked.join(broadcast(_placements_to_df(spark, plan)), "arc").filter(
        "first <= rank AND rank < end"
    )
    return unpack_rows(assigned, shard=col("shard"), slot=expr("slot + rank - first"))


def compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. Without slack, the capacities sum to exactly ``n_rows``."""
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def plan_placements(
    owners: Sequence[int], loads: Sequence[int], capacities: Sequence[int]
) -> list[Placement]:
    """Assign each arc's rows to shards, given the arcs' owners and row counts in clockwise order.

    Each shard first takes its own rows up to capacity, so only the overflow moves. Overflow goes
    clockwise to shards with spare capacity; two passes around the ring reach every shard.
    """
    plan = []
    n_assigned = [0] * len(loads)
    shard_sizes = [0] * len(capacities)

    def assign_rows(arc: int, shard: int) -> bool:
        count = min(
            loads[arc] - n_assigned[arc], capacities[shard] - shard_sizes[shard]
        )
        if count:
            plan.append(
                Placement(
                    arc,
                    n_assigned[arc],
                    n_assigned[arc] + count,
                    shard,
                    shard_sizes[shard],
                )
            )
            n_assigned[arc] += count
            shard_sizes[shard] += count
        return n_assigned[arc] == loads[arc]

    for arc, shard in enumerate(owners):
        assign_rows(arc, shard)
    pending_arcs: list[int] = []
    for arc, shard in [*enumerate(owners)] * 2:
        pending_arcs.append(arc)
        while pending_arcs and assign_rows(pending_arcs[-1], shard):
            pending_arcs.pop()
    return plan


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> DataFrame:
    """Return one ``arc`` per virtual node, with its hash range ``(after, point]`` and shard."""
    points = spark.range(0, n_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"int(id div {virtual_nodes}) AS shard",
        f"xxhash64('ring', id div {virtual_nodes}, id % {virtual_nodes}) AS point",
    )
    ring_window = Window.orderBy("point", "shard")
    return points.withColumns(
        {
            "arc": row_number().over(ring_window) - 1,
            "after": lag("point").over(ring_window),
        }
    )


def _with_arc(df: DataFrame, ring: DataFrame, n_points: int) -> DataFrame:
    """Add each row's ``arc`` with a range join bucketed by sector. Arc 0 covers the wraparound."""
    shift = 64 - n_points.bit_length()
    sectors = sequence(shiftright("after", shift), shiftright("point", shift))
    arcs = ring.select("arc", "after", "point", explode(sectors).alias("sector"))
    join_condition = expr(
        f"shiftright(position, {shift}) = sector AND after < position AND position <= point"
    )
    return df.join(broadcast(arcs), join_condition, "left").select(
        *df.columns, coalesce("arc", lit(0)).alias("arc")
    )


def _placements_to_df(spark: SparkSession, plan: list[Placement]) -> DataFrame:
    records = from_json(
        lit(json.dumps([placement._asdict() for placement in plan])),
        "array<struct<arc: int, first: bigint, end: bigint, shard: int, slot: bigint>>",
    )
    return materialize(spark.range(0, 1, numPartitions=1).select(inline(records)))
