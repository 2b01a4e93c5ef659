"""Key-based joins and updates that stay parallel under data skew."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import any_value, col, lit, struct, when, xxhash64

# A task sorts or groups this many narrow rows in about 100 MB.
ROWS_PER_TASK = 500_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def spread(rows: DataFrame, *key: str, at_least: int = 1) -> DataFrame:
    """Repartition rows by key across all shuffle partitions, regardless of their size in bytes.

    Callers that know the row count can request ``at_least`` that many partitions to bound task size.
    """
    return rows.repartition(max(_get_shuffle_partitions(rows), at_least), *key)


def estimate_task_count(rows: int) -> int:
    """Return the number of tasks needed to average at most ``ROWS_PER_TASK`` rows each."""
    return math.ceil(rows / ROWS_PER_TASK)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream step relies on the partitioning. Neither holds in the usual case, an aggregate joined
    back on its grouping key. Adding a hash of the key to the join keys restores both, at the cost
    of one more shuffle of the aggregate. A side that is small at runtime is still broadcast.
    """
    key_hash = xxhash64(*on).alias("key_hash")
    joined = rows.select("*", key_hash).join(
        table.select("*", key_hash), ["key_hash", *on], how
    )
    return joined.drop("key_hash")


def sized_lookup_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], count: int
) -> DataFrame:
    """Run a left ``lookup_join`` with bounded task size, for inputs totalling about ``count`` rows.

    Spark estimates a stored table's size from its files, but IDs take many times more space in an
    in-memory hash table, so a large table is never broadcast. If there are too few shuffle
    partitions for the rows, the join uses more; a hot key is then sorted on disk rather than split.
    """
    num_tasks = estimate_task_count(count)
    if num_tasks <= _get_shuffle_partitions(rows):
        return lookup_join(rows, table.hint("merge") if num_tasks > 1 else table, on)
    rows, table = (spread(side, *on, at_least=num_tasks) for side in (rows, table))
    return rows.join(table.hint("merge"), list(on), "left")


@dataclass(frozen=True)
class Update:
    """New values for a subset of a table's columns.

    ``source`` has at most one row per key, and its other column names match the target's. Only
    matched rows that satisfy ``where`` are updated. All other rows keep their existing values,
    except in columns that have an entry in ``defaults``.
    """

    source: DataFrame
    where: Column | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)


def apply_updates(target: DataFrame, key: str, *updates: Update) -> DataFrame:
    """Apply the updates to the target in order, without adding or removing rows or columns.

    A null in a matched source row overwrites the existing value, and a null key never matches. The
    sources are combined first, so the target is joined once regardless of the number of updates.
    """
    updates_by_alias = {f"update_{i}": update for i, update in enumerate(updates)}
    updates_df = union_all(
        update.source.select(
            key, struct(*_get_update_columns(update, key)).alias(alias)
        )
        for alias, update in updates_by_alias.items()
    )
    if len(updates_by_alias) > 1:
        updates_df = updates_df.groupBy(key).agg(
            *(any_value(c, True).alias(c) for c in updates_by_alias)
        )

    column_exprs: dict[str, Column] = {}
    for alias, update in updates_by_alias.items():
        should_update = col(alias).isNotNull()
        if update.where is not None:
            should_update &= update.where
        for name in _get_update_columns(update, key):
            fallback = (
                lit(update.defaults[name]) if name in update.defaults else col(name)
            )
            column_exprs[name] = when(should_update, col(f"{alias}.{name}")).otherwise(
                column_exprs.get(name, fallback)
            )
    return (
        lookup_join(target, updates_df, [key])
        .withColumns(column_exprs)
        .selectExpr(*target.columns)
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_update_columns(update: Update, key: str) -> list[str]:
    return [name for name in update.source.columns if name != key]
