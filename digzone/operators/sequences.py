"""Ordered per-key operations for tables with heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from digzone.functions.times import to_micros, micros_between, period_number
from digzone.operators.lineage import materialize


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value`` over the preceding rows with the same key.

    If ``value`` is a struct starting with the ``order_by`` columns, this gives the previous row. A
    plain window would sort all rows of a key in one task. Instead, the table is range-partitioned
    by key and order into evenly sized blocks, windows run within blocks, and each key's maximum
    from earlier blocks is joined in. Keys must not be null.
    """
    blocks = _assign_blocks(df, keys, order_by)
    block_window = Window.partitionBy(*keys).orderBy("block")
    row_window = Window.partitionBy("block", *keys).orderBy(*order_by)
    prior_block_max = (
        blocks.groupBy("block", *keys)
        .agg(F.max(value).alias("carried"))
        .withColumn("carried", _max_of_preceding(col("carried"), block_window))
        .filter("carried IS NOT NULL")
    )
    # Only a block's first key can occur in earlier blocks, so at most one row per block is broadcast.
    return (
        blocks.join(broadcast(prior_block_max), ["block", *keys], "left")
        .withColumn(
            output_col, greatest(_max_of_preceding(value, row_window), "carried")
        )
        .select(*df.columns, output_col)
    )


def with_neighbours(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the ``previous`` and ``next`` value.

    Rows are ordered by ``value_col`` and processed in blocks, as in ``with_preceding_max``.
    """
    blocks = _assign_blocks(df, keys, [value_col])
    block_window = Window.partitionBy(*keys).orderBy("block")
    row_window = Window.partitionBy("block", *keys).orderBy(value_col)
    block_boundaries = (
        blocks.groupBy("block", *keys)
        .agg(
            count("*").alias("rows"),
            F.min(value_col).alias("first"),
            F.max(value_col).alias("last"),
        )
        .select(
            "block",
            *keys,
            (F.sum("rows").over(block_window) - col("rows")).alias("position"),
            lag("last").over(block_window).alias("previous"),
            lead("first").over(block_window).alias("next"),
        )
        .filter("previous IS NOT NULL OR next IS NOT NULL")
    )
    # Only a block's first and last keys can span blocks, so at most two rows per block are broadcast.
    return blocks.join(broadcast(block_boundaries), ["block", *keys], "left").select(
        *df.columns,
        (coalesce("position", lit(0)) + row_number().over(row_window)).alias(
            "position"
        ),
        coalesce(lag(value_col).over(row_window), "previous").alias("previous"),
        coalesce(lead(value_col).over(row_window), "next").alias("next"),
    )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned.withColumn("block", spark_partition_id()))


def _max_of_preceding(value: Column, window) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    valid_from_col: str,
    output_col: str,
) -> DataFrame:
    """Add the ``history`` row in effect for each row's key and time, as the struct ``output_col``.

    The match has the latest ``valid_from_col`` at or before the row's ``time_col``; ties go to the
    greatest values of the remaining columns, in column order. The struct is null if nothing
    matches. Both sides are unioned into one sequence to avoid joining each row to its key's full
    history.
    """
    state = struct(valid_from_col, *history.drop(key, valid_from_col).columns)
    changes = history.dropna(subset=[key, valid_from_col]).select(
        key,
        col(valid_from_col).alias(time_col),
        state.alias("state"),
        lit(False).alias("asks"),
    )
    # Salt with a hash so rows with the same key and time can be split across partitions.
    merged = df.withColumn("asks", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    merged = merged.withColumn("spread", xxhash64(*merged.columns))
    with_state = with_preceding_max(
        merged, [key], [time_col, "asks", "spread"], col("state"), output_col
    )
    return with_state.filter("asks").select(*df.columns, output_col)


def sessionize(
    events: DataFrame, key: str, time_col: str, gap: timedelta, **counts: Column
) -> DataFrame:
    """Group each key's events into sessions, splitting on inactivity longer than ``gap``.

    Returns one row per session with the key, the ``first`` and ``last`` time, and the number of
    events matching each condition in ``counts``. Events in the same period of length ``gap`` always
    share a session, so they are pre-aggregated before the shuffle, and even a hot key's window
    holds at most one row per period.
    """
    period = period_number(col(time_col), gap).alias("period")
    periods = events.groupBy(key, period).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        *(count_if(condition).alias(name) for name, condition in counts.items()),
    )
    period_window = Window.partitionBy(key).orderBy("period")
    idle_micros = micros_between(lag("last").over(period_window), col("first"))
    return (
        periods.withColumn("breaks", idle_micros > to_micros(gap))
        .withColumn("session", count_if("breaks").over(period_window))
        .groupBy(key, "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in counts),
        )
        .drop("session")
    )
