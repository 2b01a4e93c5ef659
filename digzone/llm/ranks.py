"""Row numbering within arbitrarily large groups, using only DataFrame operations.

A plain window would sort an entire group in one task. Instead, each group is range-partitioned
into blocks. Cumulative row counts give each block's offset, and the window is applied per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def hash_block(spark: SparkSession, hash_col: Column) -> Column:
    """Derive a block id from the leading bits of a 64-bit hash.

    Enough bits are used to spread one group over all shuffle partitions. Block ids preserve hash
    order, so ranks do not depend on the number of blocks.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_col, 64 - n_partitions.bit_length())


def compute_block_offsets(
    counts: DataFrame, group_cols: Sequence[str], level_cols: Sequence[str]
) -> DataFrame:
    """Compute each block's ``start`` offset as the total ``count`` of earlier blocks in its group.

    ``level_cols`` identify a block, from coarsest to finest. Each level is summed within its
    parent, so no window partition has more rows than one level has distinct values.
    """
    *parent_levels, leaf_level = level_cols
    parent_keys = [*group_cols, *parent_levels]
    running_total = F.sum("count").over(
        Window.partitionBy(*parent_keys).orderBy(leaf_level)
    )
    offsets = counts.select(
        *parent_keys, leaf_level, (running_total - col("count")).alias("start")
    )
    if not parent_levels:
        return offsets
    parent_offsets = compute_block_offsets(
        counts.groupBy(parent_keys).agg(F.sum("count").alias("count")),
        group_cols,
        parent_levels,
    )
    return offsets.join(
        parent_offsets.withColumnRenamed("start", "base"), parent_keys
    ).select(*parent_keys, leaf_level, (col("base") + col("start")).alias("start"))


def with_rank(
    df: DataFrame, offsets: DataFrame, block_cols: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, plus any extra columns of ``offsets``."""
    row_number = F.row_number().over(Window.partitionBy(*block_cols).orderBy(order_by))
    return (
        df.withColumn("rank", row_number - 1)
        .join(offsets, list(block_cols))
        .withColumn("rank", col("start") + col("rank"))
        .drop("start")
    )
