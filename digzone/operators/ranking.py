"""Select the top rows of each group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, when


def argmax_label(
    score: Column, label: Column, *extra_cols: str, where: Column | None = None
) -> Column:
    """Aggregate to a struct with the highest-scoring ``label``; ties go to the smallest label.

    The struct also holds that row's ``extra_cols``. The minimum of several such structs is the
    best one, so the aggregation can run in stages.
    """
    candidate = struct((-score).alias("rank"), label.alias("label"), *extra_cols)
    return F.min(candidate if where is None else when(where, candidate))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies limits of up to 1000 in each task before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )
