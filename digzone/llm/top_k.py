"""Select the top-k rows per query from candidates produced by any number of tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, pmod, xxhash64

from digzone.operators.ranking import top_per_group

# Number of salt buckets per query in the first ranking stage.
SALT_BUCKETS = 256


def top_k_per_query(
    candidates: DataFrame, query_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per query, by descending ``score`` and then ascending ``id``.

    ``rank`` starts at 1. Only the top ``k`` rows of each salt bucket reach the final stage, so its
    input per query is bounded regardless of the number of candidates.
    """
    sort_keys = [desc("score"), col("id")]
    salted_df = candidates.withColumn("share", pmod(xxhash64("id"), SALT_BUCKETS))
    bucket_top_k = top_per_group(
        salted_df, [*query_cols, "share"], sort_keys, k, "rank"
    ).drop("share", "rank")
    return top_per_group(bucket_top_k, query_cols, sort_keys, k, "rank")
