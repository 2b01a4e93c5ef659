"""Prefix filtering to split a large candidate group into subgroups that may contain matches.

Pages built from one template share most of their shingles, so sketches cannot distinguish them
from near duplicates, but rare shingles can. With shingles ordered from rare to common, the entire
overlap of two sets lies in the suffix starting at their first shared shingle. For similarity
threshold ``t``, that suffix covers at least a fraction ``t`` of either matching set and
``2t / (1 + t)`` of the smaller (Xiao et al., 2008), so the filter has no false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode_outer,
    row_number,
    xxhash64,
)

from digzone.llm.batches import binary_to_numpy
from digzone.operators.components import connected_components
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize

# Tolerance for comparing fractions, so that rounding never excludes a pair at the threshold.
FLOAT_TOLERANCE = 1e-9


def split_by_rare_shingles(candidates: DataFrame, similarity: float) -> DataFrame:
    """Return the candidates that may match another ``component``, each with a finer ``group``."""
    candidates = candidates.withColumn("node", xxhash64("shingles"))
    shingle_col = explode_outer(arrow_udf(_listed, "array<bigint>")("shingles")).alias(
        "shingle"
    )
    tokens = candidates.select("node", "component", "n_shingles", shingle_col)
    shared_shingles = materialize(tokens.groupBy("shingle").count().filter("count > 1"))

    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    suffix_fraction = (
        row_number().over(frequency_window) / col("n_shingles") + FLOAT_TOLERANCE
    )
    ranked = lookup_join(tokens, shared_shingles, ["shingle"], "inner").withColumn(
        "behind", suffix_fraction
    )
    prefixes = materialize(ranked.filter(col("behind") >= similarity))

    may_link = (F.max("behind") >= 2 * similarity / (1 + similarity)) & (
        F.min("component") != F.max("component")
    )
    representatives = prefixes.groupBy("shingle").agg(
        F.min("node").alias("b"), may_link.alias("may_link")
    )
    edges = lookup_join(
        prefixes, representatives.filter("may_link"), ["shingle"], "inner"
    )
    subgroups = connected_components(edges.selectExpr("node AS a", "b").distinct())
    return candidates.drop("group").join(
        subgroups.selectExpr("node", "component AS group"), "node"
    )


def _listed(shingles: pa.Array) -> pa.Array:
    values, offsets = binary_to_numpy(shingles, np.int64)
    return pa.ListArray.from_arrays(offsets, values)
