"""Mix sources to target weights using systematic sampling.

Within each source, the documents' expected copy counts are cumulatively summed and shifted by one
random offset. A document is sampled once for each integer in its interval (Madow, 1949). Documents
are sorted by size, so a source's sampled size differs from its target by less than its largest
document. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from digzone.llm.ranks import compute_block_offsets, hash_block, with_rank
from digzone.llm.rows import pack_rows, unpack_rows
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize

# Offsets are multiples of 2**-16, so adding one to an integer is exact in floating point.
OFFSET_STEPS = 1 << 16


@dataclass(frozen=True)
class MixConfig:
    """Targets ``share`` times the corpus size, using each source at most ``max_repeats`` times."""

    share: float = 1.5
    max_repeats: float = 2.0
    seed: int = 0


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    num_words = regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(num_words, lit(0)).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the ``pattern`` weights round-robin to sources sorted by code point, nulls last."""
    order = col("source").asc_nulls_last()
    sources = docs.select("source").distinct().repartitionByRange(order)
    sources = materialize(sources.withColumn("block", spark_partition_id()))
    offsets = compute_block_offsets(sources.groupBy("block").count(), [], ["block"])
    weight = lit([float(weight) for weight in pattern])[col("rank") % len(pattern)]
    return with_rank(sources, offsets, ["block"], order).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Add ``size``, ``copies``, ``source_size`` and ``target`` to every document.

    ``weights`` has a ``weight`` for each ``source``, and ``size`` defaults to the word count of
    ``text``. Targets are proportional to the weights and capped by ``config.max_repeats``; a capped
    source's shortfall is redistributed among the others by weight.

    Null is treated as a regular source. Sources with no positive weight or zero total size
    contribute nothing, duplicate weights are summed, and a null size counts as 0. Duplicate rows
    are sampled individually. The result does not depend on partitioning, except that rows with the
    same source, size and ``doc_id`` (which may be null) can swap copy counts. Existing columns
    with the four output names are overwritten, and empty input returns an empty result.
    """
    columns = ("size", "source_size", "target", "copies")
    return unpack_rows(
        _compute_copy_counts(docs, weights, config, size),
        **{name: col(name) for name in columns},
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    size: Column | None = None,
) -> DataFrame:
    """Repeat each row by its ``plan_mix`` copy count, leaving its columns unchanged."""
    copy = explode(array_repeat(lit(True), col("copies").cast("int")))
    return unpack_rows(
        _compute_copy_counts(docs, weights, config, size).select("row", copy)
    )


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig, size: Column | None
) -> DataFrame:
    sort_key = xxhash64("doc_id", lit(config.seed))
    packed = pack_rows(
        docs,
        group=_null_safe_source_key(),
        size=word_count() if size is None else coalesce(size.cast("bigint"), lit(0)),
        order=sort_key,
        block=hash_block(docs.sparkSession, sort_key),
    )
    counts = materialize(packed.groupBy("group", "size", "block").count())
    offsets = compute_block_offsets(counts, ["group"], ["size", "block"])
    offsets = lookup_join(
        offsets, _targets(counts, weights, config), ["group"], "inner"
    )
    ranked = with_rank(packed, offsets, ["group", "size", "block"], "order")

    # The sampling rate is constant within a source, so a document's prefix sum is rank * rate.
    rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(config.max_repeats)
    )
    random_offset = (
        pmod(xxhash64("group", lit(config.seed)), OFFSET_STEPS) / OFFSET_STEPS
    )
    start, end = (floor((col("rank") + step) * rate + random_offset) for step in (0, 1))
    return ranked.withColumn("copies", least(end - start, ceil(rate)))


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _targets(counts: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    sizes = counts.groupBy("group").agg(expr("sum(size * count)").alias("source_size"))
    weights = weights.groupBy(_null_safe_source_key().alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        sizes.join(weights, "group", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    target = least(
        col("weight") * _solve_size_per_weight(sources, config),
        col("source_size") * float(config.max_repeats),
    )
    return sources.select("group", "source_size", target.alias("target"))


def _solve_size_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Find the size per unit of weight by water-filling until no more sources reach their cap."""
    scale, prev_num_uncapped = 0.0, None
    while True:
        has_weight = col("weight") > 0
        is_capped = col("source_size") * config.max_repeats <= col("weight") * scale
        total_size, capped_size, uncapped_weight, num_uncapped = sources.agg(
            F.sum("source_size"),
            F.sum(when(has_weight & is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(has_weight & ~is_capped),
        ).first()
        if num_uncapped in (0, prev_num_uncapped):
            return scale
        scale = max(
            scale,
            (config.share * total_size - config.max_repeats * capped_size)
            / uncapped_weight,
        )
        prev_num_uncapped = num_uncapped
