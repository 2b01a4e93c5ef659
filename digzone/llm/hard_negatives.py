"""Exact hard negative mining over quantised embeddings for contrastive training.

A hard negative has a different label from its anchor but scores almost as high as a positive.
Candidates that score even higher are likely false negatives and are excluded (Moreira et al.,
"NV-Retriever", 2024). Anchors and candidates are hashed into blocks by row, so frequent labels and
duplicates cause no skew. Each tile (pair of blocks) is scored with Kronecker-packed inner products
and emits only its local top k. One pass over the tiles finds the positives, and a second finds the
negatives in the score band below each positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from digzone.llm.kronecker import PackedVectors, max_norm
from digzone.llm.top_k import top_k_per_query
from digzone.operators.keyed import spread, union_all
from digzone.operators.lineage import materialize

# The inner product of two vectors fits in a bigint if both squared norms are below this limit.
SQUARED_LENGTH_LIMIT = 2.0**62

POSITIVE_COLUMNS = ("anchor", "id", "score")
NEGATIVE_COLUMNS = ("anchor", "positive", "id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Hard negative mining settings. Each component ``x`` is quantised to ``floor(scale * x)``.

    Each anchor gets up to ``positives`` positives. Each positive gets up to ``negatives`` negatives
    scoring between ``least_percent`` and ``most_percent`` of its score. ``block_rows`` only bounds
    task memory.
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256
    block_rows: int = 8192

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_rows) < 1:
            raise ValueError("Counts, scale and block size must be at least 1")

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the inclusive score range for negatives, which is empty for a score below 0."""
        lower = -(-self.least_percent * positive_score // 100)
        return lower, self.most_percent * positive_score // 100


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with both scores.

    ``embeddings`` has an integer ``vec_id``, an ``embedding`` and a ``label``. Scores are inner
    products with the anchor. Positives are the top-scoring other rows with the anchor's label. The
    negatives for each are the top-scoring rows with other labels within its score band, numbered
    from 1 in ``rank``. Ties go to the smaller ``vec_id``. Pairs with no negative are omitted.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or its
    quantised norm reaches 2**31, where scores would overflow. Shorter vectors, including empty
    ones, are zero-padded. Duplicate rows count separately, but a positive never shares its anchor's
    id. Other columns are ignored regardless of name, and empty input produces empty output.
    """
    rows = materialize(_quantise_embeddings(embeddings, is_anchor, mining.scale))
    counts = rows.agg(count_if("is_anchor"), F.count("*")).first()
    grid_shape = [max(math.ceil(count / mining.block_rows), 1) for count in counts]
    anchors = rows.filter("is_anchor")

    candidates = _map_block_pairs(
        anchors, rows, grid_shape, mining, _find_positives, POSITIVE_COLUMNS
    )
    positives = materialize(
        top_k_per_query(candidates, ["anchor"], mining.positives).selectExpr(
            "anchor",
            "bigint(rank) AS positive",
            "id AS positive_id",
            "score AS positive_score",
        )
    )
    scores = sort_array(collect_list("positive_score"), asc=False).alias(
        "positive_scores"
    )
    queries = anchors.join(
        positives.groupBy(col("anchor").alias("row")).agg(scores), "row"
    )

    candidates = _map_block_pairs(
        queries, rows, grid_shape, mining, _find_negatives, NEGATIVE_COLUMNS
    )
    return (
        top_k_per_query(candidates, ["anchor", "positive"], mining.negatives)
        .join(positives, ["anchor", "positive"])
        .join(anchors.selectExpr("row AS anchor", "id AS anchor_id"), "anchor")
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


class _EmbeddingBlock:
    """A block of rows sorted by id, with zero-padded vectors and integer-encoded labels."""

    def __init__(self, rows: pa.Table, width: int, labels: pa.Array) -> None:
        self.table = rows.sort_by("id")
        self.rows, self.ids = (self.table[name].to_numpy() for name in ("row", "id"))
        self.labels = pc.index_in(self.table["label"], labels).fill_null(-1).to_numpy()
        mask = (
            np.arange(width)
            < pc.list_value_length(self.table["vector"]).to_numpy()[:, None]
        )
        self.vectors = np.zeros(mask.shape, np.int64)
        self.vectors[mask] = pc.list_flatten(self.table["vector"]).to_numpy()


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows and quantise the rest. Null or non-finite values fail the norm check."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    return embeddings.filter(
        has_id_and_label & (squared_norm < SQUARED_LENGTH_LIMIT)
    ).select(
        monotonically_increasing_id().alias("row"),
        col("vec_id").cast("bigint").alias("id"),
        "label",
        transform(scaled, lambda x: floor(x)).alias("vector"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )


def _map_block_pairs(
    anchors: DataFrame,
    rows: DataFrame,
    grid_shape: list[int],
    mining: MiningConfig,
    func: Callable[[_EmbeddingBlock, _EmbeddingBlock, MiningConfig], list[tuple]],
    columns: tuple[str, ...],
) -> DataFrame:
    """Apply ``func`` to every combination of an anchor block and a row block."""
    anchor_blocks, row_blocks = grid_shape

    def explode_tiles(
        blocks: int, stride: int, other_blocks: int, other_stride: int
    ) -> Column:
        first = pmod(xxhash64("row"), blocks) * stride
        last = first + (other_blocks - 1) * other_stride
        return explode(sequence(first, last, lit(other_stride))).alias("tile")

    def process_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        corpus = tile.filter(pc.invert(tile["asks"]))
        results = []
        if len(queries) and len(corpus):
            width = pc.max(pc.list_value_length(tile["vector"])).as_py()
            labels = queries["label"].unique()
            results = func(
                _EmbeddingBlock(queries, width, labels),
                _EmbeddingBlock(corpus, width, labels),
                mining,
            )
        values = np.array(results, np.int64).reshape(-1, len(columns))
        return pa.table(dict(zip(columns, values.T, strict=True)))

    query_df = anchors.select(
        "*", explode_tiles(anchor_blocks, row_blocks, row_blocks, 1)
    )
    corpus_df = rows.select(
        "*", explode_tiles(row_blocks, 1, anchor_blocks, row_blocks)
    )
    tiled_df = union_all(
        [
            query_df.withColumn("asks", lit(True)),
            corpus_df.withColumn("asks", lit(False)),
        ]
    )
    schema = ", ".join(f"{name} bigint" for name in columns)
    return spread(tiled_df, "tile").groupBy("tile").applyInArrow(process_tile, schema)


def _find_positives(
    anchors: _EmbeddingBlock, rows: _EmbeddingBlock, mining: MiningConfig
) -> list[tuple]:
    results = []
    max_anchor_norm = max_norm(anchors.vectors)
    for label in np.intersect1d(anchors.labels, rows.labels):
        label_mask = rows.labels == label
        packed, ids = (
            PackedVectors(rows.vectors[label_mask], max_anchor_norm),
            rows.ids[label_mask],
        )
        for anchor in np.flatnonzero(anchors.labels == label):
            scores = packed.products(anchors.vectors[anchor])
            top_k = _top_k_indices(scores, ids != anchors.ids[anchor], mining.positives)
            results += [(anchors.rows[anchor], ids[row], scores[row]) for row in top_k]
    return results


def _find_negatives(
    anchors: _EmbeddingBlock, rows: _EmbeddingBlock, mining: MiningConfig
) -> list[tuple]:
    results = []
    packed = PackedVectors(rows.vectors, max_norm(anchors.vectors))
    for anchor, positive_scores in enumerate(
        anchors.table["positive_scores"].to_pylist()
    ):
        bands = [mining.band(score) for score in positive_scores]
        scores = packed.products(anchors.vectors[anchor])
        is_candidate = (rows.labels != anchors.labels[anchor]) & (
            scores >= min(bands)[0]
        )
        ids, scores = rows.ids[is_candidate], scores[is_candidate]
        for pos_rank, (lower, upper) in enumerate(bands, 1):
            top_k = _top_k_indices(
                scores, (scores >= lower) & (scores <= upper), mining.negatives
            )
            results += [
                (anchors.rows[anchor], pos_rank, ids[row], scores[row]) for row in top_k
            ]
    return results


def _top_k_indices(scores: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores within ``mask``. Ties go to the lower index."""
    indices = np.flatnonzero(mask)
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]
