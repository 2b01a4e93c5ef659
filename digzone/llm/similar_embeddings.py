"""Near-duplicate embedding search using an inverted multi-index, verified by cosine similarity.

Identical vectors are deduplicated first. The codebooks are fitted on a bounded sample, and every
vector is assigned to a cell. A brute-force search for a subset of the sample then measures how
many cells must be probed to reach the target recall. Finally, every vector probes that many cells.

Cells are packed into blocks of bounded size, with large cells spanning several, and each query
vector is sent once to every block it probes. A pair only needs to be compared once, so a query
skips cells with a lower id than its own. Blocks with many queries are replicated across several
salt buckets (``lanes``). Tasks return match counts and a spanning forest, never all the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from digzone.llm.batches import sizes_to_offsets, ranges, iter_key_runs
from digzone.llm.learning import uniform
from digzone.llm.multi_index import MultiIndex, fit_codebooks, to_unit_vectors
from digzone.operators.components import connected_components
from digzone.operators.in_task import least_connected
from digzone.operators.keyed import lookup_join, spread
from digzone.operators.lineage import materialize

ROWS_PER_BATCH = 512
# Each salt bucket takes this many queries per indexed row, so replication adds little overhead.
QUERIES_PER_INDEXED_ROW = 4
# Synthetic neighbours exactly at the threshold carry the weight of this many measured queries.
# They determine the probe count when the sample has few real neighbours.
PRIOR_QUERIES = 5
MATCHES_SCHEMA = "node bigint, links bigint, a bigint, b bigint"


@dataclass(frozen=True)
class IndexSearchConfig:
    """Search settings, including the minimum ``cosine`` and the target ``recall`` per vector.

    The codebooks have up to ``max_centroids`` entries, targeting about ``cell_rows`` vectors per
    cell. They are fitted on at most ``sample_rows`` vectors, of which ``recall_queries`` serve as
    brute-force queries. A task compares about ``block_rows`` vectors with one bucket of queries.
    """

    cosine: float = 0.9
    recall: float = 0.99
    cell_rows: int = 16
    max_centroids: int = 1024
    sample_rows: int = 32768
    recall_queries: int = 1024
    block_rows: int = 4096
    seed: int = 0


def find_similar_embeddings(
    vectors: DataFrame, config: IndexSearchConfig = IndexSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for every row.

    ``n_links`` counts the other rows found whose ``embedding`` meets the cosine threshold, in
    double precision. ``component_id`` is the minimum id in the component, and that row is kept.

    Null, empty and zero vectors, vectors with a null or non-finite element, and rows without an
    id match nothing and are kept. Vectors of different lengths never match. Duplicate rows match
    each other, and an id shared by different vectors may merge their components. Other columns
    are ignored. Empty input produces empty output.
    """
    is_valid = expr(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    digest = expr("struct(xxhash64(embedding) AS a, xxhash64(1, embedding) AS b)")
    hashed = vectors.select(
        col("vec_id").cast("bigint"),
        "embedding",
        when(is_valid, digest).alias("digest"),
    )
    deduplicated = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("vec_id"), count("*"), first("embedding"))
        .toDF("digest", "id", "copies", "vector")
        .withColumn("node", monotonically_increasing_id())
    )
    matches = materialize(_find_matches(deduplicated, config))
    components = connected_components(matches.filter("a != b"))
    results_by_digest = (
        deduplicated.join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components.selectExpr("node AS id", "component"), "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, id) AS first",
        )
    )
    return (
        lookup_join(hashed.drop("embedding"), results_by_digest, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(first, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _find_matches(deduplicated: DataFrame, config: IndexSearchConfig) -> DataFrame:
    """Return partial match counts (``links``) per ``node`` and edges from its id ``a`` to ``b``."""
    spark = deduplicated.sparkSession
    dimension_counts = deduplicated.groupBy(size("vector").alias("dimensions")).count()
    mode_expr = "max((count, dimensions)).dimensions"
    n_vectors, dimensions = dimension_counts.selectExpr("sum(count)", mode_expr).first()
    if not n_vectors:
        return spark.createDataFrame([], MATCHES_SCHEMA)
    sampled_rows = deduplicated.filter(
        uniform("digest") * n_vectors < 2 * config.sample_rows + 100
    )
    sampled_rows = (
        sampled_rows.orderBy("digest")
        .limit(config.sample_rows)
        .select("vector")
        .toArrow()
    )
    sample = to_unit_vectors(sampled_rows["vector"].combine_chunks(), dimensions)
    n_centroids = min(
        math.isqrt(n_vectors // config.cell_rows) + 1, config.max_centroids, len(sample)
    )
    codebooks = spark.sparkContext.broadcast(
        fit_codebooks(sample, n_centroids, config.seed)
    )

    def assign_cells(vectors: pa.Array) -> pa.Array:
        return pa.array(
            MultiIndex(codebooks.value).cells(to_unit_vectors(vectors, dimensions))
        )

    indexed = spread(deduplicated.drop("digest"), "node")
    indexed = materialize(
        indexed.withColumn("cell", arrow_udf(assign_cells, "bigint")("vector"))
    )
    n_probes = _tune_probe_count(
        indexed, codebooks, sample[: config.recall_queries], config
    )
    tiles = _build_tiles(indexed, codebooks, n_probes, config.block_rows)
    threshold = config.cosine
    return (
        spread(tiles, "tile")
        .groupBy("tile", size("vector"))
        .applyInArrow(lambda tile: _verify_tile(tile, threshold), MATCHES_SCHEMA)
    )


def _tune_probe_count(
    indexed: DataFrame,
    codebooks: Broadcast,
    queries: np.ndarray,
    config: IndexSearchConfig,
) -> int:
    """Return the minimum number of cells the queries must probe to reach the target recall."""
    queries_bc = indexed.sparkSession.sparkContext.broadcast(queries)
    threshold = config.cosine

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = MultiIndex(codebooks.value)
        for batch in _slice_by_rows(batches, 4 * ROWS_PER_BATCH):
            cosines = (
                queries_bc.value @ to_unit_vectors(batch["vector"], index.dimensions).T
            )
            # Exclude self-matches, which say nothing about the index's recall.
            is_match = (cosines >= threshold) & (cosines < 1 - 1e-12)
            for query in np.flatnonzero(is_match.any(axis=1)):
                cells, counts = np.unique(
                    batch["cell"].to_numpy()[is_match[query]], return_counts=True
                )
                steps = index.steps_to(queries_bc.value[query], cells)
                yield pa.record_batch(
                    {
                        "query": np.full(len(cells), query),
                        "steps": steps,
                        "count": counts,
                    }
                )

    neighbour_counts = indexed.select("vector", "cell").mapInArrow(
        find_exact_neighbours, "query bigint, steps bigint, count bigint"
    )
    # Safe to collect: the row count is bounded by the number of index cells.
    steps, recall_gains = (
        neighbour_counts.groupBy("query", "steps")
        .agg(F.sum("count").alias("count"))
        .selectExpr("steps", "count / sum(count) OVER (PARTITION BY query) AS share")
        .groupBy("steps")
        .sum("share")
        .toArrow()
        .columns
    )
    index = MultiIndex(codebooks.value)
    synthetic_cells = index.cells(_perturb_to_cosine(queries, threshold, config.seed))
    prior = np.concatenate(list(map(index.steps_to, queries, synthetic_cells[:, None])))
    weights = np.concatenate(
        [recall_gains.to_numpy(), np.full(len(prior), PRIOR_QUERIES / len(prior))]
    )
    cum_weights = np.cumsum(
        np.bincount(np.concatenate([steps.to_numpy(), prior]), weights)
    )
    return max(int(np.searchsorted(cum_weights, config.recall * cum_weights[-1])), 1)


def _perturb_to_cosine(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _build_tiles(
    indexed: DataFrame, codebooks: Broadcast, n_probes: int, block_rows: int
) -> DataFrame:
    """Route each vector to its own block as an indexed row, and to probed blocks as a query.

    ``visits`` lists the cells that a query probes and is null for indexed rows.
    """
    cell_sizes = np.zeros(MultiIndex(codebooks.value).side ** 2, np.int64)
    cells, counts = indexed.groupBy("cell").count().toArrow().columns
    cell_sizes[cells.to_numpy()] = counts.to_numpy()
    offsets_bc = indexed.sparkSession.sparkContext.broadcast(
        sizes_to_offsets(cell_sizes)
    )

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = MultiIndex(codebooks.value)
        offsets = offsets_bc.value
        for batch in _slice_by_rows(batches, ROWS_PER_BATCH):
            cell = batch["cell"].to_numpy()
            salt = batch["draw"].to_numpy()
            own_blocks = (
                offsets[cell] + salt % (offsets[cell + 1] - offsets[cell])
            ) // block_rows
            probed_cells = index.nearest_cells(
                to_unit_vectors(batch["vector"], index.dimensions), n_probes
            )
            query_idx, probed_blocks, probes = _group_probes_by_block(
                cell, probed_cells, offsets, block_rows
            )
            replicated = batch.take(np.concatenate([np.arange(len(batch)), query_idx]))
            blocks = pa.array(np.concatenate([own_blocks, probed_blocks]))
            probes = pa.concat_arrays([pa.nulls(len(batch), probes.type), probes])
            yield replicated.append_column("block", blocks).append_column(
                "visits", probes
            )

    salted = indexed.withColumn("draw", xxhash64("node"))
    schema = f"{salted.schema.toNullable().toDDL()}, block bigint, visits array<int>"
    routed = materialize(salted.mapInArrow(route_to_blocks, schema))
    n_buckets = ceil(count("visits") / (QUERIES_PER_INDEXED_ROW * block_rows)).alias(
        "lanes"
    )
    # Materialize so the size is known: a small table is broadcast, which avoids shuffling vectors.
    bucket_counts = materialize(
        routed.groupBy("block").agg(n_buckets).filter("lanes > 0")
    )
    bucket_ids = when(
        col("visits").isNull(), sequence(lit(0), col("lanes") - 1)
    ).otherwise(array(pmod("draw", "lanes")))
    return (
        lookup_join(routed, bucket_counts, ["block"], "inner")
        .withColumn("lane", explode(bucket_ids))
        .select(*indexed.columns, "visits", xxhash64("block", "lane").alias("tile"))
    )


def _group_probes_by_block(
    own_cells: np.ndarray,
    probed_cells: np.ndarray,
    offsets: np.ndarray,
    block_rows: int,
):
    """Group each query's probed cells by block, skipping empty cells and cell ids below its own."""
    query_idx = np.repeat(np.arange(len(probed_cells)), probed_cells.shape[1])
    cell = np.sort(probed_cells, axis=1).ravel()
    first_block = offsets[cell] // block_rows
    last_block = (offsets[cell + 1] - 1) // block_rows
    should_probe = (cell >= own_cells[query_idx]) & (offsets[cell + 1] > offsets[cell])
    n_blocks = np.where(should_probe, last_block - first_block + 1, 0)
    query_idx = query_idx.repeat(n_blocks)
    cell = cell.repeat(n_blocks)
    block = ranges(first_block, n_blocks)
    group_starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(block, prepend=-1)
    )
    probes = pa.ListArray.from_arrays(
        np.append(group_starts, len(cell)), cell.astype(np.int32)
    )
    return query_idx[group_starts], block[group_starts], probes


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each cell's indexed rows with its queries that sort before them by cell and id."""
    vectors = tile["vector"].combine_chunks()
    probes = tile["visits"].combine_chunks()
    vectors = to_unit_vectors(vectors, len(vectors[0]))
    nodes, ids, copies, cells = (
        tile[name].to_numpy() for name in ("node", "id", "copies", "cell")
    )
    rank = np.unique(np.column_stack([cells, ids, nodes]), axis=0, return_inverse=True)[
        1
    ]
    indexed_rows = np.flatnonzero(probes.is_null().to_numpy(zero_copy_only=False))
    indexed_rows = indexed_rows[np.argsort(cells[indexed_rows])]
    order = np.argsort(probes.flatten().to_numpy())
    probed_cells = probes.flatten().to_numpy()[order].astype(np.int64)
    query_rows = probes.value_parent_indices().to_numpy()[order]

    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start, end in iter_key_runs(cells[indexed_rows]):
        candidates = indexed_rows[start:end]
        query_start, query_end = np.searchsorted(
            probed_cells, [cells[candidates[0]], cells[candidates[0]] + 1]
        )
        for batch_start in range(query_start, query_end, ROWS_PER_BATCH):
            queries = query_rows[
                batch_start : min(batch_start + ROWS_PER_BATCH, query_end)
            ]
            is_similar = vectors[queries] @ vectors[candidates].T >= threshold
            is_match = is_similar & (rank[queries, None] < rank[candidates])
            if is_match.any():
                match_counts[queries] += is_match @ copies[candidates]
                match_counts[candidates] += copies[queries] @ is_match
                query_idx, candidate_idx = np.nonzero(
                    is_match & (roots[queries, None] != roots[candidates])
                )
                merged_roots = least_connected(
                    len(tile),
                    roots[queries[query_idx]],
                    roots[candidates[candidate_idx]],
                )
                roots = merged_roots[roots]
    has_match = match_counts > 0
    return pa.table(
        {
            "node": nodes[has_match],
            "links": match_counts[has_match],
            "a": ids[has_match],
            "b": ids[roots[has_match]],
        }
    )


def _slice_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch[start : start + max_rows]
