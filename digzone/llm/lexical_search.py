"""Ranked lexical search that scores every query item against every document with integer BM25.

The first pass materializes the frequencies of the query terms in each document, and the corpus
statistics are aggregated from them. The second pass converts the frequencies to impacts and scores
them tile by tile with dense matrix products. Documents are never shuffled: each task emits only its
top k per item, so common terms and heavily duplicated documents cause no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    length,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from digzone.llm.batches import numpy_to_binary, binary_to_numpy, slice_by_bytes
from digzone.llm.impact_tiles import (
    TopKAccumulator,
    Postings,
    build_postings,
    score_tile,
)
from digzone.llm.rows import utf8
from digzone.llm.top_k import top_k_per_query
from digzone.llm.words import WordBatch, split_words
from digzone.operators.keyed import union_all
from digzone.operators.lineage import materialize

ITEMS_PER_TILE, DOCUMENTS_PER_TILE = 64, 512
SLICE_BYTES = 4 << 20
# Each block of items is broadcast. An item's size is its text plus RESULT_BYTES per result.
BLOCK_BYTES, RESULT_BYTES = 16 << 20, 8


class CorpusStats(NamedTuple):
    """The non-empty document count, total term count and document frequency of each term."""

    documents: int
    terms: int
    holders: np.ndarray


@dataclass(frozen=True)
class Bm25:
    """BM25 (Robertson and Zaragoza, 2009) with ``k1`` in tenths and ``b`` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie from 0 to 100 percent"
            )

    def weights(self, stats: CorpusStats) -> np.ndarray:
        """Return the inverse document frequency of each term, in thousandths."""
        ratios = (2 * stats.documents + 2) / (2 * stats.holders + 1)
        return np.floor(1000 * np.log(ratios)).astype(np.int64)

    def length_factors(self, lengths: np.ndarray, stats: CorpusStats) -> np.ndarray:
        """Return each document's length normalisation: 100 at mean length, higher if longer."""
        relative = (
            lengths.astype(object) * (self.b_percent * stats.documents) // stats.terms
        )
        return 100 - self.b_percent + relative.astype(np.int64)

    def impacts(self, counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 10**9 * counts // (1000 * counts + self.k1_tenths * length_factors)


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    count: int = 20,
    scorer: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``count`` documents per item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Both inputs need a ``text`` column. The score is the sum of weight times impact over the item's
    terms, including repeats. Only positive scores are returned, and ties are broken by ascending
    ``doc_id``. The total item size is computed first, and the items are then scored against all
    documents in blocks of about ``block_bytes``.

    Null or empty texts have no terms, and neither items nor documents are truncated. Duplicate
    rows in either input are handled independently. Documents with a null id count towards the
    statistics but are not returned; items with a null id still get results. Other columns are
    ignored, regardless of name. If either input is empty, the result is empty.
    """
    if count < 1:
        raise ValueError("A search must return at least one document")
    docs = docs.select(
        col("doc_id").cast("bigint").alias("id"), utf8("text").alias("text")
    )
    items = materialize(
        items.select(
            monotonically_increasing_id().alias("item"),
            "item_id",
            utf8("text").alias("text"),
        )
    )
    total_bytes = (
        items.agg(F.sum(length("text") + count * RESULT_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    candidates = union_all(
        _search_item_block(
            docs, items.filter(pmod(xxhash64("item"), num_blocks) == n), count, scorer
        )
        for n in range(num_blocks)
    )
    ranked = top_k_per_query(candidates, ["item"], count).join(
        items.drop("text"), "item"
    )
    return ranked.selectExpr("item_id", "rank", "id AS doc_id", "score")


def _search_item_block(
    docs: DataFrame, items: DataFrame, count: int, scorer: Bm25
) -> DataFrame:
    """Return each partition's top documents (``id``, ``score``) for each ``item`` in a block."""
    block = items.select("item", "text").toArrow()
    words = split_words(block["text"].combine_chunks())
    vocabulary = words.spellings.unique()
    term_counts = materialize(_count_document_terms(docs, vocabulary), "zstd")
    stats = _compute_corpus_stats(term_counts, len(vocabulary))
    tiles = _build_item_tiles(words, vocabulary, scorer.weights(stats))
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        (block["item"].to_numpy(), tiles)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_keys, tiles = broadcast_items.value
        accumulators = [TopKAccumulator(tile.size, count) for tile in tiles]
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_TILE):
                rows = batch[start : start + DOCUMENTS_PER_TILE]
                impacts = _build_impact_postings(rows, scorer, stats)
                for tile, top_k in zip(tiles, accumulators, strict=True):
                    top_k.offer(score_tile(tile, impacts), rows["id"].to_numpy())
        for tile_index, top_k in enumerate(accumulators):
            item = item_keys[tile_index * ITEMS_PER_TILE + top_k.items]
            yield pa.record_batch(
                {"item": item, "id": top_k.ids, "score": top_k.scores}
            )

    matching_docs = term_counts.filter("id IS NOT NULL AND length(terms) > 0")
    return matching_docs.mapInArrow(
        score_partition, "item bigint, id bigint, score bigint"
    )


def _count_terms(
    words: WordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, term ids and counts of in-vocabulary terms, sorted by text."""
    terms = words.numbers(vocabulary)
    in_vocab = terms >= 0
    pairs, counts = np.unique(
        words.owners[in_vocab] << 32 | terms[in_vocab], return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts


def _count_document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length``, with in-vocabulary ``terms`` and ``counts`` as int32."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_term_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch, "text", SLICE_BYTES):
                words = split_words(rows["text"])
                doc_indices, terms, counts = _count_terms(words, broadcast_vocab.value)
                offsets = np.searchsorted(doc_indices, np.arange(len(rows) + 1))
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "length": words.counts,
                        "terms": numpy_to_binary(terms, offsets),
                        "counts": numpy_to_binary(counts.astype(np.int32), offsets),
                    }
                )

    return docs.mapInArrow(
        count_term_freqs, "id bigint, length bigint, terms binary, counts binary"
    )


def _compute_corpus_stats(term_counts: DataFrame, vocab_size: int) -> CorpusStats:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(vocab_size, np.int64)
        for batch in batches:
            freqs += np.bincount(
                binary_to_numpy(batch["terms"], np.int32)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(freqs), "holders": freqs[freqs > 0]}
        )

    partial_counts = term_counts.select("terms").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    terms, sums = partial_counts.groupBy("term").sum("holders").toArrow().columns
    freqs = np.zeros(vocab_size, np.int64)
    freqs[terms.to_numpy()] = sums.to_numpy()
    num_docs, num_terms = term_counts.agg(
        count_if(col("length") > 0), F.sum("length")
    ).first()
    return CorpusStats(num_docs, num_terms or 0, freqs)


def _build_item_tiles(
    words: WordBatch, vocabulary: pa.Array, weights: np.ndarray
) -> list[Postings]:
    items, terms, counts = _count_terms(words, vocabulary)
    values, tiles = counts * weights[terms], []
    for start in range(0, len(words.counts), ITEMS_PER_TILE):
        size = min(ITEMS_PER_TILE, len(words.counts) - start)
        span = slice(*np.searchsorted(items, [start, start + size]))
        tiles.append(
            build_postings(size, terms[span], items[span] - start, values[span])
        )
    return tiles


def _build_impact_postings(
    rows: pa.RecordBatch, scorer: Bm25, stats: CorpusStats
) -> Postings:
    terms, offsets = binary_to_numpy(rows["terms"], np.int32)
    counts = binary_to_numpy(rows["counts"], np.int32)[0].astype(np.int64)
    doc_indices = np.repeat(np.arange(len(rows)), np.diff(offsets))
    factors = scorer.length_factors(rows["length"].to_numpy(), stats)
    return build_postings(
        len(rows), terms, doc_indices, scorer.impacts(counts, factors[doc_indices])
    )
