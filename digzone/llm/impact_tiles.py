"""Exact integer scoring with dense float64 matrix products, and top-k documents per query item.

This is the per-task kernel of the lexical search. Each small batch of items forms a dense weight
tile over only the terms they use, which BLAS multiplies by a tile of document impacts. Doubles
represent integers exactly up to 2**53. Terms are chunked and weights are split into digits so that
no partial sum reaches that limit, which makes the result independent of BLAS summation order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from digzone.llm.batches import ranges

# Every impact is below 2**20.
IMPACT_BITS = 20
TERM_BITS = 10
TERMS_PER_PRODUCT = 1 << TERM_BITS
DIGIT_BITS = 53 - IMPACT_BITS - TERM_BITS


class Postings(NamedTuple):
    """A sparse matrix in COO format with a row for each of ``size`` texts, sorted by term."""

    size: int
    terms: np.ndarray
    texts: np.ndarray
    values: np.ndarray

    def dense(self, terms: np.ndarray, dtype: type) -> np.ndarray:
        """Return a dense matrix with one row per given term and one column per text."""
        starts = np.searchsorted(self.terms, terms)
        sizes = np.searchsorted(self.terms, terms, side="right") - starts
        indices = ranges(starts, sizes)
        tile = np.zeros((len(terms), self.size), dtype)
        tile[np.repeat(np.arange(len(terms)), sizes), self.texts[indices]] = (
            self.values[indices]
        )
        return tile


def build_postings(
    size: int, terms: np.ndarray, texts: np.ndarray, values: np.ndarray
) -> Postings:
    order = np.argsort(terms)
    return Postings(size, terms[order], texts[order], values[order])


def score_tile(weights: Postings, impacts: Postings) -> np.ndarray:
    """Return weight-impact dot products, with one row per item and one column per document."""
    scores = np.zeros((weights.size, impacts.size), np.int64)
    vocabulary = np.unique(weights.terms)
    for start in range(0, len(vocabulary), TERMS_PER_PRODUCT):
        terms = vocabulary[start : start + TERMS_PER_PRODUCT]
        weight_tile = weights.dense(terms, np.int64)
        impact_tile = impacts.dense(terms, np.float64)
        for shift in range(0, int(weight_tile.max()).bit_length(), DIGIT_BITS):
            digits = (weight_tile >> shift) & ((1 << DIGIT_BITS) - 1)
            scores += (digits.T.astype(np.float64) @ impact_tile).astype(
                np.int64
            ) << shift
    return scores


class TopKAccumulator:
    """Tracks the running top ``count`` documents with a positive score for each item."""

    def __init__(self, items: int, count: int) -> None:
        self._count = count
        self._needed = np.ones(items, np.int64)
        self.items = self.ids = self.scores = np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge a score tile into the running top k. Ties go to the smaller document id."""
        if len(ids) > self._count:
            kth_scores = np.partition(scores, -self._count, axis=1)[:, -self._count]
            np.maximum(self._needed, kth_scores, out=self._needed)
        rows, columns = np.nonzero(scores >= self._needed[:, None])
        items = np.concatenate([self.items, rows])
        ids = np.concatenate([self.ids, ids[columns]])
        scores = np.concatenate([self.scores, scores[rows, columns]])

        order = np.lexsort((ids, -scores, items))
        ranks = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        top_k = order[ranks < self._count]
        kth = order[ranks == self._count - 1]
        self._needed[items[kth]] = scores[kth]
        self.items, self.ids, self.scores = items[top_k], ids[top_k], scores[top_k]
