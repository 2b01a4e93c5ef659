from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from digzone.llm.impact_tiles import (
    IMPACT_BITS,
    TopKAccumulator,
    build_postings,
    score_tile,
)
from digzone.llm.lexical_search import search_documents
from digzone.llm.reports import benchmark_search
from digzone.llm.words import split_words
from digzone.statements import render_statement
from tests.llm.corpus import (
    assert_matches_sql,
    as_multiset,
    make_df,
    edge_case_documents,
    tokenize_words,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id string, text string"


def brute_force_search(docs: list[tuple], items: list[tuple], top_k: int) -> list:
    doc_terms = [(doc[0], Counter(tokenize_words(doc[1]))) for doc in docs]
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    num_docs = sum(bool(terms) for _, terms in doc_terms)
    total_tokens = sum(t.total() for _, t in doc_terms)
    length_norms = [
        75 + 25 * terms.total() * num_docs // total_tokens for _, terms in doc_terms
    ]

    def score_term(term: str, tf: int, length_norm: int) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        return idf * (10**9 * tf // (1000 * tf + 12 * length_norm))

    ranked = []
    for item_id, text in items:
        query_terms = Counter(tokenize_words(text))
        scores = [
            (
                -sum(
                    n * score_term(term, terms[term], length_norm)
                    for term, n in query_terms.items()
                ),
                doc_id,
            )
            for (doc_id, terms), length_norm in zip(
                doc_terms, length_norms, strict=True
            )
            if doc_id is not None
        ]
        top_hits = enumerate(sorted(scores)[:top_k], 1)
        ranked += [
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in top_hits
            if score
        ]
    return ranked


@given(st.lists(st.text("aZ9 _\n\0éÉK𝔠")))
def test_split_words_matches_reference_tokenizer(texts):
    words = split_words(
        pa.array([text.encode() for text in ["x", *texts]], pa.binary())[1:]
    )
    assert words.counts.tolist() == [len(tokenize_words(text)) for text in texts]
    assert words.spellings.to_pylist() == [
        w.encode() for t in texts for w in tokenize_words(t)
    ]


def test_dot_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(0)
    weights = rng.integers(1 << 30, 1 << 31, (3, 2500))
    impacts = rng.integers((1 << IMPACT_BITS) - 9, 1 << IMPACT_BITS, (4, 2500))

    def to_postings(matrix: np.ndarray):
        text_ids, term_ids = np.nonzero(matrix)
        return build_postings(
            len(matrix), term_ids, text_ids, matrix[text_ids, term_ids]
        )

    expected = weights @ impacts.T
    assert expected.min() > 2**60
    assert np.array_equal(
        score_tile(to_postings(weights), to_postings(impacts)), expected
    )


def test_top_k_breaks_ties_by_lowest_id_across_tiles():
    rng = np.random.default_rng(1)
    accumulator = TopKAccumulator(items=3, count=5)
    scores = rng.integers(0, 3, (3, 200)) * [[1], [7], [0]]
    ids = rng.permutation(200)
    for tile in np.split(np.arange(200), [3, 40, 41, 150]):
        accumulator.offer(scores[:, tile], ids[tile])
    assert accumulator.items.tolist() == [0] * 5 + [1] * 5
    assert accumulator.ids.tolist() == [
        n for s in scores[:2] for n in sorted(ids[s == s.max()])[:5]
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 15_000])
def test_ranking_matches_brute_force(spark, block_bytes):
    docs = [
        (n, generate_text(n, 5 + n % 40)) for n in range(300)
    ] + edge_case_documents()
    docs += [(5000 - n, "Crowd of COPIES") for n in range(1200)]
    items = [(str(n), generate_text(("item", n), 6)) for n in range(150)]
    items += [
        ("crowd", "copies"),
        ("crowd", "copies"),
        (None, "ÜNÏ Ünï"),
        ("long", "ta " * 5000),
    ]
    items += [("null", None), ("empty", " ... "), ("unknown", "nowhere")]
    input_dfs = with_conflicting_columns(
        make_df(spark, docs)
    ), with_conflicting_columns(make_df(spark, items, ITEMS_SCHEMA))
    actual = search_documents(*input_dfs, count=7, block_bytes=block_bytes).collect()
    assert as_multiset(map(tuple, actual)) == as_multiset(
        brute_force_search(docs, items, 7)
    )


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [("a", "word")]), ([(1, "word")], []), ([(1, None)], [("a", "word")])],
)
def test_returns_no_results_when_documents_or_queries_have_no_terms(spark, docs, items):
    assert (
        search_documents(
            make_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_report_matches_reference_sql_on_the_sample_corpus(spark, town):
    assert_matches_sql(
        benchmark_search(spark, town), town, render_statement("benchmark_search")
    )
