from __future__ import annotations

import math
from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from digzone.llm.hard_negatives import MiningConfig, mine_hard_negatives
from digzone.llm.kronecker import PackedVectors, max_norm
from tests.llm.corpus import as_multiset, make_df, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_triples(rows: list[tuple], anchor_step: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and abs(x) < 1e9 for x in vector)
    ]
    triples = []
    for anchor_id, anchor, anchor_label in (
        row for row in vectors if row[0] % anchor_step == 0
    ):
        ranked = sorted(
            (-sum(map(mul, anchor, v)), n, label) for n, v, label in vectors
        )
        positives = [
            (n, -s)
            for s, n, label in ranked
            if label == anchor_label and n != anchor_id
        ][:5]
        for positive_id, positive_score in positives:
            negatives = [(n, -s) for s, n, label in ranked if label != anchor_label]
            hard_negatives = [
                (n, s)
                for n, s in negatives
                if 50 * positive_score <= 100 * s <= 95 * positive_score
            ][:3]
            for rank, (negative_id, negative_score) in enumerate(hard_negatives, 1):
                triples.append(
                    (
                        anchor_id,
                        positive_id,
                        rank,
                        negative_id,
                        positive_score,
                        negative_score,
                    )
                )
    return triples


@pytest.mark.parametrize("size", [0, 1, 11, 127, 300, 1 << 16, 1 << 29])
def test_packed_dot_products_are_exact_at_any_field_width(size):
    vectors = np.random.default_rng(size).integers(-size, size + 1, (50, 9))
    vectors[:2] = [[size], [-size]]
    packed = PackedVectors(vectors, max_norm(vectors))
    assert np.array_equal(
        [packed.products(anchor) for anchor in vectors], vectors @ vectors.T
    )
    assert not PackedVectors(vectors, 0.0).products(np.zeros(9, np.int64)).any()


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_triples_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    # Coarsely quantised components produce many ties and many scores on the score range boundaries.
    rows = [
        (n, list(rng.integers(-5, 6, 4) / 256), "abcd"[n % 7 % 4])
        for n in range(-9, 240)
    ]
    rows += [(n, [0.02, 0.01, -0.003, 0.0], "ab"[n % 3 // 2]) for n in range(300, 420)]
    rows += [
        (500, None, "a"),
        (504, [0.1, None, 0.1, 0.1], "a"),
        (508, [math.nan, 0.1, 0.1, 0.1], "a"),
        (512, [-math.inf, 0.1, 0.1, 0.1], "b"),
        (516, [1e30, 0.1, 0.1, 0.1], "b"),
        (520, [0.1, 0.1, 0.1, 0.1], None),
        (None, [0.1, 0.1, 0.1, 0.1], "a"),
        (524, [], "a"),
        (528, [0.01] * 700, "c"),
        (532, [0.01, 0.02], "alone"),
        (536, [-0.02, 0.02, 0.02, 0.0], "d"),
        (536, [-0.02, 0.02, 0.02, 0.0], "d"),
        (540, [0.02], "opposed"),
        (541, [-0.02], "opposed"),
    ]
    embeddings_df = with_conflicting_columns(make_df(spark, rows, EMBEDDINGS_SCHEMA))
    result_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 4 == 0, MiningConfig(block_rows=block_rows)
    )
    expected = brute_force_triples(rows, 4)
    assert len(expected) > 1000 and as_multiset(
        map(tuple, result_df.collect())
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.5], "a"), (2, [0.5], "a"), (3, [0.4], "b")]]
)
def test_returns_no_triples_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            make_df(spark, rows, EMBEDDINGS_SCHEMA), lit(None) > 0
        ).collect()
        == []
    )
