from __future__ import annotations

import numpy as np

from digzone.llm.multi_index import MultiIndex, fit_codebooks
from digzone.llm.similar_embeddings import IndexSearchConfig, find_similar_embeddings
from tests.llm.corpus import (
    as_multiset,
    make_df,
    label_components,
    collect_records,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vector_with_similarity(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_traversal_visits_cells_in_distance_order():
    vectors = np.random.default_rng(1).normal(size=(300, 7))
    first_codebook, second_codebook = codebooks = fit_codebooks(vectors, 6, seed=0)
    centroids = np.array([[*a, *b] for a in first_codebook for b in second_codebook])
    cells_by_distance = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2))
    index = MultiIndex(codebooks)
    assert np.array_equal(index.cells(vectors), cells_by_distance[:, 0])
    for count in (1, 4, 36):
        assert np.array_equal(
            index.nearest_cells(vectors, count), cells_by_distance[:, :count]
        )
    assert index.steps_to(vectors[0], cells_by_distance[0]).tolist() == list(
        range(1, 37)
    )


def test_recall_against_brute_force_with_dense_cluster_and_near_threshold_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(900, 32))
    neighbors = [
        make_vector_with_similarity(base[n], (0.901, 0.899, 0.95)[n % 3], rng)
        for n in range(1, 450)
    ]
    dense_cluster = [
        make_vector_with_similarity(base[0], 0.97, rng) for _ in range(500)
    ]
    vectors = np.vstack([base, neighbors, dense_cluster, [base[0]] * 150])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = label_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )

    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    actual = (
        find_similar_embeddings(vectors_df, IndexSearchConfig(block_rows=200))
        .toArrow()
        .sort_by("vec_id")
    )
    link_counts = actual["n_links"].to_numpy()
    component_ids = actual["component_id"].to_pylist()
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() > 0.97 * adjacency.sum()
    assert link_counts[adjacency.sum(axis=1) == 1].mean() > 0.93
    assert all(
        components[n] == components[component_id]
        for n, component_id in enumerate(component_ids)
    )
    assert set(component_ids[-650:]) == {0}
    assert actual["kept"].to_pylist() == [
        n == component_id for n, component_id in enumerate(component_ids)
    ]


def test_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, -0.0],
        [1.0, None, 3.0],
        [1.0, nan, 3.0],
        [1.0, -inf, 3.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, start=10),
        (1, [1.0, 2.0, 3.0]),
        (1, [1.0, 2.0, 3.0]),
        (2, [1e300, 2e300, 3e300]),
        (3, [1e-300, 2e-300, 3e-300]),
        (4, [-1.0, -2.0, -3.0]),
        (5, [1.0, 2.0, 3.0, 0.0]),
        (6, [1.0, 2.0, 3.0, 0.1]),
        (None, [1.0, 2.0, 3.0]),
    ]
    actual = find_similar_embeddings(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    ).collect()
    assert as_multiset(map(tuple, actual)) == as_multiset(
        [
            *((vec_id, 0, vec_id, True) for vec_id in [*range(10, 22), 4, None]),
            *((vec_id, 3, 1, vec_id == 1) for vec_id in (1, 1, 2, 3)),
            (5, 1, 5, True),
            (6, 1, 5, False),
        ]
    )


def test_tables_without_valid_vectors(spark):
    assert find_similar_embeddings(make_df(spark, [], VECTOR_SCHEMA)).count() == 0
    (row,) = collect_records(
        find_similar_embeddings(make_df(spark, [(7, None)], VECTOR_SCHEMA))
    )
    assert row == {"vec_id": 7, "n_links": 0, "component_id": 7, "kept": True}
