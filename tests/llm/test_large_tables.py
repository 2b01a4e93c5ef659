"""Check reports with default settings against brute-force results on large and skewed tables."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from digzone.llm import reports
from tests.llm.corpus import replace_random_words, generate_text
from tests.support.parallel import run_cases_concurrently


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return paths to the largest sample corpus and synthetic data with small or large duplicate clusters."""
    rng = np.random.default_rng(0)
    paths = {"sample": f"{os.environ['TEST_DATA_DIR']}/sf0.1"}
    for name, hot_cluster_size in {"scattered": 0, "crowded": 1500}.items():
        paths[name] = str(tmp_path_factory.mktemp(name))
        vectors = rng.normal(size=(10, 64)).repeat(600, 0) / 2 + rng.normal(
            size=(6000, 64)
        )
        source_indices = np.concatenate(
            [rng.integers(6000, size=1500), np.zeros(hot_cluster_size, int)]
        )
        noise = rng.normal(size=(len(source_indices), 64)) * rng.uniform(
            0, 0.55, (len(source_indices), 1)
        )
        vectors = np.vstack(
            [vectors, vectors[source_indices] + noise, vectors[[1] * hot_cluster_size]]
        )
        embeddings = {
            "vec_id": range(len(vectors)),
            "embedding": list(vectors.astype(np.float32)),
        }
        pq.write_table(pa.table(embeddings), f"{paths[name]}/embeddings.parquet")

    original = generate_text("original", 200)
    passage = generate_text("passage", 120)
    texts = [generate_text(n, 150) for n in range(2000)] + [
        generate_text("copied", 150)
    ] * 2000
    texts += [replace_random_words(original, n, 2) for n in range(2000)]
    texts += [
        f"{generate_text((n, 0), 30)} {passage} {generate_text((n, 1), 30)}"
        for n in range(2000)
    ]
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, f"{paths['crowded']}/documents.parquet")
    return paths


def embedding_recall(spark, tables: str) -> None:
    embeddings = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    unit_vectors = np.array(embeddings["embedding"].to_pylist(), np.float64)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    expected_degrees = np.concatenate(
        [
            (batch @ unit_vectors.T >= 0.9).sum(1) - 1
            for batch in np.array_split(unit_vectors, 50)
        ]
    )
    groups = reports.embedding_groups(spark, tables).toArrow().sort_by("vec_id")
    actual_degrees = groups["n_links"].to_numpy()
    recall = np.mean(
        actual_degrees[expected_degrees > 0] / expected_degrees[expected_degrees > 0]
    )
    print(
        f"{tables}: {unit_vectors.shape}, {np.count_nonzero(expected_degrees)} linked, recall {recall:.4f}"
    )
    assert (actual_degrees <= expected_degrees).all() and recall >= 0.95


def held_out_labels(spark, tables: str) -> None:
    docs_df, labels_df = (
        reports.read_table(spark, tables, name) for name in ("documents", "labels")
    )
    scores_df = reports.score_documents(
        docs_df, labels_df.filter("doc_id % 4 != 0"), ("quality", "toxic")
    )
    held_out = scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").toArrow()
    for target in ("quality", "toxic"):
        y_true = held_out[target].to_numpy() > 0
        y_pred = held_out[f"{target}_score"].to_numpy() > 0.5
        recall = y_pred[y_true].mean()
        specificity = 1 - y_pred[~y_true].mean()
        print(
            f"{tables}: {target} right for {recall:.4f} of the 1s and {specificity:.4f} of the 0s"
        )
        assert min(recall, specificity) >= 0.8


def held_out_languages(spark, tables: str) -> None:
    docs_df = reports.read_table(spark, tables, "documents").select("doc_id", "lang")
    held_out_df = (
        reports.document_languages(spark, tables)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    metrics_df = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(score >= 0.5))"
    )
    accuracy, acceptance_rate = metrics_df.first()
    print(
        f"{tables}: language right for {accuracy:.4f}, accepted for {acceptance_rate:.4f}"
    )
    assert accuracy >= 0.9


def texts_by_id(tables: str) -> tuple[np.ndarray, list[bytes]]:
    docs = pq.read_table(f"{tables}/documents.parquet").sort_by("doc_id")
    return docs["doc_id"].to_numpy(), [
        (text or "").encode() for text in docs["text"].to_pylist()
    ]


def repeated_bytes(spark, tables: str) -> None:
    """Check passage removal against polynomial hashes of every 400-byte window in the corpus."""
    _, texts = texts_by_id(tables)
    base = 0x9E3779B97F4A7C15
    max_length = max(map(len, texts))
    powers, inverse_powers = (
        np.cumprod(np.full(max_length, b, np.uint64))
        for b in (base, pow(base, -1, 1 << 64))
    )

    def hash_windows(text: bytes) -> np.ndarray:
        prefix_sums = np.insert(
            np.cumsum(np.frombuffer(text, np.uint8) * powers[: len(text)]), 0, 0
        )
        return (prefix_sums[400:] - prefix_sums[:-400]) * inverse_powers[
            : max(len(text) - 399, 0)
        ]

    hashes = list(map(hash_windows, texts))
    _, hash_ids, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    repeat_masks = np.split(
        (counts > 1)[hash_ids], np.cumsum(list(map(len, hashes)))[:-1]
    )
    expected = []
    for text, is_repeated in zip(texts, repeat_masks, strict=True):
        cumulative_repeats = np.cumsum(
            np.pad(is_repeated, (400, len(text) - len(is_repeated)))
        )
        retained_bytes = np.frombuffer(text, np.uint8)[
            cumulative_repeats[400:] == cumulative_repeats[:-400]
        ]
        expected.append(hashlib.sha256(retained_bytes).hexdigest())
    actual = reports.passage_removals(spark, tables).toArrow().sort_by("doc_id")
    num_mismatches = sum(
        a != b for a, b in zip(actual["kept_sha256"].to_pylist(), expected, strict=True)
    )
    print(
        f"{tables}: {np.count_nonzero(actual['n_removed'])} texts lose bytes, {num_mismatches} differ"
    )
    assert num_mismatches == 0


def duplicate_groups(spark, tables: str) -> None:
    """Check near-duplicate groups against an exact similarity join.

    The join uses prefix filtering: similar sets share a shingle in the rarest quarter of each.
    """
    actual = reports.near_duplicate_groups(spark, tables).toArrow().sort_by("doc_id")
    ids, texts = texts_by_id(tables)
    shingle_sets = [
        {hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1)) if words}
        for words in (text.lower().split() for text in texts)
    ]
    hashes = np.concatenate(
        [np.fromiter(shingles, np.int64) for shingles in shingle_sets]
    )
    _, shingle_ids, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    sort_keys = np.split(
        counts[shingle_ids] << 32 | shingle_ids,
        np.cumsum(list(map(len, shingle_sets)))[:-1],
    )
    prefixes = [np.sort(keys)[: len(keys) // 4 + 1] for keys in sort_keys]
    tokens = np.concatenate(prefixes)
    doc_indices = np.repeat(range(len(shingle_sets)), list(map(len, prefixes)))
    order = np.argsort(tokens)[np.count_nonzero(tokens >> 32 == 1) :]
    components = np.arange(len(shingle_sets))
    seen_groups = set()
    for postings in np.split(
        doc_indices[order], np.flatnonzero(np.diff(tokens[order])) + 1
    ):
        if (
            np.ptp(components[postings]) == 0
            or (group := frozenset(postings.tolist())) in seen_groups
        ):
            continue
        seen_groups.add(group)
        for i, a in enumerate(postings):
            for b in postings[i:][components[postings[i:]] != components[a]].tolist():
                if 7 * len(shingle_sets[a] & shingle_sets[b]) >= 3 * (
                    len(shingle_sets[a]) + len(shingle_sets[b])
                ):
                    low, high = sorted(components[[a, b]])
                    components[components == high] = low
    num_mismatches = np.count_nonzero(
        actual["component_id"].to_numpy() != ids[components]
    )
    print(
        f"{tables}: {np.count_nonzero(ids != ids[components])} near duplicates, {num_mismatches} differ"
    )
    assert actual["n_shingles"].to_pylist() == list(map(len, shingle_sets))
    assert num_mismatches <= 0.01 * np.count_nonzero(ids != ids[components])


@pytest.mark.parametrize(
    ("compare", "tables"),
    [
        (embedding_recall, "scattered"),
        (embedding_recall, "crowded"),
        (held_out_labels, "sample"),
        (held_out_languages, "sample"),
        (repeated_bytes, "crowded"),
        (duplicate_groups, "sample"),
    ],
)
def test_reports_match_reference_on_large_tables(
    spark, request, folders, compare, tables
):
    run_cases_concurrently(
        request, lambda compare, tables: compare(spark, folders[tables])
    )
