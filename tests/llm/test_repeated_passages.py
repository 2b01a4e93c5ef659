from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from digzone.llm.minimizers import cut
from digzone.llm.repeated_passages import (
    remove_repeated_passages,
    review_repeated_passages,
)
from digzone.llm.reports import passage_removals
from digzone.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.llm.corpus import (
    as_multiset,
    replace_random_words,
    make_df,
    edge_case_documents,
    tokenize_words,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def brute_force(texts: list[str | None], length: int) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(t[n : n + length]) for t in encoded for n in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"x" * length
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    b
                    for b, is_removed in zip(text, removal_mask, strict=True)
                    if not is_removed
                ),
            )
        )
    return results


def assert_matches_brute_force(
    docs_df, rows: list[tuple], length: int, **options
) -> None:
    actual = collect_records(remove_repeated_passages(docs_df, length, **options))
    expected = brute_force([row[1] for row in rows], length)
    assert as_multiset(
        (row["doc_id"], row["removed"], row["kept"]) for row in actual
    ) == as_multiset(
        (row[0], *result) for row, result in zip(rows, expected, strict=True)
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 3), min_size=1, max_size=40), st.integers(1, 30))
def test_suffix_array_and_lcp_match_naive_sort(symbols, repeats):
    symbols = [*symbols * repeats, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    text = np.array(symbols, np.int16)
    suffixes = suffix_array(text)
    assert suffixes.tolist() == expected
    permuted_lcp, _ = compute_permuted_lcp(text, suffixes)
    for previous_start, start in list(zip(expected, expected[1:], strict=False))[
        ::repeats
    ]:
        assert permuted_lcp[start] == len(
            os.path.commonprefix([symbols[previous_start:], symbols[start:]])
        )


@settings(deadline=None)
@given(st.text("ab", min_size=1, max_size=60), st.integers(1, 13))
def test_each_window_is_in_one_segment_and_equal_windows_share_a_minimizer(
    pattern, num_candidates
):
    text = (pattern * 20 + "c" + pattern * 3).encode()
    minimizer_by_window = {}
    window_starts = []
    for minimizer, start, end in zip(*cut(text, 20, num_candidates), strict=True):
        assert end - start < 20 + 2 * num_candidates
        for offset in range(start, end - 19):
            assert (
                minimizer_by_window.setdefault(text[offset : offset + 20], minimizer)
                == minimizer
            )
            window_starts.append(offset)
    assert window_starts == list(range(len(text) - 19))


def test_handles_length_boundaries_overlaps_and_edge_case_rows(spark):
    at_threshold = generate_text("a", 200)[:400]
    below_threshold = generate_text("b", 200)[:399]
    split_passage = generate_text("c", 200)[:600]
    intra_doc_repeat = generate_text("d", 100)
    accented_text = generate_text("e", 150, "cc")
    rows = [
        (1, f"1{at_threshold}2"),
        (2, at_threshold),
        (3, f"1{below_threshold}2"),
        (4, f"3{below_threshold}4"),
        (5, split_passage),
        (6, generate_text(6, 80) + split_passage[:300]),
        (7, split_passage[300:] + generate_text(7, 80)),
        (8, f"{intra_doc_repeat} | {intra_doc_repeat}"),
        (9, "q" * 400),
        (10, "z" * 401),
        (11, "xy" * 50_000),
        (12, f"é{accented_text}é"),
        (13, f"©{accented_text}è"),
        *edge_case_documents(),
    ]
    assert_matches_brute_force(
        with_conflicting_columns(make_df(spark, rows)), rows, 400
    )


def test_splitting_skewed_minimizers_preserves_matches(spark):
    passage = generate_text("passage", 30)
    line = generate_text("line", 20)[:35]
    original = generate_text("original", 60)
    texts = [
        f"{generate_text(n, 12)} {passage} {generate_text(-n, 12)}" for n in range(60)
    ]
    texts += [
        f"{generate_text((n, 1), 12)} {line} {generate_text((n, 2), 12)}"
        for n in range(60)
    ]
    texts += [replace_random_words(original, n, 4) for n in range(60)]
    rows = list(enumerate(texts))
    assert_matches_brute_force(make_df(spark, rows), rows, 40, pieces_per_anchor=5)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_df(spark, [])).count() == 0


def test_report_on_the_sample_corpus(spark, town):
    docs = pq.read_table(f"{town}/documents.parquet").to_pylist()
    expected = []
    for doc, (spans, retained_bytes) in zip(
        docs, brute_force([d["text"] for d in docs], 400), strict=True
    ):
        size = len(doc["text"].encode())
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (doc["doc_id"], size, size - len(retained_bytes), len(spans), digest)
        )
    actual = passage_removals(spark, town).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(expected)
    for row in actual:
        assert sum(end - start for start, end in row.removed_spans) == row.n_removed
    words_by_doc = {
        doc["doc_id"]: tokenize_words(doc["text"])
        for doc in pq.read_table(f"{town}/documents.parquet").to_pylist()
    }
    ngrams_by_doc = {
        n: [hash(tuple(w[k : k + 51])) for k in range(len(w) - 50)]
        for n, w in words_by_doc.items()
    }
    ngram_counts = Counter(
        ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams
    )
    for row in actual:
        assert row.has_repeats == (
            row.n_removed > 0
            or any(ngram_counts[ngram] > 1 for ngram in ngrams_by_doc[row.doc_id])
        )


def test_repeated_ngrams_below_byte_threshold_are_flagged_but_not_removed(spark):
    def make_passage(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    duplicate_text = generate_text("copied", 200)
    rows = [
        (1, f"{generate_text(1, 99)} one {make_passage('a', 51)} one"),
        (2, f"{duplicate_text} {make_passage('A', 51)}!"),
    ]
    rows += [
        (3, duplicate_text),
        *((n, f"x{n} {make_passage('b', 50)} y{n}") for n in (4, 5)),
    ]
    actual = collect_records(
        review_repeated_passages(
            with_conflicting_columns(make_df(spark, rows + edge_case_documents()))
        )
    )
    assert len(actual) == len(rows + edge_case_documents())
    assert sorted(row["doc_id"] for row in actual if row["removed"]) == [
        2,
        3,
        9007,
        9007,
    ]
    assert sorted(row["doc_id"] for row in actual if row["has_repeats"]) == [
        1,
        2,
        3,
        9007,
        9007,
    ]
