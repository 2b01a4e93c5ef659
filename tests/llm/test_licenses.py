from __future__ import annotations

import random
from fractions import Fraction

import pytest

from digzone.llm import licenses
from digzone.llm.license_texts import NOTICES, TEMPLATES
from digzone.llm.licenses import Template, find_licenses
from digzone.llm.reports import document_licenses
from digzone.statements import render_statement
from tests.llm.corpus import (
    assert_matches_sql,
    as_multiset,
    make_df,
    edge_case_documents,
    tokenize_words,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


def brute_force_license_matches(doc_id, text, templates, containment, stride) -> dict:
    words, matches = tokenize_words(text), []
    for template_id, template in enumerate(templates):
        phrase = tokenize_words(template.text)
        if template.verbatim:
            scores = {
                n: 1 for n in range(len(words)) if words[n : n + len(phrase)] == phrase
            }
        else:
            blocks = {
                n: set(words[n : n + 2 * stride]) for n in range(0, len(words), stride)
            }
            scores = {
                n: Fraction(len(b & {*phrase}), len({*phrase}))
                for n, b in blocks.items()
            }
            scores = {
                n: score
                for n, score in scores.items()
                if score >= Fraction(containment)
            }
        if scores:
            matches.append(
                {
                    "template": template_id,
                    "label": template.label,
                    "score": float(max(scores.values())),
                    "places": len(scores),
                    "first_word": min(scores),
                    "last_word": max(scores),
                }
            )
    return {"doc_id": doc_id, "n_words": len(words), "licenses": matches}


def random_case(seed: str) -> tuple[list[tuple], list[Template]]:
    """Generate documents and templates from a small, skewed vocabulary to get many near misses."""
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(40)]

    def make_text(num_words: int) -> str:
        return " ".join(
            rng.choices(
                vocabulary, [1 / (n + 1) for n in range(len(vocabulary))], k=num_words
            )
        )

    templates = [Template(f"set{n}", make_text(rng.randint(1, 8))) for n in range(20)]
    templates += [
        Template(f"run{n}", make_text(rng.randint(1, 3)), verbatim=True)
        for n in range(6)
    ]
    return [(n, make_text(rng.randint(0, 90))) for n in range(120)], templates


@pytest.mark.parametrize("containment", ["0.5", "0.8", "1"])
def test_candidate_filters_have_no_false_negatives(spark, containment):
    docs, templates = random_case(containment)
    actual_df = find_licenses(
        make_df(spark, docs), templates, float(containment), stride=8
    )
    expected = [
        brute_force_license_matches(*doc, templates, containment, 8) for doc in docs
    ]
    assert as_multiset(collect_records(actual_df)) == as_multiset(expected)


def test_common_notice_words_do_not_generate_candidates(spark, monkeypatch):
    candidate_counts = []
    original_candidate_pairs = licenses.candidate_pairs

    def spy_candidate_pairs(*args):
        pairs_df = original_candidate_pairs(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(licenses, "candidate_pairs", spy_candidate_pairs)
    notice = Template("made-up", "a b c d e f g h rare scarce unusual")
    # Documents 0-49 fail the prefix filter (only common words), 50 fails the length filter,
    # and 51 matches.
    docs = [(n, "a b c d e f g h") for n in range(50)] + [
        (50, "rare a b"),
        (51, notice.text),
    ]
    matches = collect_records(
        find_licenses(make_df(spark, docs), [notice]).filter("size(licenses) > 0")
    )
    assert [row["doc_id"] for row in matches] == [51] and candidate_counts == [1]


def test_detects_license_notices_and_names_in_edge_case_rows(spark):
    wrapped_notice = (
        NOTICES[1].text.upper().replace(" ", "\n * ").replace("BINARY", "compiled")
    )
    docs = edge_case_documents() + [
        (1, f"{generate_text(1, 50)} {wrapped_notice} {generate_text(2, 50)}"),
        (2, f"{generate_text(3, 30)} GNU\nGeneral--public LICENSE, cc by cc by-nc"),
        (3, "mit licenses, émit license, mİt license, apache the license, accc by"),
        (4, f"{generate_text(4, 40_000)} MIT License"),
        (None, "Apache License"),
        (None, "Apache License"),
    ]
    actual = collect_records(
        find_licenses(with_conflicting_columns(make_df(spark, docs)), TEMPLATES)
    )
    stride = max(32, *(len(template.words) for template in TEMPLATES))
    expected = [
        brute_force_license_matches(*doc[:2], TEMPLATES, "0.8", stride) for doc in docs
    ]
    assert as_multiset(actual) == as_multiset(expected)
    labels = {
        row["doc_id"]: [entry["label"] for entry in row["licenses"]] for row in actual
    }
    assert [labels[n] for n in (1, 2, 3, 4)] == [
        ["bsd"],
        ["gpl", "cc-by", "cc-by-nc"],
        [],
        ["mit"],
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    assert find_licenses(make_df(spark, []), NOTICES[:1]).count() == 0
    with pytest.raises(ValueError, match="no words"):
        Template("blank", " - ")
    with pytest.raises(ValueError, match="containment"):
        find_licenses(make_df(spark, []), NOTICES, containment=0)


def test_license_names_match_reference_sql_on_the_sample_corpus(spark, town):
    actual_df = document_licenses(spark, town)
    assert_matches_sql(
        actual_df.drop("labels", "score"), town, render_statement("license_names")
    )
    for row in collect_records(actual_df):
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert (row["score"] >= 0.8) == bool(row["labels"]) and 0 <= row["score"] <= 1
