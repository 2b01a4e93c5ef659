from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from digzone.llm import language
from digzone.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from digzone.llm.learning import (
    Example,
    Ftrl,
    TrainingConfig,
    bounded_sample,
    fit_temperature,
    softmax,
)
from digzone.llm.reports import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    as_multiset,
    make_df,
    edge_case_documents,
    generate_text,
    collect_records,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 400, "bb": 40, "cc": 15}
    rows = [
        (n, generate_text((lang, n), 40, lang), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    return train_language_model(
        make_df(spark, rows + edge_case_documents()), TrainingConfig(max_rows=90)
    )


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    rows = [
        (n, generate_text(("new", lang, n), 8, lang), lang)
        for lang in SYLLABLES
        for n in range(30)
    ]
    predictions = collect_records(identify_languages(make_df(spark, rows), model))
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions
    )


def test_long_texts_are_not_truncated(spark, model):
    text = f"{generate_text(1, 3000, 'bb')} {generate_text(2, 90_000, 'cc')} {generate_text(3, 5, 'aa')}"
    ngram_count = language.NgramCounter().count(text.encode())[1].sum()
    assert ngram_count == 3 * (len(text) + 2) - 3
    padded_df = make_df(spark, [(1, "0 " * 200_000 + generate_text(4, 30, "cc"))])
    assert identify_languages(padded_df, model).first()["lang_pred"] == "cc"


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = generate_text("stretches", 500).encode()
    counter = language.NgramCounter()
    expected = counter.count(text)
    monkeypatch.setattr(language, "STRETCH", 97)
    assert all(map(np.array_equal, counter.count(text), expected))


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = with_conflicting_columns(make_df(spark, edge_case_documents()))
    for row in collect_records(identify_languages(docs_df, model)):
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert (row["lang_pred"] != "und") == (row["score"] > 0) == has_letter
    rows_with_letters = [
        row
        for row in collect_records(docs_df)
        if any(map(str.isalpha, row["text"] or ""))
    ]
    assert as_multiset(
        collect_records(filter_by_language(docs_df, model, min_score=0))
    ) == as_multiset(rows_with_letters)
    assert "aa" not in {
        row["lang"]
        for row in collect_records(filter_by_language(docs_df, model, 0.5, ("bb",)))
    }


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_df(spark, []))
    row = identify_languages(make_df(spark, [(1, "some words")]), empty_model).first()
    assert (row["lang_pred"], row["score"]) == ("und", 0.0)
    assert identify_languages(make_df(spark, []), model).count() == 0


def test_model_scales_to_600_languages(spark):
    def make_text(lang_index: int, seed: int) -> str:
        """Generate text in a Unicode range unique to the given synthetic language."""
        codepoint_offset = 0x4E00 + 26 * lang_index
        return "".join(
            c if c == " " else chr(codepoint_offset + ord(c))
            for c in generate_text(seed, 6)
        )

    rows = [(n, make_text(n % 600, n), f"l{n % 600}") for n in range(1800)]
    large_model = train_language_model(make_df(spark, rows[:1200]))
    predictions = collect_records(
        identify_languages(make_df(spark, rows[1200:]), large_model)
    )
    assert (
        len(large_model.languages) == 600
        and large_model.weights.size <= language.MAX_WEIGHTS
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) > 0.97


def test_ties_resolve_to_first_language(spark, model):
    zero_weight_model = replace(model, weights=np.zeros_like(model.weights))
    row = identify_languages(
        make_df(spark, [(1, generate_text(1, 9, "cc"))]), zero_weight_model
    ).first()
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(1 / 3))


def test_scores_match_reference_tf_idf_and_softmax(spark):
    def count_ngram_buckets(text: str) -> Counter:
        codepoints = [ord(c) * c.isalpha() for c in f" {text.lower()} "]
        counts = Counter()
        for start in range(len(codepoints)):
            ngram_hash = 1
            for codepoint in codepoints[start : start + 3]:
                ngram_hash = (
                    ((ngram_hash ^ ngram_hash >> 15) + codepoint) * 0x9E3779B1 % 2**32
                )
                counts[ngram_hash >> 15] += 1
        return counts

    rows = [
        (n, generate_text(n, 5, lang).title(), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 3)
    ]
    small_model = train_language_model(make_df(spark, rows))
    doc_freqs = Counter(
        bucket for _, text, _ in rows for bucket in count_ngram_buckets(text)
    )
    for row in collect_records(identify_languages(make_df(spark, rows), small_model)):
        tf_idf = {
            bucket: (1 + math.log(count))
            * (1 + math.log((1 + len(rows)) / (1 + doc_freqs[bucket])))
            for bucket, count in count_ngram_buckets(row["text"]).items()
        }
        logits = sum(
            value * small_model.weights[bucket] for bucket, value in tf_idf.items()
        )
        exp_logits = np.exp(
            logits / math.hypot(*tf_idf.values()) / small_model.temperature
        )
        assert row["score"] == pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(3)
    config = TrainingConfig(l1=0.3, l2=0.2)
    learner = Ftrl(6, 3, config)
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(*key: int) -> float:
        thresholded = -math.copysign(max(abs(z[key]) - config.l1, 0), z[key])
        return thresholded / (
            (config.smoothing + math.sqrt(n[key])) / config.rate + config.l2
        )

    for _ in range(60):
        example = Example(rng.permutation(6)[:3], rng.random(3), rng.integers(3))
        learner.learn([example])
        feature_values = list(zip(example.features, example.values, strict=True))
        exp_logits = [
            math.exp(sum(value * compute_weight(f, c) for f, value in feature_values))
            for c in range(3)
        ]
        for c in range(3):
            for f, value in feature_values:
                gradient = (
                    exp_logits[c] / sum(exp_logits) - (c == example.label)
                ) * value
                sigma = (
                    math.sqrt(n[f, c] + gradient**2) - math.sqrt(n[f, c])
                ) / config.rate
                z[f, c] += gradient - sigma * compute_weight(f, c)
                n[f, c] += gradient**2
    expected = [[compute_weight(f, c) for c in range(3)] for f in range(6)]
    assert np.allclose(learner.weights(), expected, atol=1e-4)


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(1)
    learner = Ftrl(202, 2, TrainingConfig(l1=2.0))
    rows = [
        (np.array([n % 2, 2 + rng.integers(200)]), np.ones(2), n % 2)
        for n in range(300)
    ]
    learner.learn([Example(*row) for row in rows])
    weights = learner.weights()
    assert weights[0, 0] > 1 and weights[1, 1] > 1 and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(size=(5000, 3))
    labels = [rng.choice(3, p=probs) for probs in softmax(logits)]
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.15)


def test_bounded_sample_respects_row_and_byte_limits(spark):
    df = spark.range(100).selectExpr(
        "id div 10 AS priority", "if(id = 0, 999, 10) AS bytes"
    )
    assert bounded_sample(df, 25, 1000).count() == 25
    assert bounded_sample(df, 25, 120).agg({"bytes": "sum"}).first()[0] == 120


def test_held_out_accuracy_and_calibration_on_the_sample_corpus(spark, town):
    true_langs = {
        d["doc_id"]: d["lang"]
        for d in pq.read_table(f"{town}/documents.parquet").to_pylist()
    }
    rows = collect_records(document_languages(spark, town))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    accuracy = np.mean(
        [row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out]
    )
    assert len(rows) == len(true_langs) and accuracy > 0.97
    assert np.mean([row["score"] for row in held_out]) == pytest.approx(
        accuracy, abs=0.03
    )
