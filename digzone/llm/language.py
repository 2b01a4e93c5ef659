"""Language identification using logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained with
follow-the-regularised-leader (FTRL) on a bounded, class-balanced sample, and a temperature is
fitted on a holdout split of that sample. Prediction requires no shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from digzone.llm.batches import make_text_udf
from digzone.llm.learning import (
    Example,
    Ftrl,
    TrainingConfig,
    bounded_sample,
    fit_temperature,
    compute_logits,
    softmax,
    split_for_calibration,
    uniform,
)
from digzone.llm.rows import pack_rows, unpack_rows, utf8
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# The model is broadcast, so its size is capped regardless of the number of languages. Buckets
# share a weight row when the cap leaves fewer rows than buckets.
MAX_WEIGHTS = 1 << 24
# Long texts are processed in chunks of this many characters.
STRETCH = 1 << 20
GOLDEN_RATIO = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. ``weights`` is indexed by ``[bucket % num_rows, language]``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


class NgramCounter:
    """Counts the hashed n-grams of lowercased text, treating non-letters as spaces."""

    def __init__(self) -> None:
        self._letters: np.ndarray | None = None

    def count(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buckets and their counts, both empty if the text has no letters."""
        if self._letters is None:
            chars = np.arange(sys.maxunicode + 1, dtype=np.uint32)
            self._letters = np.where(
                np.strings.isalpha(chars.view("U1")), chars, np.uint32(0)
            )
        padded = f" {text.decode(errors='replace').lower()} "
        codes = self._letters.take(np.frombuffer(padded.encode("utf-32-le"), np.uint32))
        if not codes.any():
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        if len(codes) <= STRETCH:
            return np.unique(_buckets(codes), return_counts=True)
        counts = sum(
            np.bincount(_buckets(codes[start:]), minlength=BUCKETS)
            for start in range(0, len(codes), STRETCH)
        )
        return np.flatnonzero(counts), counts[counts > 0]


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``; ``doc_id`` is only used for sampling.

    Rows with a null ``lang`` or no letters are ignored, and duplicates are kept. If no rows
    remain, the model has no languages. Otherwise it covers every language in the sample, with no
    limit on their number.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"),
        utf8("text").alias("text"),
        uniform("doc_id", "text").alias("draw"),
    )
    language_counts = materialize(labelled.groupBy("lang").count())
    # Scale the random draw by the language's row count to balance the sample across languages.
    prioritized = lookup_join(labelled, language_counts, ["lang"], "inner").selectExpr(
        "lang", "text", "draw * count AS priority", "length(text) AS bytes"
    )
    sample = bounded_sample(prioritized, config.max_rows, config.max_bytes).toArrow()
    idf = _compute_idf(labelled)
    counter = NgramCounter()

    vectors = []
    for language, text in zip(sample["lang"].to_pylist(), sample["text"], strict=True):
        buckets, counts = counter.count(text.as_py())
        if len(buckets):
            vectors.append((buckets, _tf_idf(counts, idf[buckets]), language))
    languages = tuple(sorted({language for *_, language in vectors}))
    label_ids = {language: index for index, language in enumerate(languages)}
    num_rows = min(MAX_WEIGHTS // max(len(languages), 1), BUCKETS)
    train, holdout = split_for_calibration(
        [
            Example(*_fold_buckets(*vector, num_rows), label_ids[language])
            for *vector, language in vectors
        ]
    )
    learner = Ftrl(num_rows, len(languages), config)
    learner.learn(train, config.epochs)
    weights = learner.weights()
    temperature = fit_temperature(
        compute_logits(holdout, weights), [row.label for row in holdout]
    )
    return LanguageModel(languages, idf, weights, temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the predicted language of ``text``, and its ``score`` to every row.

    The score is a calibrated probability. Null texts and texts without letters get ``und`` with
    score 0, as do all texts if the model has no languages. Ties are broken alphabetically. Each
    row, including duplicates, is classified independently on its full text. Existing columns with
    either output name are overwritten, and empty input returns an empty result.
    """
    predictions = _predict_languages(docs, model)
    return unpack_rows(
        predictions, lang_pred=col("guess.language"), score=col("guess.score")
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages``, leaving their columns unchanged.

    ``languages`` defaults to all languages in the model. The predicted probability must be at
    least ``min_score``. Rows that ``identify_languages`` labels ``und`` are dropped.
    """
    is_allowed = col("guess.language").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (col("guess.score") > 0) & (col("guess.score") >= min_score)
    return unpack_rows(
        _predict_languages(docs, model).filter(is_allowed & is_confident)
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    languages = model.languages
    counter = NgramCounter()
    calibrated_weights = model.weights / model.temperature
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.idf, calibrated_weights)
    )

    def predict(text: bytes) -> tuple[str, float]:
        buckets, counts = counter.count(text)
        if not len(buckets) or not languages:
            return UNDETERMINED, 0.0
        idf, weights = broadcast_model.value
        bucket_weights = weights.take(buckets, 0, mode="wrap")
        probabilities = softmax(_tf_idf(counts, idf.take(buckets)) @ bucket_weights)
        return languages[probabilities.argmax()], float(probabilities.max())

    predict_udf = make_text_udf(predict, "struct<language: string, score: double>")
    return pack_rows(docs, guess=predict_udf(utf8("text")))


def _buckets(codes: np.ndarray) -> np.ndarray:
    """Return the hash bucket of every n-gram that starts in the first chunk of code points."""
    codes = codes[: STRETCH + MAX_NGRAM_LENGTH - 1]
    hashes = [(codes + np.uint32(1)) * GOLDEN_RATIO]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + codes[offset:]) * GOLDEN_RATIO
        )
    return np.concatenate([h[:STRETCH] for h in hashes]) >> (32 - BUCKET_BITS)


def _fold_buckets(
    buckets: np.ndarray, values: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map buckets to weight rows, returning the distinct rows and their summed values."""
    row_indices, inverse = np.unique(buckets % num_rows, return_inverse=True)
    return row_indices, np.bincount(inverse, values).astype(np.float32)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Compute L2-normalised TF-IDF values with sublinear term frequency."""
    values = (1 + np.log(counts.astype(np.float32))) * idf
    return values / np.sqrt(values @ values)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute IDF from per-partition counts. An extra last bucket counts texts with letters."""
    counter = NgramCounter()

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                buckets, _ = counter.count(text.as_py())
                freqs[buckets] += 1
                freqs[BUCKETS] += len(buckets) > 0
        yield pa.record_batch(
            {"bucket": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "bucket bigint, texts bigint"
    )
    buckets, sums = partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    freqs = np.zeros(BUCKETS + 1)
    freqs[buckets.to_numpy()] = sums.to_numpy()
    return (1 + np.log((1 + freqs[BUCKETS]) / (1 + freqs[:BUCKETS]))).astype(np.float32)
