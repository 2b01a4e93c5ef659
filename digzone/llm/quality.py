"""Document classification with co-training (Blum and Mitchell, 1998).

Each document has two feature views. The *content* view is its set of words and symbol sequences.
The *page* view consists of metadata columns and size and layout statistics. Each view has its own
classifier. In every round, both score all unlabelled documents, and the most confident predictions
of each become pseudo-labels for the other. The calibrated views are then combined.

The texts are read once. Later passes use the materialized features.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    desc,
    exp,
    lit,
    pmod,
    when,
    xxhash64,
)

from digzone.llm.batches import sizes_to_offsets, make_text_udf
from digzone.llm.words import NORMALISATION_TABLE, normalised_words
from digzone.llm.learning import (
    BANDS_PER_OCTAVE,
    Example,
    Ftrl,
    TrainingConfig,
    bounded_sample,
    fit_temperature,
    compute_logits,
    split_for_calibration,
    uniform,
)
from digzone.llm.rows import utf8
from digzone.operators.keyed import lookup_join
from digzone.operators.lineage import materialize

VIEWS = ("content", "page")
# Number of feature hashing buckets. One extra bias bucket is set in every document.
BUCKETS = 1 << 20
BIAS_BUCKET = BUCKETS
# Pseudo-count for additive smoothing of every feature, applied at the same rate to both classes.
SMOOTHING_COUNT = 10

SYMBOL_BYTE_TABLE = bytes(
    byte if NORMALISATION_TABLE[byte] == 0x20 else 0x20 for byte in range(256)
)
# Character classes whose proportions are used as layout features.
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,?",
    " \t",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(n) in chars for n in range(256)] for chars in CHARACTER_CLASSES], float
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Settings for co-training.

    In each of the ``rounds``, a view pseudo-labels about ``taught_per_round`` more rows than in the
    previous one, each with a predicted probability of at least ``confidence``. The limits in
    ``training`` apply separately to the labelled sample and to each round's pseudo-labelled sample.
    """

    rounds: int = 2
    taught_per_round: int = 500
    confidence: float = 0.95
    training: TrainingConfig = TrainingConfig(
        epochs=2, rate=0.5, smoothing=1.0, l1=3.0, l2=0.1
    )


class ViewClassifier:
    """A binary classifier for one view, calibrated on held-out labelled rows.

    Each feature is scaled by its absolute log-count ratio (Wang and Manning, 2012), so that a few
    discriminative words are not outweighed by hundreds of uninformative ones.
    """

    def __init__(
        self, labelled: Sequence[Example], training_config: TrainingConfig
    ) -> None:
        self._labelled, self.held_back = split_for_calibration(labelled)
        self._training = training_config
        self.learn([])

    def learn(self, pseudo_labelled: Sequence[Example]) -> None:
        """Refit the classifier from scratch on the labelled and pseudo-labelled examples."""
        examples = [*self._labelled, *pseudo_labelled]
        scale = _abs_log_count_ratios(examples)
        learner = Ftrl(BUCKETS + 1, 2, self._training)
        scaled = [row._replace(values=scale[row.features]) for row in examples]
        learner.learn(scaled, self._training.epochs)
        weights = learner.weights() * scale[:, None]
        labels = [row.label for row in self.held_back]
        self.weights = weights / fit_temperature(
            compute_logits(self.held_back, weights), labels
        )

    def log_odds(self, spark: SparkSession, features_col: str) -> Column:
        broadcast_weights = spark.sparkContext.broadcast(
            self.weights[:, 1] - self.weights[:, 0]
        )

        def score_batch(rows: pa.Array) -> pa.Array:
            starts = sizes_to_offsets(rows.value_lengths().to_numpy())[:-1]
            weights = broadcast_weights.value[rows.flatten().to_numpy()]
            return pa.array(np.add.reduceat(weights, starts, dtype=np.float64))

        return arrow_udf(score_batch, "double")(features_col)


def score_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata: Sequence[str] = ("source", "lang"),
    settings: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return ``doc_id`` and each target's probability, as ``<target>_score``, for every row.

    ``labels`` has a ``doc_id`` and a 0/1 column for each target. ``<target>_content`` and
    ``<target>_page`` are the probabilities predicted by the individual views.

    Null text is treated as empty, and null metadata as a regular value. Null labels and labels for
    unknown documents are ignored. Multiple labels for a document are resolved by majority vote,
    and a tie leaves it unlabelled. Every row is scored regardless of its id. With no labels, all
    probabilities are 0.5. Other columns are ignored, and empty input produces empty output.
    """
    features = materialize(_extract_features(docs, metadata), "zstd")
    scores = {}
    for target in targets:
        log_odds = _co_train(features, _majority_vote(labels, target), settings)
        scores |= {
            f"{target}_{name}": 1 / (1 + exp(-logit))
            for name, logit in log_odds.items()
        }
    return features.select(
        "doc_id", *(score.alias(name) for name, score in scores.items())
    )


def _co_train(
    features: DataFrame, labels: DataFrame, settings: CoTrainingConfig
) -> dict[str, Column]:
    """Co-train on one target and return the combined (``score``) and per-view log odds."""
    spark = features.sparkSession
    training_config = settings.training
    sample = _collect_sample(
        lookup_join(features, labels, ["doc_id"], "inner"), training_config
    )
    models = {
        view: ViewClassifier(_build_examples(sample, view), training_config)
        for view in VIEWS
    }
    positive_rate = (sum(sample["label"].to_pylist()) + 1) / (len(sample) + 2)

    for round_number in range(1, settings.rounds + 1):
        scored = features.select(
            "doc_id",
            "priority",
            *(models[view].log_odds(spark, view).alias(view) for view in VIEWS),
        )
        unlabelled = lookup_join(scored, labels, ["doc_id"], "left_anti")
        rows_per_view = round_number * settings.taught_per_round
        pseudo_labels = select_pseudo_labels(
            unlabelled, rows_per_view, positive_rate, settings.confidence
        )
        pseudo_labelled = _collect_sample(
            features.join(broadcast(materialize(pseudo_labels)), "priority"),
            training_config,
        )
        for view in VIEWS:
            other_view_rows = pseudo_labelled.filter(pc.field("teacher") != view)
            models[view].learn(_build_examples(other_view_rows, view))

    # Assuming conditionally independent views, sum their log odds and count the prior only once.
    prior = math.log(positive_rate / (1 - positive_rate))
    holdout_logits = sum(
        compute_logits(model.held_back, model.weights) for model in models.values()
    ) - [0, prior]
    temperature = fit_temperature(
        holdout_logits, [row.label for row in models["page"].held_back]
    )
    log_odds = {view: models[view].log_odds(spark, view) for view in VIEWS}
    return {
        "score": (log_odds["content"] + log_odds["page"] - prior) / temperature,
        **log_odds,
    }


def select_pseudo_labels(
    scored: DataFrame, rows_per_view: int, positive_rate: float, confidence: float
) -> DataFrame:
    """Select about ``rows_per_view`` of each view's most confident predictions as pseudo-labels.

    ``scored`` has a uniform ``priority`` and the log odds of each view. The result has ``priority``,
    ``teacher`` (the predicting view) and ``label``, with ``positive_rate`` of the quota allotted to
    class 1. Rows are counted in narrow confidence bands rather than ranked, and the band where a
    quota runs out is sampled by priority, so tied scores add no cost.
    """
    predictions = scored.unpivot("priority", list(VIEWS), "teacher", "log_odds")
    confident_predictions = materialize(
        predictions.filter(
            F.abs("log_odds") >= math.log(confidence / (1 - confidence))
        ).selectExpr(
            "priority",
            "teacher",
            "int(log_odds > 0) AS label",
            f"floor(log2(1 + abs(log_odds)) * {BANDS_PER_OCTAVE}) AS band",
        )
    )
    band_counts = confident_predictions.groupBy("teacher", "label", "band").count()
    confidence_window = Window.partitionBy("teacher", "label").orderBy(desc("band"))
    preceding_count = F.sum("count").over(confidence_window) - col("count")
    quota = ceil(
        when(col("label") == 1, positive_rate).otherwise(1 - positive_rate)
        * rows_per_view
    )
    sampling_rates = band_counts.withColumn(
        "drawn", (quota - preceding_count) / col("count")
    ).filter("drawn > 0")
    # Each sampled band accounts for at least one row of a quota, which bounds the broadcast size.
    return (
        confident_predictions.join(
            broadcast(sampling_rates), ["teacher", "label", "band"]
        )
        .filter("priority < drawn")
        .select("priority", "teacher", "label")
        .distinct()
    )


def _abs_log_count_ratios(examples: Sequence[Example]) -> np.ndarray:
    """Return the absolute log ratio of each feature's smoothed rates in the two classes."""
    counts = np.zeros((2, BUCKETS + 1), np.float32)
    for row in examples:
        counts[row.label, row.features] += 1
    class_sizes = counts[:, [BIAS_BUCKET]] + 1
    rates = counts / class_sizes + SMOOTHING_COUNT / class_sizes.sum()
    return np.append(np.abs(np.log(rates[1] / rates[0]))[:BIAS_BUCKET], np.float32(1))


def _majority_vote(labels: DataFrame, target: str) -> DataFrame:
    votes = labels.groupBy(col("doc_id").cast("bigint").alias("doc_id")).agg(
        avg(col(target).cast("int")).alias("vote")
    )
    return votes.filter("vote != 0.5").selectExpr("doc_id", "int(vote > 0.5) AS label")


def _collect_sample(df: DataFrame, training_config: TrainingConfig) -> pa.Table:
    return bounded_sample(
        df, training_config.max_rows, training_config.max_bytes
    ).toArrow()


def _build_examples(table: pa.Table, view: str) -> list[Example]:
    return [
        Example(features.values.to_numpy(), np.ones(len(features), np.float32), label)
        for features, label in zip(table[view], table["label"].to_pylist(), strict=True)
    ]


def _extract_features(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    """Extract hashed features for both views. ``priority`` is the sampling order and row key."""
    text_features_udf = make_text_udf(
        _extract_text_features, "struct<content: array<int>, layout: array<int>>"
    )
    metadata_buckets = (
        pmod(xxhash64(lit(name), name), BUCKETS).cast("int") for name in metadata
    )
    return docs.select(
        col("doc_id").cast("bigint"),
        uniform("doc_id", "text").alias("priority"),
        text_features_udf(utf8("text")).alias("text"),
        array(lit(BIAS_BUCKET), *metadata_buckets).alias("facts"),
    ).selectExpr(
        "doc_id",
        "priority",
        "text.content",
        "array_union(facts, text.layout) AS page",
        "4L * size(text.content) AS bytes",
    )


def _extract_text_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets for words and symbols, and layout statistics in log2 bins of width 0.5."""
    tokens = {*normalised_words(text), *text.translate(SYMBOL_BYTE_TABLE).split()}
    hashes = np.fromiter(map(zlib.crc32, tokens), np.int64, len(tokens))
    buckets = np.append(np.sort(hashes % BUCKETS), BIAS_BUCKET)

    lines, size = text.split(b"\n"), len(text) + 1
    char_class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    percentages = [
        *(100 * char_class_counts / size),
        100 * (1 - len(set(lines)) / len(lines)),
    ]
    layout_stats = np.array([size, len(lines), size / len(lines), *percentages])
    layout_buckets = 100 * np.arange(len(layout_stats)) + 2 * np.log2(1 + layout_stats)
    return buckets[np.diff(buckets, prepend=-1) > 0].astype(
        np.int32
    ), layout_buckets.astype(np.int32)
