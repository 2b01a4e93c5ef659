"""Sparse multinomial logistic regression, with calibration and training-data sampling.

The learner is FTRL-Proximal with an elastic-net penalty (McMahan et al., "Ad Click Prediction:
a View from the Trenches", 2013). Calibration uses temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, shiftrightunsigned, xxhash64

TEMPERATURES = np.geomspace(0.05, 20, 121)
# Every Nth example of each class is held out for calibration.
CALIBRATION_STEP = 5
BANDS_PER_OCTAVE = 32


class Example(NamedTuple):
    """A sparse training example: distinct feature indices, their values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class TrainingConfig:
    """Classifier training settings. ``max_rows`` and ``max_bytes`` cap the sample size."""

    max_rows: int = 8000
    max_bytes: int = 16 << 20
    epochs: int = 3
    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


class Ftrl:
    """Online FTRL learner. A weight is exactly zero while its accumulator has ``|z| <= l1``."""

    def __init__(
        self, num_features: int, num_classes: int, config: TrainingConfig
    ) -> None:
        self._training = config
        self._evidence = np.zeros((num_features, num_classes), np.float32)
        self._squares = np.zeros((num_features, num_classes), np.float32)
        self._random = np.random.default_rng(0)

    def learn(self, examples: Sequence[Example], epochs: int = 1) -> None:
        """Train on the examples in a deterministically shuffled order."""
        for _ in range(epochs):
            for index in self._random.permutation(len(examples)):
                self._step(*examples[index])

    def weights(self) -> np.ndarray:
        """Return the weight matrix, of shape ``(num_features, num_classes)``."""
        return self._solve(self._evidence, np.sqrt(self._squares))

    def _step(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        z = self._evidence.take(features, 0)
        grad_sq_sums = self._squares.take(features, 0)
        grad_norms = np.sqrt(grad_sq_sums)
        weights = self._solve(z, grad_norms)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = np.outer(values, error)
        grad_sq_sums += gradient * gradient
        z += (
            gradient
            - (np.sqrt(grad_sq_sums) - grad_norms) / self._training.rate * weights
        )
        self._evidence[features], self._squares[features] = z, grad_sq_sums

    def _solve(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        config = self._training
        thresholded = np.clip(z, -config.l1, config.l1) - z
        return thresholded / ((config.smoothing + grad_norms) / config.rate + config.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def compute_logits(examples: Sequence[Example], weights: np.ndarray) -> np.ndarray:
    """Return one row of logits per example."""
    logits = [example.values @ weights[example.features] for example in examples]
    return np.array(logits, np.float64).reshape(len(examples), weights.shape[1])


def fit_temperature(logits: np.ndarray, labels: Sequence[int]) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no examples.

    Labels are smoothed with one uniform pseudo-observation, so that a small, error-free
    calibration set does not make the model overconfident.
    """
    count, num_classes = logits.shape
    if not count:
        return 1.0
    targets = (np.equal.outer(labels, range(num_classes)) * count + 1 / num_classes) / (
        count + 1
    )
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])


def split_for_calibration(
    examples: Sequence[Example],
) -> tuple[list[Example], list[Example]]:
    """Split into training and holdout sets. Each class's first examples always go to training."""
    train, holdout, class_counts = [], [], {}
    for example in examples:
        class_counts[example.label] = class_counts.get(example.label, 0) + 1
        (train if class_counts[example.label] % CALIBRATION_STEP else holdout).append(
            example
        )
    return train, holdout


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Select up to ``max_rows`` rows by lowest ``priority``, within ``max_bytes`` of ``bytes``.

    Rows are first counted in narrow priority bands, a few thousand at most, so only the sample
    itself is transferred. Rows larger than a quarter of ``max_bytes`` are skipped.
    """
    df = df.filter(col("bytes") <= max_bytes // 4)
    band = floor(log2(col("priority") + 2.0**-53) * BANDS_PER_OCTAVE)
    band_stats = df.groupBy(band).agg(F.count("*"), F.sum("bytes"), F.max("bytes"))
    sample_size, last_band = 0, 0
    for last_band, count, size, max_row_size in sorted(band_stats.collect()):
        num_selected = min(
            count if size <= max_bytes else max_bytes // max_row_size,
            max_rows - sample_size,
        )
        sample_size = sample_size + num_selected
        max_bytes = max_bytes - size
        if num_selected < count:
            break
    return df.filter(band <= last_band).orderBy("priority").limit(sample_size)
