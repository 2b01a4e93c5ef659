"""Batched exact inner products using Kronecker substitution.

Each dimension of the candidate vectors is packed into one big integer, with a field per candidate.
Multiplying it by the anchor's component multiplies every field, so the sum over all dimensions
holds each candidate's inner product in its field.
"""

from __future__ import annotations

import math
from operator import mul

import numpy as np

WORD_BYTES = 8


class PackedVectors:
    """Integer vectors whose inner products with anchors of norm up to ``reach`` fit in 63 bits.

    Fields are unsigned, so a bias makes all components non-negative. Intermediate sums may carry
    between fields; once the bias is subtracted, each value fits its field again.
    """

    def __init__(self, vectors: np.ndarray, reach: float) -> None:
        self._count = len(vectors)
        self._bias = int(np.abs(vectors).max(initial=0))
        max_value = max(math.ceil(max_norm(vectors) * reach * (1 + 2**-20)), self._bias)
        self._field_bytes = max_value.bit_length() // 8 + 1
        self._middle = 1 << (8 * self._field_bytes - 1)
        self._ones = self._packed(np.ones(self._count, np.int64))
        self._components = [self._packed(column + self._bias) for column in vectors.T]

    def products(self, anchor: np.ndarray) -> np.ndarray:
        """Return the inner product of the anchor with each vector."""
        factors = anchor.tolist()
        offset = (self._middle - self._bias * sum(factors)) * self._ones
        total = sum(map(mul, factors, self._components), offset)
        raw = total.to_bytes(self._count * self._field_bytes + WORD_BYTES, "little")
        words = np.ndarray(self._count, "<u8", raw, strides=self._field_bytes)
        return (
            (words & np.uint64(2 * self._middle - 1)) - np.uint64(self._middle)
        ).view(np.int64)

    def _packed(self, values: np.ndarray) -> int:
        fields = values.astype("<u8").view(np.uint8).reshape(-1, WORD_BYTES)
        return int.from_bytes(fields[:, : self._field_bytes].tobytes(), "little")


def max_norm(vectors: np.ndarray) -> float:
    """Return the maximum L2 norm of the rows."""
    return float(np.linalg.norm(vectors, axis=1).max(initial=0))
