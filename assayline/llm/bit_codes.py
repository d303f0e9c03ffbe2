"""Rotated one-bit quantisation with guaranteed inner product bounds (based on RaBitQ: Gao and Long, 2024).

A vector's code is the signs of its components after a random rotation, interpreted as a unit vector. Its *alignment*,
the cosine similarity between vector and code, determines the projection onto the code and the norm of the residual.
A query is quantised to a few bit planes, so its inner product with a code is a sum of popcounts. By the Cauchy-Schwarz
inequality, the errors from the residual and from query quantisation are each bounded by a product of two known norms.

A single code leaves a residual of about 60% of the vector's norm, which is too large to prune any but distant rows.
Each additional code therefore quantises the residual of the previous codes, using its own rotation.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_QUERY_BITS = 6
# Tolerance for floating-point rounding error, relative to the product of the two norms.
_EPSILON = 1e-6


class BinaryCodes(NamedTuple):
    """Encoded vectors. Each array has one row per vector."""

    bits: np.ndarray
    """Packed sign bits, with shape (vectors, codes, 64-bit words)."""
    alignments: np.ndarray
    """Cosine similarities, with shape (vectors, codes)."""
    norms: np.ndarray


class QuantisedQueries(NamedTuple):
    """Query vectors, rotated for each code and quantised to ``low + step * level``. One row per vector."""

    planes: np.ndarray
    """Bit planes of the quantisation levels, with shape (vectors, codes, bits, 64-bit words)."""
    lows: np.ndarray
    steps: np.ndarray
    sums: np.ndarray
    """Sums of the quantised components."""
    errors: np.ndarray
    """L2 norms of the quantisation errors."""
    norms: np.ndarray


@dataclass(frozen=True)
class BitCoder:
    rotations: np.ndarray

    @classmethod
    def random(cls, dimensions: int, num_codes: int, seed: int = 0) -> "BitCoder":
        return cls(
            np.linalg.qr(
                np.random.default_rng(seed).standard_normal(
                    (num_codes, dimensions, dimensions)
                )
            ).Q
        )

    @property
    def dimensions(self) -> int:
        return self.rotations.shape[1]

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        residual = vectors.astype(np.float64)
        bits = []
        alignments = []
        for rotation in self.rotations:
            rotated = residual @ rotation
            code = np.where(rotated > 0, 1, -1) / np.sqrt(self.dimensions)
            projections = (code * rotated).sum(axis=1)
            bits.append(_pack_bits(rotated > 0))
            alignments.append(
                np.minimum(
                    projections / np.maximum(np.linalg.norm(rotated, axis=1), 1e-300), 1
                )
            )
            residual = residual - projections[:, None] * code @ rotation.T
        return BinaryCodes(
            np.stack(bits, axis=1),
            np.column_stack(alignments),
            np.linalg.norm(vectors, axis=1),
        )

    def prepare(self, vectors: np.ndarray) -> QuantisedQueries:
        rotated = np.swapaxes(vectors @ self.rotations, 0, 1)
        lows = rotated.min(axis=2)
        steps = np.maximum(np.ptp(rotated, axis=2), 1e-9) / (2**_QUERY_BITS - 1)
        levels = np.rint((rotated - lows[..., None]) / steps[..., None]).astype(
            np.uint8
        )
        quantised = lows[..., None] + steps[..., None] * levels
        planes = np.stack(
            [_pack_bits(levels >> bit & 1) for bit in range(_QUERY_BITS)], axis=2
        )
        errors = np.linalg.norm(rotated - quantised, axis=2)
        return QuantisedQueries(
            planes,
            lows,
            steps,
            quantised.sum(axis=2),
            errors,
            np.linalg.norm(vectors, axis=1),
        )

    def intervals(
        self, queries: QuantisedQueries, codes: BinaryCodes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper inner product bounds for each query (rows) and encoded vector (columns)."""
        residual_norms = np.cumprod(
            np.column_stack([codes.norms, np.sqrt(1 - codes.alignments**2)]), axis=1
        )
        projections = residual_norms[:, :-1] * codes.alignments
        weights = projections / np.sqrt(self.dimensions)
        popcounts = np.bitwise_count(codes.bits).sum(axis=2)
        estimates = (
            2 * queries.lows @ (weights * popcounts).T - queries.sums @ weights.T
        )
        for code in range(len(self.rotations)):
            level_sums = _level_sums(
                queries.planes[:, code], np.ascontiguousarray(codes.bits[:, code].T)
            )
            estimates += level_sums * np.outer(
                2 * queries.steps[:, code], weights[:, code]
            )
        radii = queries.errors @ projections.T + np.outer(
            queries.norms, residual_norms[:, -1] + _EPSILON * codes.norms
        )
        return estimates - radii, estimates + radii


def _level_sums(planes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """For each query and code, sum the query's quantisation levels at the code's set bits."""
    sums = np.zeros(
        (len(planes), words.shape[1]),
        np.min_scalar_type(64 * len(words) << _QUERY_BITS),
    )
    for bit in reversed(range(_QUERY_BITS)):
        sums += sums
        for word_index, code_words in enumerate(words):
            sums += np.bitwise_count(planes[:, bit, word_index, None] & code_words)
    return sums


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(np.packbits(np.pad(bits, padding), axis=-1)).view(
        np.uint64
    )
