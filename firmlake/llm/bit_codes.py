"""One-bit quantization of unit vectors, for estimating cosine similarity with a known error bound.

Implements RaBitQ (Gao and Long, 2024). A vector's residual from the centroid is randomly rotated, and its code is
the sign of each coordinate. Dividing by the code's alignment with the residual makes the inner product estimate
unbiased, and the same alignment bounds its error.
"""

from dataclasses import dataclass, field

import numpy as np

# Each lookup table entry holds one byte per query, so a single lookup serves the whole batch.
QUERY_BATCH_SIZE = 128

# Entries are quantized so that this many can be summed in one byte. This adds less than a hundredth to the error.
_ENTRIES_PER_SUM = 8
_MAX_ENTRY_VALUE = 127 // _ENTRIES_PER_SUM
_CODE_BATCH_SIZE = 2048
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


@dataclass(frozen=True)
class BinaryCodes:
    """Packed sign bits, plus per-vector factors that convert their dot product with a query to cosine similarity."""

    bits: np.ndarray
    scale: np.ndarray
    shift: np.ndarray
    error: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer. ``rotation`` has one orthonormal row per dimension and one column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, least_bits: int, seed: int) -> "Quantizer":
        """Create a random quantizer with at least one bit per dimension. Doubling the bits halves error variance."""
        n_bits = -(-max(least_bits, len(centroid)) // 8) * 8
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
        )
        return cls(centroid, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> BinaryCodes:
        """Normalize the vectors and quantize them to binary codes."""
        residuals = l2_normalize(vectors) - self.centre
        rotated = residuals @ self.rotation
        squared_norms = (residuals**2).sum(axis=1)
        n_bits = rotated.shape[1]
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1))
        factors = (
            values.astype(np.float32)
            for values in (scale, residuals @ self.centre, error)
        )
        return BinaryCodes(np.packbits(rotated > 0, axis=1), *factors)

    def estimate(
        self, queries: np.ndarray, codes: BinaryCodes, deviations: float = 0
    ) -> np.ndarray:
        """Estimate the cosine similarity of each query to each encoded vector, plus ``deviations`` standard errors.

        Codes stay packed: each byte indexes a lookup table of dot products between its eight signs and the queries.
        """
        unit_queries = l2_normalize(queries)
        residuals = unit_queries - self.centre
        subvectors = (
            (residuals @ self.rotation)
            .T.reshape(-1, 8, len(unit_queries))
            .astype(np.float32)
        )
        step_sizes = (
            np.maximum(np.abs(subvectors).sum(axis=1).max(axis=0), 1e-12)
            / _MAX_ENTRY_VALUE
        )
        tables = np.stack(
            [
                np.rint(_SIGNS @ coordinates).astype(np.int8)
                for coordinates in subvectors / step_sizes
            ]
        )
        margins = deviations * np.linalg.norm(residuals, axis=1)
        query_terms = np.stack(
            [np.ones(len(unit_queries)), margins, unit_queries @ self.centre],
            dtype=np.float32,
        )
        code_terms = np.column_stack(
            [codes.shift, codes.error, np.ones_like(codes.shift)]
        )
        estimates = np.empty((len(code_terms), len(unit_queries)), np.float32)
        for start in range(0, len(estimates), _CODE_BATCH_SIZE):
            batch = slice(start, start + _CODE_BATCH_SIZE)
            products = _sum_lookup_entries(tables, codes.bits[batch]).astype(np.float32)
            products *= step_sizes
            products *= codes.scale[batch, None]
            np.add(products, code_terms[batch] @ query_terms, out=estimates[batch])
        return estimates.T


@dataclass(frozen=True)
class Quantizers:
    """One quantizer per vector dimension. Only the centroids are sent to tasks, which regenerate the rotations."""

    centres: dict[int, np.ndarray]
    least_bits: int
    seed: int
    _drawn: dict[int, Quantizer] = field(default_factory=dict)

    def of(self, dimension: int) -> Quantizer:
        """Return the quantizer for ``dimension``, creating and caching it on first use."""
        if dimension not in self._drawn:
            self._drawn[dimension] = Quantizer.around(
                self.centres[dimension], self.least_bits, self.seed
            )
        return self._drawn[dimension]


def _sum_lookup_entries(tables: np.ndarray, bits: np.ndarray) -> np.ndarray:
    total = np.zeros((len(bits), tables.shape[2]), np.int16)
    indices = bits.T.astype(np.intp, order="C")
    for start in range(0, len(tables), _ENTRIES_PER_SUM):
        partial_sum = tables[start].take(indices[start], axis=0)
        for byte_index in range(start + 1, min(start + _ENTRIES_PER_SUM, len(tables))):
            partial_sum += tables[byte_index].take(indices[byte_index], axis=0)
        total += partial_sum
    return total


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two so that squaring neither overflows nor underflows."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to unit L2 norm."""
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
