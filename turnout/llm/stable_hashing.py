"""Euclidean p-stable locality-sensitive hashing (LSH) of unit vectors (Datar, Immorlica, Indyk and Mirrokni, 2004).

Each Gaussian random projection is quantized into equal-width bins, so nearby vectors usually share a bin.
A hash table's bucket key combines the bins of several projections, so distant vectors rarely collide.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from turnout.llm import arrays

# Bin width, as a multiple of the maximum distance at which two vectors match.
_WIDTH_FACTOR = 6

# Expected number of unrelated vectors that collide with a given vector in each table.
_FALSE_POSITIVE_RATE = 0.02

# Quantization scales for vectors and directions, so that projections are exact regardless of summation order.
_VECTOR_STEPS, _DIRECTION_STEPS = 2**24, 2**16


def chord(cosine: float) -> float:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return math.sqrt(2 - 2 * cosine)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one projection maps two vectors at this distance to the same bin."""
    ratio = width / distance
    return (
        math.erf(ratio / math.sqrt(2))
        + math.expm1(-(ratio**2) / 2) * math.sqrt(2 / math.pi) / ratio
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, which must be nonzero. Prescaling by a power of two avoids overflow and underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class Hashing:
    """An LSH scheme for ``length``-dimensional vectors: ``tables`` hash tables of ``projections`` projections each."""

    length: int
    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def fitted(
        cls,
        length: int,
        num_vectors: int,
        min_cosine: float,
        recall: float,
        seed: int = 0,
    ) -> "Hashing":
        """Choose enough projections to separate ``num_vectors`` unrelated vectors, then enough tables for ``recall``.

        ``recall`` is the probability that a pair at ``min_cosine`` shares a bucket. It is higher for closer pairs.
        """
        if not (0 < min_cosine < 1 and 0 < recall < 1):
            raise ValueError(
                "min_cosine and recall must both lie strictly between 0 and 1."
            )
        width = _WIDTH_FACTOR * chord(min_cosine)
        num_projections = math.ceil(
            math.log(
                _FALSE_POSITIVE_RATE / max(num_vectors, 1),
                collision_probability(chord(0), width),
            )
        )
        miss_probability = (
            1 - collision_probability(chord(min_cosine), width) ** num_projections
        )
        return cls(
            length,
            width,
            num_projections,
            math.ceil(math.log(1 - recall, miss_probability)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID per table, scoped to its block. The ID modulo ``tables`` is the table index."""
        directions, offsets = self._projections
        keys = np.repeat(block_ids.view(np.uint64)[:, None], self.tables, axis=1)
        quantized = np.rint(unit_vectors * _VECTOR_STEPS)
        for direction, offset in zip(directions, offsets):
            bins = np.floor(
                quantized @ direction / (_VECTOR_STEPS * _DIRECTION_STEPS * self.width)
                + offset
            )
            keys = arrays.mix64(
                keys + arrays.GOLDEN_GAMMA * bins.astype(np.int64).view(np.uint64)
            )
        return (keys >> 2).astype(np.int64) // self.tables * self.tables + np.arange(
            self.tables
        )

    @cached_property
    def _projections(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.RandomState(self.seed)
        directions = rng.standard_normal((self.projections, self.length, self.tables))
        return np.rint(directions * _DIRECTION_STEPS), rng.random_sample(
            (self.projections, self.tables)
        )
