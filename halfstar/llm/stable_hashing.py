"""Euclidean p-stable locality-sensitive hashing (Datar et al., 2004) of L2-normalised vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from halfstar.operators.arrays import list_lengths, to_matrix

# Parameter search space: cell widths, as multiples of the match radius, and the maximum projections per bucket.
CELL_WIDTHS = (3.0, 4.0, 6.0)
MAX_PROJECTIONS = 64
# Shuffling this many vector components costs about as much as one hash table entry or one exact cosine similarity.
COMPONENTS_PER_ENTRY = 4
CELL_BATCH_SIZE = 1 << 20


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that one Gaussian projection maps two points ``distance`` apart to the same cell."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


def cosine_to_euclidean(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalise_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and L2-normalised vectors."""
    dimensions = list_lengths(vectors)
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        matrix = to_matrix(vectors.take(row_indices)).astype(np.float64)
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        matrix = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        yield row_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class PStableHasher:
    """LSH whose bucket keys each combine ``n_projections`` cells ``floor((a . x + b) / width)``, with Gaussian ``a``."""

    width: float
    n_projections: int
    n_tables: int
    seed: int = 0

    @classmethod
    def designed_for(
        cls,
        n_vectors: int,
        threshold: float,
        miss_chance: float,
        seed: int = 0,
        distances: Sequence[float] = (math.sqrt(2),),
        n_dimensions: int = 64,
    ) -> PStableHasher:
        """Return the lowest-cost hasher whose false-negative probability is at most ``miss_chance``.

        ``distances`` is a sample of distances between unrelated vectors. Finer buckets produce fewer false positives
        to shuffle and compare, but need more hash tables. Buckets therefore get finer as the dataset grows, and when
        its vectors cluster around a common direction.
        """
        radius, (counts, bin_edges) = float(
            cosine_to_euclidean(threshold)
        ), np.histogram(distances, 400, (0, 2))
        unrelated_counts = n_vectors * counts / max(counts.sum(), 1)
        midpoints = (bin_edges[:-1] + bin_edges[1:]) / 2
        costs = {}
        for width in (multiple * radius for multiple in CELL_WIDTHS):
            p_near = collision_probability(radius, width)
            p_far = np.array([collision_probability(d, width) for d in midpoints])
            for n_projections in range(1, MAX_PROJECTIONS + 1):
                n_tables = math.ceil(
                    math.log(miss_chance) / math.log1p(-(p_near**n_projections))
                )
                n_collisions = unrelated_counts @ p_far**n_projections
                cost_per_entry = (
                    1
                    - math.expm1(-n_collisions) * n_dimensions / COMPONENTS_PER_ENTRY
                    + n_collisions
                )
                costs[cls(width, n_projections, n_tables, seed)] = (
                    n_tables * cost_per_entry
                )
        return min(costs, key=costs.get)

    def buckets(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a bucket key per vector and hash table. Buckets are never shared across tables or dimensions."""
        keys = np.empty((len(vectors), self.n_tables), np.int64)
        for row_indices, unit_vectors in normalise_by_dimension(vectors):
            rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
            shape = (self.n_tables, self.n_projections)
            directions = (
                rng.standard_normal((unit_vectors.shape[1], math.prod(shape)))
                / self.width
            )
            shifts = rng.random(shape)
            multipliers = rng.integers(1 << 63, size=shape)
            table_salts, batch_size = rng.integers(
                1 << 63, size=self.n_tables
            ), 1 + CELL_BATCH_SIZE // math.prod(shape)
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(row_indices), batch_size)
            ):
                cells = np.floor(
                    (unit_vectors[batch] @ directions).reshape(-1, *shape) + shifts
                ).astype(np.int64)
                keys[row_indices[batch]] = table_salts + (cells * multipliers).sum(
                    axis=2
                )
        return keys
