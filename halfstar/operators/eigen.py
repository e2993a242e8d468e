"""Matrix-free solver for the leading eigenvectors of a symmetric movie-by-movie matrix.

This is a block Lanczos method with thick restarts (Wu and Simon 2000). It needs only a few passes over
the ratings, whereas a single-vector solver needs dozens. The basis stays in a DataFrame with one row per
movie; only its small Gram matrix is collected to the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.hashing import noise_sql
from halfstar.operators.arrays import to_list_array, to_matrix
from halfstar.operators.blocks import Block, UserBlocks
from halfstar.runtime.scratch import checkpoint
from halfstar.settings import MAX_PASSES

# Approximate precision limit of squared norms computed from a Gram matrix, relative to the largest.
_RESOLUTION = 1e-7
_MAX_GRAM_TASKS = 64


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, and a ``vector`` per movie of its entries in the matching unit eigenvectors."""

    values: np.ndarray
    vectors: DataFrame


def leading_eigenpairs(
    blocks: UserBlocks,
    movies: DataFrame,
    block_matmul: Callable[[Block, np.ndarray], np.ndarray],
    k: int,
    tolerance: float,
    seed: int,
) -> Eigenpairs:
    """Return up to ``k`` leading eigenpairs, iterating until each relative residual norm is within ``tolerance``.

    ``block_matmul`` returns one block's contribution to the product of the matrix and a set of vectors. ``movies``
    has every ``movie_id`` with its rating count ``n``, and must not be empty.
    """
    max_width = width = max(2 * k, 16)
    noise = ", ".join(
        f"sqrt(n) * {noise_sql('movie_id', seed, i)}" for i in range(width)
    )
    empty_array = "cast(array() AS array<double>)"
    state = movies.selectExpr(
        "movie_id",
        f"{empty_array} AS basis",
        f"array({noise}) AS fresh",
        f"{empty_array} AS image",
    )
    for _ in range(MAX_PASSES):
        images = blocks.sum_by_movie(
            state.selectExpr("movie_id", "fresh AS vector"), width, block_matmul, width
        )
        concat_expr = "concat(basis, fresh, image, vector) AS vector"
        span = checkpoint(
            state.join(images, "movie_id").selectExpr("movie_id", concat_expr)
        )

        gram = _gram_matrix(span)
        values, vector_coeffs, image_coeffs = _ritz_pairs(gram)
        residual_coeffs = image_coeffs - vector_coeffs * values
        residual_norms = np.sqrt(
            np.maximum(
                0, np.einsum("ij,ij->j", residual_coeffs, gram @ residual_coeffs)
            )
        )
        noise_floor = _RESOLUTION * np.abs(values).max()
        if np.all((residual_norms <= tolerance * np.abs(values) + noise_floor)[:k]):
            return Eigenpairs(
                values[:k], _linear_combinations(span, vector=vector_coeffs[:, :k])
            )

        unconverged = np.flatnonzero(residual_norms > noise_floor)[:max_width]
        width = len(unconverged)
        state = _linear_combinations(
            span,
            basis=vector_coeffs[:, : 3 * max_width],
            fresh=residual_coeffs[:, unconverged] / residual_norms[unconverged],
            image=image_coeffs[:, : 3 * max_width],
        )
    raise ArithmeticError(
        f"the eigenvectors did not settle to {tolerance} in {MAX_PASSES} passes"
    )


def _ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values and the vector and image coefficients, given the Gram matrix of ``[basis, image]``."""
    size = len(gram) // 2
    gram_eigvals, gram_eigvecs = np.linalg.eigh(gram[:size, :size])
    independent = gram_eigvals > _RESOLUTION * gram_eigvals[-1]
    whitening = gram_eigvecs[:, independent] / np.sqrt(gram_eigvals[independent])
    projected = whitening.T @ gram[:size, size:] @ whitening
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    coefficients = whitening @ rotation[:, ::-1]
    zeros = np.zeros_like(coefficients)
    return (
        values[::-1],
        np.vstack([coefficients, zeros]),
        np.vstack([zeros, coefficients]),
    )


def _gram_matrix(df: DataFrame) -> np.ndarray:
    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matrices = (to_matrix(batch["vector"]) for batch in batches if batch.num_rows)
        if np.ndim(total := sum(matrix.T @ matrix for matrix in matrices)):
            yield pa.record_batch({"gram": [total.tobytes()]})

    partials = (
        df.coalesce(_MAX_GRAM_TASKS)
        .mapInArrow(compute_partial_gram, "gram binary")
        .collect()
    )
    entries = sum(np.frombuffer(row.gram) for row in partials)
    return entries.reshape(round(len(entries) ** 0.5), -1)


def _linear_combinations(df: DataFrame, **coefficients: np.ndarray) -> DataFrame:
    """Multiply each movie's ``vector`` by each coefficient matrix, producing one column per matrix."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            products = {
                name: to_list_array(matrix @ factor)
                for name, factor in coefficients.items()
            }
            yield pa.record_batch({"movie_id": batch["movie_id"], **products})

    return df.mapInArrow(
        multiply,
        ", ".join(["movie_id bigint", *(f"{n} array<double>" for n in coefficients)]),
    )
