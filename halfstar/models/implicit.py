"""Implicit-feedback recommender trained on user-movie interactions, ignoring the rating values.

    score = movie popularity * (1 + user factors . movie factors)

The movie factors are the leading eigenvectors of the co-occurrence matrix normalised by popularity, which is
correspondence analysis with regularised degrees (Qin and Rohe 2013). A movie that everyone rates gets factors
near 0 and scores about the same for every user. A user with little history gets the most popular movies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.literals import named, sql_number
from halfstar.operators.blocks import Block, user_blocks
from halfstar.operators.eigen import leading_eigenpairs
from halfstar.operators.lookup import key_counts, lookup
from halfstar.operators.matching import top_k_by_inner_product
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.settings import SEED
from halfstar.sources.output import OutputFolder, WriteSpec

# Pseudo-counts that prevent low-activity users and small cliques of rare movies from dominating the factors.
USER_PRIOR = 10
MOVIE_PRIOR = 8
FACTOR_TOLERANCE = 0.05


@dataclass(frozen=True)
class ImplicitFeedbackModel:
    """User and movie tables with a pair count ``n`` and a ``vector``; a score is the inner product of two vectors."""

    users: MeasuredTable
    movies: MeasuredTable

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        rank: int = 12,
        tolerance: float = FACTOR_TOLERANCE,
        seed: int = SEED,
    ) -> ImplicitFeedbackModel:
        """Fit the factors to within ``tolerance`` on distinct ``(user_id, movie_id)`` rows. Scans ``pairs`` twice."""
        movie_counts = key_counts(pairs, ["movie_id"])
        n_pairs = movie_counts.totals["weight_sum"]
        if not n_pairs:
            empty_table = movie_counts.select("movie_id", "n", "array(0D) AS vector")
            return cls(
                empty_table.select("movie_id AS user_id", "n", "vector"), empty_table
            )
        scale_sql = (
            f"1 / sqrt(n + {sql_number(MOVIE_PRIOR + n_pairs / movie_counts.n_rows)})"
        )

        with user_blocks(
            lookup(pairs, movie_counts, "movie_id", [f"{scale_sql} AS scale"]),
            n_pairs,
            movie_counts.n_rows,
        ) as blocks:
            eigenpairs = leading_eigenpairs(
                blocks, movie_counts.df, _multiply_cooccurrence, rank, tolerance, seed
            )
            # The first eigenvector only captures popularity; its eigenvalue is used to normalise the others.
            eigenvalue_ratios = np.maximum(eigenpairs.values[1:], 0) / max(
                eigenpairs.values[0], 1e-9
            )

            def compute_user_factors(
                block: Block, vectors: np.ndarray
            ) -> dict[str, np.ndarray]:
                """Return the best linear estimate of each user's factors: the shrunk mean of their movies' factors."""
                n = np.bincount(block.row)
                factor_sums = (
                    block.sum_by_user(vectors, block.values["scale"])[:, 1:]
                    * n_pairs**0.5
                )
                user_factors = (
                    factor_sums
                    * eigenvalue_ratios
                    / (1 + (n[:, None] - 1) * eigenvalue_ratios)
                )
                return {
                    "user_id": block.users,
                    "n": n,
                    "vector": np.column_stack([np.ones(len(n)), user_factors]),
                }

            users_df = blocks.apply(
                eigenpairs.vectors,
                rank,
                compute_user_factors,
                "user_id bigint, n bigint, vector array<double>",
            )
            factor_sql = f"entry * sqrt({n_pairs}) * {scale_sql}"
            vector_sql = f"transform(vector, (entry, i) -> n / {n_pairs} * if(i = 0, 1, {factor_sql}))"
            movies_df = eigenpairs.vectors.join(movie_counts.df, "movie_id").selectExpr(
                "movie_id", "n", f"{vector_sql} AS vector"
            )
            return cls(measure(users_df, weight="n"), measure(movies_df, weight="n"))

    def recommend(self, seen: DataFrame, k: int, min_pairs: int = 1) -> DataFrame:
        """Return the top ``k`` unseen ``(user_id, place, movie_id, score)`` per user with at least ``min_pairs`` pairs."""
        active_users = self.users.where(f"n >= {min_pairs}")
        seen_by_user = lookup(seen, active_users, "user_id", how="semi").groupBy(
            "user_id"
        )
        excluded_df = seen_by_user.agg(*named(excluded="collect_set(movie_id)"))
        queries_df = active_users.df.join(excluded_df, "user_id", "left").selectExpr(
            "user_id AS query_id", "vector", "coalesce(excluded, array()) AS excluded"
        )
        return top_k_by_inner_product(
            measure(queries_df), self.movies, k
        ).withColumnRenamed("query_id", "user_id")

    def save(self, output: OutputFolder) -> None:
        user_spec, movie_spec = (
            WriteSpec(table.df, weight="n") for table in (self.users, self.movies)
        )
        output.publish("model", user_vectors=user_spec, movie_vectors=movie_spec)

    @classmethod
    def load(cls, output: OutputFolder) -> ImplicitFeedbackModel:
        return cls(output.measured("user_vectors"), output.measured("movie_vectors"))


def _multiply_cooccurrence(block: Block, vectors: np.ndarray) -> np.ndarray:
    """Multiply the scaled co-occurrence matrix by ``vectors``, dropping the diagonal to exclude self-co-occurrence."""
    scale = block.values["scale"]
    user_weights = 1 / (np.bincount(block.row) + USER_PRIOR)
    diagonal = np.bincount(block.column, user_weights[block.row] * scale**2)
    full_product = block.sum_by_movie(
        block.sum_by_user(vectors, scale) * user_weights[:, None], scale
    )
    return full_product - diagonal[:, None] * vectors
