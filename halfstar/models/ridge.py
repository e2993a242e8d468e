"""Fit movie and user biases jointly by minimising the L2-regularised squared error.

Given the movie biases, each user's optimal bias has a closed form. Substituting it leaves a linear system
with one unknown per movie. This is solved with a preconditioned conjugate gradient variant that needs a
single pass per iteration (Chronopoulos and Gear 1989).
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from halfstar.functions.literals import named, sql_number
from halfstar.operators.blocks import Block, UserBlocks, user_blocks
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import checkpoint

MAX_PASSES = 1000


def fit_joint_biases(
    ratings: DataFrame, lam: float, tolerance: float
) -> tuple[DataFrame, DataFrame]:
    """Return the movie and user ``(id, n, bias)`` tables, each bias guaranteed within ``tolerance`` of the optimum."""
    if lam <= 0:
        raise ValueError("the minimiser is unique only for a lambda above 0")
    movie_stats = measure(
        ratings.groupBy("movie_id").agg(*named(n="count(1)", total="sum(rating)")),
        weight="n",
        mu="sum(total) / sum(n)",
    )
    centred_sum_sql = f"sum(rating - {sql_number(movie_stats.totals['mu'])})"
    pairs_df = ratings.groupBy("user_id", "movie_id").agg(
        *named(n="count(1)", total=centred_sum_sql)
    )

    def compute_user_biases(
        block: Block, movie_biases: np.ndarray
    ) -> dict[str, np.ndarray]:
        n, total = (
            np.bincount(block.row, block.values[name]) for name in ("n", "total")
        )
        movie_bias_sums = block.sum_by_user(movie_biases, block.values["n"])[:, 0]
        return {
            "user_id": block.users,
            "n": n.astype(np.int64),
            "bias": (total - movie_bias_sums) / (n + lam),
        }

    with user_blocks(
        pairs_df, movie_stats.totals["weight_sum"], movie_stats.n_rows
    ) as blocks:
        movie_biases_df = _solve_movie_biases(blocks, movie_stats.df, lam, tolerance)
        vectors_df = movie_biases_df.selectExpr("movie_id", "array(bias) AS vector")
        return movie_biases_df, checkpoint(
            blocks.apply(
                vectors_df,
                1,
                compute_user_biases,
                "user_id bigint, n bigint, bias double",
            )
        )


def _solve_movie_biases(
    blocks: UserBlocks, movies: DataFrame, lam: float, tolerance: float
) -> DataFrame:
    """Run conjugate gradients on a table with one row per movie, collecting only three aggregates per iteration."""

    def compute_system_terms(block: Block, _: np.ndarray) -> np.ndarray:
        """Return the block's contribution to each movie's count, right-hand side, diagonal entry and row sum."""
        n = block.values["n"]
        total = block.values["total"]
        pair_weights = n / (np.bincount(block.row, n) + lam)[block.row]
        terms = (
            n,
            total - pair_weights * np.bincount(block.row, total)[block.row],
            n - pair_weights * n,
            pair_weights * lam,
        )
        return np.column_stack([np.bincount(block.column, term) for term in terms])

    def multiply_coupling(block: Block, vectors: np.ndarray) -> np.ndarray:
        n = block.values["n"]
        return block.sum_by_movie(
            block.sum_by_user(vectors, n) / (np.bincount(block.row, n) + lam)[:, None],
            n,
        )

    penalty_sql = sql_number(lam)
    system_df = blocks.sum_by_movie(
        movies.selectExpr("movie_id", "array(0D) AS vector"), 1, compute_system_terms, 4
    )
    state_df = checkpoint(
        system_df.selectExpr(
            "movie_id",
            "bigint(vector[0]) AS n",
            "vector[1] AS residual",
            f"vector[2] + {penalty_sql} AS diagonal",
            f"vector[3] + {penalty_sql} AS row_sum",
            *(f"0D AS {name}" for name in ("bias", "direction", "direction_image")),
        )
    )
    prev_energy = prev_alpha = math.inf
    for _ in range(MAX_PASSES):
        scaled_df = state_df.selectExpr("*", "residual / diagonal AS scaled")
        coupling_df = blocks.sum_by_movie(
            scaled_df.selectExpr("movie_id", "array(scaled) AS vector"),
            1,
            multiply_coupling,
            1,
        )
        current = measure(
            scaled_df.join(coupling_df, "movie_id").selectExpr(
                *scaled_df.columns, f"(n + {penalty_sql}) * scaled - vector[0] AS image"
            ),
            # This bound holds because the system's inverse is non-negative and maps the row sums to ones.
            error_bound="coalesce(max(abs(residual) / row_sum), 0)",
            energy="sum(residual * scaled)",
            curvature="sum(image * scaled)",
        )
        energy = current.totals["energy"]
        curvature = current.totals["curvature"]
        if current.totals["error_bound"] <= tolerance:
            return current.df.select("movie_id", "n", "bias")
        beta = energy / prev_energy
        alpha = energy / (curvature - beta * energy / prev_alpha)
        prev_energy, prev_alpha = energy, alpha
        state_df = current.df.selectExpr(
            "* EXCEPT (direction, direction_image, scaled, image)",
            f"scaled + {sql_number(beta)} * direction AS direction",
            f"image + {sql_number(beta)} * direction_image AS direction_image",
        ).selectExpr(
            "* EXCEPT (bias, residual)",
            f"bias + {sql_number(alpha)} * direction AS bias",
            f"residual - {sql_number(alpha)} * direction_image AS residual",
        )
    raise ArithmeticError(
        f"the biases did not settle to within {tolerance} in {MAX_PASSES} passes"
    )
