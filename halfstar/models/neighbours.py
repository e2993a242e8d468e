"""Item-based collaborative filtering on the residuals of a movie and user bias model."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.ratings import clamp
from halfstar.models.bias import MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.operators.blocks import choose_num_blocks
from halfstar.operators.bundles import aggregate, apply_by_block
from halfstar.operators.cooccurrence import common_rater_sums
from halfstar.operators.lookup import key_counts, lookup
from halfstar.operators.pairs import pair_means
from halfstar.operators.ranking import score_order_sql, top_k
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill
from halfstar.settings import LAMBDA
from halfstar.sources.schemas import PAIR_KEYS


def pair_residuals(ratings: DataFrame, biases: BiasModel) -> DataFrame:
    """Return ``(user_id, movie_id, residual)``: each pair's mean rating minus the model's unclamped prediction."""
    user_biases_df = (
        biases.tables["user"].df.selectExpr("user_id", "bias AS b_user")
        if "user" in biases.effects
        else None
    )
    pairs_df = pair_means(
        ratings, choose_num_blocks(biases.spark, biases.n), users=user_biases_df
    )
    with_biases_df = biases.without("user").attach_biases(pairs_df, as_trained=True)
    return with_biases_df.selectExpr(
        *PAIR_KEYS, f"rating - {biases.sum_sql()} AS residual"
    )


def _sum_weighted_residuals(
    _: int, candidates: pa.Table, residuals: pa.Table
) -> pa.Table:
    """Sum similarities and weighted residuals per requested user-movie pair, over the neighbours the user has rated."""
    rated = candidates.join(
        residuals,
        ["user_id", "neighbour_id"],
        list(PAIR_KEYS),
        "inner",
        use_threads=False,
    )
    weighted = rated.append_column(
        "weighed", pc.multiply(rated["similarity"], rated["residual"])
    )
    sums = aggregate(
        weighted, PAIR_KEYS, residual="count", similarity="sum", weighed="sum"
    )
    return sums.rename_columns({"residual": "n_rated"})


@dataclass(frozen=True)
class NeighbourModel:
    """A bias model, per-pair residuals, and neighbours as ``(movie_id, place, neighbour_id, n_common, similarity)``."""

    biases: BiasModel
    residuals: DataFrame
    neighbours: MeasuredTable

    @classmethod
    def fit(
        cls, ratings: DataFrame, k: int = 20, min_common: int = 5, lam: float = LAMBDA
    ) -> NeighbourModel:
        """Find each movie's top ``k`` neighbours by positive cosine similarity of their common raters' residuals."""
        biases = BiasModel.fit(ratings, MOVIE_AND_USER_EFFECTS, lam)
        residuals = spill(pair_residuals(ratings, biases))
        symmetric_pairs_sql = (
            "stack(2, movie_x, movie_y, movie_y, movie_x) AS (movie_id, neighbour_id)"
        )
        similarities_df = (
            common_rater_sums(
                residuals,
                "residual",
                min_common,
                nearest=k,
                counts=biases.tables["movie"].df,
            )
            .selectExpr(
                symmetric_pairs_sql,
                "n_common",
                "try_divide(xy, sqrt(xx * yy)) AS similarity",
            )
            .where("similarity > 0")
        )
        top_k_df = top_k(
            similarities_df,
            ["movie_id"],
            score_order_sql("similarity", "neighbour_id"),
            k,
        )
        neighbours_df = top_k_df.select(
            "movie_id", "place", "neighbour_id", "n_common", "similarity"
        )
        return cls(
            biases, residuals, measure(neighbours_df, longest="coalesce(max(place), 0)")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred_base`` from the biases, and ``pred``, adjusted by the user's residuals on ``n_neighbours`` movies.

        The adjustment is computed once per distinct user-movie pair, even if ``df`` contains duplicates.
        """
        query_pairs = key_counts(df.where("user_id IS NOT NULL"), PAIR_KEYS)
        candidates_df = lookup(
            query_pairs.df.drop("n"),
            self.neighbours,
            "movie_id",
            ["neighbour_id", "similarity"],
            "inner",
        )
        n_rows = self.biases.n + query_pairs.n_rows * self.neighbours.totals["longest"]
        schema = "user_id bigint, movie_id bigint, n_rated bigint, similarity double, weighed double"
        key_exprs = [f"bigint({key}) AS {key}" for key in PAIR_KEYS]
        input_dfs = [
            candidates_df.selectExpr(
                *key_exprs, "bigint(neighbour_id) AS neighbour_id", "similarity"
            ),
            self.residuals.selectExpr(*key_exprs, "residual"),
        ]
        sums_df = apply_by_block(
            input_dfs,
            choose_num_blocks(df.sparkSession, n_rows),
            _sum_weighted_residuals,
            schema,
        )
        adjustments_df = sums_df.selectExpr(
            *PAIR_KEYS, "int(n_rated) AS n_rated", "weighed / (1 + similarity) AS shift"
        )
        return (
            lookup(
                self.biases.predict(df, fallback=True),
                measure(adjustments_df),
                PAIR_KEYS,
            )
            .withColumn("pred", clamp("pred_raw + coalesce(shift, 0D)"))
            .selectExpr(
                *df.columns,
                "pred_raw AS pred_base",
                "coalesce(n_rated, 0) AS n_neighbours",
                "pred",
            )
        )
