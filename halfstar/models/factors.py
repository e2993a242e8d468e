"""Matrix factorisation by variational Bayes (Lim and Teh 2007).

    prediction = mu + user bias + movie bias + user factors . movie factors

Most users have only a few ratings. Plain alternating least squares (ALS) treats their noisy factors as exact when
fitting the movies, and overfits. Here each side is fitted against the other's posterior mean *and* covariance.

The ``evidence`` column holds the sufficient statistics of a user or movie: the upper triangle and right-hand side of
its normal equations. They are additive, so they can be summed over user blocks in a fit and over batches in a stream.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.hashing import noise_sql
from halfstar.functions.literals import named, sql_number
from halfstar.functions.ratings import clamp
from halfstar.functions.vectors import dot_sql, vector_sum_sql
from halfstar.models.repeats import blend_with_repeat_ratings, repeated_pairs
from halfstar.operators.arrays import flat, list_lengths, to_record_batch, to_matrix
from halfstar.operators.blocks import (
    Block,
    UserBlocks,
    choose_num_blocks,
    held_blocks,
    pack,
    packed_schema,
)
from halfstar.operators.bundles import narrow_rows
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.lookup import get_broadcast_threshold, lookup
from halfstar.operators.pairs import apply_to_pairs
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import checkpoint
from halfstar.settings import MAX_PASSES, MID_RATING, SEED
from halfstar.sources.output import OutputFolder, WriteSpec
from halfstar.sources.schemas import PAIR_KEYS

FIT_TOLERANCE = 1e-3
_ROW_BATCH_SIZE = 2048
# Each block emits statistics for all its movies on every iteration, so fewer blocks mean less data to shuffle.
_PAIRS_PER_BLOCK = 2_000_000
_FACTOR_SCHEMA = "n bigint, bias double, factors array<double>, evidence array<double>"
_REPEATED_PAIRS_SCHEMA = "repeated array<struct<user_id bigint, movie_id bigint, n_ratings bigint, rating double>>"


@dataclass(frozen=True)
class Factorisation:
    """Hyperparameters and linear algebra for the model. A parameter vector is the bias followed by ``rank`` factors."""

    rank: int = 6
    penalty: float = 4.0
    noise_variance: float = 0.55

    @property
    def width(self) -> int:
        """The length of a sufficient statistics vector."""
        return (self.rank + 1) * (self.rank + 4) // 2

    def posterior(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the posterior mean and covariance of each row's parameters."""
        mean, covariance = (
            np.concatenate(parts, axis=-1)
            for parts in zip(*self._solved(stats), strict=True)
        )
        return mean.T, covariance.T

    def _solved(self, stats: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the posterior mean and covariance in batches, with the rows along the last axis.

        The matrices are small and positive definite, so the inversion is vectorised across rows and needs no pivoting.
        """
        n_params = self.rank + 1
        row_idx, col_idx = np.triu_indices(n_params)
        for start in range(0, max(1, len(stats)), _ROW_BATCH_SIZE):
            batch = np.ascontiguousarray(stats[start : start + _ROW_BATCH_SIZE].T)
            inverse = np.empty((n_params, n_params, batch.shape[1]))
            inverse[row_idx, col_idx] = batch[:-n_params]
            for i in range(n_params):
                leading_inverse = inverse[:i, :i]
                border = inverse[:i, i]
                coeffs = np.einsum("ijn,jn->in", leading_inverse, border)
                inverse[i, i] = 1 / (
                    inverse[i, i] + self.penalty - np.einsum("in,in->n", border, coeffs)
                )
                inverse[i, :i] = inverse[:i, i] = -coeffs * inverse[i, i]
                leading_inverse -= coeffs[:, None] * inverse[i, :i]
            yield np.einsum(
                "ijn,jn->in", inverse, batch[-n_params:]
            ), self.noise_variance * inverse

    def testimony(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute each row's per-rating contribution to the other side's sufficient statistics.

        Returns the rating-independent terms, and the right-hand side coefficients to multiply by the centred rating.
        """
        n_params, start = self.rank + 1, 0
        base_stats = np.empty((len(stats), self.width))
        rhs_coeffs = np.ones((len(stats), n_params))
        row_idx, col_idx = (indices + 1 for indices in np.triu_indices(self.rank))
        for mean, covariance in self._solved(stats):
            batch_slice, moments = (
                slice(start, start := start + mean.shape[1]),
                covariance + mean[:, None] * mean,
            )
            rhs_coeffs[batch_slice, 1:] = mean[1:].T
            base_stats[batch_slice, :n_params] = rhs_coeffs[batch_slice]
            base_stats[batch_slice, n_params:] = np.vstack(
                [moments[row_idx, col_idx], -mean[:1], -moments[0, 1:]]
            ).T
        return base_stats, rhs_coeffs

    def user_evidence(self, block: Block, movie_stats: np.ndarray) -> np.ndarray:
        base_stats, rhs_coeffs = self.testimony(movie_stats)
        return _with_ratings(
            block.sum_by_user(base_stats),
            block.sum_by_user(rhs_coeffs, block.values["centred"]),
        )

    def movie_evidence(self, block: Block, movie_stats: np.ndarray) -> np.ndarray:
        """Run one ALS iteration on a block: solve its users given the movies, then recompute the movie statistics.

        An extra last column holds each movie's sum of squared errors, after the user update but before the movie one.
        """
        user_stats = self.user_evidence(block, movie_stats)
        centred = block.values["centred"]
        base_stats, rhs_coeffs = self.testimony(user_stats)
        updated_stats = _with_ratings(
            block.sum_by_movie(base_stats), block.sum_by_movie(rhs_coeffs, centred)
        )
        # Reuse the user contributions: rhs_coeffs holds the factors, and base_stats holds the negated bias.
        user_params = rhs_coeffs.T.copy()
        movie_params = self.posterior(movie_stats)[0].T
        errors = (
            centred
            + base_stats[:, -len(user_params)].copy()[block.row]
            - movie_params[0][block.column]
        )
        for user_factor, movie_factor in zip(
            user_params[1:], movie_params[1:], strict=True
        ):
            errors -= user_factor[block.row] * movie_factor[block.column]
        return np.column_stack(
            [updated_stats, np.bincount(block.column, errors * errors)]
        )

    def description(self, stats: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the columns of a user or movie factor table from the sufficient statistics."""
        mean, _ = self.posterior(stats)
        n = np.rint(stats[:, 0]).astype(np.int64)
        return {"n": n, "bias": mean[:, 0], "factors": mean[:, 1:], "evidence": stats}

    def first_guess_sql(self, mu: float, seed: int) -> str:
        """Build SQL for a movie's initial statistics from its ``n`` and ``total``.

        They solve to the movie's regularised mean and small random factors.
        """
        triangle = (
            "double(n)" if i == j else "0D"
            for i, j in zip(*np.triu_indices(self.rank + 1), strict=True)
        )
        scale = sql_number((3 * self.noise_variance / self.penalty) ** 0.5)
        factors = (
            f"(n + {self.penalty}) * {scale} * {noise_sql('movie_id', seed, i)}"
            for i in range(self.rank)
        )
        return f"array({', '.join([*triangle, f'total - n * {sql_number(mu)}', *factors])})"


def _with_ratings(base_stats: np.ndarray, right_hand_side: np.ndarray) -> np.ndarray:
    base_stats[:, -right_hand_side.shape[1] :] += right_hand_side
    return base_stats


def solve_factors(settings: Factorisation, df: DataFrame, key: str) -> DataFrame:
    """Solve each ``(key, evidence)`` row for its parameters, returning ``(key, n, bias, factors, evidence)``."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield to_record_batch(
                {
                    key: flat(batch[key]),
                    **settings.description(to_matrix(batch["evidence"])),
                }
            )

    return df.select(key, "evidence").mapInArrow(
        solve, f"{key} bigint, {_FACTOR_SCHEMA}"
    )


def fold_in_ratings(
    settings: Factorisation,
    pairs_df: DataFrame,
    users_df: DataFrame,
    movies: MeasuredTable,
    n_buckets: int,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally update the users in ``pairs_df`` given the movies, then their movies given the updated users.

    ``pairs_df`` has both ids and the ``centred`` rating, and is added to the statistics in ``users_df`` and ``movies``.
    A user's statistics are much larger than their new ratings, so the ratings are repartitioned to match the
    ``n_buckets`` of the user table. The updated users keep that partitioning.
    """

    def compute_contributions(
        stats: np.ndarray, n_copies: int | np.ndarray, centred: pa.Array
    ) -> np.ndarray:
        base_stats, rhs_coeffs = (
            np.repeat(part, n_copies, axis=0) for part in settings.testimony(stats)
        )
        return _with_ratings(base_stats, rhs_coeffs * flat(centred)[:, None])

    def update_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = list_lengths(batch["centred"])
            movie_stats = flat(batch["of_movies"]).reshape(-1, settings.width)
            deltas = np.add.reduceat(
                compute_contributions(movie_stats, 1, batch["centred"]),
                np.cumsum(sizes) - sizes,
            )
            factor_columns = settings.description(to_matrix(batch["evidence"]) + deltas)
            user_batch = to_record_batch(
                {"user_id": flat(batch["user_id"]), **factor_columns}
            )
            yield user_batch.append_column("movies", batch["movies"]).append_column(
                "centred", batch["centred"]
            )

    def compute_movie_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deltas = compute_contributions(
                to_matrix(batch["evidence"]),
                list_lengths(batch["centred"]),
                batch["centred"],
            )
            yield to_record_batch(
                {"movie_id": flat(batch["movies"]), "evidence": deltas}
            )

    spark = pairs_df.sparkSession
    stats_expr = f"coalesce(evidence, array_repeat(0D, {settings.width})) AS evidence"
    if movies.n_bytes <= get_broadcast_threshold(spark):
        partitioned_df = lookup(
            pairs_df.repartition(n_buckets, "user_id"), movies, "movie_id", ["evidence"]
        )
    else:
        partitioned_df = lookup(pairs_df, movies, "movie_id", ["evidence"]).repartition(
            n_buckets, "user_id"
        )
    array_exprs = (
        "rated.movie_id AS movies",
        "rated.centred AS centred",
        "flatten(rated.evidence) AS of_movies",
    )
    updated_users_df = checkpoint(
        partitioned_df.groupBy("user_id")
        .agg(*named(rated=f"collect_list(struct(movie_id, centred, {stats_expr}))"))
        .join(users_df.select("user_id", "evidence"), "user_id", "left")
        .selectExpr("user_id", stats_expr, *array_exprs)
        .mapInArrow(
            update_users,
            f"user_id bigint, {_FACTOR_SCHEMA}, movies array<bigint>, centred array<double>",
        )
    )
    user_stats_df = updated_users_df.select("evidence", "movies", "centred").coalesce(
        spark.sparkContext.defaultParallelism
    )
    movie_deltas_df = user_stats_df.mapInArrow(
        compute_movie_deltas, "movie_id bigint, evidence array<double>"
    )
    grouped_by_movie = movie_deltas_df.unionByName(
        movies.df.select("movie_id", "evidence")
    ).groupBy("movie_id")
    movie_stats_df = grouped_by_movie.agg(
        *named(evidence=vector_sum_sql("evidence", settings.width))
    )
    return updated_users_df.drop("movies", "centred"), solve_factors(
        settings, movie_stats_df, "movie_id"
    )


def _build_rating_blocks(ratings_df: DataFrame, mu: float, n_blocks: int) -> DataFrame:
    """Build one row per block in a single shuffle, with its packed ``centred`` mean ratings and ``repeated`` pairs."""

    def centre_and_pack(block_id: int, pairs: pa.Table) -> pa.Table:
        entries = pairs.select(PAIR_KEYS).append_column(
            "centred", pa.array(flat(pairs["rating"]) - mu)
        )
        repeated = (
            pairs.to_struct_array()
            .combine_chunks()
            .filter(flat(pairs["n_ratings"]) > 1)
        )
        return pack(block_id, entries).append_column(
            "repeated", pa.ListArray.from_arrays([0, len(repeated)], repeated)
        )

    with narrow_rows(ratings_df.sparkSession):
        return checkpoint(
            apply_to_pairs(
                ratings_df,
                n_blocks,
                centre_and_pack,
                f"{packed_schema(['centred'])}, {_REPEATED_PAIRS_SCHEMA}",
            )
        )


def _run_als(
    settings: Factorisation, blocks: UserBlocks, stats_df: DataFrame, tolerance: float
) -> DataFrame:
    """Update the movie statistics until the training RMSE changes by at most ``tolerance`` twice in a row."""
    width, rmse_history = settings.width, []
    for _ in range(MAX_PASSES):
        updated_df = blocks.sum_by_movie(
            stats_df, width, settings.movie_evidence, width + 1
        )
        measured = measure(
            updated_df,
            rmse=f"coalesce(sqrt(sum(vector[{width}]) / sum(vector[0])), 0D)",
        )
        stats_df = measured.df.selectExpr(
            "movie_id", f"slice(vector, 1, {width}) AS vector"
        )
        rmse_history.append(measured.totals["rmse"])
        if (
            len(rmse_history) > 2
            and np.abs(np.diff(rmse_history[-3:])).max() <= tolerance
        ):
            return stats_df
    raise ArithmeticError(
        f"the factors did not settle to {tolerance} in {MAX_PASSES} passes"
    )


def factor_table(output: OutputFolder, entity: str) -> KeyedTable:
    """Return the keyed table that stores a saved model's user or movie factors and accepts updates."""
    return KeyedTable(output, f"{entity}_factors", [f"{entity}_id"])


@dataclass(frozen=True)
class FactorModel:
    """A factorisation model: the global mean, the user and movie factor tables, and the repeated user-movie pairs.

    Each factor table has ``n``, ``bias``, ``factors`` and ``evidence``. After a fit, the ``n_blocks`` user partitions
    match a table with that many buckets, so they are saved without repartitioning.
    """

    settings: Factorisation
    mu: float
    users: MeasuredTable
    movies: MeasuredTable
    repeats: MeasuredTable
    n_blocks: int | None = None

    @classmethod
    def fit(
        cls,
        ratings_df: DataFrame,
        settings: Factorisation = Factorisation(),
        tolerance: float = FIT_TOLERANCE,
        seed: int = SEED,
    ) -> FactorModel:
        """Fit on valid ratings, with ``tolerance`` in stars. A user's repeated ratings of a movie are averaged."""
        movie_totals_df = ratings_df.groupBy("movie_id").agg(
            *named(n="count(1)", total="sum(double(rating))")
        )
        movie_totals = measure(
            movie_totals_df,
            weight="n",
            mu=f"coalesce(sum(total) / sum(n), {MID_RATING})",
        )
        mu = movie_totals.totals["mu"]
        width = settings.width
        n_blocks = choose_num_blocks(
            ratings_df.sparkSession, movie_totals.totals["weight_sum"], _PAIRS_PER_BLOCK
        )
        blocks_df = _build_rating_blocks(ratings_df, mu, n_blocks)

        def solve_users(block: Block, movie_stats: np.ndarray) -> dict[str, np.ndarray]:
            return {
                "user_id": block.users,
                **settings.description(settings.user_evidence(block, movie_stats)),
            }

        with held_blocks(
            blocks_df.drop("repeated"), n_blocks, movie_totals.n_rows
        ) as blocks:
            initial_stats_df = movie_totals.df.selectExpr(
                "movie_id", f"{settings.first_guess_sql(mu, seed)} AS vector"
            )
            movie_stats_df = _run_als(settings, blocks, initial_stats_df, tolerance)
            users_df = blocks.apply(
                movie_stats_df, width, solve_users, f"user_id bigint, {_FACTOR_SCHEMA}"
            )
            movies_df = solve_factors(
                settings,
                movie_stats_df.withColumnRenamed("vector", "evidence"),
                "movie_id",
            )
            tables = map_concurrently(
                ratings_df.sparkSession,
                lambda df: measure(df, weight="n"),
                [users_df, movies_df],
            )
        return cls(
            settings,
            mu,
            *tables,
            repeated_pairs(blocks_df.selectExpr("inline(repeated)")),
            n_blocks,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``pred``, clamped to the rating scale. Terms for an unseen user or movie contribute 0."""
        # Join the users first, so that the rows don't carry the movie factors if this join needs a shuffle.
        joined_df = lookup(
            df, self.users, "user_id", ["bias AS _user_bias", "factors"], hot_among=df
        )
        joined_df = joined_df.withColumnRenamed("factors", "_user_factors")
        joined_df = lookup(
            joined_df,
            self.movies,
            "movie_id",
            ["bias AS _movie_bias", "factors"],
            hot_among=df,
        )
        terms = (
            "_movie_bias",
            "_user_bias",
            dot_sql("_user_factors", "factors", self.settings.rank),
        )
        pred_sql = " + ".join(
            [sql_number(self.mu), *(f"coalesce({term}, 0D)" for term in terms)]
        )
        scored_df = joined_df.selectExpr(*df.columns, f"{pred_sql} AS pred").withColumn(
            "pred", clamp("pred")
        )
        return blend_with_repeat_ratings(scored_df, self.repeats, hot_among=df)

    def save(self, output: OutputFolder) -> None:
        output.publish(
            "factors",
            notes={"mu": self.mu, "settings": asdict(self.settings)},
            user_factors=factor_table(output, "user").replace(
                self.users.df, "n", self.users.n_rows, self.n_blocks
            ),
            movie_factors=factor_table(output, "movie").replace(
                self.movies.df, "n", self.movies.n_rows
            ),
            repeated_pairs=WriteSpec(self.repeats.df, weight=self.repeats.weight),
        )

    @classmethod
    def load(cls, output: OutputFolder) -> FactorModel:
        """Load the last saved model, excluding any incremental updates appended since."""
        step = output.step("factors")
        if step is None:
            raise LookupError(f"{output.path} holds no factor model")
        tables = (
            output.load([step.parts[name]])
            for name in ("user_factors", "movie_factors", "repeated_pairs")
        )
        return cls(Factorisation(**step.notes["settings"]), step.notes["mu"], *tables)
