"""Regression models over historical rating aggregates per movie, user, movie age and user-genre pair.

Training features are leave-one-out: each row's own rating is excluded from its movie and user statistics.
This matches the features seen at prediction time and prevents target leakage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from halfstar.functions.literals import named, sql_number
from halfstar.functions.ratings import clamp
from halfstar.models.repeats import blend_with_repeat_ratings, repeated_pairs
from halfstar.operators.blocks import choose_num_blocks
from halfstar.operators.bundles import narrow_rows
from halfstar.operators.enrich import genre_lists
from halfstar.operators.lookup import lookup
from halfstar.operators.pairs import bucketed_by_user, pair_means
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import checkpoint
from halfstar.settings import LAMBDA, MIN_LIKED_RATING, MID_RATING
from halfstar.sources.output import OutputFolder, WriteSpec

_ENTITY_KEYS = {"movie": "movie_id", "age": "years_to_rating", "user": "user_id"}
_SHRINKAGE_SQL = sql_number(LAMBDA)
_MAX_LOG_ODDS = 30.0
_UNROLLED_GENRES = 4

_BASIC_FEATURES = {
    "b_movie": f"coalesce((movie_total - own_centred) / (movie_n - own + {_SHRINKAGE_SQL}), 0D)",
    "b_user": f"coalesce((user_total - own_beyond_movie) / (user_n - own + {_SHRINKAGE_SQL}), 0D)",
    # Age groups are few and large. Leave-one-out would change only the last digits, which would leak the rating.
    "b_age": f"coalesce(age_total / (age_n + 10 * {_SHRINKAGE_SQL}), 0D)",
    "popularity": "log1p(coalesce(movie_n - own, 0))",
    "activity": "log1p(coalesce(user_n - own, 0))",
}
FEATURES = (*_BASIC_FEATURES, "genre_liking", "genre_habit", "movie_by_user")

# The user's rating count and residual sum for one of the movie's genres, excluding the row's own rating.
_GENRE_COUNT_SQL = "coalesce({0}.n - own, 0)"
_GENRE_TOTAL_SQL = "coalesce({0}.total - own_beyond_movie, 0D)"


def _add_interaction_features(df: DataFrame) -> DataFrame:
    """Add the user-genre and user-movie interaction features.

    A movie's first few genres are unrolled to keep them in whole-stage codegen; the rare extra ones use ``aggregate``.
    Unrolling them all would generate a method too large for the JVM to JIT-compile, which is many times slower.
    """
    genre_stats_exprs = {
        f"_dealing{i}": f"by_genre[get(genre_list, {i})]"
        for i in range(_UNROLLED_GENRES)
    }
    remaining_genres = (
        f"slice(genre_list, {_UNROLLED_GENRES + 1}, array_size(genre_list))"
    )

    def mean_over_genres(template: str) -> str:
        terms = [template.format(name) for name in genre_stats_exprs]
        terms.append(
            f"aggregate({remaining_genres}, 0D, (so_far, genre) -> so_far + {template.format('by_genre[genre]')})"
        )
        total = " + ".join(
            f"if({i} < array_size(genre_list), {term}, 0D)"
            for i, term in enumerate(terms)
        )
        return f"coalesce(({total}) / array_size(genre_list), 0D)"

    interactions = named(
        genre_liking=mean_over_genres(
            f"({_GENRE_TOTAL_SQL} - {_GENRE_COUNT_SQL} * b_user) / ({_GENRE_COUNT_SQL} + {_SHRINKAGE_SQL})"
        ),
        genre_habit=f"{mean_over_genres(_GENRE_COUNT_SQL)} / (coalesce(user_n - own, 0) + {_SHRINKAGE_SQL})",
        movie_by_user="b_movie * b_user",
    )
    return df.select("*", *named(**genre_stats_exprs)).select("*", *interactions)


@dataclass(frozen=True)
class FeatureTables:
    """Rating counts and residual sums per movie, age and user. The user table also breaks them down by genre."""

    mu: float
    tables: Mapping[str, MeasuredTable]

    @classmethod
    def of(
        cls,
        pairs_df: DataFrame,
        mu: float,
        movies: DataFrame,
        n_blocks: int | None = None,
    ) -> FeatureTables:
        """Aggregate the feature tables from ratings that are unique per user and movie, with mean rating ``mu``.

        If the ratings are stored with ``bucketed_by_user`` in ``n_blocks`` buckets, the user table is bucketed the
        same way and neither needs a shuffle.
        """
        centred_sql = f"rating - {sql_number(mu)}"
        movie_totals_df = pairs_df.groupBy("movie_id").agg(
            *named(n="count(1)", total=f"sum({centred_sql})")
        )
        movie_table = measure(
            movie_totals_df.join(genre_lists(movies).df, "movie_id", "full"), weight="n"
        )
        residuals_df = lookup(pairs_df, movie_table, "movie_id").selectExpr(
            "user_id",
            "years_to_rating",
            "genre_list",
            f"{centred_sql} - total / (n + {_SHRINKAGE_SQL}) AS residual",
        )
        residual_aggs = named(n="count(1)", total="sum(residual)")
        # The empty string is never a real genre, so it serves as a sentinel for the user's overall totals.
        exploded_df = residuals_df.withColumn(
            "genre", expr("explode(array_append(coalesce(genre_list, array()), ''))")
        )
        overall_aggs = named(n="max(n)", total="min_by(total, genre)")
        map_entry_sql = "if(genre != '', struct(genre, struct(n, total)), NULL)"
        genre_aggs = named(by_genre=f"map_from_entries(collect_list({map_entry_sql}))")
        users_df = (
            exploded_df.groupBy("user_id", "genre")
            .agg(*residual_aggs)
            .groupBy("user_id")
            .agg(*overall_aggs, *genre_aggs)
        )
        age_and_user_tables = run_concurrently(
            movies.sparkSession,
            lambda: measure(
                residuals_df.groupBy("years_to_rating").agg(*residual_aggs), weight="n"
            ),
            lambda: measure(
                users_df,
                weight="n",
                store=bucketed_by_user(n_blocks) if n_blocks else checkpoint,
            ),
        )
        return cls(
            mu,
            dict(zip(_ENTITY_KEYS, [movie_table, *age_and_user_tables], strict=True)),
        )

    def attach(
        self,
        df: DataFrame,
        leave_out_own: bool = False,
        hot_among: DataFrame | None = None,
    ) -> DataFrame:
        """Add the non-null ``FEATURES`` columns. Set ``leave_out_own`` for the rows the tables were built from."""
        joined_df = df
        hot_among = None if leave_out_own else hot_among or df
        for name, key in reversed(_ENTITY_KEYS.items()):
            genre_cols = [
                column for column in self.tables[name].df.columns if "genre" in column
            ]
            select_exprs = [f"n AS {name}_n", f"total AS {name}_total", *genre_cols]
            joined_df = lookup(
                joined_df, self.tables[name], key, select_exprs, hot_among=hot_among
            )
        centred_sql = f"rating - {sql_number(self.mu)}"
        leave_out_exprs = (
            (
                "1",
                centred_sql,
                f"{centred_sql} - movie_total / (movie_n + {_SHRINKAGE_SQL})",
            )
            if leave_out_own
            else ("0",) * 3
        )
        leave_out_df = joined_df.select(
            "*",
            *named(
                **dict(
                    zip(
                        ("own", "own_centred", "own_beyond_movie"),
                        leave_out_exprs,
                        strict=True,
                    )
                )
            ),
        )
        basic_features_df = leave_out_df.select("*", *named(**_BASIC_FEATURES))
        return _add_interaction_features(basic_features_df).select(
            *df.columns, *FEATURES
        )


@dataclass(frozen=True)
class FeatureModel:
    """Linear regression for the rating or, with ``liked``, logistic regression for the probability of a high rating."""

    features: FeatureTables
    repeats: MeasuredTable
    liked: bool
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, ratings_df: DataFrame, movies: DataFrame, liked: bool = False
    ) -> FeatureModel:
        """Fit on valid ratings with ``years_to_rating``. Repeated ratings are averaged to prevent target leakage."""
        n_blocks = choose_num_blocks(ratings_df.sparkSession, ratings_df.count())
        deduplicated_df = pair_means(ratings_df, n_blocks, greatest=["years_to_rating"])
        with narrow_rows(ratings_df.sparkSession):
            pairs = measure(
                deduplicated_df,
                store=bucketed_by_user(n_blocks),
                mu=f"coalesce(avg(rating), {MID_RATING})",
            )
        features = FeatureTables.of(pairs.df, pairs.totals["mu"], movies, n_blocks)
        repeats = repeated_pairs(pairs.df)
        if not pairs.n_rows:
            return cls(features, repeats, liked, 0.0 if liked else features.mu, {})
        label_sql = f"double(rating >= {MIN_LIKED_RATING})" if liked else "rating"
        # The estimators scan the training data twice, but persisting it would take ten times the space of the pairs.
        train_df = features.attach(pairs.df, leave_out_own=True).selectExpr(
            *FEATURES, f"{label_sql} AS label"
        )
        estimator = (
            LogisticRegression(regParam=1e-4, tol=1e-4)
            if liked
            else LinearRegression(regParam=1e-4)
        )
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector(array(*FEATURES)))
        )
        intercept = (
            max(-_MAX_LOG_ODDS, min(model.intercept, _MAX_LOG_ODDS))
            if liked
            else model.intercept
        )
        weights = dict(
            zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(features, repeats, liked, intercept, weights)

    def predict(self, df: DataFrame, hot_among: DataFrame | None = None) -> DataFrame:
        """Add ``pred``, a clamped rating or a probability. It is never null, even for unseen users and movies.

        Hot keys are detected in ``df``, or in ``hot_among`` if a cheaper equivalent is given.
        """
        terms = (
            f"{sql_number(weight)} * {name}" for name, weight in self.weights.items()
        )
        linear_sql = " + ".join([sql_number(self.intercept), *terms])
        scored_df = self.features.attach(df, hot_among=hot_among).selectExpr(
            *df.columns, f"{linear_sql} AS pred"
        )
        if self.liked:
            return scored_df.withColumn("pred", expr("1 / (1 + exp(-pred))"))
        return blend_with_repeat_ratings(
            scored_df.withColumn("pred", clamp("pred")),
            self.repeats,
            hot_among=hot_among or df,
        )

    def save(self, output: OutputFolder) -> None:
        regression_params = {
            "liked": self.liked,
            "intercept": self.intercept,
            "weights": self.weights,
        }
        tables = {
            f"{name}_features": WriteSpec(table.df, weight="n")
            for name, table in self.features.tables.items()
        }
        tables["repeated_pairs"] = WriteSpec(
            self.repeats.df, weight=self.repeats.weight
        )
        output.publish(
            "feature-model",
            notes={"mu": self.features.mu, "regression": regression_params},
            **tables,
        )

    @classmethod
    def load(cls, output: OutputFolder) -> FeatureModel:
        tables = {name: output.measured(f"{name}_features") for name in _ENTITY_KEYS}
        metadata = output.step("feature-model").notes
        return cls(
            FeatureTables(metadata["mu"], tables),
            output.measured("repeated_pairs"),
            **metadata["regression"],
        )
