"""Time-aware jobs: leakage-free point-in-time features, backtests and drift."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import rating_year
from halfstar.functions.literals import named, sql_number
from halfstar.functions.ratings import clamp
from halfstar.models.bias import MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.models.metrics import rmse_sql
from halfstar.operators.lookup import lookup
from halfstar.operators.running import with_prior_stats
from halfstar.runtime.measured import measure
from halfstar.settings import LAMBDA
from halfstar.sources.tables import read_valid_ratings


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the count and mean of the movie's and user's strictly earlier ratings to each valid, timestamped rating."""
    ratings = read_valid_ratings(spark, data_dir).where("ts IS NOT NULL")
    with_movie_stats = with_prior_stats(ratings, ratings, "movie_id", "movie_prior")
    return with_prior_stats(with_movie_stats, ratings, "user_id", "user_prior")


def _prior_stats_by_year_sql(movie_year_totals: DataFrame) -> str:
    """Build a SQL map literal from each year after the first to the count ``n`` and mean ``mu`` of all prior ratings.

    Ten-digit timestamps span a few hundred years at most, which bounds the map's size.
    """
    entries, n, total = [], 0, 0.0
    for year, year_n, year_total in sorted(
        movie_year_totals.groupBy("year").sum("n", "total").collect()
    ):
        if n:
            entries.append(f"{year}, struct({sql_number(n)}, {sql_number(total / n)})")
        n, total = n + year_n, total + year_total
    return f"cast(map({', '.join(entries)}) AS map<int, struct<n bigint, mu double>>)"


def _replicate_to_later_years(df: DataFrame, years_expr: str) -> DataFrame:
    """Replicate each row for every later year in the array ``years_expr``, setting ``year`` to that later year."""
    exploded = df.selectExpr("*", f"explode({years_expr}) AS later").where(
        "later > year"
    )
    return exploded.selectExpr("* EXCEPT (year, later)", "later AS year")


def yearly_backtest(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Run an expanding-window backtest, predicting each year from movie and user biases fitted on all earlier years.

    All years are fitted together. Movie biases are derived from yearly aggregates, and a user's bias is computed
    only for the years in which that user has ratings to predict.
    """
    timestamped = read_valid_ratings(spark, data_dir).where("ts IS NOT NULL")
    ratings = timestamped.select(
        "user_id", "movie_id", "rating", rating_year().alias("year")
    )
    movie_year_totals = measure(
        ratings.groupBy("movie_id", "year").agg(
            *named(n="count(1)", total="sum(rating)")
        )
    ).df
    prior_stats = _prior_stats_by_year_sql(movie_year_totals)
    bias_expr = (
        f"(sum(total) - sum(n) * {prior_stats}[year].mu) / (sum(n) + {sql_number(lam)})"
    )

    movie_history = _replicate_to_later_years(
        movie_year_totals, f"map_keys({prior_stats})"
    ).groupBy("movie_id", "year")
    movie_biases = measure(
        movie_history.agg(*named(n="sum(n)", b_movie=bias_expr)), weight="n"
    )

    returning_users = (
        ratings.groupBy("user_id")
        .agg(*named(n="count(1)", years="collect_set(year)"))
        .where("size(years) > 1")
    )
    prior_ratings = _replicate_to_later_years(
        lookup(
            ratings, measure(returning_users, weight="n"), "user_id", ["years"], "inner"
        ),
        "years",
    )
    user_history = (
        lookup(prior_ratings, movie_biases, ["movie_id", "year"], ["b_movie"])
        .selectExpr("user_id", "year", "1L AS n", "rating - b_movie AS total")
        .groupBy("user_id", "year")
    )
    user_biases = measure(
        user_history.agg(*named(n="sum(n)", b_user=bias_expr)), weight="n"
    )

    with_movie_bias = lookup(ratings, movie_biases, ["movie_id", "year"], ["b_movie"])
    return (
        lookup(with_movie_bias, user_biases, ["user_id", "year"], ["b_user"])
        .selectExpr("*", f"{prior_stats}[year] AS fit")
        .where("fit IS NOT NULL")
        .withColumn(
            "pred", clamp("fit.mu + coalesce(b_movie, 0D) + coalesce(b_user, 0D)")
        )
        .groupBy(*named(rating_year="year", n_fit="fit.n"))
        .agg(
            *named(
                n_scored="count(1)",
                n_new_movie="count_if(b_movie IS NULL)",
                n_new_user="count_if(b_user IS NULL)",
                rmse=rmse_sql("pred"),
                rmse_mean=rmse_sql("fit.mu"),
            )
        )
    )


def movie_effect_drift(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Compute each movie's yearly drift: its regularized mean residual after removing movie and user biases."""
    ratings = read_valid_ratings(spark, data_dir)
    return (
        BiasModel.fit(ratings, MOVIE_AND_USER_EFFECTS, lam)
        .predict(ratings.where("ts IS NOT NULL"))
        .groupBy("movie_id", rating_year().alias("rating_year"))
        .agg(
            *named(
                n="count(1)",
                drift=f"sum(rating - pred_raw) / (count(1) + {sql_number(lam)})",
            )
        )
        .selectExpr(
            "*",
            "drift - lag(drift) OVER (PARTITION BY movie_id ORDER BY rating_year) AS drift_change",
        )
    )
