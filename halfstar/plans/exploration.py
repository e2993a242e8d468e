"""Exploratory analysis of the ratings: distributions, long tails, and mean rating by movie popularity and age."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from halfstar.functions.literals import named
from halfstar.functions.ratings import on_scale
from halfstar.operators.correlation import corr_test
from halfstar.operators.enrich import (
    ENRICHED_COLUMNS,
    join_movie_features,
    filter_popular,
    movie_features,
)
from halfstar.operators.histogram import histograms
from halfstar.operators.lookup import key_counts
from halfstar.operators.smoothing import smooth, smooth_with_confidence_band
from halfstar.operators.summaries import (
    activity,
    mean_by,
    profile,
    profile_counts,
    combine_summaries,
    aggregate_by_grouping_sets,
    value_shares,
)
from halfstar.plans.preparation import describe_splits, popular_movie_ratings
from halfstar.plans.study import StudyData
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import checkpoint, frees_scratch
from halfstar.settings import POPULARITY_THRESHOLD, SEED, TREND_RANGE
from halfstar.sources.output import OutputFolder, write_report
from halfstar.sources.tables import read_table

ACTIVITY_BINS = 30
# High-cardinality columns. The cardinality of all others is bounded by the catalog size or the date range.
MANY_VALUED = ("user_id", "ts")
# The remaining columns, in groups with few distinct combinations.
_MOVIE_COLUMNS = ("movie_id", "title", "genres", "num_ratings_movie", "release_year")
_DATE_COLUMNS = ("rating_date", "rating_year")
_SCORE_COLUMNS = ("rating", "years_to_rating")


def _activity_histograms(counts: DataFrame, bins: int = ACTIVITY_BINS) -> DataFrame:
    return histograms(counts, "entity", "n", bins)


def _aggregate_ratings(df: DataFrame, more_than: int) -> list[DataFrame]:
    """Compute the rating count ``n`` and sum ``total`` by movie, by day and by score.

    Scores of popular movies are grouped separately, so ``least_count`` shows whether a row covers popular movies.
    """
    flagged = df.selectExpr("*", f"num_ratings_movie > {more_than} AS is_popular")
    groups = [_MOVIE_COLUMNS, _DATE_COLUMNS, (*_SCORE_COLUMNS, "is_popular")]
    return aggregate_by_grouping_sets(
        flagged,
        groups,
        n="count(1)",
        total="sum(rating)",
        least_count="min(num_ratings_movie)",
    )


def _aggregate_by_popularity(movie_totals: DataFrame) -> DataFrame:
    grouped = movie_totals.where("n > 0").groupBy("num_ratings_movie")
    return grouped.agg(
        *named(n_movies="count(1)", n="sum(n)", mean_rating="sum(total) / sum(n)")
    )


def _popularity_correlation(means: DataFrame) -> DataFrame:
    return corr_test(means, "num_ratings_movie", "mean_rating")


def _age_correlation(means: DataFrame) -> DataFrame:
    return corr_test(means, "years_to_rating", "mean_rating")


def _age_trend(means: DataFrame) -> DataFrame:
    return smooth(
        means, "years_to_rating", "mean_rating", y_range=TREND_RANGE
    ).withColumnRenamed("at", "age")


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings per movie and per user, including invalid ratings."""
    return activity(read_table(spark, data_dir, "ratings"))


def activity_histograms(
    spark: SparkSession, data_dir: str, bins: int = ACTIVITY_BINS
) -> DataFrame:
    """Compute histograms of ratings per movie and per user, with log counts to show the long tails."""
    return _activity_histograms(
        checkpoint(activity(read_table(spark, data_dir, "ratings")).drop("entity_id")),
        bins,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the enriched table: type, null count, distinct count and range.

    Movie-level columns are profiled from one row per movie, weighted by its rating count.
    """
    ratings = read_table(spark, data_dir, "ratings")
    movies = movie_features(ratings, read_table(spark, data_dir, "movies"))
    movie_profile = profile(
        movies.df.where("num_ratings_movie > 0"), weight="num_ratings_movie"
    )
    enriched = join_movie_features(ratings, movies).drop(*movies.df.columns)
    return profile(
        enriched, many_valued=MANY_VALUED, about_rows=movies.totals["weight_sum"]
    ).unionByName(movie_profile)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each rating value, including null and out-of-range values."""
    return value_shares(read_table(spark, data_dir, "ratings"), "rating")


def mean_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean valid rating by popularity, pooling the ratings of movies with the same rating count."""
    ratings = read_table(spark, data_dir, "ratings").withColumn(
        "valid", when(on_scale(), col("rating"))
    )
    aggs = named(num_ratings_movie="count(1)", n="count(valid)", total="sum(valid)")
    return _aggregate_by_popularity(ratings.groupBy("movie_id").agg(*aggs))


def popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the correlation between popularity and mean rating, with one observation per distinct rating count."""
    return _popularity_correlation(mean_by_popularity(spark, data_dir))


def mean_by_age(
    spark: SparkSession, data_dir: str, more_than: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute the mean valid rating of popular movies by years since release."""
    return mean_by(
        popular_movie_ratings(spark, data_dir, more_than).where(on_scale()),
        ["years_to_rating"],
    )


def age_correlation(
    spark: SparkSession, data_dir: str, more_than: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Test the correlation between age and mean rating for popular movies, with one observation per age."""
    return _age_correlation(mean_by_age(spark, data_dir, more_than))


def age_trend_smooth(
    spark: SparkSession, data_dir: str, more_than: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Compute the smoothed trend of mean rating by years since release, evaluated at 80 points."""
    return _age_trend(mean_by_age(spark, data_dir, more_than))


def age_trend_band(
    spark: SparkSession,
    data_dir: str,
    more_than: int = POPULARITY_THRESHOLD,
    level: float = 0.95,
) -> DataFrame:
    """Compute the smoothed trend of mean rating by years since release, with a confidence band.

    Each age's mean is one observation, regardless of its rating count. The band requires at least seven observations.
    """
    means = mean_by_age(spark, data_dir, more_than)
    band = smooth_with_confidence_band(
        means, "years_to_rating", "mean_rating", y_range=TREND_RANGE, level=level
    )
    return band.withColumnRenamed("at", "age")


@frees_scratch
def exploration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    more_than: int = POPULARITY_THRESHOLD,
    format: str = "parquet",
    splits_dir: str | None = None,
) -> DataFrame:
    """Publish all exploration tables for the development set, and return the report's summary metrics.

    Validation rows are excluded from every table except ``dataset_dimensions``. A rerun overwrites the report.
    """
    splits = StudyData.read(spark, data_dir, seed, splits_dir, ENRICHED_COLUMNS).splits
    development = splits.development
    users, (movies, days, scores) = run_concurrently(
        spark,
        lambda: key_counts(development, ["user_id"]).df,
        lambda: _aggregate_ratings(development, more_than),
    )

    def build_overview() -> dict[str, DataFrame]:
        profiles = [
            profile(
                development.select("ts"),
                many_valued=["ts"],
                about_rows=splits.sizes["train"] + splits.sizes["test"],
            ),
            profile_counts(users, "user_id"),
            profile(movies, weight="n", only=_MOVIE_COLUMNS),
            profile(days, weight="n", only=_DATE_COLUMNS),
            profile(scores, weight="n", only=_SCORE_COLUMNS),
        ]
        return {
            "dataset_dimensions": describe_splits(splits),
            "column_profile": reduce(DataFrame.unionByName, profiles),
        }

    def build_distributions() -> dict[str, DataFrame]:
        return {
            "rating_distribution": value_shares(scores, "rating", weight="n"),
            "activity_histograms": _activity_histograms(
                activity(movies, weight="n", users=users)
            ),
        }

    def analyse_popularity() -> dict[str, DataFrame]:
        totals = movies.groupBy("movie_id", "num_ratings_movie").agg(
            *named(n="sum(n)", total="sum(total)")
        )
        means = checkpoint(_aggregate_by_popularity(totals))
        return {
            "mean_by_popularity": means,
            "popularity_correlation": _popularity_correlation(means),
        }

    def analyse_age() -> dict[str, DataFrame]:
        popular = filter_popular(
            scores.withColumnRenamed("least_count", "num_ratings_movie"), more_than
        )
        means = checkpoint(mean_by(popular, ["years_to_rating"], weight="n"))
        return {
            "mean_by_age": means,
            "age_correlation": _age_correlation(means),
            "age_trend_smooth": _age_trend(means),
        }

    sections = run_concurrently(
        spark, build_overview, build_distributions, analyse_popularity, analyse_age
    )
    tables = {name: table for section in sections for name, table in section.items()}
    return _summary_metrics(write_report(OutputFolder(spark, output), tables, format))


def _summary_metrics(report: OutputFolder) -> DataFrame:
    """Return a single row of summary metrics from the published tables."""
    sizes = report.read("dataset_dimensions").where("dataset = 'development'")
    mean_and_mode = named(
        mean_rating="sum(rating * n) / sum(n)",
        modal_rating="max_by(rating, struct(n, -rating))",
    )
    return combine_summaries(
        [
            sizes.select("n_rows", "n_movies", "n_users", "n_genres"),
            report.read("rating_distribution").select(*mean_and_mode),
            report.read("popularity_correlation").selectExpr("r AS r_popularity"),
            report.read("age_correlation").selectExpr("r AS r_age"),
        ]
    )
