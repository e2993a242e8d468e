"""Feature engineering and train/test/validation split jobs."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.enrich import (
    ENRICHED_COLUMNS,
    join_movie_features,
    filter_popular,
    movie_features,
)
from halfstar.operators.split import (
    COVERED_KEYS,
    StratifiedSampler,
    Splits,
    stratified_split,
)
from halfstar.operators.summaries import distinct_counts
from halfstar.plans.study import SPLIT_COLUMNS, SPLIT_TABLES, StudyData
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import checkpoint, frees_scratch
from halfstar.settings import HOLDOUT_FRACTION, POPULARITY_THRESHOLD, SEED
from halfstar.sources.output import OutputFolder, WriteSpec
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import fingerprint_tables, read_table, read_valid_ratings


def enriched_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich each rating with movie attributes, movie popularity and the years from release to rating.

    No rating is dropped or duplicated, even if it is invalid. Publishes ``enriched``.
    """
    ratings, movies = (
        read_table(spark, data_dir, name, check=True) for name in ("ratings", "movies")
    )
    features = movie_features(ratings, movies)
    enriched = join_movie_features(ratings, features).selectExpr(*ENRICHED_COLUMNS)
    write_spec = WriteSpec(enriched, expected_rows=features.totals["weight_sum"])
    return (
        OutputFolder(spark, output)
        .publish("enrich", enriched=write_spec)
        .read("enriched")
    )


def popular_movie_ratings(
    spark: SparkSession, data_dir: str, threshold: int = POPULARITY_THRESHOLD
) -> DataFrame:
    """Return the ratings of movies rated more than ``threshold`` times, excluding any made before the release year."""
    ratings = read_table(spark, data_dir, "ratings")
    popular = movie_features(ratings, read_table(spark, data_dir, "movies")).where(
        f"num_ratings_movie > {threshold}"
    )
    filtered_df = filter_popular(join_movie_features(ratings, popular), threshold)
    return filtered_df.selectExpr(
        *RATINGS_SCHEMA.names, "num_ratings_movie", "years_to_rating"
    )


def stratified_holdout(
    spark: SparkSession,
    data_dir: str,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Flag an exact-size, reproducible sample of the valid ratings as ``held_out``, stratified by rating quartile."""
    return stratified_split(
        read_valid_ratings(spark, data_dir, spread=True),
        fraction,
        StratifiedSampler(seed=seed),
    )


@frees_scratch
def three_way_split(
    spark: SparkSession, data_dir: str, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split the valid ratings into about 81% train, 9% test and 10% validation rows.

    ``repair_holdout`` ensures that every held-out movie, user and age also appears in train. Rows are published with
    all enriched columns (see ``StudyData.save``); other jobs can reuse them by passing ``output`` as ``splits_dir``.
    """
    folder = OutputFolder(spark, output)
    study, inputs = run_concurrently(
        spark,
        lambda: StudyData.read(spark, data_dir, seed, columns=ENRICHED_COLUMNS),
        lambda: fingerprint_tables(spark, data_dir, *SPLIT_TABLES),
    )
    study.save(folder, inputs)
    return folder.read("splits").selectExpr(*RATINGS_SCHEMA.names, "split")


@frees_scratch
def holdout_returned_rows(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """List the sampled holdout rows moved back to training at each split stage, and which unseen key caused it."""
    returned = StudyData.read(
        spark, data_dir, seed, splits_dir, SPLIT_COLUMNS
    ).splits.returned
    return returned.selectExpr("stage", *SPLIT_COLUMNS, *COVERED_KEYS)


def describe_splits(splits: Splits) -> DataFrame:
    """Count rows, columns, and distinct movies, users and genre combinations per split and for train plus test."""
    split_filters = {
        name: f"split = '{name}'" for name in ("train", "test", "validation")
    }
    counts = distinct_counts(
        splits.labelled(),
        columns={"n_movies": "movie_id", "n_users": "user_id", "n_genres": "genres"},
        subsets={**split_filters, "development": "split != 'validation'"},
    )
    n_columns_expr = f"{len(ENRICHED_COLUMNS)}L AS n_columns"
    return counts.selectExpr(
        "dataset", "n_rows", n_columns_expr, "n_movies", "n_users", "n_genres"
    )


@frees_scratch
def dataset_dimensions(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """Return each dataset's size and its exact distinct counts of movies, users and genre combinations."""
    return checkpoint(
        describe_splits(StudyData.read(spark, data_dir, seed, splits_dir).splits)
    )
