"""Enrich ratings with movie attributes, popularity and the movie's age at the time of rating."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.dates import epoch_date, rating_year, years_to_rating
from halfstar.functions.literals import named
from halfstar.functions.movies import release_year, split_genres
from halfstar.operators.lookup import key_counts, lookup
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.settings import POPULARITY_THRESHOLD
from halfstar.sources.schemas import MOVIES_SCHEMA, RATINGS_SCHEMA, check_schema

ENRICHED_COLUMNS = (
    "user_id",
    "movie_id",
    "rating",
    "ts",
    "title",
    "genres",
    "num_ratings_movie",
    "release_year",
    "rating_date",
    "rating_year",
    "years_to_rating",
)


def movie_features(ratings: DataFrame, movies: DataFrame) -> MeasuredTable:
    """Return the title, genres, release year and rating count of every movie that is rated or in the catalog."""
    check_schema(ratings.schema, RATINGS_SCHEMA, "ratings")
    check_schema(movies.schema, MOVIES_SCHEMA, "movies")
    counts = ratings.groupBy("movie_id").agg(*named(n="count(1)"))
    features = counts.join(movies, "movie_id", "full").selectExpr(
        "movie_id", "title", "genres", "coalesce(n, 0) AS num_ratings_movie"
    )
    return measure(
        features.withColumn("release_year", release_year()), weight="num_ratings_movie"
    )


def with_age_features(df: DataFrame) -> DataFrame:
    """Add ``rating_date``, ``rating_year`` and ``years_to_rating`` to rows with ``ts`` and ``release_year``."""
    return df.withColumns(
        {
            "rating_date": epoch_date(),
            "rating_year": rating_year(),
            "years_to_rating": years_to_rating(),
        }
    )


def join_movie_features(df: DataFrame, features: MeasuredTable) -> DataFrame:
    """Add the movie and age features to rows with ``movie_id`` and ``ts``. Rows with no matching movie are kept."""
    joined = lookup(df, features, "movie_id")
    return with_age_features(
        joined.withColumn("num_ratings_movie", expr("coalesce(num_ratings_movie, 0)"))
    )


def enrich(ratings: DataFrame, movies: DataFrame | MeasuredTable) -> DataFrame:
    """Return one row per rating with ``ENRICHED_COLUMNS``. ``movies`` is the catalog or its ``movie_features``."""
    features = (
        movies if isinstance(movies, MeasuredTable) else movie_features(ratings, movies)
    )
    return join_movie_features(ratings, features).selectExpr(*ENRICHED_COLUMNS)


def with_group_count(
    df: DataFrame, key: str, output_col: str, counts: MeasuredTable | None = None
) -> DataFrame:
    """Add the row count per ``key`` as a column. ``counts`` (see ``key_counts``) may come from another DataFrame."""
    joined = lookup(
        df.drop(output_col),
        counts or key_counts(df, [key]),
        key,
        [f"n AS {output_col}"],
    )
    return joined.withColumn(output_col, expr(f"coalesce({output_col}, 0)"))


def filter_popular(
    enriched: DataFrame, threshold: int = POPULARITY_THRESHOLD, min_age: int = 0
) -> DataFrame:
    """Keep ratings of movies with more than ``threshold`` ratings and a known age at rating of at least ``min_age``."""
    return enriched.where(
        f"num_ratings_movie > {threshold} AND years_to_rating >= {min_age}"
    )


def genre_lists(movies: DataFrame) -> MeasuredTable:
    """Return the ``genre_list`` of each movie with at least one genre, split once per movie rather than per rating."""
    movie_genres = movies.select("movie_id", split_genres().alias("genre_list"))
    return measure(movie_genres.where("size(genre_list) > 0"))
