"""Reports by individual genre. A rating counts once under each of its movie's genres."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from halfstar.functions.dates import rating_year
from halfstar.functions.literals import named, sql_number
from halfstar.functions.movies import split_genres
from halfstar.operators.blocks import choose_num_blocks
from halfstar.operators.enrich import genre_lists
from halfstar.operators.lookup import key_counts, lookup
from halfstar.operators.pairs import bucketed_by_user, pair_totals
from halfstar.operators.ranking import score_order_sql, top_k
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA
from halfstar.sources.tables import read_table, read_valid_ratings


def _explode_genres_with_total(df: DataFrame, genres: MeasuredTable) -> DataFrame:
    """Explode each row by ``genre``, adding a null-genre row whose totals are the denominator for genre shares."""
    null_genre = "array(string(NULL))"
    return lookup(df, genres, "movie_id").selectExpr(
        *df.columns,
        f"explode(coalesce(concat(genre_list, {null_genre}), {null_genre})) AS genre",
    )


def _genre_share_sql(key: str) -> str:
    """Return SQL for a genre's share of a key's ratings; the partition's maximum count is the null-genre total."""
    return f"n / max(n) OVER (PARTITION BY {key}) AS share"


def top_movies_by_genre(
    spark: SparkSession, data_dir: str, k: int = 10, lam: float = LAMBDA
) -> DataFrame:
    """Return the top ``k`` movies per genre by regularised mean rating, so a few high ratings don't dominate."""
    sums = (
        read_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(*named(n="count(1)", total="sum(rating)"))
    )
    movie_stats = measure(sums, mu="sum(total) / sum(n)")
    mu = sql_number(movie_stats.totals["mu"])
    scored = movie_stats.df.selectExpr(
        "movie_id",
        "n",
        "total / n AS mean_rating",
        f"{mu} + (total - n * {mu}) / (n + {sql_number(lam)}) AS score",
    )
    joined = scored.join(read_table(spark, data_dir, "movies"), "movie_id")
    ranked = top_k(
        joined.withColumn("genre", explode(split_genres())),
        ["genre"],
        score_order_sql("score", "movie_id"),
        k,
    )
    return ranked.select(
        "genre", "place", "movie_id", "title", "n", "mean_rating", "score"
    )


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct users, mean rating and share of the year's ratings by genre and year."""
    ratings = (
        read_valid_ratings(spark, data_dir)
        .where("ts IS NOT NULL")
        .withColumn("rating_year", rating_year())
    )
    distinct_users_sql = "count(DISTINCT if(genre IS NULL, NULL, user_id))"
    return (
        _explode_genres_with_total(
            ratings, genre_lists(read_table(spark, data_dir, "movies"))
        )
        .groupBy("genre", "rating_year")
        .agg(
            *named(n="count(1)", n_users=distinct_users_sql, mean_rating="avg(rating)")
        )
        .selectExpr("*", _genre_share_sql("rating_year"))
        .where("genre IS NOT NULL")
    )


@frees_scratch
def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute implicit preferences: each genre's share of a user's ratings, and its ``lift`` over the global share."""
    ratings = read_valid_ratings(spark, data_dir)
    genres = genre_lists(read_table(spark, data_dir, "movies"))
    movie_counts = key_counts(ratings, ["movie_id"])
    global_shares = (
        lookup(movie_counts.df, genres, "movie_id", how="inner")
        .selectExpr("explode(genre_list) AS genre", "n")
        .groupBy("genre")
        .agg(
            *named(
                n="sum(n)", usual_share=f"sum(n) / {movie_counts.totals['weight_sum']}"
            )
        )
    )
    # Bucket by user so each task aggregates one block of users, and rows are not shuffled once per genre.
    n_blocks = choose_num_blocks(spark, movie_counts.totals["weight_sum"])
    pairs = bucketed_by_user(n_blocks)(pair_totals(ratings, n_blocks))
    user_shares = (
        _explode_genres_with_total(pairs, genres)
        .groupBy("user_id", "genre")
        .agg(*named(n="sum(n_ratings)", mean_rating="sum(total) / sum(n_ratings)"))
        .selectExpr("*", _genre_share_sql("user_id"))
        .where("genre IS NOT NULL")
    )
    joined = lookup(
        user_shares, measure(global_shares, weight="n"), "genre", ["usual_share"]
    )
    return joined.selectExpr(*user_shares.columns, "share / usual_share AS lift")
