"""Movie and user similarity, association rules and connected components."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import named, sql_number
from halfstar.functions.vectors import dot_sql
from halfstar.models.factors import FIT_TOLERANCE, FactorModel
from halfstar.models.neighbours import NeighbourModel
from halfstar.operators.components import connected_components, relabel
from halfstar.operators.cooccurrence import common_rater_sums
from halfstar.operators.itemsets import find_frequent_itemsets
from halfstar.operators.lookup import lookup
from halfstar.operators.matching import top_k_by_inner_product
from halfstar.operators.minhash import MIN_QUALITY, find_similar_users
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import checkpoint, frees_scratch, spill
from halfstar.settings import LAMBDA, MIN_LIKED_RATING, SEED
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import read_table, read_valid_ratings


@frees_scratch
def similar_movies(
    spark: SparkSession, data_dir: str, k: int = 20, min_common: int = 5
) -> DataFrame:
    """Find each movie's nearest neighbours by the similarity of their common raters' bias-adjusted ratings."""
    return NeighbourModel.fit(
        read_valid_ratings(spark, data_dir), k, min_common
    ).neighbours.df


@frees_scratch
def neighbour_predictions(
    spark: SparkSession, data_dir: str, k: int = 20, min_common: int = 5
) -> DataFrame:
    """Score each request, adjusting the baseline prediction with the user's ratings of the movie's neighbours."""
    model = NeighbourModel.fit(read_valid_ratings(spark, data_dir), k, min_common)
    predictions = model.predict(read_table(spark, data_dir, "score_requests"))
    return predictions.select("request_id", "pred_base", "n_neighbours", "pred")


@frees_scratch
def movie_factor_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    tolerance: float = FIT_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Find each movie's nearest neighbours by latent factors, for "more like this" recommendations.

    Uses cosine similarity, shrunk by ``n / (n + lambda)`` for each movie because the factors of rarely rated movies
    are mostly noise. Unlike ``similar_movies``, it requires no common raters, so every movie gets neighbours.
    """
    model = FactorModel.fit(
        read_valid_ratings(spark, data_dir), tolerance=tolerance, seed=seed
    )
    scaled_norm = f"sqrt({dot_sql('factors', 'factors', model.settings.rank)}) * (n + {sql_number(LAMBDA)}) / n"
    vector_expr = f"transform(factors, entry -> coalesce(try_divide(entry, {scaled_norm}), 0D)) AS vector"
    queries = model.movies.select(
        "movie_id AS query_id", vector_expr, "array(movie_id) AS excluded"
    )
    neighbours = top_k_by_inner_product(
        queries, model.movies.select("movie_id", vector_expr), k
    )
    return neighbours.toDF("movie_id", "place", "neighbour_id", "similarity")


@frees_scratch
def approx_audience_overlap(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.3, min_audience: int = 10
) -> DataFrame:
    """Find movie pairs, such as sequels, whose sets of raters have a Jaccard similarity of at least ``min_jaccard``.

    There are no false negatives: a pair is pruned only if its audience sizes differ too much to meet the threshold.
    """
    pairs = spill(
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").distinct()
    )
    min_common = max(1, int(min_jaccard * min_audience))
    overlaps = common_rater_sums(
        pairs, None, min_common, min_audience, min_share=min_jaccard
    ).selectExpr(
        "least(movie_x, movie_y) AS movie_a",
        "greatest(movie_x, movie_y) AS movie_b",
        "n_common",
        "n_common / (n_x + n_y - n_common) AS jaccard",
    )
    return checkpoint(overlaps.where(f"jaccard >= {sql_number(min_jaccard)}"))


@frees_scratch
def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    min_movies: int = 20,
    min_quality: float = MIN_QUALITY,
    seed: int = SEED,
) -> DataFrame:
    """Find each active user's approximate nearest neighbours by rated movies, without an all-pairs comparison.

    The search continues until it reaches ``min_quality`` of the best possible total similarity on a sample of users.
    """
    return find_similar_users(
        read_table(spark, data_dir, "ratings", spread=True),
        k,
        min_movies,
        seed,
        min_quality,
    )


@frees_scratch
def liked_together_rules(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_users: int = 10
) -> DataFrame:
    """Mine association rules ("users who liked these movies also liked that one") from itemsets of any size.

    An itemset is frequent if its support is at least ``min_users`` and at least ``min_share`` of the users who like
    any movie. Each member yields a rule with the other members as the antecedent (``liked_ids``), reported with its
    ``confidence`` and ``lift``.
    """
    liked = read_valid_ratings(spark, data_dir).where(f"rating >= {MIN_LIKED_RATING}")
    pairs = spill(liked.select("user_id", "movie_id").distinct())
    n_baskets = pairs.select("user_id").distinct().count()
    itemsets = measure(
        find_frequent_itemsets(
            pairs, max(min_users, math.ceil(n_baskets * Fraction(str(min_share))))
        )
    )
    rules = (
        itemsets.df.where("size(movies) > 1")
        .selectExpr("n AS n_users", "movies", "explode(movies) AS movie_id")
        .selectExpr("n_users", "movie_id", "array_remove(movies, movie_id) AS movies")
    )
    item_support = itemsets.where("size(movies) = 1").select(
        "movies[0] AS movie_id", "n AS n_movie"
    )
    return lookup(
        lookup(rules, itemsets, "movies"), item_support, "movie_id"
    ).selectExpr(
        "array_join(movies, ',') AS liked_ids",
        "movie_id",
        "n_users",
        "n_users / n AS confidence",
        f"(n_users / n) / (n_movie / {n_baskets}) AS lift",
    )


def rating_graph_components(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the connected components of the user-movie rating graph. Biases are not comparable across components.

    Each user is replaced by edges from their lowest movie id to their other movies, giving a movie-only graph.
    Publishes ``user_components`` and ``movie_components``; a component's id is its minimum movie id.
    """
    ratings = read_valid_ratings(spark, data_dir)
    users = measure(
        ratings.groupBy("user_id").agg(*named(n="count(1)", anchor="min(movie_id)")),
        weight="n",
    )
    edges = lookup(ratings, users, "user_id", ["anchor"]).selectExpr(
        "anchor AS a", "movie_id AS b"
    )
    roots = connected_components(edges)
    movies = ratings.groupBy("movie_id").agg(
        *named(component_id="movie_id", n="count(1)", total="sum(rating)")
    )
    folder = OutputFolder(spark, output).publish(
        "components",
        user_components=relabel(
            users.df.selectExpr("user_id", "anchor AS component_id"),
            "component_id",
            roots,
        ),
        movie_components=relabel(movies, "component_id", roots),
    )
    vertices = folder.read("user_components").unionByName(
        folder.read("movie_components"), allowMissingColumns=True
    )
    count_aggs = named(
        n_users="count(user_id)", n_movies="count(movie_id)", n_ratings="sum(n)"
    )
    return vertices.groupBy("component_id").agg(
        *count_aggs, *named(mean_rating="sum(total) / sum(n)")
    )
