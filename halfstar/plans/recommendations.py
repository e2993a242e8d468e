"""Top-k recommendations from the bias model, and ranking metrics to evaluate them."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import named, sql_number
from halfstar.functions.ratings import clamp
from halfstar.models.bias import MOVIE_EFFECT, BiasModel
from halfstar.operators.ranking import top_k_unseen
from halfstar.operators.summaries import combine_summaries
from halfstar.plans.study import SPLIT_COLUMNS, StudyData
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import checkpoint, frees_scratch
from halfstar.settings import LAMBDA, MIN_LIKED_RATING, SEED
from halfstar.sources.output import OutputFolder

# Maps each ranker to its score column in the movie effect table.
RANKERS = {"bias": "bias", "popularity": "n"}


@frees_scratch
def recommend_unseen_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    year: int = 2024,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Recommend to each user the ``k`` unrated movies with the highest predicted rating for ``year``.

    A user's bias shifts all their predictions equally, so a single global movie ranking works for all users.
    Publishes ``recommendations``.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    model = study.fit(lam)
    item_model = model.without("user")
    candidates = study.movies.df.selectExpr(
        "*", f"{year} - release_year AS years_to_rating"
    )
    score_expr = " + ".join(f"coalesce(b_{name}, 0D)" for name in item_model.effects)
    movies = item_model.attach_biases(candidates).where("b_movie IS NOT NULL")
    users = model.tables["user"].df.select("user_id", "bias")
    top_k = top_k_unseen(
        users, study.ratings, movies.selectExpr("movie_id", f"{score_expr} AS merit"), k
    )
    recs = top_k.select(
        "user_id",
        "place",
        "movie_id",
        clamp(f"{sql_number(model.mu)} + merit + bias").alias("pred"),
    )
    return (
        OutputFolder(spark, output)
        .publish("recommend", recommendations=recs)
        .read("recommendations")
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, k: int
) -> DataFrame:
    """Return one row with per-user mean precision, recall and NDCG at ``k``, and the distinct recommended movie count.

    ``recommendations`` has ``user_id``, ``place``, ``movie_id`` and the user's relevant movie count, ``n_relevant``.
    """
    ideal_dcg = ", ".join(
        map(sql_number, accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    metric_sums = recommendations.join(
        relevant, ["user_id", "movie_id"], "semi"
    ).select(
        *named(
            precision=f"count(1) / {k}",
            recall="sum(1 / n_relevant)",
            ndcg=f"sum(1 / log2(place + 1) / element_at(array({ideal_dcg}), int(least(n_relevant, {k}))))",
        )
    )
    coverage = recommendations.select(
        *named(
            n_users="count_if(place = 1)", n_movies_listed="count(DISTINCT movie_id)"
        )
    )
    mean_exprs = (
        f"try_divide(coalesce({metric}, 0D), n_users) AS {metric}_at_{k}"
        for metric in metric_sums.columns
    )
    return combine_summaries([metric_sums, coverage]).selectExpr(
        "n_users", *mean_exprs, "n_movies_listed"
    )


@frees_scratch
def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare the movie bias and popularity rankers on movies a user liked in validation and did not rate in train."""
    splits = StudyData.read(spark, data_dir, seed, splits_dir, SPLIT_COLUMNS).splits
    seen = splits.train.select("user_id", "movie_id")
    liked = splits.validation.where(f"rating >= {MIN_LIKED_RATING}").select(
        "user_id", "movie_id"
    )
    flagged = liked.selectExpr("*", "true AS is_new").unionByName(
        seen.selectExpr("*", "false AS is_new")
    )
    pairs = flagged.groupBy("user_id", "movie_id").agg(
        *named(is_new="bool_and(is_new)")
    )
    relevant = checkpoint(pairs.where("is_new").drop("is_new"))
    users = relevant.groupBy("user_id").agg(*named(n_relevant="count(1)"))
    movies = BiasModel.fit(splits.train, MOVIE_EFFECT, lam).tables["movie"].df

    def evaluate_ranker(ranker: str) -> DataFrame:
        top_k = top_k_unseen(
            users, seen, movies.selectExpr("movie_id", f"{RANKERS[ranker]} AS merit"), k
        )
        return compute_ranking_metrics(top_k, relevant, k).selectExpr(
            f"'{ranker}' AS ranker", "*"
        )

    bias_metrics, popularity_metrics = map_concurrently(spark, evaluate_ranker, RANKERS)
    return bias_metrics.unionByName(popularity_metrics)
