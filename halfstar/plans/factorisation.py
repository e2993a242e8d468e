"""Iterative models that make multiple passes over the full rating matrix."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.hashing import in_hash_eighth_sql
from halfstar.functions.literals import literal_table, named, sql_number
from halfstar.models.bias import MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.models.factors import FIT_TOLERANCE, Factorisation, FactorModel
from halfstar.models.implicit import FACTOR_TOLERANCE, ImplicitFeedbackModel
from halfstar.models.neighbours import pair_residuals
from halfstar.models.ridge import fit_joint_biases
from halfstar.operators.blocks import Block, user_blocks
from halfstar.operators.eigen import leading_eigenpairs
from halfstar.operators.ranking import top_k_unseen
from halfstar.plans.learning import compare_with_bias_model
from halfstar.plans.study import StudyData
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import frees_scratch, spill
from halfstar.settings import LAMBDA, SEED
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import read_table, read_valid_ratings


def joint_ridge_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = LAMBDA,
    tolerance: float = 0.004,
) -> DataFrame:
    """Fit the regularised movie and user biases jointly, so the result does not depend on fitting order.

    Publishes ``movie_effect`` and ``user_effect``.
    """
    movies, users = fit_joint_biases(
        read_valid_ratings(spark, data_dir), lam, tolerance
    )
    folder = OutputFolder(spark, output).publish(
        "ridge", notes={"lam": lam}, movie_effect=movies, user_effect=users
    )
    movies, users = (
        folder.read(f"{entity}_effect").selectExpr(
            f"'{entity}' AS entity", f"{entity}_id AS entity_id", "n", "bias"
        )
        for entity in ("movie", "user")
    )
    return movies.unionByName(users)


def _residual_gram(block: Block, vectors: np.ndarray) -> np.ndarray:
    residuals = block.values["residual"]
    return block.sum_by_movie(block.sum_by_user(vectors, residuals), residuals)


def residual_svd(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    tolerance: float = 0.002,
    lam: float = LAMBDA,
    seed: int = SEED,
) -> DataFrame:
    """Compute a truncated SVD of the bias model's residuals, returning the singular values and movie loadings.

    The matrix has a row per user and a column per movie, and holds each pair's residual, or 0 if unrated.
    """
    ratings = read_valid_ratings(spark, data_dir)
    bias_model = BiasModel.fit(ratings, MOVIE_AND_USER_EFFECTS, lam)
    if not bias_model.n:
        return literal_table(
            spark,
            [],
            "component int, movie_id bigint, singular_value double, loading double",
        )
    movies = bias_model.tables["movie"]
    with user_blocks(
        pair_residuals(ratings, bias_model), bias_model.n, movies.n_rows
    ) as blocks:
        eigenpairs = leading_eigenpairs(
            blocks, movies.df, _residual_gram, k, tolerance, seed
        )

    # Drop near-zero eigenvalues, which are floating-point noise beyond the matrix's rank.
    eigenvalues = eigenpairs.values[
        eigenpairs.values > max(1e-18, 1e-10 * eigenpairs.values[0])
    ]
    singular_values = f"cast(array({', '.join(map(sql_number, np.sqrt(eigenvalues)))}) AS array<double>)"
    components = eigenpairs.vectors.selectExpr(
        "*", f"posexplode({singular_values}) AS (index, singular_value)"
    )
    return components.selectExpr(
        "index + 1 AS component",
        "movie_id",
        "singular_value",
        "vector[index] AS loading",
    )


@frees_scratch
def factor_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rank: int = Factorisation.rank,
    tolerance: float = FIT_TOLERANCE,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit user and movie latent factors on the development set and predict every validation row.

    Publishes the factors, the ``predictions``, and ``errors`` for both this model and the bias model.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    folder = OutputFolder(spark, output)
    return compare_with_bias_model(
        lambda: FactorModel.fit(
            study.splits.development, Factorisation(rank), tolerance, seed
        ),
        study,
        folder,
    )


@frees_scratch
def implicit_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 10,
    min_pairs: int = 10,
    tolerance: float = FACTOR_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Generate top-k recommendations from implicit feedback: which movies users rated, ignoring the rating values.

    One eighth of the (user, movie) pairs is held out. Publishes the model, the ``recommendations``, and a
    ``comparison`` of how many held-out pairs the model and a popularity baseline each retrieve.
    """
    folder = OutputFolder(spark, output)
    distinct_pairs = (
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").distinct()
    )
    pairs = spill(
        distinct_pairs.selectExpr(
            "*", f"{in_hash_eighth_sql('user_id', 'movie_id')} AS hidden"
        )
    )
    train_pairs = pairs.where("NOT hidden").drop("hidden")
    model = ImplicitFeedbackModel.fit(train_pairs, tolerance=tolerance, seed=seed)

    def publish_recommendations() -> DataFrame:
        model.save(folder)
        folder.publish(
            "recommend", recommendations=model.recommend(train_pairs, k, min_pairs)
        )
        return folder.read("recommendations")

    def recommend_by_popularity() -> DataFrame:
        users = model.users.df.where(f"n >= {min_pairs}").select("user_id")
        return top_k_unseen(
            users, train_pairs, model.movies.df.selectExpr("movie_id", "n AS merit"), k
        )

    recommendations, baseline = run_concurrently(
        spark, publish_recommendations, recommend_by_popularity
    )
    labelled = recommendations.selectExpr(
        "'model' AS ranker", "user_id", "movie_id"
    ).unionByName(baseline.selectExpr("'popularity' AS ranker", "user_id", "movie_id"))
    by_ranker = labelled.join(
        pairs.where("hidden"), ["user_id", "movie_id"], "left"
    ).groupBy("ranker")
    folder.publish(
        "compare",
        comparison=by_ranker.agg(
            *named(n_listed="count(1)", n_hidden_found="count(hidden)")
        ),
    )
    return recommendations
