"""Additional effects, fitted on the residuals of the five-effect model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import named, sql_number
from halfstar.functions.ratings import clamp
from halfstar.models.metrics import rmse_sql
from halfstar.operators.effects import Residuals
from halfstar.operators.enrich import genre_lists, with_group_count
from halfstar.operators.lookup import key_counts, lookup
from halfstar.plans.study import StudyData
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA, SEED
from halfstar.sources.schemas import RATINGS_SCHEMA


@frees_scratch
def user_activity_effect(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit a bias for each per-user rating count, to check whether more active users give lower ratings.

    Each row also reports the test RMSE for users with that count, before and after adding the bias.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    model = study.fit(lam)
    key = "num_ratings_user"
    user_counts = key_counts(study.ratings, ["user_id"])
    # The bias and rating count are constant per user, so aggregate the residuals by user before joining either.
    residuals = Residuals.of(
        model.without("user").predict(study.splits.train),
        ["user_id"],
        "rating - pred_raw",
    )
    biases = model.tables["user"].select("user_id", "n", "bias AS b0")
    user_residuals = residuals.pooled(["user_id"]).minus(biases, ["user_id"])
    effect = Residuals(
        with_group_count(user_residuals.rows, "user_id", key, user_counts), (key,)
    ).effect([key], [lam])
    test = model.predict(
        with_group_count(study.splits.test, "user_id", key, user_counts),
        hot_among=study.splits.test,
    )
    metrics = (
        lookup(test, effect, key, ["b0"])
        .groupBy(key)
        .agg(
            *named(
                n_test="count(1)",
                rmse_before=rmse_sql("pred_raw"),
                rmse_after=rmse_sql("pred_raw + b0"),
            )
        )
    )
    return effect.df.join(metrics, key, "left").selectExpr(
        key,
        "n AS n_train",
        "b0 AS bias",
        "coalesce(n_test, 0) AS n_test",
        "rmse_before",
        "rmse_after",
    )


@frees_scratch
def user_genre_interaction(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Adjust each test prediction by the user's mean affinity for the movie's individual genres.

    An affinity is the regularised mean residual of the user's train ratings in that genre.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    model = study.fit(lam)
    genres = genre_lists(study.movies.df)
    test_users = key_counts(study.splits.test, ["user_id"])
    train_predictions = model.predict(
        lookup(study.splits.train, test_users, "user_id", ["n"], "inner")
    )
    affinities = (
        lookup(train_predictions, genres, "movie_id", how="inner")
        .selectExpr(
            "user_id",
            "n",
            "explode(genre_list) AS genre",
            "rating - pred_raw AS residual",
        )
        .groupBy("user_id", "n", "genre")
        .agg(*named(liking=f"sum(residual) / (count(1) + {sql_number(lam)})"))
        .groupBy("user_id", "n")
        .agg(*named(likings="map_from_entries(collect_list(struct(genre, liking)))"))
    )
    test = lookup(model.predict(study.splits.test), genres, "movie_id")
    affinity_sum = "aggregate(genre_list, 0D, (so_far, genre) -> so_far + coalesce(likings[genre], 0D))"
    interaction = f"coalesce({affinity_sum} / size(genre_list), 0D) AS interaction"
    return (
        lookup(test, measure(affinities, weight="n"), "user_id", ["likings"])
        .selectExpr(*RATINGS_SCHEMA.names, "pred_raw AS pred_base", interaction)
        .withColumn("pred", clamp("pred_base + interaction"))
    )
