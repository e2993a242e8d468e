"""Fit, inspect, save and apply the bias model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.ratings import clamp
from halfstar.models.bias import FIVE_EFFECTS, BiasModel
from halfstar.models.ladder import run_ablation
from halfstar.models.metrics import count_out_of_range
from halfstar.operators.enrich import join_movie_features, movie_features
from halfstar.operators.histogram import histograms
from halfstar.plans.study import StudyData
from halfstar.plans.tuning import error_curve_to_df
from halfstar.runtime.measured import MeasuredTable
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA, SEED
from halfstar.sources.output import OutputFolder, write_report
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import read_table


@frees_scratch
def fit_bias_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Fit the regularised five-effect model on the training set, save it, and return the saved parameters."""
    output_folder = OutputFolder(spark, output)
    StudyData.read(spark, data_dir, seed, splits_dir).fit(lam).save(output_folder)
    return BiasModel.load(output_folder).listing()


@frees_scratch
def plain_effects(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """Return the five unregularised effects: the mean residual per movie, user, popularity, genres and age."""
    return (
        StudyData.read(spark, data_dir, seed, splits_dir)
        .fit(lam=0.0)
        .listing()
        .where("effect != 'mu'")
    )


def effect_histograms(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    bins: int = 10,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return a histogram of the biases of each unregularised effect, counting each key once."""
    return histograms(
        plain_effects(spark, data_dir, seed, splits_dir), "effect", "bias", bins
    ).drop("log10_n")


@frees_scratch
def test_predictions(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Return each test row with its five biases, raw prediction (global mean plus biases) and clamped prediction."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    predictions = study.fit(lam).predict(study.splits.test)
    return predictions.selectExpr(
        *RATINGS_SCHEMA.names,
        *(f"b_{name}" for name in FIVE_EFFECTS),
        "pred_raw",
        "pred",
    )


def out_of_range_counts(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Count the test predictions outside the rating scale and report how clamping affects the error."""
    return count_out_of_range(test_predictions(spark, data_dir, lam, seed, splits_dir))


@frees_scratch
def model_scoreboard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compare test RMSE with the target after each ablation step: adding each effect, tuning lambda and clamping.

    Publishes ``scoreboard``, ``lambda_curve`` and ``best_lambda``. The final model uses ``lam`` regardless of
    the tuning result; use ``tune_refit_validate`` to fit with the tuned value.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    ablation = run_ablation(
        study.bare_train, study.splits.test, lam=lam, movies=study.movies
    )
    curve = error_curve_to_df(spark, ablation.curve)
    tables = {
        "scoreboard": ablation.scoreboard(spark),
        "lambda_curve": curve,
        "best_lambda": curve.where("is_best"),
    }
    return write_report(OutputFolder(spark, output), tables).read("scoreboard")


def score_requests(
    requests: DataFrame, movies: MeasuredTable, model: BiasModel
) -> DataFrame:
    """Score each request. ``pred`` is null if any key is unseen; ``pred_fallback`` treats missing biases as 0."""
    n_unseen_sql = " + ".join(f"int(b_{name} IS NULL)" for name in model.effects)
    return (
        model.predict(join_movie_features(requests, movies))
        .withColumn("pred_fallback", clamp(model.sum_sql(fallback=True)))
        .selectExpr(
            "request_id",
            "user_id",
            "movie_id",
            f"{n_unseen_sql} AS n_unseen",
            "pred",
            "pred_fallback",
        )
    )


def score_request_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Batch-score all requests with a saved model, reporting the number of unseen keys per request.

    ``model_dir`` is the output folder of ``fit_bias_model``; if omitted, that job runs first.
    Publishes ``predictions``.
    """
    output_folder = OutputFolder(spark, output)
    if model_dir is None:
        model_dir = f"{output_folder.path}/model"
        fit_bias_model(spark, data_dir, model_dir)
    model = BiasModel.load(OutputFolder(spark, model_dir))
    movies = movie_features(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    predictions = score_requests(
        read_table(spark, data_dir, "score_requests"), movies, model
    )
    return output_folder.publish("score", predictions=predictions).read("predictions")
