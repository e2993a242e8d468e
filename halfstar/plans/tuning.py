"""Tune the bias model's regularisation, effect selection and effect order, without tuning on the validation set."""

import statistics
from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import literal_table
from halfstar.models.bias import FIVE_EFFECTS, MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.models.metrics import evaluate
from halfstar.models.tuning import (
    LAMBDA_GRID,
    ValidationResult,
    cross_validate,
    select_best_setting,
    evaluate_effect_orders,
    search_lambda,
    select_effects,
    sweep_lambdas,
    tune_and_validate,
    compute_variant_errors,
)
from halfstar.operators.enrich import join_movie_features, movie_features
from halfstar.operators.summaries import count_by
from halfstar.plans.study import MODEL_COLUMNS, SPLIT_COLUMNS, StudyData
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA, SEED
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import read_table, read_valid_ratings

PER_EFFECT_LAMBDAS = (1.0, 2.0, LAMBDA, 8.0, 16.0)
CANDIDATE_EFFECTS = {
    **FIVE_EFFECTS,
    "activity": "num_ratings_user",
    "rating_year": "rating_year",
    "release_year": "release_year",
}


def error_curve_to_df(
    spark: SparkSession, curve: Mapping[float, float | None]
) -> DataFrame:
    """Convert a lambda-to-RMSE mapping to a DataFrame with columns ``(lam, rmse, is_best)``."""
    best_lam = select_best_setting(curve)
    rows = (
        {"lam": lam, "rmse": rmse, "is_best": lam == best_lam}
        for lam, rmse in sorted(curve.items())
    )
    return literal_table(spark, rows, "lam double, rmse double, is_best boolean")


@frees_scratch
def lambda_sweep(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """Compute test RMSE for each lambda in the grid and flag the best. All lambdas are fitted in the same passes."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    return error_curve_to_df(
        spark, sweep_lambdas(study.bare_train, study.splits.test, movies=study.movies)
    )


@frees_scratch
def tune_refit_validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Validate the tuned model when fitted on train and when refitted on train plus test. Saves the refitted model."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    splits, movies = study.splits, study.movies
    tuned = tune_and_validate(
        splits.train, splits.test, splits.validation, sum(splits.sizes.values())
    )
    lam = tuned.lam if tuned else LAMBDA

    model = BiasModel.fit(
        splits.development.select(*SPLIT_COLUMNS), lam=lam, movies=movies
    )
    model.save(OutputFolder(spark, output))
    rmse = (
        evaluate(model.predict(splits.validation.select(*SPLIT_COLUMNS), movies=movies))
        .collect()[0]
        .rmse
    )
    refitted = ValidationResult(lam, model.n, model.mu, rmse)

    # With an empty test set, tuning is skipped and the development set equals the training set.
    results = {"train": tuned or refitted, "development": refitted}
    rows = ({"fitted_on": name, **result._asdict()} for name, result in results.items())
    return literal_table(
        spark,
        rows,
        "fitted_on string, lam double, n_fit bigint, mu double, rmse double",
    )


@frees_scratch
def kfold_lambda_tuning(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Select lambda by k-fold cross-validation over all valid ratings instead of a single holdout."""
    movies = movie_features(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies")
    )
    enriched_ratings = join_movie_features(
        read_valid_ratings(spark, data_dir, spread=True), movies
    )
    fold_curves = cross_validate(enriched_ratings, LAMBDA_GRID, folds)
    rmses_by_lam = {lam: [curve[lam] for curve in fold_curves] for lam in LAMBDA_GRID}
    mean_rmse_by_lam = {
        lam: statistics.fmean(rmses) if rmses else None
        for lam, rmses in rmses_by_lam.items()
    }
    best_lam = select_best_setting(mean_rmse_by_lam)
    summary = (
        {
            "lam": lam,
            "mean_rmse": mean_rmse_by_lam[lam],
            "sd_rmse": statistics.stdev(rmses) if len(rmses) > 1 else None,
            "is_best": lam == best_lam,
        }
        for lam, rmses in rmses_by_lam.items()
    )
    return literal_table(
        spark, summary, "lam double, mean_rmse double, sd_rmse double, is_best boolean"
    )


@frees_scratch
def per_effect_lambda_grid(
    spark: SparkSession, data_dir: str, seed: int = SEED, splits_dir: str | None = None
) -> DataFrame:
    """Grid-search separate lambdas for the movie effect and the user effect."""
    splits = StudyData.read(spark, data_dir, seed, splits_dir).splits
    lambda_pairs = list(product(PER_EFFECT_LAMBDAS, repeat=2))
    variants = [[*pair, *[LAMBDA] * (len(FIVE_EFFECTS) - 2)] for pair in lambda_pairs]
    errors = dict(
        zip(
            lambda_pairs,
            compute_variant_errors(splits.train, splits.test, variants),
            strict=True,
        )
    )
    best_pair = select_best_setting(errors)
    rows = (
        {
            "lam_movie": pair[0],
            "lam_user": pair[1],
            "rmse": rmse,
            "is_best": pair == best_pair,
        }
        for pair, rmse in errors.items()
    )
    return literal_table(
        spark, rows, "lam_movie double, lam_user double, rmse double, is_best boolean"
    )


@frees_scratch
def lambda_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    low: float = 0.0,
    high: float = 50.0,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Search a continuous range for the best lambda, which the grid may miss. Publishes all trials as ``tried``."""
    splits = StudyData.read(spark, data_dir, seed, splits_dir).splits
    trials = (
        search_lambda(splits.train, splits.test, low, high, also=[LAMBDA])
        if splits.sizes["test"]
        else {}
    )
    OutputFolder(spark, output).publish(
        "search", tried=error_curve_to_df(spark, trials)
    )
    best_lam = select_best_setting(
        {lam: rmse for lam, rmse in trials.items() if low <= lam <= high}
    )
    row = {
        "lam": best_lam,
        "rmse": trials.get(best_lam),
        "rmse_default": trials.get(LAMBDA),
    }
    return literal_table(spark, [row], "lam double, rmse double, rmse_default double")


@frees_scratch
def effect_order_comparison(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute test RMSE for every permutation of the effects in which movie and user come first."""
    splits = StudyData.read(spark, data_dir, seed, splits_dir).splits
    trailing = {
        name: key
        for name, key in FIVE_EFFECTS.items()
        if name not in MOVIE_AND_USER_EFFECTS
    }
    errors = evaluate_effect_orders(
        splits.train,
        splits.test,
        MOVIE_AND_USER_EFFECTS,
        trailing,
        lam,
        permute_leading=True,
    )
    rows = (
        {"effect_order": ",".join(order), "rmse": rmse}
        for order, rmse in errors.items()
    )
    return literal_table(spark, rows, "effect_order string, rmse double")


@frees_scratch
def greedy_effect_selection(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Run forward selection: repeatedly add the effect that lowers test RMSE most, until the gain is negligible."""
    study = StudyData.read(
        spark,
        data_dir,
        seed,
        splits_dir,
        (*MODEL_COLUMNS, "release_year", "rating_year"),
    )
    user_activity = count_by(study.ratings, "user_id").withColumnRenamed(
        "n", "num_ratings_user"
    )
    selected = select_effects(
        study.splits.train,
        study.splits.test,
        CANDIDATE_EFFECTS,
        lam,
        users=user_activity,
    )
    rows = (
        {"step": step, "effect": effect, "rmse": rmse}
        for step, (effect, rmse) in enumerate(selected)
    )
    return literal_table(spark, rows, "step int, effect string, rmse double")
