"""Error analysis and uncertainty estimates for the final model."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.dates import rating_year
from halfstar.functions.literals import literal_table, named, sql_number
from halfstar.functions.ratings import clamp, round_to_half_star
from halfstar.models.bias import BiasModel
from halfstar.models.metrics import evaluate, rmse_sql
from halfstar.operators.bootstrap import bootstrap_means
from halfstar.operators.enrich import movie_features, with_group_count
from halfstar.operators.lookup import key_counts
from halfstar.operators.selection import order_statistics
from halfstar.operators.summaries import combine_summaries
from halfstar.plans.study import MODEL_COLUMNS, SPLIT_COLUMNS, StudyData
from halfstar.runtime.measured import measure
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import checkpoint, frees_scratch, spill
from halfstar.settings import LAMBDA, MAX_RATING, MIN_RATING, SEED
from halfstar.sources.output import OutputFolder, WriteSpec
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import read_table, read_valid_ratings

# Grouping expression for each dimension. Activity is the user's train row count, rounded down to a power of ten.
SEGMENTS = {
    "movie": "movie_id",
    "genres": "genres",
    "age": "years_to_rating",
    "year": "rating_year",
    "activity": "rpad('1', length(string(n_train)), '0')",
}
MIN_STD_ERROR = 1e-12


@frees_scratch
def error_by_segment(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Break down the validation error by movie, genre combination, movie age, rating year and user activity."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    splits, model = study.splits, study.fit(lam)
    predictions = with_group_count(
        model.predict(splits.validation), "user_id", "n_train", model.tables["user"]
    )
    stack_args = ", ".join(
        f"'{dimension}', string({expr})" for dimension, expr in SEGMENTS.items()
    )
    return (
        predictions.withColumn("rating_year", rating_year())
        .selectExpr(
            f"stack({len(SEGMENTS)}, {stack_args}) AS (dimension, segment)",
            "pred - rating AS error",
        )
        .groupBy("dimension", "segment")
        .agg(
            *named(
                n="count(1)",
                mean_error="avg(error)",
                mae="avg(abs(error))",
                rmse="sqrt(avg(error * error))",
            )
        )
    )


@frees_scratch
def prediction_calibration(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Cross-tabulate actual validation ratings against predictions rounded to the nearest half star."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    return (
        study.fit(lam)
        .predict(study.splits.validation)
        .groupBy(round_to_half_star("pred").alias("pred_stars"), "rating")
        .agg(*named(n="count(1)", mean_pred="avg(pred)"))
        .selectExpr(
            "pred_stars",
            "rating",
            "n",
            "n / sum(n) OVER (PARTITION BY pred_stars) AS share",
            "mean_pred",
        )
    )


@frees_scratch
def model_gain_significance(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Test whether each effect significantly reduces the mean squared error on the test set.

    Errors are correlated within a user, so the standard error is clustered by user.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    splits, model = study.splits, study.fit(lam)
    steps = dict(enumerate(model.effects, start=1))
    squared_error = [
        f"pow(rating - {model.sum_sql(n_effects)}, 2)"
        for n_effects in range(len(steps) + 1)
    ]
    error_reductions = {
        f"drop{step}": f"sum({squared_error[step - 1]} - {squared_error[step]})"
        for step in steps
    }
    user_totals = measure(
        model.attach_biases(splits.test)
        .groupBy("user_id")
        .agg(*named(n="count(1)", **error_reductions)),
        **{f"gain{step}": f"sum(drop{step}) / sum(n)" for step in steps},
    )

    def step_summary_sql(step: int) -> str:
        gain = sql_number(user_totals.totals[f"gain{step}"])
        std_error = f"sqrt(sum(pow(drop{step} - n * {gain}, 2))) / sum(n)"
        labels = (
            f"{step} AS step, '{steps[step]}' AS effect, {splits.sizes['test']}L AS n"
        )
        return f"struct({labels}, {gain} AS gain, {std_error} AS std_error)"

    return (
        user_totals.df.selectExpr(
            f"array({', '.join(map(step_summary_sql, steps))}) AS steps"
        )
        .selectExpr("inline(steps)")
        .selectExpr(
            "*", f"if(std_error >= {MIN_STD_ERROR}, gain / std_error, NULL) AS z"
        )
    )


@frees_scratch
def bootstrap_rmse_interval(
    spark: SparkSession,
    data_dir: str,
    resamples: int = 400,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the validation RMSE."""
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    scored = study.fit(lam).predict(study.splits.validation)
    predictions = checkpoint(scored.selectExpr(*RATINGS_SCHEMA.names, "pred"))
    resampled_mse = bootstrap_means(
        predictions, "pow(pred - rating, 2)", RATINGS_SCHEMA.names, resamples, seed
    )
    point_estimate = predictions.selectExpr(
        "count(1) AS n", f"{rmse_sql()} AS rmse", f"{resamples} AS n_resamples"
    )
    # Round to ten decimals to remove floating-point summation error, the only source of variation between runs.
    low, high = (
        f"round(percentile(sqrt(mean), {quantile}), 10)" for quantile in (0.025, 0.975)
    )
    return combine_summaries(
        [point_estimate, resampled_mse.select(*named(ci_low=low, ci_high=high))]
    )


@frees_scratch
def prediction_intervals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    percent: int = 90,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Compute a prediction interval for each validation row, with a target coverage of ``percent`` percent.

    Rows are grouped by the order of magnitude of their user's and movie's train row counts. A group's margin is the
    conformal quantile of its absolute test errors, or the full rating range if it has too few test rows. Publishes
    the ``intervals`` and their ``coverage``, per group and overall (the row with null levels).
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    splits, model = study.splits, study.fit(lam)
    predictions = model.predict(splits.labelled(["test", "validation"]))
    for entity in ("user", "movie"):
        predictions = with_group_count(
            predictions, f"{entity}_id", f"n_{entity}", model.tables[entity]
        )
    n_levels = len(str(model.n))
    group_sql = f"{n_levels} * (length(n_user) - 1) + length(n_movie) - 1"
    levels = {
        f"{entity}_level": f"bigint(rpad('1', length(n_{entity}), '0'))"
        for entity in ("user", "movie")
    }
    scored = spill(
        predictions.select(
            *RATINGS_SCHEMA.names,
            *named(**levels, level_group=group_sql),
            "pred",
            "split",
        )
    )

    scale_width = MAX_RATING - MIN_RATING
    rank_sql = f"({percent} * (size + 1) + 99) div 100"
    test = scored.where("split = 'test'")
    quantiles = order_statistics(
        test,
        "abs(pred - rating)",
        [rank_sql],
        (0.0, scale_width),
        "level_group",
        n_levels**2,
    )
    margins = {group_id: bounds.low for (group_id, _), bounds in quantiles.items()}
    margins_sql = ", ".join(
        sql_number(margins.get(group_id, scale_width))
        for group_id in range(n_levels**2)
    )
    intervals = (
        scored.where("split = 'validation'")
        .selectExpr(
            "* EXCEPT (split, level_group)",
            f"array({margins_sql})[level_group] AS margin",
        )
        .withColumns({"low": clamp("pred - margin"), "high": clamp("pred + margin")})
    )
    aggs = named(n="count(1)", share_inside="avg(int(rating BETWEEN low AND high))")
    coverage = (
        intervals.groupBy(*levels)
        .agg(*aggs)
        .unionByName(intervals.agg(*aggs), allowMissingColumns=True)
    )
    tables = {
        "intervals": WriteSpec(intervals, expected_rows=splits.sizes["validation"]),
        "coverage": coverage,
    }
    return OutputFolder(spark, output).publish("intervals", **tables).read("intervals")


@frees_scratch
def train_only_popularity(
    spark: SparkSession,
    data_dir: str,
    lam: float = LAMBDA,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Check for data leakage by comparing the RMSE with popularity counted on all rows and on train rows only."""
    study = StudyData.read(spark, data_dir, seed, splits_dir, SPLIT_COLUMNS)
    train = study.bare_train
    held_out = study.splits.labelled(["test", "validation"])

    def evaluate_variant(counted_on: str) -> dict:
        movies = study.movies
        if counted_on == "train":
            recounted = with_group_count(
                movies.df,
                "movie_id",
                "num_ratings_movie",
                key_counts(train, ["movie_id"]),
            )
            movies = measure(recounted, weight="num_ratings_movie")
        model = BiasModel.fit(train, lam=lam, movies=movies)
        rmse_by_split = (
            model.predict(held_out, movies=movies)
            .groupBy("split")
            .agg(*named(rmse=rmse_sql()))
            .collect()
        )
        return {
            "counted_on": counted_on,
            "n_popularity_keys": model.tables["popularity"].df.count(),
            **{f"{split}_rmse": rmse for split, rmse in rmse_by_split},
        }

    schema = "counted_on string, n_popularity_keys bigint, test_rmse double, validation_rmse double"
    return literal_table(
        spark, map_concurrently(spark, evaluate_variant, ["all", "train"]), schema
    )


@frees_scratch
def split_seed_sensitivity(
    spark: SparkSession, data_dir: str, seeds: int = 3, lam: float = LAMBDA
) -> DataFrame:
    """Split, fit and validate with seeds 1 to ``seeds`` to measure how sensitive the RMSE is to the random split."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = movie_features(ratings, read_table(spark, data_dir, "movies"))
    valid_ratings = read_valid_ratings(spark, data_dir, spread=True)

    def evaluate_seed(seed: int) -> dict:
        study = StudyData.split(ratings, valid_ratings, movies, seed, MODEL_COLUMNS)
        (metrics,) = evaluate(study.fit(lam).predict(study.splits.validation)).collect()
        return {
            "seed": seed,
            "n_train": study.splits.sizes["train"],
            "n_validation": metrics.n_rows,
            **metrics.asDict(),
        }

    schema = "seed int, n_train bigint, n_validation bigint, rmse double, meets_target boolean"
    return literal_table(
        spark, map_concurrently(spark, evaluate_seed, range(1, seeds + 1)), schema
    )
