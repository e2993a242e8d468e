"""Tests for the side tables and models that jobs write to their output folders."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from halfstar.jobs import find_jobs
from halfstar.models.bias import BiasModel
from halfstar.models.factors import FactorModel
from halfstar.models.features import FeatureModel
from halfstar.models.metrics import evaluate
from halfstar.operators.smoothing import smooth
from halfstar.plans.study import StudyData
from halfstar.settings import TREND_RANGE
from halfstar.sources.output import OutputFolder
from halfstar.statements import expand_fragments, load_statements
from tests.datasets import write_tables
from tests.quality import query, rms
from tests.support import assert_same_rows, rows, run_sql

MUCH_RATED = 24
SPLIT_DEPENDENT_JOBS = (
    "exploration_report",
    "model_scoreboard",
    "lambda_search",
    "tune_refit_validate",
    "prediction_intervals",
    "factor_model_predictions",
    "feature_model_predictions",
)


@pytest.fixture(scope="module")
def published(spark, odd_data, tmp_path_factory):
    """Run the jobs once and return a function that maps a job name to its result and output folder."""
    root = tmp_path_factory.mktemp("published")
    jobs = find_jobs()

    def run_job(name: str) -> tuple[pd.DataFrame, OutputFolder]:
        options = (
            {"splits_dir": futures["three_way_split"].result()[1].path}
            if name in SPLIT_DEPENDENT_JOBS
            else {}
        )
        if name == "exploration_report":
            options["more_than"] = MUCH_RATED
        result = (
            jobs[name](spark, odd_data, str(root / name), **options)
            .toArrow()
            .to_pandas()
        )
        return result, OutputFolder(spark, root / name)

    with ThreadPoolExecutor(len(SPLIT_DEPENDENT_JOBS) + 3) as pool:
        futures = {
            name: pool.submit(run_job, name)
            for name in ("three_way_split", "taste_segments")
        }
        futures |= {
            name: pool.submit(run_job, name)
            for name in ("implicit_recommendations", *SPLIT_DEPENDENT_JOBS)
        }
    return lambda name: futures[name].result()


def test_split_quarantines_exactly_the_invalid_ratings(published, odd_data):
    invalid_ratings = run_sql(
        odd_data, "FROM ratings WHERE rating IS NULL OR rating NOT BETWEEN 0.5 AND 5"
    )
    assert_same_rows(
        published("three_way_split")[1].read("unusable_ratings").toArrow(),
        invalid_ratings,
    )


def test_report_distributions_match_development_set(published, odd_data, tmp_path):
    _, report = published("exploration_report")
    development_sql = "WITH $splits SELECT user_id, movie_id, rating, ts FROM splits WHERE split <> 'validation'"
    ratings = [
        tuple(row.values())
        for row in run_sql(odd_data, expand_fragments(development_sql)).to_pylist()
    ]
    dev_dir = write_tables(tmp_path, ratings=ratings)
    sources = {
        "dataset_dimensions": odd_data,
        "rating_distribution": dev_dir,
        "activity_histograms": dev_dir,
    }
    for name, data_dir in sources.items():
        assert_same_rows(
            report.read(name).toArrow(), run_sql(data_dir, load_statements()[name])
        )


def test_report_profile_means_and_trends_match_development_set(published, odd_data):
    _, report = published("exploration_report")
    development = query(
        odd_data,
        """WITH $splits SELECT e.*
           FROM splits s JOIN (SELECT DISTINCT * FROM enriched) e USING (user_id, movie_id, rating)
           WHERE s.ts IS NOT DISTINCT FROM e.ts AND split <> 'validation'""",
    )
    profile = report.read("column_profile").collect()
    assert len(profile) == 11
    for row in profile:
        values = development[row.column_name]
        assert (row.n_rows, row.n_null, row.n_distinct) == (
            len(values),
            values.isna().sum(),
            values.nunique(False),
        )

    age_rows = development.query(
        f"num_ratings_movie > {MUCH_RATED} and years_to_rating >= 0"
    )
    for topic, key, subset in (
        ("popularity", "num_ratings_movie", development),
        ("age", "years_to_rating", age_rows),
    ):
        means = subset.groupby(key).rating.agg(["size", "mean"]).reset_index()
        np.testing.assert_allclose(
            rows(report.read(f"mean_by_{topic}").select(key, "n", "mean_rating")), means
        )
        assert report.read(f"{topic}_correlation").first().r == pytest.approx(
            means[key].corr(means["mean"])
        )
    trend_df = smooth(
        report.read("mean_by_age"),
        "years_to_rating",
        "mean_rating",
        y_range=TREND_RANGE,
    )
    assert report.count("age_trend_smooth") == 80
    assert_same_rows(
        report.read("age_trend_smooth").toArrow(),
        trend_df.withColumnRenamed("at", "age").toArrow(),
    )


def test_scoreboard_writes_lambda_curve_and_best_lambda(published, odd_data):
    for table_name, condition in (("lambda_curve", "true"), ("best_lambda", "is_best")):
        expected = run_sql(
            odd_data, f"FROM ({load_statements()['lambda_sweep']}) WHERE {condition}"
        )
        assert_same_rows(
            published("model_scoreboard")[1].read(table_name).toArrow(), expected
        )


def test_lambda_search_writes_evaluated_candidates(published):
    result, folder = published("lambda_search")
    rmse_by_lambda = dict(rows(folder.read("tried").drop("is_best")))
    assert {0, 50} < set(rmse_by_lambda) and rmse_by_lambda[
        4.25
    ] == result.rmse_default[0]
    assert (
        rmse_by_lambda[result.lam[0]]
        == result.rmse[0]
        == pytest.approx(min(rmse_by_lambda.values()))
    )


@pytest.fixture(scope="module")
def validation(spark, published, odd_data):
    return StudyData.read(
        spark, odd_data, splits_dir=published("three_way_split")[1].path
    ).splits.validation


def test_refitted_model_is_saved_with_its_lambda(published, validation):
    result, folder = published("tune_refit_validate")
    model = BiasModel.load(folder)
    reported = result.set_index("fitted_on").loc["development"]
    actual = (
        model.lam,
        model.n,
        model.mu,
        evaluate(model.predict(validation)).first().rmse,
    )
    assert actual == pytest.approx(tuple(reported))


@pytest.mark.parametrize(
    ("name", "model"),
    [
        ("factor_model_predictions", FactorModel),
        ("feature_model_predictions", FeatureModel),
    ],
)
def test_reloaded_model_reproduces_published_predictions_and_errors(
    published, validation, odd_data, name, model
):
    result, folder = published(name)
    predictions_df = model.load(folder).predict(validation).select(*result.columns)
    assert_same_rows(predictions_df.toArrow(), folder.read("predictions").toArrow())
    (baseline_rmse,) = query(odd_data, load_statements()["validation_rmse"]).rmse
    expected = {"learned": rms(result.pred - result.rating), "bias": baseline_rmse}
    assert dict(rows(folder.read("errors").select("model", "rmse"))) == pytest.approx(
        expected
    )


def test_interval_coverage_is_reported_by_level_and_overall(published):
    result, folder = published("prediction_intervals")
    covered = result.rating.between(result.low, result.high)
    expected = covered.groupby(
        [result.user_level, result.movie_level]
    ).mean().to_dict() | {(None, None): covered.mean()}
    assert {
        row[:2]: row.share_inside for row in folder.read("coverage").collect()
    } == pytest.approx(expected)


def test_comparison_counts_holdout_hits_in_recommendations(published, odd_data):
    recommendations, folder = published("implicit_recommendations")
    pairs = query(
        odd_data,
        "SELECT DISTINCT user_id, movie_id, md5(user_id || ':' || movie_id) < '2' AS hidden FROM ratings",
    )
    train = pairs[~pairs.hidden]
    holdout = set(pairs[pairs.hidden].set_index(["user_id", "movie_id"]).index)
    popularity = train.groupby("movie_id").size()
    seen = train.groupby("user_id").movie_id.agg(list)
    by_method = {
        "model": set(
            zip(recommendations.user_id, recommendations.movie_id, strict=True)
        ),
        "popularity": {
            (user, movie)
            for user in recommendations.user_id
            for movie in popularity.drop(seen[user])
            .sort_values(ascending=False, kind="stable")
            .index[:10]
        },
    }
    assert rows(folder.read("comparison")) == [
        (name, len(recs), len(recs & holdout)) for name, recs in by_method.items()
    ]


def test_segments_table_has_sizes_and_mean_genre_shares(published, odd_data):
    result, folder = published("taste_segments")
    user_genres = query(
        odd_data,
        "WITH $catalog SELECT DISTINCT user_id, movie_id, genre FROM ratings NATURAL JOIN movie_genres",
    )
    shares = pd.crosstab(user_genres.user_id, user_genres.genre, normalize="index")
    segments = folder.read("segments").collect()
    assert {
        row.segment: row.n_users for row in segments
    } == result.segment.value_counts().to_dict()
    for row in segments:
        means = shares.loc[result.user_id[result.segment == row.segment]].mean()
        assert row.mean_shares == pytest.approx(means[means > 0].to_dict())
