"""Test every job against its reference SQL statement or, if it has none, its check in ``quality``.

All jobs run on the small edge-case ("odd") dataset with only the data directory as input. Jobs that need more data
also run on the generated dataset, where they share a persisted split. These are the jobs that depend on frequently
rated movies or whose accuracy is measured. ``--exhaustive`` runs all jobs on the generated and empty datasets too.
"""

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from halfstar.jobs import find_jobs, reads_parquet_tables
from halfstar.statements import load_statements
from tests.datasets import write_tables
from tests.quality import CHECKS
from tests.support import assert_same_rows, run_sql

JOBS = {name: job for name, job in find_jobs().items() if reads_parquet_tables(job)}
STATEMENTS = load_statements()
JOBS_REQUIRING_LARGE_DATA = (
    "validation_rmse",
    "popular_movie_ratings",
    "mean_by_age",
    "exploration_report",
    "prediction_intervals",
    "liked_together_rules",
    "approx_audience_overlap",
    "age_correlation",
    "age_trend_smooth",
    "age_trend_band",
    "bootstrap_rmse_interval",
    "approx_distinct_counts",
    "approx_most_rated",
    "approx_similar_users",
    "movie_factor_neighbours",
    "factor_model_predictions",
    "feature_model_predictions",
    "implicit_recommendations",
    "liked_probability",
    "taste_segments",
    "new_movie_ratings",
)


def pytest_generate_tests(metafunc):
    if "case" in metafunc.fixturenames:
        exhaustive = metafunc.config.getoption("--exhaustive")
        jobs_by_dataset = {
            "odd": JOBS,
            "generated": JOBS if exhaustive else JOBS_REQUIRING_LARGE_DATA,
            "empty": JOBS if exhaustive else (),
        }
        metafunc.parametrize(
            "case",
            [
                (dataset, name)
                for dataset, names in jobs_by_dataset.items()
                for name in names
            ],
            ids="-".join,
        )


@pytest.fixture(scope="module")
def folders(odd_data, test_data, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"odd": odd_data, "generated": f"{test_data}/sf0.01", "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders, tmp_path_factory):
    """Run the selected jobs concurrently. Small jobs mostly wait, so this is several times faster than a serial run."""
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.originalname == "test_result"
    ]
    splits: dict[str, tuple[str, Future]] = {}

    def run_job(dataset: str, name: str):
        options = {}
        if uses_stored_split(dataset, name):
            options["splits_dir"], split_future = splits[dataset]
            split_future.result()
        return JOBS[name](spark, folders[dataset], **options).toArrow()

    def uses_stored_split(dataset: str, name: str) -> bool:
        return (
            dataset != "odd"
            and name != "validation_rmse"
            and "splits_dir" in inspect.signature(JOBS[name]).parameters
        )

    pool = ThreadPoolExecutor(8)
    for dataset in {
        dataset for dataset, name in cases if uses_stored_split(dataset, name)
    }:
        splits_dir = str(tmp_path_factory.mktemp("splits"))
        splits[dataset] = splits_dir, pool.submit(
            JOBS["three_way_split"], spark, folders[dataset], splits_dir
        )
    yield {
        case: pool.submit(run_job, *case)
        for case in sorted(reversed(cases), key=lambda c: uses_stored_split(*c))
    }
    pool.shutdown(cancel_futures=True)


def test_result(case, results, folders):
    dataset, name = case
    actual = results[case].result()
    if name in STATEMENTS:
        assert_same_rows(actual, run_sql(folders[dataset], STATEMENTS[name]))
    else:
        CHECKS[name](actual.to_pandas(), folders[dataset])


def test_every_job_has_either_reference_sql_or_quality_check():
    assert sorted(JOBS) == sorted([*STATEMENTS, *CHECKS])
