"""A job rerun into its existing output folder must process appended rows or raise an error. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from halfstar.errors import StaleOutputError
from halfstar.jobs import find_jobs
from halfstar.plans import maintenance
from halfstar.plans.preparation import dataset_dimensions, three_way_split
from halfstar.statements import load_statements
from tests.datasets import SECONDS_PER_DAY, make_event, write_table, write_tables
from tests.support import assert_same_rows, get_query_plan, rows, run_sql

NEW_YEAR_TS = 1_672_531_200
INITIAL_TABLES = {
    "ratings": [
        (1, 1, 4.0, 5),
        (1, 2, 2.0, NEW_YEAR_TS),
        (2, 1, 3.0, NEW_YEAR_TS + 100 * SECONDS_PER_DAY),
    ],
    "movies": [(1, "One (1990)", "Drama")],
    "rating_lines": [(1, "a.dat", "1::1::4::5")],
    "movie_lines": [(1, "1::One (1991)::Drama")],
    "rating_events": [
        make_event(1, 1, 1, 5.0, at=0),
        make_event(2, 2, 2, 1.0, at=SECONDS_PER_DAY),
    ],
}
ADDED_ROWS = {
    "ratings": [
        (3, 2, 5.0, NEW_YEAR_TS + 1),
        (3, 3, 1.0, None),
        (3, 1, 2.0, NEW_YEAR_TS + 300 * SECONDS_PER_DAY),
    ],
    "rating_lines": [(2, "a.dat", "2::1::3::6")],
    "movie_lines": [(2, "2::Two (1992)::Spy")],
    "rating_events": [make_event(3, 3, 1, 2.0, at=60)],
}
# (job name, input table that gets new rows, whether the job can process them incrementally)
CASES = [
    ("load_rating_files", "rating_lines", True),
    ("load_movie_file", "movie_lines", True),
    ("refresh_movie_stats", "ratings", True),
    ("merge_rating_feed", "rating_events", True),
    ("merge_rating_feed", "ratings", False),
    ("merge_movie_catalog", "movie_lines", False),
    ("merge_movie_catalog", "ratings", False),
    ("refresh_bias_model", "rating_events", False),
    ("study_from_files", "rating_lines", False),
    ("stream_rating_files", "rating_lines", False),
    ("stream_feed_ingest", "rating_events", False),
    ("stream_error_monitor", "ratings", False),
]


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")
    jobs = find_jobs()

    def rerun_job(name: str, table: str):
        data_dir = write_tables(root / name / table, **INITIAL_TABLES)
        output_dir = str(root / name / f"{table}-output")
        assert rows(jobs[name](spark, data_dir, output_dir)) == rows(
            jobs[name](spark, data_dir, output_dir)
        )
        write_table(data_dir, table, INITIAL_TABLES[table] + ADDED_ROWS[table])
        return jobs[name](spark, data_dir, output_dir).toArrow(), data_dir

    with ThreadPoolExecutor(len(CASES)) as pool:
        return {
            (name, table): pool.submit(rerun_job, name, table)
            for name, table, _ in CASES
        }


@pytest.mark.parametrize(("name", "table", "catches_up"), CASES)
def test_rerun_processes_appended_rows_or_raises(reruns, name, table, catches_up):
    if catches_up:
        actual, data_dir = reruns[name, table].result()
        assert_same_rows(actual, run_sql(data_dir, load_statements()[name]))
    else:
        with pytest.raises(StaleOutputError, match=table):
            reruns[name, table].result()


def test_stale_saved_split_is_rejected(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **INITIAL_TABLES)
    splits_dir = str(tmp_path / "split")
    three_way_split(spark, data_dir, splits_dir)
    write_table(data_dir, "ratings", INITIAL_TABLES["ratings"] + ADDED_ROWS["ratings"])
    with pytest.raises(StaleOutputError, match="ratings"):
        dataset_dimensions(spark, data_dir, splits_dir=splits_dir)


def test_refresh_reprocesses_only_changed_quarter_with_partition_pruning(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path / "in", **INITIAL_TABLES)
    output_dir = str(tmp_path / "out")
    maintenance.refresh_movie_stats(spark, data_dir, output_dir)
    write_table(
        data_dir, "ratings", INITIAL_TABLES["ratings"] + ADDED_ROWS["ratings"][:1]
    )
    with mock.patch.object(
        maintenance, "add_movie_ratings", wraps=maintenance.add_movie_ratings
    ) as add_spy:
        maintenance.refresh_movie_stats(spark, data_dir, output_dir)
    ((_, ratings_df, period, _),) = (call.args for call in add_spy.call_args_list)
    assert (
        period == "quarter-2023-01-01"
        and "PartitionFilters: [isnotnull(period" in get_query_plan(ratings_df)
    )
    assert all(f"/period={period}/" in file for file in ratings_df.inputFiles())

    write_table(data_dir, "ratings", INITIAL_TABLES["ratings"])
    with pytest.raises(StaleOutputError, match="gone from quarter-2023-01-01"):
        maintenance.refresh_movie_stats(spark, data_dir, output_dir)
