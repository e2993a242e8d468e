"""Jobs restarted after a mid-run crash must produce the same output as an uninterrupted run."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from halfstar.jobs import find_jobs
from halfstar.models.bias import BiasModel
from halfstar.operators.enrich import enrich
from halfstar.operators.keyed import KeyedTable
from halfstar.plans.maintenance import (
    catalog_tables,
    merge_events,
    merge_movie_lines,
    refresh_bias_model,
)
from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.output import COMMIT_MARKER, OutputFolder
from halfstar.sources.schemas import PAIR_KEYS
from halfstar.sources.tables import read_table
from halfstar.statements import expand_fragments, load_statements
from halfstar.streaming.serving import stream_score_requests
from tests.datasets import SECONDS_PER_DAY
from tests.quality import CHECKS
from tests.support import SimulatedCrash, assert_same_rows, rows, run_sql, stopping_at

# Step number at which each job first crashes.
CRASH_POINTS = {
    "study_from_files": 3,
    "merge_rating_feed": 3,
    "merge_movie_catalog": 2,
    "refresh_movie_stats": 2,
    "stream_rating_files": 2,
    "stream_feed_ingest": 2,
    "stream_movie_effects": 2,
    "stream_user_effects": 4,
    "stream_trending_movies": 2,
    "stream_rating_sessions": 2,
    "stream_score_requests": 4,
    "stream_error_monitor": 3,
    "stream_request_outcomes": 2,
    "stream_factor_updates": 3,
}


@pytest.fixture(scope="module")
def restarted(spark, odd_data, tmp_path_factory):
    """Return a future of each job's result and output folder after two simulated crashes.

    One crash happens just before a commit marker is written and the other just after. Inbox file modification
    times are advanced by eight days before each restart to simulate downtime.
    """
    root = tmp_path_factory.mktemp("restarts")
    jobs = find_jobs()
    write_text = HadoopFileSystem.write_text

    def crashing_write_text(fs: HadoopFileSystem, path: str, text: str) -> None:
        job, step = Path(path).parts[-3:-1]
        step_offset = int(step[:6]) - CRASH_POINTS.get(job, -9)
        if step_offset != 0:
            write_text(fs, path, text)
        if step_offset in (0, 1):
            raise SimulatedCrash("stopped on purpose")

    def run_with_restarts(name: str):
        for days in (8, 16):
            with pytest.raises(Exception, match="stopped on purpose"):
                jobs[name](spark, odd_data, str(root / name))
            for inbox_file in (root / name / "inbox").rglob("part-*.parquet"):
                os.utime(inbox_file, (time.time() + days * SECONDS_PER_DAY,) * 2)
        return jobs[name](spark, odd_data, str(root / name)).toArrow(), OutputFolder(
            spark, root / name
        )

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(CRASH_POINTS)
    ) as pool:
        patch.setattr(HadoopFileSystem, "write_text", crashing_write_text)
        return {name: pool.submit(run_with_restarts, name) for name in CRASH_POINTS}


@pytest.mark.parametrize("name", CRASH_POINTS)
def test_restart_preserves_result_and_commits_each_step_once(restarted, odd_data, name):
    actual, folder = restarted[name].result()
    if name in CHECKS:
        CHECKS[name](actual.to_pandas(), odd_data)
    else:
        assert_same_rows(actual, run_sql(odd_data, load_statements()[name]))
    markers = [
        json.loads(marker.read_text())
        for marker in Path(folder.path).glob(f"*/{COMMIT_MARKER}")
    ]
    steps = [(marker["name"], marker["notes"].get("number")) for marker in markers]
    assert len(steps) == len(set(steps)) >= CRASH_POINTS[name]


@pytest.mark.parametrize(
    ("name", "side_table", "column", "expected"),
    [
        (
            "study_from_files",
            "quarantine",
            "fault",
            "$checked_lines FROM checked_lines WHERE fault IS NOT NULL",
        ),
        (
            "stream_rating_files",
            "quarantine",
            "file_name",
            "$checked_lines FROM checked_lines WHERE fault IS NOT NULL",
        ),
        (
            "stream_rating_files",
            "ratings",
            "ts",
            "$checked_lines FROM checked_lines WHERE fault IS NULL",
        ),
        (
            "merge_movie_catalog",
            "quarantine",
            "line_no",
            "$parsed_movies FROM parsed_movies WHERE movie_id IS NULL",
        ),
        (
            "stream_feed_ingest",
            "other_events",
            "event_id",
            "$feed FROM feed ANTI JOIN rates USING (event_id)",
        ),
        (
            "stream_trending_movies",
            "late_events",
            "event_id",
            "$feed FROM feed WHERE is_late",
        ),
        (
            "stream_rating_sessions",
            "late_events",
            "event_id",
            "$feed FROM feed WHERE is_late",
        ),
    ],
)
def test_side_tables_contain_each_row_exactly_once(
    restarted, odd_data, name, side_table, column, expected
):
    _, folder = restarted[name].result()
    expected_rows = run_sql(
        odd_data, expand_fragments(f"SELECT {column} FROM (WITH {expected})")
    )
    assert_same_rows(folder.read(side_table).select(column).toArrow(), expected_rows)


def test_merge_events_is_idempotent(spark, restarted, odd_data):
    _, folder = restarted["merge_rating_feed"].result()
    tables = KeyedTable(folder, "current_ratings", PAIR_KEYS), KeyedTable(
        folder, "quarantine", ["event_id"]
    )
    before = [rows(table.read()) for table in tables]
    merge_events(folder, read_table(spark, odd_data, "rating_events"), "again")
    assert folder.step("again").notes == {"inserted": 0, "updated": 0, "deleted": 0}
    assert [rows(table.read()) for table in tables] == before


def test_catalog_merge_refreshes_enriched_ratings_and_is_idempotent(
    spark, restarted, odd_data
):
    _, folder = restarted["merge_movie_catalog"].result()
    merge_movie_lines(folder, read_table(spark, odd_data, "movie_lines"), "again")
    assert [
        folder.step("again").parts[name].n_rows for name in ("catalog", "enriched")
    ] == [0, 0]
    catalog_df, enriched_df = (table.read() for table in catalog_tables(folder))
    assert rows(enriched_df.drop("shard")) == rows(
        enrich(read_table(spark, odd_data, "ratings"), catalog_df)
    )


def test_interrupted_refit_keeps_previous_model(spark, odd_data, tmp_path):
    with stopping_at("with-feed"):
        refresh_bias_model(spark, odd_data, str(tmp_path))
    old_model = BiasModel.load(OutputFolder(spark, tmp_path))
    mu_row = (
        refresh_bias_model(spark, odd_data, str(tmp_path))
        .where("effect = 'mu'")
        .first()
    )
    assert (
        old_model.n
        == mu_row.n_old
        < mu_row.n_new
        == BiasModel.load(OutputFolder(spark, tmp_path)).n
    )
    assert old_model.listing().count() > 1


def test_replayed_request_batch_is_scored_exactly_once(spark, odd_data, tmp_path):
    first_run = rows(stream_score_requests(spark, odd_data, str(tmp_path)))
    commits_dir = tmp_path / "checkpoint" / "commits"
    last_batch = max(path.name for path in commits_dir.glob("[0-9]"))
    for name in (last_batch, f".{last_batch}.crc"):
        (commits_dir / name).unlink()
    assert (
        last_batch != "0"
        and rows(stream_score_requests(spark, odd_data, str(tmp_path))) == first_run
    )
