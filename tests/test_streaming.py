"""Tests for streaming jobs using hand-built micro-batches. All events are synthetic."""

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from halfstar.jobs import find_jobs
from halfstar.operators.keyed import KeyedTable
from halfstar.sources import replay
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import read_table_stream
from halfstar.statements import load_statements
from halfstar.streaming.activity import read_sessions, start_sessions
from halfstar.streaming.batches import with_deduplication
from halfstar.streaming.effects import start_movie_effects
from halfstar.streaming.serving import start_outcome_matching
from tests.datasets import SECONDS_PER_DAY, FEED_START, make_event, write_tables
from tests.quality import CHECKS
from tests.support import assert_same_rows, rows, run_sql

FEED_JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name.startswith("stream_") and "files" not in name
}


@pytest.fixture
def deliver(spark, tmp_path) -> Callable[..., OutputFolder]:
    """Return a helper that adds one input file per table and runs a job from its checkpoint until it catches up."""

    def write_and_process(start_query: Callable, **tables: list[tuple]) -> OutputFolder:
        input_dir = tmp_path / "inbox"
        write_tables(input_dir / str(len(list(input_dir.glob("*")))), **tables)
        streams = (
            read_table_stream(spark, f"{input_dir}/*/{name}.parquet", name, 1)
            for name in tables
        )
        output = OutputFolder(spark, tmp_path / "output")
        start_query(*streams, output).awaitTermination()
        return output

    return write_and_process


def test_delayed_rating_merges_sessions_and_redelivery_is_deduplicated(deliver):
    first_event = make_event(1, 7, 10, 2.0, at=0)
    last_event = make_event(2, 7, 10, 3.0, at=3600)
    assert (
        read_sessions(
            deliver(start_sessions, rating_events=[first_event, last_event])
        ).count()
        == 2
    )

    delayed_event = make_event(3, 7, 11, 4.0, at=1800, received=SECONDS_PER_DAY)
    too_late_event = make_event(4, 7, 12, 1.0, at=5, received=7 * SECONDS_PER_DAY + 6)
    output = deliver(
        start_sessions, rating_events=[delayed_event, too_late_event, first_event]
    )
    assert rows(read_sessions(output)) == [
        (7, FEED_START, FEED_START + 3600, 3, 2, 3.0)
    ]
    assert rows(output.read("late_events").select("event_id")) == [(4,)]


def test_retraction_removes_movie_and_older_rating_does_not_restore_it(deliver):
    def process_events(*events: tuple) -> list[tuple]:
        effects_df = deliver(start_movie_effects, rating_events=list(events)).read(
            "movie_effects"
        )
        return rows(effects_df.select("movie_id", "n", "mean_rating"))

    assert process_events(
        make_event(1, 7, 10, 2.0, at=0), make_event(2, 7, 11, 3.0, at=0)
    ) == [(10, 1, 2.0), (11, 1, 3.0)]
    assert process_events(make_event(3, 7, 10, None, at=9, kind="retract")) == [
        (11, 1, 3.0)
    ]
    assert process_events(
        make_event(4, 7, 10, 5.0, at=5, received=99), make_event(5, 7, 11, 4.5, at=0)
    ) == [(11, 1, 4.5)]


def test_outcome_matching_is_independent_of_stream_arrival_order(deliver):
    deliver(
        start_outcome_matching,
        score_requests=[(1, 7, 10, FEED_START)],
        rating_events=[
            make_event(1, 7, 10, 2.0, at=50),
            make_event(2, 8, 10, 3.0, at=SECONDS_PER_DAY),
        ],
    )
    output = deliver(
        start_outcome_matching,
        score_requests=[(2, 8, 10, FEED_START), (3, None, 10, FEED_START)],
        rating_events=[make_event(3, 7, 10, 4.0, at=20, received=2 * SECONDS_PER_DAY)],
    )
    outcomes_df = KeyedTable(output, "outcomes", ["request_id"]).read()
    assert rows(outcomes_df) == [
        (1, 3, 4.0, 20),
        (2, 2, 3.0, SECONDS_PER_DAY),
        (3, None, None, None),
    ]


@pytest.fixture(scope="module")
def disordered(spark, odd_data, tmp_path_factory):
    """Return a future for each job's result when every file is delivered twice, newest first and months apart."""
    root = tmp_path_factory.mktemp("disordered")

    def read_out_of_order(spark, pattern: str, name: str, files_per_batch: int):
        files = sorted(Path(pattern).parent.glob("batch-*/part-*"), reverse=True)
        duplicates = [file.with_name(f"again-{file.name}") for file in files]
        for file, duplicate in zip(files, duplicates, strict=True):
            duplicate.write_bytes(file.read_bytes())
        for index, file in enumerate(files + duplicates):
            os.utime(file, (FEED_START + 90 * SECONDS_PER_DAY * index,) * 2)
        return read_table_stream(spark, pattern, name, 2 * files_per_batch)

    def run_job(name: str):
        return FEED_JOBS[name](spark, odd_data, str(root / name)).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(FEED_JOBS)
    ) as pool:
        patch.setattr(replay, "read_table_stream", read_out_of_order)
        return {name: pool.submit(run_job, name) for name in FEED_JOBS}


@pytest.mark.parametrize("name", FEED_JOBS)
def test_out_of_order_delivery_does_not_drop_or_duplicate_rows(
    disordered, odd_data, name
):
    actual = disordered[name].result()
    if name in CHECKS:
        CHECKS[name](actual.to_pandas(), odd_data)
    else:
        assert_same_rows(actual, run_sql(odd_data, load_statements()[name]))


def test_replay_produces_multiple_batches_in_arrival_order(spark, odd_data, tmp_path):
    FEED_JOBS["stream_feed_ingest"](spark, odd_data, str(tmp_path))
    batch_stats = [
        part.totals
        for part in OutputFolder(spark, tmp_path).parts("seen")
        if part.n_rows
    ]
    time_bounds = [
        stats[bound] for stats in batch_stats for bound in ("clock_min", "clock_max")
    ]
    assert len(batch_stats) > 1 and time_bounds == sorted(time_bounds)


def test_deduplicating_old_redelivery_skips_intervening_batches(spark, table, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    process_batch = with_deduplication(
        folder, lambda new_df: {"new": new_df}, "id", "ts", hour=3600
    )
    for day in range(-1, 2):
        folder.publish(
            "batch",
            **process_batch(
                table("id bigint, ts bigint", [(day, day * SECONDS_PER_DAY - 1)])
            ),
        )
    for file in (tmp_path / folder.parts("seen")[1].folder).glob("part-*"):
        file.write_text("damaged for the test")
    assert rows(
        process_batch(
            table(
                "id bigint, ts bigint",
                [(-1, -SECONDS_PER_DAY - 1), (2, 2 * SECONDS_PER_DAY)],
            )
        )["new"]
    ) == [(2, 2 * SECONDS_PER_DAY)]
