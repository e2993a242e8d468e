from pathlib import Path
from types import SimpleNamespace
from unittest import mock
from urllib.parse import urlparse

import pytest

from halfstar.errors import DataCheckError
from halfstar.operators.keyed import KeyedTable
from halfstar.runtime.files import HadoopFileSystem
from halfstar.runtime.measured import measure
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import frees_scratch, get_scratch_root, spill
from halfstar.sources.output import OutputFolder, WriteSpec, append, write_report
from tests.support import get_query_plan, rows, count_scanned_rows, stopping_at


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_report_round_trip_preserves_data(spark, table, tmp_path, format):
    texts = [None, "", " padded ", 'a "quote", a \\ and\na break', "映画"]
    original_df = table(
        "n bigint, share double, text string",
        [(2**62 + i, i / 3, text) for i, text in enumerate(texts)],
    )
    write_report(
        OutputFolder(spark, tmp_path),
        {"full": original_df, "empty": original_df.limit(0)},
        format,
    )
    report = OutputFolder(spark, tmp_path)
    assert (
        rows(report.read("full")) == rows(original_df)
        and report.read("empty").dtypes == original_df.dtypes
    )


def test_uncommitted_step_is_not_visible_and_can_be_retried(spark, tmp_path):
    OutputFolder(spark, tmp_path).publish(
        "one", log=append(spark.range(2)), latest=spark.range(2)
    )
    tables = {"log": append(spark.range(2, 5)), "latest": spark.range(2, 5)}
    with stopping_at("two"):
        OutputFolder(spark, tmp_path).publish("two", **tables)
    folder = OutputFolder(spark, tmp_path)
    assert (
        folder.step("two") is None
        and folder.read("log").count() == folder.read("latest").count() == 2
    )
    folder.publish("two", **tables)
    assert (
        folder.read("log").count(),
        folder.count("log"),
        folder.read("latest").count(),
    ) == (5, 5, 3)


def test_step_with_row_count_mismatch_is_not_published(spark, tmp_path):
    with pytest.raises(DataCheckError):
        OutputFolder(spark, tmp_path).publish(
            "score", predictions=WriteSpec(spark.range(3), expected_rows=4)
        )
    with pytest.raises(LookupError):
        OutputFolder(spark, tmp_path).read("predictions")


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, table, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    keyed_table = KeyedTable(folder, "t", ["key"], max_parts=3)
    expected: dict[int, list[str]] = {}
    for updates in (
        {1: ["a", "b"], 2: ["c"], 3: ["d"]},
        {1: ["e"]},
        {1: ["f", "g"], 4: ["h"]},
        {2: ["i"]},
        {4: ["j"]},
    ):
        records = [(key, value) for key, values in updates.items() for value in values]
        folder.publish(
            "change", t=keyed_table.upsert(table("key int, value string", records))
        )
        expected |= updates
        assert rows(keyed_table.read()) == [
            (key, value) for key in sorted(expected) for value in expected[key]
        ]
    assert len(folder.parts("t")) == 2
    assert rows(keyed_table.read(only=measure(table("key int", [(3,), (4,)])))) == [
        (3, "d"),
        (4, "j"),
    ]


def test_upsert_does_not_shuffle_or_rewrite_existing_rows(
    spark, tmp_path, no_broadcasts
):
    folder = OutputFolder(spark, tmp_path / "it's here")
    keyed_table = KeyedTable(folder, "t", ["id", "part"], max_parts=4)
    for version, size in enumerate([5000, 100, 90, 80, 70, 60]):
        folder.publish(
            "change",
            t=keyed_table.upsert(
                spark.range(size).selectExpr("id", "1 AS part", f"{version} AS value")
            ),
        )
    assert [part.n_rows for part in folder.parts("t")] == [5000, 100, 60]

    batch = measure(spark.range(50, 150).selectExpr("id", "1 AS part"))
    matched_df = keyed_table.read(only=batch)
    plan_lines = [
        line
        for line in get_query_plan(matched_df)
        .split("== Physical Plan ==")[1]
        .splitlines()
        if "- Filter" not in line
    ]
    shuffle_inputs = [
        child for line, child in zip(plan_lines, plan_lines[1:]) if "Exchange" in line
    ]
    assert (
        shuffle_inputs
        and all("ExistingRDD" in child for child in shuffle_inputs)
        and "Exchange" not in get_query_plan(keyed_table.read())
    )
    assert [value for _, _, value in rows(matched_df)] == [
        max(0, 10 - key // 10) for key in range(50, 150)
    ]


def test_small_batch_lookup_prunes_buckets(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    keyed_table = KeyedTable(folder, "t", ["id"])
    folder.publish("start", t=keyed_table.replace(spark.range(100)))
    bucket_file_name = (
        spark.read.parquet(folder.location("t"))
        .where("id = 7")
        .select("_metadata.file_name")
        .first()[0]
    )
    for file in Path(folder.location("t")).glob("part-*"):
        if file.name != bucket_file_name:
            file.write_text("damaged for the test")
    assert rows(keyed_table.read(only=measure(spark.range(7, 8)))) == [(7,)]


def test_small_batch_and_pushdown_filter_scans_do_not_grow_with_table_size(
    spark, tmp_path
):
    scanned_counts = []
    for size in (200_000, 2_000_000):
        folder = OutputFolder(spark, tmp_path / str(size))
        keyed_table = KeyedTable(folder, "t", ["id"])
        folder.publish(
            "start",
            t=keyed_table.replace(spark.range(size).selectExpr("id", "0 AS time")),
        )
        batch = measure(spark.range(7, size, size // 16))
        folder.publish(
            "change", t=keyed_table.upsert(batch.df.selectExpr("id", "1 AS time"))
        )
        assert [time for _, time in rows(keyed_table.read(only=batch))] == [1] * 16
        assert count_scanned_rows(keyed_table.read(lasting="time >= 1")) == 16
        scanned_counts.append(count_scanned_rows(keyed_table.read(only=batch)))
    assert scanned_counts[1] <= 1.1 * scanned_counts[0]


def test_scan_for_batch_above_pushdown_limit_stays_bounded_as_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.keyed._KEYS_PUSHED_DOWN", 0)
    for size in (8_000, 80_000):
        folder = OutputFolder(spark, tmp_path / str(size))
        keyed_table = KeyedTable(folder, "t", ["id"], rows_per_bucket=1000)
        folder.publish(
            "start", t=keyed_table.replace(spark.range(size), about_rows=size)
        )
        assert (
            900
            < count_scanned_rows(
                keyed_table.read(only=measure(spark.range(7, size, size // 3)))
            )
            < 3300
        )


def test_growing_table_is_rebucketed_without_losing_rows(spark, tmp_path):
    folder = OutputFolder(spark, tmp_path)
    bucket_counts = []
    keyed_table = KeyedTable(folder, "t", ["id"], rows_per_bucket=10)
    for version, (start, stop) in enumerate([(0, 100), (90, 190), (0, 5), (3, 4)]):
        folder.publish(
            "change",
            t=keyed_table.upsert(
                spark.range(start, stop).selectExpr("id", f"{version} AS value")
            ),
        )
        bucket_counts.append([part.n_buckets for part in folder.parts("t")])
    assert bucket_counts == [[8], [8, 8], [20], [20, 20]]
    assert [value for _, value in rows(keyed_table.read())] == [2, 2, 2, 3, 2] + [
        0
    ] * 85 + [1] * 100
    assert rows(keyed_table.read(only=measure(spark.range(3, 190, 93)))) == [
        (3, 3),
        (96, 1),
        (189, 1),
    ]


def test_opening_folder_reads_only_commit_markers_since_last_summary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("halfstar.sources.output.STEPS_PER_SUMMARY", 3)
    OutputFolder(spark, tmp_path).publish(
        "first", notes={"kept": True}, log=append(spark.range(2))
    )
    for batch_id in range(10):
        OutputFolder(spark, tmp_path).publish("batch", notes={"number": batch_id})
    with mock.patch.object(
        HadoopFileSystem,
        "read_text",
        autospec=True,
        side_effect=HadoopFileSystem.read_text,
    ) as read_text:
        folder = OutputFolder(spark, tmp_path).publish(
            "last", log=append(spark.range(3))
        )
    assert read_text.call_count <= 3 and folder.read("log").count() == 5
    assert [step.notes for step in folder.steps.values()] == [
        {"kept": True},
        {"number": 9},
        {},
    ]


def test_job_cleans_up_own_spills_unless_result_depends_on_them(spark):
    scratch_root = Path(urlparse(get_scratch_root(spark)).path)
    assert scratch_root.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    unrelated_df = spill(spark.range(1))
    existing_spills = set(scratch_root.glob("spill-*"))

    @frees_scratch
    def job():
        return map_concurrently(spark, lambda n: spill(spark.range(n)), [3, 4, 5])[1]

    assert job().count() == 4 and unrelated_df.count() == 1
    assert frees_scratch(lambda: job().count())() == 4
    assert len(set(scratch_root.glob("spill-*")) - existing_spills) == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_measure_estimates_string_and_array_sizes_and_detects_nulls(table):
    df = table(
        "key int, text string, words array<string>",
        [(1, "é" * 500, ["x" * 3000]), (2, None, [])],
    )
    measured = measure(df, total="sum(key)")
    assert (measured.n_rows, measured.null_columns, measured.totals) == (
        2,
        ("text",),
        {"total": 3},
    )
    assert 4000 < measured.n_bytes < 4200 and measured.select("key").n_bytes < 100
