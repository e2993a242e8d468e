"""Tests for text file ingestion. All malformed lines are synthetic."""

import pytest

from halfstar.errors import DataCheckError
from halfstar.plans.audits import rating_file_audit
from halfstar.plans.loading import load_movie_file, load_rating_files, load_ratings
from halfstar.plans.preparation import enriched_ratings
from halfstar.sources.output import OutputFolder
from halfstar.sources.schemas import MOVIES_SCHEMA, cast_to_schema
from halfstar.sources.text import deduplicate_movies, read_movies, read_ratings
from halfstar.streaming.ingest import stream_rating_files
from tests.datasets import write_tables
from tests.support import rows


def test_quarantine_keeps_raw_line_and_file_name_and_load_is_idempotent(
    spark, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    reason_by_line = {
        "": "bad_fields",
        "1:::2::3::4": "bad_id",
        "1::2::5.5::x": "bad_rating",
        "1::2::3::4.0": "bad_ts",
    }
    (input_dir / "a +b.dat").write_text(
        "\n".join([" 1 ::02:: 3.50::-4", *reason_by_line]) + "\n"
    )
    (input_dir / "c.dat").write_text("1::2::3.5::-4")
    for _ in range(2):
        assert (
            rows(load_ratings(spark, str(input_dir), output_dir))
            == [(1, 2, 3.5, -4)] * 2
        )
    quarantine_df = OutputFolder(spark, output_dir).read("quarantine")
    assert rows(quarantine_df) == sorted(
        ("a +b.dat", line, reason) for line, reason in reason_by_line.items()
    )


def test_line_starting_with_bom_is_rejected_anywhere_in_file(spark, tmp_path):
    bom_lines = [
        ("alone", "\ufeff1::2::3::4"),
        ("twice", "\ufeff\ufeff1::2::3::4"),
        ("first", "\ufeff1::2::3::4"),
    ]
    lines = [
        (i, *line)
        for i, line in enumerate([*bom_lines, ("first", "5::6::3::4"), bom_lines[2]])
    ]
    data_dir = write_tables(
        tmp_path / "in",
        rating_lines=lines,
        movie_lines=[(1, "\ufeff1::A::B"), (2, "2::C::D")],
    )
    assert rows(load_rating_files(spark, data_dir, str(tmp_path / "out"))) == [
        (5, 6, 3.0, 4)
    ]
    rejected_df = OutputFolder(spark, tmp_path / "out").read("quarantine")
    assert rows(rejected_df) == sorted(
        (*line, "bad_id") for line in [*bom_lines, bom_lines[2]]
    )
    assert sum(row.bad_id for row in rating_file_audit(spark, data_dir).collect()) == 4
    assert rows(stream_rating_files(spark, data_dir)) == [(6, 1, 3.0, 4)]
    assert rows(load_movie_file(spark, data_dir)) == [(None, "A", "B"), (2, "C", "D")]


def test_read_ratings_supports_custom_separator_and_line_ending(spark, tmp_path):
    (tmp_path / "r.txt").write_bytes(b"1|2|3|4\r\n1::2::3::4\r\n")
    accepted_df, rejected_df = read_ratings(
        spark, str(tmp_path / "r.txt"), separator="|", line_end="\r\n"
    )
    assert rows(accepted_df) == [(1, 2, 3.0, 4)] and rows(rejected_df) == [
        ("r.txt", "1::2::3::4", "bad_fields")
    ]


def test_read_movies_preserves_text_fields(spark, tmp_path):
    lines = [
        '1::"Quoted" Tale\\, The (1998)::A|B',
        " 2 ::Port (1990)::A::B",
        "3::No year",
        "x:: spaced ::",
        "",
    ]
    (tmp_path / "m.dat").write_text("\n".join(lines) + "\n")
    assert rows(
        read_movies(spark, str(tmp_path / "m.dat")).select(*MOVIES_SCHEMA.names)
    ) == [
        (None, "", ""),
        (None, " spaced ", ""),
        (1, '"Quoted" Tale\\, The (1998)', "A|B"),
        (2, "Port (1990)", "A::B"),
        (3, "No year", ""),
    ]


def test_deduplicate_movies_keeps_last_line_per_id_across_file_splits(spark, tmp_path):
    (tmp_path / "m.dat").write_text(
        "".join(
            f"{line_number % 3}::Edition {line_number}::A\n"
            for line_number in range(300)
        )
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        catalog = rows(deduplicate_movies(read_movies(spark, str(tmp_path / "m.dat"))))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert catalog == [
        (movie_id, f"Edition {297 + movie_id}", "A") for movie_id in range(3)
    ]


def test_cast_to_schema_converts_invalid_values_to_null(table):
    raw_df = table(
        "a string, b string, c string", [("7", "T", "G"), ("seven", "U", None)]
    )
    assert rows(cast_to_schema(raw_df, MOVIES_SCHEMA)) == [
        (None, "U", None),
        (7, "T", "G"),
    ]


def test_input_schema_mismatch_fails_job(spark, table, tmp_path):
    table("user_id bigint, movie_id string", [(1, "2")]).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    with pytest.raises(
        DataCheckError, match="movie_id:bigint, rating:double, ts:bigint"
    ):
        enriched_ratings(spark, str(tmp_path))
