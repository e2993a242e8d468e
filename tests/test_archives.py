"""Tests for archive ingestion. All archives and input lines, valid or corrupt, are synthetic."""

import io
import random
import re
import zipfile

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.errors import DataCheckError
from halfstar.plans.loading import load_archives
from halfstar.plans.study import run_study
from halfstar.sources.binary import map_files, write_files
from halfstar.sources.delivery import ParsedDelivery
from halfstar.sources.output import OutputFolder
from halfstar.sources.zipped import BLOCK_BYTES, iter_line_blocks, read_members
from tests.support import rows

MEMBERS = {
    "empty": b"",
    "ü/noise": random.Random(0).randbytes(700_000),
    "zeros": bytes(3_000_000),
    "last": b"PK\3\4",
}


class NonSeekableWriter(io.BytesIO):
    """A non-seekable stream, which makes ``zipfile`` write each member's sizes in a trailing data descriptor."""

    def seek(self, *_):
        raise OSError


def zipped(
    members: dict,
    method: int = zipfile.ZIP_DEFLATED,
    sink: type = io.BytesIO,
    long: bool = False,
) -> bytes:
    with zipfile.ZipFile(buffer := sink(), "w", method) as archive:
        for name, data in members.items():
            with archive.open(name, "w", force_zip64=long) as member:
                member.write(data if isinstance(data, bytes) else data.encode())
    return buffer.getvalue()


def unzip_members(archive: bytes) -> dict[str, list[bytes]]:
    return {
        name: list(chunks)
        for name, chunks in read_members(io.BufferedReader(io.BytesIO(archive)))
    }


@pytest.mark.parametrize("long", [False, True])
@pytest.mark.parametrize(
    "options", [{}, {"sink": NonSeekableWriter}, {"method": zipfile.ZIP_STORED}]
)
def test_members_round_trip_in_bounded_chunks(options, long):
    actual = unzip_members(zipped(MEMBERS, long=long, **options))
    assert {name: b"".join(chunks) for name, chunks in actual.items()} == MEMBERS
    assert (
        max(len(chunk) for chunks in actual.values() for chunk in chunks) <= BLOCK_BYTES
    )
    assert unzip_members(zipped({}, **options)) == {}


@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (b"not an archive at all", "not a zip"),
        (zipped(MEMBERS)[:5000], "ends too early"),
        (zipped({"a": "text"}).partition(b"PK\1\2")[0], "ends too early"),
        (
            zipped({"a": "text"}, zipfile.ZIP_STORED).replace(b"text", b"tent"),
            "checksum",
        ),
        (zipped({"a": "text"}, zipfile.ZIP_STORED, NonSeekableWriter), "stated size"),
        (
            zipped({"a": "text"}).replace(b"\0\0\x08\0", b"\0\0\x0c\0", 1),
            "another method",
        ),
    ],
    ids=[
        "foreign",
        "cut in a member",
        "cut after a member",
        "changed",
        "stored without a size",
        "other method",
    ],
)
def test_rejects_corrupt_or_unsupported_archive(archive, complaint):
    with pytest.raises((DataCheckError, EOFError), match=complaint):
        unzip_members(archive)


@given(st.lists(st.text("a\r\n\v\x85 ", max_size=5), max_size=8))
def test_line_splitting_is_independent_of_chunk_boundaries(chunks):
    *lines, last_line = re.split("\r\n|\r|\n", "".join(chunks))
    blocks = iter_line_blocks(chunk.encode() for chunk in chunks)
    assert [
        line for block in blocks for line in block.decode().split("\n")
    ] == lines + [last_line] * bool(last_line)


def test_binary_files_round_trip_through_text_format_on_hadoop_only_filesystem(
    spark, mounted
):
    contents = [
        b"\0",
        b"\n\0\n\n\r\n\0\0",
        random.Random(1).randbytes(4_000_000) + b"\0",
        b"x" * 200_000 + b"\0",
        b"",
    ]

    def generate_chunks(batches):
        content = contents[next(batches)["id"][0].as_py()]
        return (content[start : start + 999] for start in range(0, len(content), 999))

    def read_content(_, stream):
        return [pa.record_batch({"content": [stream.read()]})]

    write_files(
        spark.range(5, numPartitions=5), f"{mounted}/files", ".gz", generate_chunks
    )
    actual_df = map_files(
        spark, f"{mounted}/files", ".gz", read_content, "content binary"
    )
    assert rows(actual_df) == sorted((content,) for content in contents if content)
    with pytest.raises(FileExistsError):
        write_files(spark.range(1), f"{mounted}/files", ".gz", generate_chunks)


def test_joins_data_across_archives_and_quarantines_invalid_lines(spark, tmp_path):
    first = {
        "set/ratings.dat": "1::1::4::10\r\n1::1::4::10\n2::2::3::11\r3::9::5::12",
        "set/notes.txt": "1::1::1::1",
    }
    first["set/movies.dat/part-1"] = (
        "1::Old::A\r\n2::Two (1999)::\r\nid::title::genres\r\n"
    )
    second = {
        "ratings.dat/march": "\r\n4::1::2::13\v\n",
        "set/movies.dat/part-2": '1::"New" (2001)::A|B\r',
    }
    for name, members in {"b.zip": first, "a.zip": second}.items():
        (tmp_path / name).write_bytes(zipped(members))
    updated_row = (1, 1, 4.0, 10, '"New" (2001)', "A|B")
    for _ in range(2):
        actual = rows(load_archives(spark, str(tmp_path), str(tmp_path / "out")))
        assert actual == [
            updated_row,
            updated_row,
            (2, 2, 3.0, 11, "Two (1999)", ""),
            (3, 9, 5.0, 12, None, None),
        ]
    output = OutputFolder(spark, tmp_path / "out")
    rejected = rows(
        output.read("quarantine").selectExpr(
            "right(archive, 5)", "file_name", "line", "fault"
        )
    )
    assert rejected == [
        ("a.zip", "march", "", "bad_fields"),
        ("a.zip", "march", "4::1::2::13\v", "bad_ts"),
    ]
    assert rows(output.read("movie_quarantine")) == [("id::title::genres",)]


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.zip").write_bytes(
        zipped({"ratings.dat": "1::1::4::10\n" * 99})[:50]
    )
    with pytest.raises(Exception, match="cut.zip cannot be read"):
        load_archives(spark, str(tmp_path), str(tmp_path / "out"))


def test_study_results_match_for_crlf_files_and_archive(spark, tmp_path):
    ratings = "".join(
        f"{i % 12}::{i % 9}::{1 + i * i % 5}::{1_600_000_000 + i}\r\n"
        for i in range(108)
    )
    files = {
        "ratings.dat": ratings,
        "movies.dat": "".join(f"{movie}::M (1999)::Drama\r\n" for movie in range(9)),
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "all.zip").write_bytes(zipped(files))
    text_result = run_study(
        spark, str(tmp_path), str(tmp_path / "plain"), line_end="any"
    ).first()
    assert text_result[:2] == (108, 0) and text_result.rmse > 0
    assert run_study(
        spark, str(tmp_path / "all.zip"), str(tmp_path / "zipped")
    ).first() == pytest.approx(tuple(text_result))
    assert ParsedDelivery.from_files(spark, str(tmp_path)).quarantine.count() == 108
