"""Tests for reading and writing WARC archives. All archives, valid or corrupt, are synthetic."""

import io
import random
import struct
from pathlib import Path

import pytest
import zstandard

from halfstar.llm import warc
from halfstar.llm.jobs import archive_pages
from halfstar.llm.statements import ARCHIVED_PAGES_SQL
from halfstar.llm.warc_format import WarcError, parse_record, read_entries
from tests.llm.support import generate_text, run_sql
from tests.support import assert_same_rows, rows

PAGES_SCHEMA = "page_id long, url string, html string"
RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nwarc-date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI: http://example.com/\r\nX-Note: folded\r\n\tover lines\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)
DICTIONARY = RECORD * 3
COMPRESSOR = zstandard.ZstdCompressor(
    dict_data=zstandard.ZstdCompressionDict(DICTIONARY), write_checksum=True
)
FRAME = COMPRESSOR.compress(RECORD)


def make_skippable_frame(content: bytes, magic: int = 0x184D2A5D) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def entries(archive: bytes, max_bytes: int = 1 << 20) -> list:
    return list(read_entries(io.BytesIO(archive), max_bytes))


@pytest.mark.parametrize(
    "stored", [DICTIONARY, zstandard.compress(DICTIONARY)], ids=["plain", "compressed"]
)
def test_leading_dictionary_is_used_to_decompress_all_frames(stored):
    dictionary_frame = make_skippable_frame(stored)
    unknown_frame = make_skippable_frame(b"index", 0x184D2A50)
    first, second = entries(dictionary_frame + FRAME + unknown_frame + FRAME)
    assert (first.offset, first.length, second.offset) == (
        len(dictionary_frame),
        len(FRAME),
        len(dictionary_frame + FRAME + unknown_frame),
    )
    assert (
        second.record.payload == b"hello"
        and second.record.fields["x-note"] == "folded over lines"
    )
    assert entries(FRAME)[0].error


@pytest.mark.parametrize(
    "old, new, complaint",
    [
        (b"WARC/1.0", b"WARC/9.9", "version"),
        (b"Length: 5", b"Length: 4", "does not end there"),
        (b"Length: 5", b"Length: 50", "does not end there"),
        (b"Length: 5", b"Length: -5", "malformed content-length"),
        (b"warc-date: 2020-01-02T03:04:05Z\r\n", b"", "missing warc-date"),
        (b"2020-01-02T", b"yesterday ", "malformed warc-date"),
        (b"WARC-Target-URI", b"Other", "missing warc-target-uri"),
        (b"X-Note:", b"X Note", "malformed header"),
        (b"X-Note", b"WARC-Type", "twice"),
        (b"hello", b"jello", "digest"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "does not end there"),
    ],
)
def test_rejects_malformed_record(old, new, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(RECORD.replace(old, new))


def test_reader_continues_after_corrupt_or_oversized_frame_and_reports_truncation():
    decompression_bomb = zstandard.ZstdCompressor(write_content_size=False).compress(
        bytes(5 << 20)
    )
    actual = entries(
        make_skippable_frame(DICTIONARY)
        + FRAME[:-1]
        + bytes([FRAME[-1] ^ 1])
        + decompression_bomb
        + FRAME
        + FRAME[:-6]
    )
    assert [entry.error is None for entry in actual] == [False, False, True, False]
    assert "ends inside a frame" in actual[-1].error


def test_corrupt_data_raises_in_strict_mode_and_yields_error_rows_otherwise(
    spark, tmp_path
):
    (tmp_path / "a b.warc.zst").write_bytes(
        make_skippable_frame(DICTIONARY) + FRAME + b"rubbish"
    )
    (tmp_path / "empty.warc.zst").touch()
    for split_bytes in (50, 1 << 20):
        records_df = warc.read_archives(
            spark, str(tmp_path), strict=False, split_bytes=split_bytes
        )
        assert rows(records_df.selectExpr("string(payload)", "error IS NULL")) == [
            (None, False),
            ("hello", True),
        ]
    with pytest.raises(Exception, match="not a Zstandard frame"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_large_archive_is_split_across_partitions_only_at_valid_frame_boundaries(
    spark, tmp_path
):
    other_dictionary = make_skippable_frame(b"something else") + zstandard.compress(
        RECORD
    )
    archives = {
        "plain": FRAME * 200,
        "nested": FRAME * 20
        + make_skippable_frame(FRAME * 50, 0x184D2A50)
        + FRAME * 20,
        "joined": FRAME * 20 + other_dictionary + FRAME * 20,
    }
    for name, frames in archives.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(
            make_skippable_frame(DICTIONARY) + frames
        )
    unsplit_df, split_df = (
        warc.read_archives(spark, str(tmp_path), False, split_bytes=size)
        for size in (1 << 20, 130)
    )
    assert (
        rows(split_df.drop("fields")) == rows(unsplit_df.drop("fields"))
        and unsplit_df.count() == 281
    )
    assert (
        len(
            set(
                rows(
                    split_df.selectExpr("spark_partition_id()", "path").where(
                        "path LIKE '%plain%'"
                    )
                )
            )
        )
        > 1
    )


def test_round_trip_preserves_edge_case_pages(spark, frame, tmp_path, no_broadcasts):
    rng, duplicate_html = random.Random(1), "é" * 500
    pages = [
        (i, f"http://example.com/{i}", generate_text(rng, 200)) for i in range(100, 300)
    ]
    pages += [(i, "http://example.com/same", duplicate_html) for i in range(-1, 60)]
    pages += [
        (70, None, None),
        (71, "", ""),
        (72, "a\r\nWARC-Type: x", "x" * 999),
        (73, "ü", "x" * 999),
    ]
    pages += [
        (74, "long", generate_text(rng, 200_000) + "\r\n\r\n"),
        (None, "no id", duplicate_html),
        *[(75, "twice", "y")] * 2,
    ]
    conflicting_columns_df = frame(PAGES_SCHEMA, pages).selectExpr(
        "*", "1 AS id", "2 AS payload", "3 AS content"
    )
    manifest = warc.write_archives(conflicting_columns_df, str(tmp_path)).collect()

    assert sum(row.n_records for row in manifest) == len(pages)
    assert any(
        path.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for path in Path(tmp_path).glob("*.warc.zst")
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path)))
    actual = rows(
        records_df.select(
            warc.page_id("record_id"), "payload", warc.page_id("refers_to")
        )
    )
    expected = [
        (i, (html or "").encode(), 59 if i is not None and i < 59 else None)
        for i, _, html in pages
    ]
    assert actual == sorted(expected, key=lambda row: (row[0] is not None, row[0]))
    with pytest.raises(FileExistsError):
        warc.write_archives(conflicting_columns_df, str(tmp_path))


def test_archives_use_session_filesystem_at_any_split_size_and_are_standard_zstd(
    spark, frame, mounted, tmp_path
):
    rng = random.Random(2)
    pages = [(i, "http://example.com/", generate_text(rng, 50)) for i in range(5)]
    warc.write_archives(frame(PAGES_SCHEMA, pages).coalesce(1), f"{mounted}/crawl")
    for split_bytes in (100, 1 << 20):
        records_df = warc.read_archives(
            spark, f"{mounted}/crawl", split_bytes=split_bytes
        )
        assert (
            rows(
                records_df.select(
                    warc.page_id("record_id"),
                    "target_uri",
                    records_df.payload.cast("string"),
                )
            )
            == pages
        )
    (archive,) = (path.read_bytes() for path in tmp_path.glob("crawl/*.warc.zst"))
    magic, size = struct.unpack_from("<II", archive)
    dictionary_bytes = (
        zstandard.decompress(archive[8 : 8 + size]) if magic == 0x184D2A5D else b""
    )
    dictionary = zstandard.ZstdCompressionDict(dictionary_bytes)
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        archive, read_across_frames=True
    )
    assert reader.read().count(b"WARC/1.1\r\n") == len(pages)


def test_empty_input_produces_no_records(spark, frame, tmp_path):
    assert warc.write_archives(frame(PAGES_SCHEMA, []), str(tmp_path)).isEmpty()
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).isEmpty()


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        archive_pages(spark, corpus).toArrow(), run_sql(corpus, ARCHIVED_PAGES_SQL)
    )
