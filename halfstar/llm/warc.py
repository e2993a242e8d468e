"""Read and write Zstandard-compressed web archives (``.warc.zst``) on any file system that Spark supports."""

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.literals import named
from halfstar.llm.warc_format import (
    RUN_BYTES,
    SKIPPABLE_MAGICS,
    Entry,
    Run,
    WarcError,
    split_into_runs,
    decode_run,
    build_dictionary_frame,
    format_record,
    labelled_digest,
    read_entries,
)
from halfstar.operators.lookup import lookup, get_shuffle_partitions
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import spill
from halfstar.sources.binary import map_files, write_files

SUFFIX = ".warc.zst"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_FRAME_TYPE = pa.struct(
    {"offset": pa.int64(), "length": pa.int64(), "content": pa.binary()}
)
_RUN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "dictionary": pa.binary(),
        "frames": pa.list_(_FRAME_TYPE),
        "error": pa.string(),
    }
)
MAX_RECORD_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
HEADER_BYTES = 1 << 10
DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 1 << 20

PAGE_ID_PREFIX = "<urn:x-page:"
# The WARC 1.1 profile for a revisit record whose payload is identical to the original's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# The punctuation that RFC 3986 allows in a URI.
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    split_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Each archive is streamed through a single task, which also decodes it if its size is at most ``split_bytes``. Larger
    archives are split into runs of complete frames, which are repartitioned and decoded in parallel. A corrupt or
    oversized record fails the job if ``strict``; otherwise it becomes a row with only its location and an ``error``.
    An empty file or folder produces no rows.
    """

    def read_archive(file_path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        return _entries_to_batches(
            file_path, read_entries(stream, max_record_bytes), strict
        )

    def split_archive(file_path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        for run in split_into_runs(
            stream, max_record_bytes, min(split_bytes, RUN_BYTES)
        ):
            yield pa.RecordBatch.from_pylist(
                [{"path": file_path, **run._asdict()}], _RUN_SCHEMA
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(start, 1).to_pylist()[0]
            for batch in batches
            for start in range(len(batch))
        ):
            run = Run(
                row["dictionary"],
                [tuple(frame.values()) for frame in row["frames"]],
                row["error"],
            )
            yield from _entries_to_batches(
                row["path"], decode_run(run, max_record_bytes), strict
            )

    schema = from_arrow_schema(RECORD_SCHEMA)
    small_files_df = map_files(
        spark, path, SUFFIX, read_archive, schema, where=f"size <= {split_bytes}"
    )
    runs_df = map_files(
        spark,
        path,
        SUFFIX,
        split_archive,
        from_arrow_schema(_RUN_SCHEMA),
        where=f"size > {split_bytes}",
    )
    repartitioned_df = runs_df.repartition(
        get_shuffle_partitions(spark), "path", expr("get(frames, 0).offset")
    )
    return small_files_df.unionByName(
        repartitioned_df.mapInArrow(decode_partition, schema)
    )


def _entries_to_batches(
    path: str, entries: Iterable[Entry], strict: bool
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for entry in entries:
        if strict and entry.error:
            raise WarcError(f"{path} at byte {entry.offset}: {entry.error}")
        rows.append(_entry_to_row(path, entry))
        n_bytes += HEADER_BYTES + len(rows[-1].get("payload", b""))
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _entry_to_row(path: str, entry: Entry) -> dict[str, Any]:
    row = {
        "path": path,
        "offset": entry.offset,
        "length": entry.length,
        "error": entry.error,
    }
    if entry.record:
        fields = entry.record.fields
        row |= entry.record._asdict() | {
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"),
        }
    return row


def resolve_revisits(
    records: DataFrame, columns: tuple[str, ...] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from the record it refers to, or with nulls if that record is missing."""
    records = spill(records)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits_df = records.where(is_revisit).drop(*columns)
    non_revisits_df = records.where(~is_revisit)
    referenced_ids = measure(
        revisits_df.groupBy(*named(record_id="refers_to")).agg(*named(n="count(1)")),
        store=spill,
    )
    matched_df = lookup(
        non_revisits_df.select("record_id", *columns),
        referenced_ids,
        "record_id",
        how="inner",
    ).dropDuplicates(["record_id"])
    originals = measure(
        matched_df.withColumnRenamed("record_id", "refers_to"), weight="n", store=spill
    )
    return non_revisits_df.unionByName(
        lookup(revisits_df, originals, "refers_to", columns)
    )


def page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; return null for any other id."""
    return regexp_extract(record_id, rf"^{PAGE_ID_PREFIX}(-?\d+):", 1).try_cast("long")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to a new folder and return ``(path, n_records)`` for each archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. A null html becomes an empty payload, a null or empty url becomes
    ``about:blank``, a page with a null id is always a response, and a duplicate row is written twice. Other columns are
    ignored, and empty input produces an empty folder. Each task trains a compression dictionary for its archive, and
    Spark commits the files, so task retries do not duplicate records. The returned counts are read lazily from the
    archives.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    records_df = pages.select(
        col(id_column).cast("long").alias("id"),
        coalesce(url, lit("")).cast("binary").alias("url"),
        coalesce(html, lit("")).cast("binary").alias("payload"),
    )
    is_dedup_candidate = f"id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    # Other pages get a synthetic join key that matches nothing and avoids skew if the join shuffles.
    records_df = records_df.withColumn(
        "content",
        expr(
            f"if({is_dedup_candidate}, sha2(payload, 256), string(xxhash64(id, url)))"
        ),
    )
    original_aggs = named(
        original_id="max(id)", original_url="max_by(url, id)", n="count(1)"
    )
    duplicates_df = (
        records_df.where(is_dedup_candidate)
        .groupBy("content")
        .agg(*original_aggs)
        .where("n > 1")
    )
    records_df = lookup(
        records_df,
        measure(duplicates_df, weight="n", store=spill),
        "content",
        ["original_id", "original_url"],
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        return _encode_archive_frames(
            _format_page_record(page, warc_date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )

    def count_records(file_path: str, stream: BinaryIO) -> Iterator[pa.RecordBatch]:
        n_records = sum(
            len(run.frames) for run in split_into_runs(stream, MAX_RECORD_BYTES)
        )
        yield pa.record_batch({"path": [file_path], "n_records": [n_records]})

    write_files(records_df.drop("content"), folder, SUFFIX, encode_partition)
    return map_files(
        pages.sparkSession, folder, SUFFIX, count_records, "path string, n_records long"
    )


def _format_page_record(page: dict[str, Any], warc_date: str) -> bytes:
    def format_record_id(source_id: int | None) -> str:
        return (
            f"<urn:uuid:{uuid.uuid4()}>"
            if source_id is None
            else f"{PAGE_ID_PREFIX}{source_id}:{digest}>"
        )

    def encode_uri(url: bytes) -> str:
        return quote(url, safe=URI_PUNCTUATION) or "about:blank"

    payload = page["payload"]
    digest = labelled_digest(payload)
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": format_record_id(page["id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] in (None, page["id"]):
        return format_record(fields, http_headers.encode() + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": format_record_id(page["original_id"]),
        "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
    }
    return format_record(fields, http_headers.encode())


def _encode_archive_frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the Zstandard frames of an archive containing ``records``, or nothing if there are no records."""
    samples, n_bytes = [], 0
    while n_bytes < DICTIONARY_SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        n_bytes += len(record)
    if not samples:
        return
    if dictionary := _train_dictionary(samples):
        yield build_dictionary_frame(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, itertools.chain(samples, records))
    # An empty skippable frame is ignored by readers and provides the trailing zero byte that the sink requires.
    yield struct.pack("<II", SKIPPABLE_MAGICS[0], 0)


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return None if there are too few samples and the archive is written without one."""
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=512, d=8, split_point=1.0
        )
    except zstandard.ZstdError:
        return None
