"""Stream text files from zip archives without extracting them or loading a whole file into memory.

Python's ``zipfile`` needs the central directory at the end of the archive, which a non-seekable stream cannot jump to.
This module reads the archive sequentially instead, using each member's local file header.
"""

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.errors import DataCheckError
from halfstar.runtime.scratch import spill
from halfstar.sources.binary import map_files, read_exactly

ZIP_SUFFIX = ".zip"
BLOCK_BYTES = 1 << 18

# From the zip specification: signatures, flag bits, compression methods, and the ZIP64 size sentinel and extra field ID.
MEMBER = b"PK\x03\x04"
DESCRIPTOR = b"PK\x07\x08"
DIRECTORY = b"PK\x01\x02"
DIRECTORY_END = b"PK\x05\x06"
ENCRYPTED = 1 << 0
SIZES_FOLLOW = 1 << 3
UTF8_NAME = 1 << 11
STORED, DEFLATED = 0, 8
SEE_EXTRA, LONG_SIZES_TAG = 0xFFFFFFFF, 1

_HEADER_LAYOUT = "<2xHH4xI4xIHH"


class _Header(NamedTuple):
    name: str
    flags: int
    method: int
    checksum: int
    size: int
    has_long_sizes: bool


def read_zipped_lines(
    spark: SparkSession, path: str, member_pattern: str = ""
) -> DataFrame:
    """Read ``(archive, member, position, line)`` rows from members whose name contains a match for ``member_pattern``.

    ``path`` is an archive or a folder of archives, and ``position`` sorts by member and then by line. Only LF, CRLF and
    a lone CR are line terminators, and they are stripped. Each archive is decompressed once, by a single task, into
    materialized blocks that are then split into lines in parallel. The job fails if an archive is truncated, fails a
    checksum, is encrypted or uses a compression method other than deflate.
    """

    def read_blocks(
        archive: str, stream: io.BufferedReader
    ) -> Iterator[pa.RecordBatch]:
        try:
            for name, content in read_members(stream):
                for block_index, block in enumerate(
                    iter_line_blocks(content) if re.search(member_pattern, name) else ()
                ):
                    yield pa.record_batch(
                        {
                            "archive": [archive],
                            "member": [name],
                            "block": [block_index],
                            "lines": [block],
                        }
                    )
        except (DataCheckError, EOFError, struct.error, zlib.error) as error:
            raise DataCheckError(f"{archive} cannot be read: {error}") from error

    blocks = spill(
        map_files(
            spark,
            path,
            ZIP_SUFFIX,
            read_blocks,
            "archive string, member string, block long, lines binary",
        )
    )
    lines = blocks.selectExpr(
        "archive",
        "member",
        "block",
        r"posexplode(split(string(lines), '\n')) AS (row, line)",
    )
    return lines.selectExpr(
        "archive", "member", "struct(member, archive, block, row) AS position", "line"
    )


def iter_line_blocks(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield blocks of complete LF-joined lines, one for each chunk in which a line ends."""
    pending, ended_with_cr = [], False
    for chunk in filter(None, chunks):
        text = chunk.removeprefix(b"\n") if ended_with_cr else chunk
        ended_with_cr = chunk.endswith(b"\r")
        lines, line_end, remainder = (
            text.replace(b"\r\n", b"\n").replace(b"\r", b"\n").rpartition(b"\n")
        )
        if line_end:
            yield b"".join([*pending, lines])
            pending = []
        pending.append(remainder)
    if last_line := b"".join(pending):
        yield last_line


def read_members(stream: io.BufferedReader) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each member's name and content chunks. Content the caller leaves unread is drained and still verified."""
    while (signature := read_exactly(stream, 4)) == MEMBER:
        header = _read_header(stream)
        content = _read_verified_content(stream, header)
        yield header.name, content
        for _ in content:
            pass
    if signature not in (DIRECTORY, DIRECTORY_END):
        raise DataCheckError("it is not a zip archive")


def _read_header(stream: io.BufferedReader) -> _Header:
    header_bytes = read_exactly(stream, struct.calcsize(_HEADER_LAYOUT))
    flags, method, checksum, size, name_size, extra_size = struct.unpack(
        _HEADER_LAYOUT, header_bytes
    )
    name = read_exactly(stream, name_size).decode(
        "utf-8" if flags & UTF8_NAME else "cp437", errors="replace"
    )
    extra = read_exactly(stream, extra_size)
    extra_fields = {}
    while len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        extra_fields[tag], extra = extra[4 : 4 + length], extra[4 + length :]
    if size == SEE_EXTRA and LONG_SIZES_TAG in extra_fields:
        (size,) = struct.unpack_from("<Q", extra_fields[LONG_SIZES_TAG])
    if flags & ENCRYPTED or method not in (STORED, DEFLATED):
        raise DataCheckError(
            f"{name} is encrypted or packed by another method than deflate"
        )
    return _Header(name, flags, method, checksum, size, LONG_SIZES_TAG in extra_fields)


def _read_verified_content(
    stream: io.BufferedReader, header: _Header
) -> Iterator[bytes]:
    checksum = size = 0
    raw_chunks = (
        read_exactly(stream, min(remaining, BLOCK_BYTES))
        for remaining in range(header.size, 0, -BLOCK_BYTES)
    )
    for chunk in _inflate(stream) if header.method == DEFLATED else raw_chunks:
        checksum = zlib.crc32(chunk, checksum)
        size = size + len(chunk)
        yield chunk
    expected = header.checksum, header.size
    if header.flags & SIZES_FOLLOW:
        leading_bytes = read_exactly(stream, 4)
        layout = struct.Struct(
            "<I8xQ" if header.has_long_sizes or size >= SEE_EXTRA else "<I4xI"
        )
        prefix = b"" if leading_bytes == DESCRIPTOR else leading_bytes
        expected = layout.unpack(
            prefix + read_exactly(stream, layout.size - len(prefix))
        )
    if expected != (checksum, size):
        raise DataCheckError(
            f"{header.name} does not have its stated size and checksum"
        )


def _inflate(stream: io.BufferedReader) -> Iterator[bytes]:
    """Yield decompressed chunks. A deflate stream is self-terminating, so no bytes past its end are consumed."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    while not decompressor.eof:
        compressed = stream.peek() or read_exactly(stream, 1)
        chunk = decompressor.decompress(compressed, BLOCK_BYTES)
        stream.read(
            len(compressed)
            - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
        )
        yield chunk
