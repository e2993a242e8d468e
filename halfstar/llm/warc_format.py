"""WARC records (ISO 28500) in Zstandard frames, laid out as in the IIPC's ``.warc.zst`` specification.

An archive may begin with a skippable frame that holds a dictionary, which may itself be compressed. Each record is
then stored in exactly one frame, which allows random access by offset.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for data frames, the sixteen skippable frame types, and the skippable type used for dictionaries.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields that the standard requires for every record, followed by those required for specific record types.
REQUIRED_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REQUIRED_BY_TYPE = {
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "request": ("warc-target-uri",),
    "conversion": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
BLANK_LINE = b"\r\n\r\n"
RUN_BYTES = 1 << 20

_RLE_BLOCK_TYPE = 1
_FIELD_REGEX = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):([^\r\n]*)")
_LINE_FOLD_REGEX = re.compile(r"\r\n[ \t]+")
_DATE_REGEX = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
_LENGTH_REGEX = re.compile(r"[0-9]{1,18}")


class WarcError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed WARC record. Field names are lowercased, and the values of a repeated field are joined by commas."""

    fields: dict[str, str]
    http_headers: str | None
    payload: bytes


class Entry(NamedTuple):
    """A frame's offset and length in the archive, with either its parsed record or an error message."""

    offset: int
    length: int | None
    record: Record | None
    error: str | None


class Run(NamedTuple):
    """Consecutive ``(offset, length, content)`` frames, with the dictionary needed to decode them independently.

    An oversized frame has no content. If ``error`` is set, the framing is corrupt at the last frame, whose length
    is None.
    """

    dictionary: bytes | None
    frames: list[tuple[int, int | None, bytes | None]]
    error: str | None = None


def build_dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def parse_record(raw: bytes) -> Record:
    """Parse one record, validating its version, required fields, date, length, terminator and digests."""
    header, separator, rest = raw.partition(BLANK_LINE)
    version, *lines = _LINE_FOLD_REGEX.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS:
        raise WarcError(f"unknown version line {version[:20]!r}")
    if not separator:
        raise WarcError("the header does not end")
    fields = _parse_fields(lines)
    length = int(fields["content-length"])
    if rest[length:] != BLANK_LINE:
        raise WarcError(
            f"Content-Length is {length}, but the record does not end there"
        )

    block = rest[:length]
    _check_digest(fields, "warc-block-digest", block)
    http_headers, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_headers, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = raw_headers.decode("latin-1")
        payload = b"".join(body)
    # Skip the payload digest for partial or transfer-encoded records, where it doesn't describe the stored bytes.
    is_partial = (
        fields["warc-type"] == "revisit"
        or "warc-truncated" in fields
        or "warc-segment-number" in fields
    )
    if not is_partial and "transfer-encoding:" not in (http_headers or "").lower():
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_headers, payload)


def _parse_fields(lines: list[str]) -> dict[str, str]:
    fields: dict[str, str] = {}
    for line in lines:
        if not (match := _FIELD_REGEX.fullmatch(line)):
            raise WarcError(f"malformed header line {line[:40]!r}")
        name, value = match[1].lower(), match[2].strip(" \t")
        if name in fields and name in REQUIRED_FIELDS:
            raise WarcError(f"{name} is given twice")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    required = REQUIRED_FIELDS + REQUIRED_BY_TYPE.get(fields.get("warc-type"), ())
    if missing := [name for name in required if not fields.get(name)]:
        raise WarcError(f"missing {', '.join(missing)}")
    for name, pattern in (
        ("content-length", _LENGTH_REGEX),
        ("warc-date", _DATE_REGEX),
    ):
        if not pattern.fullmatch(fields[name]):
            raise WarcError(f"malformed {name} {fields[name][:40]!r}")
    return fields


def _check_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{name} does not match")


def read_entries(stream: BinaryIO, max_record_bytes: int) -> Iterator[Entry]:
    """Iterate over an archive's entries, decoding one record at a time.

    Frame boundaries come from the block headers, so reading continues past a frame with corrupt content.
    If the framing itself is corrupt, a final entry with no length reports the error.
    """
    for run in split_into_runs(stream, max_record_bytes):
        yield from decode_run(run, max_record_bytes)


def split_into_runs(
    stream: BinaryIO, max_record_bytes: int, run_bytes: int = RUN_BYTES
) -> Iterator[Run]:
    """Group frames into runs without decoding them. A run ends after ``run_bytes`` or at a new dictionary."""
    run, offset = Run(None, []), 0
    try:
        for magic, content, length in _iter_frames(stream, max_record_bytes):
            if run.frames and (
                magic == DICTIONARY_MAGIC or offset - run.frames[0][0] >= run_bytes
            ):
                yield run
                run = Run(run.dictionary, [])
            if magic == DATA_MAGIC:
                run.frames.append((offset, length, content))
            elif magic == DICTIONARY_MAGIC:
                run = Run(_load_dictionary(content, max_record_bytes), [])
            offset += length
    except (WarcError, EOFError, zstandard.ZstdError) as error:
        message = f"{error}; the rest of the archive cannot be read"
        run = Run(run.dictionary, [*run.frames, (offset, None, None)], message)
    yield run


def decode_run(run: Run, max_record_bytes: int) -> Iterator[Entry]:
    decompressor = _create_decompressor(run.dictionary)
    for offset, length, content in run.frames:
        if length is None:
            yield Entry(offset, None, None, run.error)
        else:
            yield _decode_frame(decompressor, content, offset, length, max_record_bytes)


def _iter_frames(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes | None, int]]:
    """Yield each frame's magic number, bytes (only the content for skippable frames) and total length."""
    while magic_bytes := stream.read(4):
        magic = int.from_bytes(magic_bytes, "little")
        if magic == DATA_MAGIC:
            yield magic, *_read_frame(stream, magic_bytes, max_bytes)
        elif magic in SKIPPABLE_MAGICS:
            size = int.from_bytes(_read_exactly(stream, 4), "little")
            if size > max_bytes:
                raise WarcError(f"a skippable frame claims {size} bytes")
            yield magic, _read_exactly(stream, size), size + 8
        else:
            raise WarcError("not a Zstandard frame")


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise WarcError("the archive ends inside a frame")
    return data


def _iter_frame_parts(stream: BinaryIO, magic_bytes: bytes) -> Iterator[bytes]:
    """Yield the header, blocks and optional checksum of a data frame (RFC 8878, section 3.1.1)."""
    header = magic_bytes + _read_exactly(stream, 1)
    yield header + _read_exactly(
        stream, zstandard.frame_header_size(header) - len(header)
    )
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        bits = int.from_bytes(block_header, "little")
        is_last = bits & 1
        block_type = (bits >> 1) & 3
        size = bits >> 3
        yield block_header + _read_exactly(
            stream, 1 if block_type == _RLE_BLOCK_TYPE else size
        )
    if header[4] & 0b100:
        yield _read_exactly(stream, 4)


def _read_frame(
    stream: BinaryIO, magic_bytes: bytes, max_bytes: int
) -> tuple[bytes | None, int]:
    """Return a frame's bytes and length. A frame longer than ``max_bytes`` is skipped, and its bytes are None."""
    parts, length = [], 0
    for part in _iter_frame_parts(stream, magic_bytes):
        length += len(part)
        if length <= max_bytes:
            parts.append(part)
    return b"".join(parts) if length <= max_bytes else None, length


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes | None, max_bytes: int
) -> bytes:
    if frame is None or zstandard.frame_content_size(frame) > max_bytes:
        raise WarcError(f"the frame holds more than {max_bytes} bytes")
    return decompressor.decompress(frame, max_output_size=max_bytes)


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    frame: bytes | None,
    offset: int,
    length: int,
    max_bytes: int,
) -> Entry:
    try:
        return Entry(
            offset,
            length,
            parse_record(_decompress(decompressor, frame, max_bytes)),
            None,
        )
    except (WarcError, zstandard.ZstdError) as error:
        return Entry(offset, length, None, str(error))


def _load_dictionary(content: bytes, max_bytes: int) -> bytes:
    """Return the dictionary from a skippable frame, decompressing it if needed and checking that it loads."""
    if int.from_bytes(content[:4], "little") == DATA_MAGIC:
        content = _decompress(_create_decompressor(None), content, max_bytes)
    _create_decompressor(content)
    return content


def _create_decompressor(dictionary: bytes | None) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )
