"""Stream binary files of any size through Spark's built-in text source and sink.

Spark's binary source loads a whole file into memory, and there is no binary sink. Python file system libraries ignore
the session's Hadoop configuration and credentials. The text format avoids both problems and preserves raw bytes, so
any file can be treated as a sequence of records delimited by a separator byte.
"""

import io
import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from halfstar.runtime.files import HadoopFileSystem

BUFFER_BYTES = 1 << 16
_READ_SEPARATOR, _WRITE_SEPARATOR = b"\n", b"\0"
# This codec stops Hadoop from decompressing or splitting a file. The shaded client renames the codec's config key.
_PASSTHROUGH_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
_PASSTHROUGH_EXTENSION_KEYS = [
    f"{prefix}io.compress.passthrough.extension"
    for prefix in ("", "org.apache.hadoop.shaded.")
]


def map_files(
    spark: SparkSession,
    path: str,
    suffix: str,
    read_fn: Callable[[str, io.BufferedReader], Iterable[pa.RecordBatch]],
    schema: str | StructType,
    where: str = "true",
) -> DataFrame:
    """Return the rows from ``read_fn(path, stream)`` for each non-empty file under ``path`` that ends in ``suffix``.

    Each file is read sequentially by a single task, buffering little more than its longest LF-delimited record.
    ``where`` filters files by ``size`` before they are opened.
    """
    codec_options = {
        "io.compression.codecs": _PASSTHROUGH_CODEC,
        **dict.fromkeys(_PASSTHROUGH_EXTENSION_KEYS, suffix),
    }
    reader = spark.read.options(
        **codec_options, pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    )
    records_df = reader.text(path, lineSep=_READ_SEPARATOR.decode()).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "binary(value) AS piece",
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_path, file_size), group in itertools.groupby(
            _group_records_by_file(batches), itemgetter(0, 1)
        ):
            chunks = _restore_separators(map(itemgetter(2), group), file_size)
            yield from read_fn(
                file_path, io.BufferedReader(_ChunkStream(chunks), BUFFER_BYTES)
            )

    return records_df.where(where).mapInArrow(read_partition, schema)


def _group_records_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Array]]:
    for batch in batches:
        encoded_paths = pc.run_end_encode(batch["path"])
        for start, stop in itertools.pairwise([0, *encoded_paths.run_ends.to_pylist()]):
            yield batch["path"][start].as_py(), batch["size"][start].as_py(), batch[
                "piece"
            ][start:stop]


def _restore_separators(
    record_arrays: Iterator[pa.Array], remaining_bytes: int
) -> Iterator[bytes]:
    """Rejoin records with their separators. The file size is the only way to detect a trailing separator."""
    for records in record_arrays:
        chunk = _READ_SEPARATOR.join([*records.to_numpy(zero_copy_only=False), b""])[
            :remaining_bytes
        ]
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes:
        raise EOFError(f"{remaining_bytes} bytes of the file did not arrive")


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def read_exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise EOFError("the file ends too early")
    return data


def write_files(
    df: DataFrame,
    output_dir: str,
    suffix: str,
    serialise: Callable[[Iterator[pa.RecordBatch]], Iterable[bytes]],
) -> None:
    """Serialise each partition to its own file in a new or empty directory, skipping those that yield no bytes.

    Each file must end in a zero byte. Spark's commit protocol prevents duplicate output from task retries.
    """
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    if fs.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    staging_dir = f"{output_dir}/_draft-{uuid.uuid4().hex}"
    records_df = df.mapInArrow(
        lambda batches: _split_into_records(serialise(batches)), "piece binary"
    )
    writer = records_df.selectExpr("string(piece)").write.option("maxRecordsPerFile", 0)
    writer.text(staging_dir, compression="none", lineSep=_WRITE_SEPARATOR.decode())
    for name in fs.names(staging_dir):
        if name.startswith("part-") and fs.size(f"{staging_dir}/{name}"):
            fs.rename(
                f"{staging_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}{suffix}",
            )
    fs.remove(staging_dir)


def _split_into_records(chunks: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Split a byte stream into records at some of its separator bytes, which the text writer then restores."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= BUFFER_BYTES and _WRITE_SEPARATOR in chunk:
            record, _, buffer = buffer.rpartition(_WRITE_SEPARATOR)
            yield pa.record_batch({"piece": [bytes(record)]})
    if buffer:
        if not buffer.endswith(_WRITE_SEPARATOR):
            raise ValueError("a file must end in a zero byte")
        yield pa.record_batch({"piece": [bytes(buffer[:-1])]})
