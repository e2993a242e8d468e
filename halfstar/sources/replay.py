"""Replay archived input as files, so that backfills run through the same code as live input.

Rows are staged unchanged in an ``inbox`` under the job's output folder. A restarted job reuses the staged files
without rewriting them, and raises ``StaleOutputError`` if the archive has changed in the meantime.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime.files import HadoopFileSystem
from halfstar.runtime.scratch import frees_scratch, spill
from halfstar.sources.output import OutputFolder, WriteSpec
from halfstar.sources.schemas import TABLE_SCHEMAS
from halfstar.sources.tables import (
    fingerprint_tables,
    read_table,
    table_path,
    file_stream_reader,
)
from halfstar.sources.text import ESCAPED_COLUMN, MOVIE_FILE, RATING_FILES, escape_lines

REPLAY_BATCHES = 3
# Each batch is split into one file per core, subject to these file size limits.
_MIN_FILE_BYTES = 128 << 10
_MAX_FILE_BYTES = 64 << 20
_ARCHIVE_TABLES = {RATING_FILES: "rating_lines", MOVIE_FILE: "movie_lines"}


def open_replay_output(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *tables: str,
    **settings: float,
) -> OutputFolder:
    """Open a replay's output folder, recording extra input tables and settings that must match on restart."""
    if output:
        manifest = OutputFolder(spark, f"{output}/inbox/basis")
        if not manifest.is_done(
            "basis", inputs := fingerprint_tables(spark, data_dir, *tables) | settings
        ):
            manifest.publish("basis", inputs=inputs)
    return OutputFolder(spark, output)


def restore_text_files(
    data_dir: str, output: OutputFolder, *names: str, redeliver: bool = False
) -> str:
    """Write the archived ``RATING_FILES``, ``MOVIE_FILE`` or both as text, and return their parent folder.

    Each file is written as part files, so that no single task has to write a large one. With ``redeliver``, a changed
    archive is written to a new folder instead of raising an error.
    """

    def build_text_spec(name: str) -> WriteSpec:
        lines = escape_lines(read_table(output.spark, data_dir, _ARCHIVE_TABLES[name]))
        if name == RATING_FILES:
            return WriteSpec(
                lines.select("line", "file_name", ESCAPED_COLUMN),
                partition_by=["file_name", ESCAPED_COLUMN],
                format="text",
            )
        sorted_lines = lines.repartitionByRange("line_no").sortWithinPartitions(
            ESCAPED_COLUMN, "line_no"
        )
        return WriteSpec(
            sorted_lines.select("line", ESCAPED_COLUMN),
            partition_by=ESCAPED_COLUMN,
            format="text",
        )

    inbox = OutputFolder(output.spark, f"{output.path}/inbox/text")
    inputs = fingerprint_tables(
        output.spark, data_dir, *(_ARCHIVE_TABLES[name] for name in names)
    )
    if not inbox.is_done("delivery", inputs, may_redo=redeliver):
        inbox.publish(
            "delivery", inputs=inputs, **{name: build_text_spec(name) for name in names}
        )
    return inbox.location(names[0]).rpartition("/")[0]


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, oldest first, using the named table's schema."""
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[name])
        .parquet(folder)
    )


@frees_scratch
def _write_ordered_batches(
    data_dir: str, name: str, clock: str, output: OutputFolder, batches: int
) -> str:
    """Write the table's batches sequentially, so that file modification times follow the ``clock`` column."""
    spark = output.spark
    source_path = table_path(data_dir, name)
    inbox = OutputFolder(spark, f"{output.path}/inbox/{name}")
    inputs = fingerprint_tables(spark, data_dir, name)
    if not inbox.is_done("delivery", inputs):
        batch_bytes = HadoopFileSystem(spark, source_path).size(source_path) // batches
        n_cores = spark.sparkContext.defaultParallelism
        n_files = max(
            1 + batch_bytes // _MAX_FILE_BYTES,
            min(n_cores, batch_bytes // _MIN_FILE_BYTES),
        )
        # The second range key limits skew by letting rows with the same timestamp span several files.
        source_df = read_table(spark, data_dir, name).selectExpr(
            "*", "spark_partition_id() AS _origin"
        )
        partitioned_df = source_df.repartitionByRange(
            batches * n_files, clock, "_origin"
        )
        staged_df = spill(
            partitioned_df.selectExpr(
                "* EXCEPT (_origin)", f"spark_partition_id() div {n_files} AS _batch"
            )
        )
        tables = {
            f"batch-{i:06d}": staged_df.where(f"_batch = {i}").drop("_batch")
            for i in range(batches)
        }
        inbox.publish("delivery", inputs=inputs, in_order=True, **tables)
    return inbox.location(f"batch-{0:06d}").rpartition("/")[0]


def replay_table(
    data_dir: str, name: str, clock: str, output: OutputFolder, batches: int
) -> DataFrame:
    """Replay an archived table as a stream of about ``batches`` micro-batches, ordered by its ``clock`` column.

    Ordering only makes the replay cheaper and closer to live input. No job relies on it for exactly-once processing.
    """
    batch_glob = (
        f"{_write_ordered_batches(data_dir, name, clock, output, batches)}/batch-*"
    )
    n_files = len(
        output.spark.read.schema(TABLE_SCHEMAS[name]).parquet(batch_glob).inputFiles()
    )
    return read_table_stream(
        output.spark, batch_glob, name, max(1, math.ceil(n_files / batches))
    )


def replay_rating_events(
    data_dir: str, output: OutputFolder, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the archived rating events as a stream, ordered by arrival time."""
    return replay_table(data_dir, "rating_events", "received_at", output, batches)


def replay_requests(
    data_dir: str, output: OutputFolder, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the archived prediction requests as a stream, ordered by request time."""
    return replay_table(data_dir, "score_requests", "ts", output, batches)
