"""Materialise intermediate tables to shared storage, so that they survive executor loss."""

import atexit
import functools
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.bucketed import get_max_buckets, read_bucketed, write_bucketed

_spill_paths: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar(
    "spilled", default=None
)
_setup_lock = threading.Lock()
_COMPACT_PARQUET_OPTIONS = {"parquet.writer.version": "v2", "compression": "zstd"}


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or urlparse(configured_dir).path.strip("./") in current_dir
        ):
            return current_dir
        if not configured_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            configured_dir = tempfile.mkdtemp(prefix="halfstar-")
            atexit.register(shutil.rmtree, configured_dir, ignore_errors=True)
        sc.setCheckpointDir(configured_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for tables that are always read in full."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def spill(
    df: DataFrame,
    read_with: SparkSession | None = None,
    partition_by: str | None = None,
    tight: bool = False,
) -> DataFrame:
    """Materialise ``df`` like ``checkpoint``, but as Parquet, so that later passes benefit from column pruning.

    ``tight`` enables delta encoding and zstd compression, which suit id and timestamp columns.
    """
    spark = read_with or df.sparkSession
    path = _new_spill_path(spark)
    df.write.options(**_COMPACT_PARQUET_OPTIONS if tight else {}).parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path)


def spill_bucketed(df: DataFrame, keys: Sequence[str], n_buckets: int) -> DataFrame:
    """Spill ``df`` as a bucketed table, so that joins and aggregations on the keys need no shuffle.

    Expects one partition per bucket. Falls back to ``spill`` if ``n_buckets`` exceeds Spark's limit.
    """
    spark = df.sparkSession
    if n_buckets > get_max_buckets(spark):
        return spill(df)
    path = _new_spill_path(spark)
    uri = HadoopFileSystem(spark, path).address(path)
    write_bucketed(df, uri, keys, n_buckets)
    return read_bucketed(spark, uri, df.schema, keys, n_buckets)


def _new_spill_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "spill")
    tracked_paths = _spill_paths.get()
    if tracked_paths is not None:
        tracked_paths.append((spark, path))
    return path


def frees_scratch[**P, R](job: Callable[P, R]) -> Callable[P, R]:
    """Decorate a job to delete its spilled tables on exit, except those that its lazy result still reads.

    Cleanup of those tables is deferred to the calling job, if there is one.
    """

    @functools.wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        tracked_paths: list[tuple[SparkSession, str]] = []
        token = _spill_paths.set(tracked_paths)
        result = None
        try:
            result = job(*args, **kwargs)
            return result
        finally:
            _spill_paths.reset(token)
            input_files = (
                result.inputFiles()
                if tracked_paths and isinstance(result, DataFrame)
                else []
            )
            referenced_dirs = {
                dir_name for file in input_files for dir_name in file.split("/")[-3:-1]
            }
            for spark, path in tracked_paths:
                if path.split("/")[-1] not in referenced_dirs:
                    HadoopFileSystem(spark, path).remove(path)
                elif (caller_paths := _spill_paths.get()) is not None:
                    caller_paths.append((spark, path))

    return wrapper
