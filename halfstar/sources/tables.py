"""Read the typed input tables, each stored as ``<data folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from halfstar.functions.ratings import on_scale
from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.schemas import TABLE_SCHEMAS, check_schema

# Spark's default minimum file split is 4 MiB, but 512 KiB justifies its own task when per-row work is expensive.
MIN_SPLIT_BYTES = 4 << 20
REPARTITION_BYTES = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    check: bool = False,
    spread: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema.

    ``check`` first validates the files' schema against the declared one. ``spread`` repartitions a table that
    is too small for its file splits to use every core; large tables are never shuffled for this.
    """
    path = table_path(data_dir, name)
    if check:
        check_schema(spark.read.parquet(path).schema, TABLE_SCHEMAS[name], name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    if spread:
        size_bytes = HadoopFileSystem(spark, path).size(path)
        n_cores = spark.sparkContext.defaultParallelism
        if 2 * REPARTITION_BYTES <= size_bytes < n_cores * MIN_SPLIT_BYTES:
            # File scans return rows in a fixed order, so this key is deterministic across task retries.
            partition_key = expr("monotonically_increasing_id() div 512")
            return df.repartition(
                min(n_cores, size_bytes // REPARTITION_BYTES), partition_key
            )
    return df


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files under ``path`` without reading their contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest = (
        "bit_xor(xxhash64(substring_index(path, '/', -1), length, modificationTime))"
    )
    return files.selectExpr(f"concat_ws('-', count(1), hex({digest}))").first()[0]


def fingerprint_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Return a fingerprint per table, which a step records so that later runs can detect changed inputs."""
    return {name: fingerprint(spark, table_path(data_dir, name)) for name in names}


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="100000d"
    )


def read_valid_ratings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the ratings whose value is on the rating scale, without deduplicating them."""
    return read_table(spark, data_dir, "ratings", spread=spread).where(on_scale())
