"""Read and write Parquet in Spark's bucketed layout, so that joins and windows on the bucket keys need no shuffle.

Spark stores bucketing metadata in its catalog, so a directory is registered as a table just long enough to plan
one query.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, regexp_extract
from pyspark.sql.types import StructType

# Parquet skips pages whose min/max key range cannot match a filter, so small pages make point lookups cheap.
ROWS_PER_PAGE = 1000


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its data files in place."""
    table_name = f"halfstar_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def get_max_buckets(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))


def write_bucketed(
    df: DataFrame, uri: str, keys: Sequence[str], n_buckets: int
) -> None:
    """Write ``df`` bucketed and sorted by ``keys``. If its partitions match the buckets, each gets at most one file."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        writer.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(
            table_name, format="parquet", path=uri
        )


def read_bucketed(
    spark: SparkSession,
    uri: str,
    schema: StructType,
    keys: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a bucketed directory, or all directories matching a glob, in a single scan."""
    columns_ddl = ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )
    bucket_spec = "CLUSTERED BY ({0}) SORTED BY ({0}) INTO {1} BUCKETS".format(
        ", ".join(keys), n_buckets
    )
    location = uri.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def isin_with_pushdown(key: str, values: Sequence) -> Column:
    """Build ``isin`` as ORed equalities, so Parquet prunes pages per value, not just by the list's min and max."""
    if len(values) < 2:
        return col(key).isin(list(values))
    return isin_with_pushdown(key, values[::2]) | isin_with_pushdown(key, values[1::2])


def row_bucket_id(keys: Sequence[str], n_buckets: int) -> Column:
    return pmod(F.hash(*keys), n_buckets)


def file_bucket_id() -> Column:
    """Extract the bucket id from the source file name. Filtering on it prunes files before they are opened."""
    return regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast("int")
