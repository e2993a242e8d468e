"""Group each user's rows into blocks of bounded size, shuffling only a few bytes per row.

A rating is smaller than Spark's per-row shuffle overhead. Each task therefore groups its rows by block and shuffles
them as compressed Arrow batches.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.arrays import flat
from halfstar.sources.bucketed import row_bucket_id

MAX_BUFFER_BYTES = 32 << 20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED_BATCH_BYTES = str((1 << 31) - 1)


def apply_by_block(
    tables: Sequence[DataFrame],
    n_blocks: int,
    func: Callable[..., pa.Table],
    schema: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with each block's ID and its rows from every table, skipping blocks empty in the first table.

    Each block runs in its own task and holds the users of the bucket with the same ID. Rows of the first table that
    differ only in ``sum_cols`` may be pre-aggregated, so that heavily duplicated rows don't skew their block.
    """
    arrow_schemas = [to_arrow_schema(table.schema) for table in tables]

    def process_block(payloads: pa.Table) -> pa.Table:
        def deserialize_side(side: int) -> pa.Table:
            parts = [
                decode(payload)
                for payload in payloads["rows"].filter(pc.equal(payloads["side"], side))
            ]
            return (
                pa.concat_tables(parts).combine_chunks()
                if parts
                else arrow_schemas[side].empty_table()
            )

        inputs = [deserialize_side(side) for side in range(len(arrow_schemas))]
        return (
            func(payloads["block"][0].as_py(), *inputs)
            if inputs[0].num_rows
            else pa.table({})
        )

    serialized = (
        _serialize_by_block(df, side, n_blocks, () if side else sum_cols)
        for side, df in enumerate(tables)
    )
    partitioned = reduce(DataFrame.union, serialized).repartitionById(n_blocks, "block")
    return partitioned.groupBy("block").applyInArrow(process_block, schema)


@contextmanager
def narrow_rows(spark: SparkSession) -> Iterator[None]:
    """Lift the default Arrow batch byte limit for narrow numeric rows, where the row limit already bounds batch size.

    Spark otherwise checks the batch size after every row, which takes twice as long as the rest of serialization. Only
    the calling thread's jobs are affected, and a byte limit set on the session still applies.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(
        ARROW_BATCH_BYTES_KEY,
        spark.conf.get(ARROW_BATCH_BYTES_KEY, _UNLIMITED_BATCH_BYTES),
    )
    try:
        yield
    finally:
        sc.setLocalProperty(ARROW_BATCH_BYTES_KEY, previous_limit)


def encode(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def decode(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def aggregate(table: pa.Table, keys: Sequence[str], **how: str) -> pa.Table:
    """Group by ``keys`` and aggregate. ``how`` maps each value column to its aggregate function."""
    groups = table.group_by(list(keys), use_threads=False).aggregate(list(how.items()))
    return groups.select([*keys, *map("_".join, how.items())]).rename_columns(
        [*keys, *how]
    )


def with_user_columns(rows: pa.Table, users: pa.Table) -> pa.Table:
    """Left join ``users``, which must have one row per ``user_id``, onto ``rows``."""
    user_indices = pc.index_in(
        rows["user_id"], value_set=users["user_id"].combine_chunks()
    )
    for name in users.drop_columns("user_id").column_names:
        rows = rows.append_column(name, users[name].take(user_indices))
    return rows


def _serialize_by_block(
    rows: DataFrame, side: int, n_blocks: int, sum_cols: Sequence[str]
) -> DataFrame:
    keys = [name for name in rows.columns if name not in sum_cols]

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            blocks = flat(table["_block"])
            table = table.drop_columns("_block")
            order = np.argsort(
                blocks.astype(np.min_scalar_type(n_blocks)), kind="stable"
            )
            sizes = np.bincount(blocks)
            ends = np.cumsum(sizes)
            for block in np.flatnonzero(sizes):
                chunk = table.take(order[ends[block] - sizes[block] : ends[block]])
                if sum_cols and chunk.num_rows > 2 * table.num_rows / n_blocks:
                    chunk = aggregate(chunk, keys, **dict.fromkeys(sum_cols, "sum"))
                    chunk = chunk.select(table.column_names).cast(table.schema)
                yield pa.record_batch(
                    {
                        "block": np.int32([block]),
                        "side": np.int32([side]),
                        "rows": [encode(chunk)],
                    }
                )

    bucketed = rows.withColumn("_block", row_bucket_id(["user_id"], n_blocks))
    return bucketed.mapInArrow(serialize_partition, "block int, side int, rows binary")


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= MAX_BUFFER_BYTES:
            table = pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            n_bytes = 0
            yield table
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()
