"""Join fact rows to a lookup table of any size, salting hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from halfstar.functions.literals import named
from halfstar.runtime.measured import MeasuredTable, measure

# A key is hot if its row count exceeds both a quarter of the average shuffle partition and MIN_HOT_ROWS.
SALTS_PER_PARTITION = 4
MIN_HOT_ROWS = 10_000

# Spark compares its broadcast threshold with compressed file sizes, whereas tables here are measured uncompressed.
TYPICAL_COMPRESSION_RATIO = 5
_BYTE_UNITS = {"k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The most bytes to broadcast, from ``spark.sql.autoBroadcastJoinThreshold``: 50 MiB at its default."""
    text = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    return TYPICAL_COMPRESSION_RATIO * (
        int(text[:-1]) * _BYTE_UNITS[text[-1]] if text[-1] in _BYTE_UNITS else int(text)
    )


def key_counts(df: DataFrame, keys: Sequence[str]) -> MeasuredTable:
    """Return the distinct keys of ``df``, weighted by their row count ``n``."""
    return measure(df.groupBy(*keys).agg(*named(n="count(1)")), weight="n")


def approx_key_counts(df: DataFrame, keys: Sequence[str]) -> MeasuredTable:
    """Estimate key counts from a sample to detect hot keys with a small shuffle. Affects plans only, never results."""
    scale_factor = max(1, MIN_HOT_ROWS // 100)
    sampled = df.select(*keys).sample(1 / scale_factor, seed=0)
    return measure(
        sampled.groupBy(*keys).agg(*named(n=f"{scale_factor} * count(1)")), weight="n"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(counts: MeasuredTable, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt counts (``_pieces``), or None if there are none.

    Each holds more than a fixed fraction of all rows, so there are at most ``SALTS_PER_PARTITION`` of them per
    shuffle partition regardless of data size. That bound makes the result always safe to broadcast.
    """
    n_salts = SALTS_PER_PARTITION * get_shuffle_partitions(counts.df.sparkSession)
    rows_per_salt = max(MIN_HOT_ROWS, counts.totals["weight_sum"] // n_salts)
    if counts.totals["weight_max"] <= rows_per_salt:
        return None
    hot_keys = counts.df.where(f"{counts.weight} > {rows_per_salt}")
    return broadcast(
        hot_keys.selectExpr(
            *keys, f"int(ceil({counts.weight} / {rows_per_salt})) AS _pieces"
        )
    )


def equi_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    select_exprs: Sequence[str] = (),
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Equi-join ``df`` to ``table`` and append ``select_exprs``, using null-safe equality for the ``nullable`` keys."""
    right = table.selectExpr(*(f"{key} AS _their_{key}" for key in keys), *select_exprs)
    conditions = (
        f"{key} {'<=>' if key in nullable else '='} _their_{key}" for key in keys
    )
    return df.join(right, expr(" AND ".join(conditions)), how).drop(
        *(f"_their_{key}" for key in keys)
    )


def lookup(
    df: DataFrame,
    table: MeasuredTable,
    on: str | Sequence[str],
    select_exprs: Sequence[str] | None = None,
    how: str = "left",
    hot_among: DataFrame | None = None,
) -> DataFrame:
    """Add ``select_exprs`` (by default all non-key columns) from the matching table rows, using a null-safe join.

    A table whose measured size is within the broadcast limit is broadcast. A larger one uses a shuffle join,
    with each hot key salted across several tasks. Hot keys come from the table's weights or, if it has none,
    are estimated from ``df``. For rows that the weights don't describe, such as requests, pass those rows or
    a cheaper equivalent as ``hot_among``. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if select_exprs is None:
        select_exprs = (
            []
            if how in ("semi", "anti")
            else [name for name in table.df.columns if name not in keys]
        )
    broadcast_limit = get_broadcast_threshold(df.sparkSession)
    n_bytes = (
        table.n_bytes
        if table.n_bytes <= broadcast_limit
        else table.select(*keys, *select_exprs).n_bytes
    )
    if n_bytes <= broadcast_limit:
        return equi_join(
            df, broadcast(table.df), keys, how, select_exprs, table.null_columns
        )

    right = table.df
    use_table_weights = table.weight and hot_among is None
    hot_keys = find_hot_keys(
        table if use_table_weights else approx_key_counts(hot_among or df, keys), keys
    )
    if hot_keys is not None:
        df, right = _salt_hot_keys(df, table, hot_keys, keys)
        keys.append("_salt")
    # If each table partition is within the broadcast limit, use a shuffle hash join to avoid sorting the fact rows.
    if n_bytes <= broadcast_limit * get_shuffle_partitions(df.sparkSession):
        right = right.hint("shuffle_hash")
    return equi_join(df, right, keys, how, select_exprs, table.null_columns).drop(
        "_salt"
    )


def _salt_hot_keys(
    df: DataFrame, table: MeasuredTable, hot_keys: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of a hot key one ``_salt`` value, and replicate that key's table rows across all its salts.

    A row with a null in a key column where the table has no nulls cannot match, so it may take any salt and task.
    """

    def with_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return equi_join(side, hot_keys, keys, "left", ["_pieces"], keys).selectExpr(
            "* EXCEPT (_pieces)", f"{salt_expr} AS _salt"
        )

    # The partition id spreads even duplicate rows. The salt is deterministic, so a retried task routes rows as before.
    hash_columns = ", ".join(
        [*keys, *(name for name, dtype in df.dtypes if dtype == "bigint")]
    )
    is_unmatched = " OR ".join(
        ["false", *(f"{key} IS NULL" for key in keys if key not in table.null_columns)]
    )
    n_salts = f"if({is_unmatched}, {(1 << 31) - 1}, coalesce(_pieces, 1))"
    return (
        with_salt(
            df,
            f"int(pmod(bigint(hash({hash_columns})) + spark_partition_id(), {n_salts}))",
        ),
        with_salt(table.df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"),
    )
