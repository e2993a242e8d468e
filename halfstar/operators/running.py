"""Skew-safe running totals over time that avoid processing a hot key's history in a single task."""

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import (
    find_hot_keys,
    equi_join,
    lookup,
    approx_key_counts,
)
from halfstar.runtime.measured import MeasuredTable, measure

# About twelve days. A time bucket has at most this many distinct seconds, and a key at most 20,000 buckets.
_TIME_BUCKET_SECONDS = 1 << 20


def with_prior_stats(
    df: DataFrame, history: DataFrame, key: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_n`` and ``<prefix>_mean``, computed over ratings with the same key and a strictly earlier ``ts``.

    ``history`` holds the same ratings as ``df``, but should be cheap to scan. Regular keys use a window
    function. Hot keys are pre-aggregated per second, and their running totals are then joined back.
    """
    prior_window = f"OVER (PARTITION BY {key} ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    hot_keys = find_hot_keys(approx_key_counts(history, [key]), [key])
    regular_rows = df if hot_keys is None else equi_join(df, hot_keys, [key], "anti")
    totals = regular_rows.selectExpr(
        "*",
        f"count(1) {prior_window} AS prior_n",
        f"sum(rating) {prior_window} AS prior_total",
    )
    if hot_keys is not None:
        per_second = _exclusive_prefix_sums(
            equi_join(history, hot_keys, [key], "semi"), key
        )
        hot_totals = lookup(
            equi_join(df, hot_keys, [key], "semi"),
            per_second,
            [key, "ts"],
            ["prior_n", "prior_total"],
        )
        totals = totals.unionByName(hot_totals)
    return totals.selectExpr(
        *df.columns,
        f"prior_n AS {prefix}_n",
        f"try_divide(prior_total, prior_n) AS {prefix}_mean",
    )


def _exclusive_prefix_sums(history: DataFrame, key: str) -> MeasuredTable:
    """Compute exclusive prefix sums in two levels: within each time bucket, plus the total of all earlier buckets."""

    def prefix_sum_exprs(partition_by: str, order_by: str, prefix: str) -> list[str]:
        window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return [
            f"coalesce(sum({column}) OVER ({window}), 0) AS {prefix}_{column}"
            for column in ("n", "total")
        ]

    bucketed = history.selectExpr(
        key, f"floor(ts / {_TIME_BUCKET_SECONDS}) AS stretch", "ts", "rating"
    )
    aggregations = named(n="count(1)", total="sum(rating)")
    per_bucket = (
        bucketed.groupBy(key, "stretch")
        .agg(*aggregations)
        .selectExpr("*", *prefix_sum_exprs(key, "stretch", "carried"))
    )
    per_second = bucketed.groupBy(key, "stretch", "ts").agg(*aggregations)
    per_second = per_second.selectExpr(
        "*", *prefix_sum_exprs(f"{key}, stretch", "ts", "local")
    )
    joined = lookup(
        per_second,
        measure(per_bucket, weight="n"),
        [key, "stretch"],
        ["carried_n", "carried_total"],
    )
    prior_exprs = (
        "carried_n + local_n AS prior_n",
        "carried_total + local_total AS prior_total",
    )
    return measure(joined.selectExpr(key, "ts", "n", *prior_exprs), weight="n")
