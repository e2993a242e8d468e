"""Poisson bootstrap that computes all resamples in one pass (Chamandy et al. 2012)."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate, count, takewhile

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import get_shuffle_partitions

# Duplicates of a row are distributed across tasks in chunks of this size.
COPIES_PER_RUN = 1000


def _poisson_weight_sql() -> str:
    """Return SQL mapping the uniform 64-bit hash ``luck`` to a Poisson(1) weight by inverse CDF, at full precision."""
    inverse_e = sum(Fraction((-1) ** i, math.factorial(i)) for i in range(40))
    cdf = accumulate(inverse_e / math.factorial(weight) for weight in count())
    thresholds = list(
        takewhile(
            lambda threshold: threshold < 1 << 63,
            (round(prob * 2**64) - (1 << 63) for prob in cdf),
        )
    )
    when_clauses = " ".join(
        f"WHEN luck < {threshold}L THEN {weight}"
        for weight, threshold in enumerate(thresholds)
    )
    return f"CASE {when_clauses} ELSE {len(thresholds)} END"


def bootstrap_means(
    df: DataFrame, value_col: str, key_cols: Sequence[str], n_resamples: int, seed: int
) -> DataFrame:
    """Return ``(resample, mean)`` of ``value_col``, giving each row a Poisson(1) weight in each resample.

    The weights are derived by hashing ``key_cols``, which must determine the value, and the row's index among its
    duplicates. They are therefore deterministic across reruns and independent of partitioning.
    """
    return (
        df.groupBy(*key_cols)
        .agg(*named(copies="count(1)", value=f"max({value_col})"))
        .selectExpr("*", f"explode(sequence(1L, copies, {COPIES_PER_RUN})) AS first")
        .repartition(get_shuffle_partitions(df.sparkSession), *key_cols, "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(copies, first + {COPIES_PER_RUN - 1}))) AS copy",
        )
        .selectExpr(
            "value", f"xxhash64({seed}, copy, {', '.join(key_cols)}) AS row_hash"
        )
        .selectExpr("*", f"explode(sequence(1, {n_resamples})) AS resample")
        .selectExpr("*", "xxhash64(row_hash, resample) AS luck")
        .selectExpr("resample", "value", f"{_poisson_weight_sql()} AS weight")
        .groupBy("resample")
        .agg(*named(mean="try_divide(sum(weight * value), sum(weight))"))
    )
