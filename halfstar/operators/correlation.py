"""Pearson's correlation test."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from halfstar.functions.literals import named

# Relative differences this small are floating-point error and don't count as variance or as an imperfect fit.
_ROUNDING_TOLERANCE = 1e-14

# P(|T| <= |t|) for integer degrees of freedom, in terms of r (Abramowitz and Stegun 1964, 26.7.3 and 26.7.4).
_T_SERIES_SQL = """aggregate(
    slice(sequence(1L, df), 1, int(df div 2)),
    named_struct('term', 1D, 'total', 0D),
    (so_far, k) -> named_struct(
        'term', so_far.term * (1 - r * r) * (2 * k - 1 + df % 2) / (2 * k + df % 2),
        'total', so_far.total + so_far.term),
    so_far -> so_far.total)"""
_T_CENTRAL_PROBABILITY_SQL = "if(df % 2 = 0, abs(r) * series, 2 / pi() * (asin(abs(r)) + abs(r) * sqrt(1 - r * r) * series))"


def corr_test(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    confidence_level: float = 0.95,
) -> DataFrame:
    """Return ``n, r, df, t``, the two-sided ``p_value`` and Fisher's confidence interval per group, ignoring nulls.

    All statistics except ``n`` are null with fewer than three complete pairs or a constant column, and the interval
    requires four pairs. The p-value takes O(n) time, so use this on group means rather than raw ratings.
    """
    z = round(NormalDist().inv_cdf((1 + confidence_level) / 2), 9)
    has_variance = " AND ".join(
        f"max({v}) - min({v}) > {_ROUNDING_TOLERANCE} * max(abs({v}))" for v in "xy"
    )
    estimate = f"if(count(1) >= 3 AND {has_variance}, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"

    def ci_bound_sql(sign: str) -> str:
        return f"CASE WHEN n > 3 THEN if(abs(r) = 1, r, tanh(atanh(r) {sign} {z}D / sqrt(n - 3))) END"

    return (
        df.selectExpr(*by, f"double({x}) AS x", f"double({y}) AS y")
        .where("x IS NOT NULL AND y IS NOT NULL")
        .groupBy(*by)
        .agg(*named(n="count(1)", estimate=estimate))
        .selectExpr(
            *by,
            "n",
            f"if(abs(estimate) > 1 - {_ROUNDING_TOLERANCE}, sign(estimate), estimate) AS r",
            "if(estimate IS NULL, NULL, n - 2) AS df",
        )
        .selectExpr("*", f"{_T_SERIES_SQL} AS series")
        .selectExpr(
            *by,
            "n",
            "r",
            "df",
            "r * sqrt(try_divide(df, 1 - r * r)) AS t",
            f"if(r IS NULL, NULL, greatest(0D, 1 - {_T_CENTRAL_PROBABILITY_SQL})) AS p_value",
            f"{ci_bound_sql('-')} AS ci_low",
            f"{ci_bound_sql('+')} AS ci_high",
        )
    )
