"""Equal-width histograms whose bins are centred on multiples of the width and closed on the right."""

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import measure

# Values up to EDGE_TOLERANCE bin widths above an edge count as on it. A range below CONSTANT_BELOW counts as constant.
EDGE_TOLERANCE = 1e-8
CONSTANT_BELOW = 1e-9


def histograms(df: DataFrame, series_col: str, value_col: str, bins: int) -> DataFrame:
    """Return ``(series_col, bin, lo, hi, n, log10_n)`` for each series, keeping empty bins and ignoring nulls.

    The bin width is the range divided by ``bins - 1``, because the outer bins extend beyond the range. A constant
    series has one bin. ``df`` is scanned twice.
    """
    if bins < 2:
        raise ValueError("a histogram needs at least two bins")
    values = df.selectExpr(series_col, f"double({value_col}) AS x").where(
        "x IS NOT NULL"
    )
    bin_params = (
        values.groupBy(series_col)
        .agg(*named(lowest="min(x)", spread="max(x) - min(x)"))
        .selectExpr(
            series_col,
            f"spread < {CONSTANT_BELOW} AS constant",
            f"if(constant, spread, spread / {bins - 1}) AS width",
            "if(constant, lowest, (floor(lowest / width - 0.5D) + 0.5D) * width) AS origin",
        )
    )
    bin_expr = f"if(constant, 0, int(greatest(0, ceil((x - origin) / width - {EDGE_TOLERANCE}) - 1)))"
    return (
        lookup(values, measure(bin_params), series_col)
        .groupBy(series_col, "origin", "width", *named(bin=bin_expr))
        .agg(*named(n="count(1)"))
        .groupBy(series_col, "origin", "width")
        .agg(
            *named(
                last_bin="max(bin)",
                counts="map_from_entries(collect_list(struct(bin, n)))",
            )
        )
        .selectExpr("*", "explode(sequence(0, last_bin)) AS bin")
        .selectExpr(
            series_col,
            "bin",
            "origin + bin * width AS lo",
            "lo + width AS hi",
            "coalesce(counts[bin], 0) AS n",
            "log10(counts[bin]) AS log10_n",
        )
    )
