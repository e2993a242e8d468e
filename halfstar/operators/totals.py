"""Per-key aggregates that are updated incrementally from new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.literals import named, sql_number
from halfstar.runtime.measured import measure
from halfstar.sources.output import OutputFolder


def merge_aggregates(
    output: OutputFolder, table: str, new: DataFrame, keys: Sequence[str], **how: str
) -> DataFrame:
    """Aggregate ``new`` rows together with the stored table, if any. ``how`` maps columns to aggregate functions."""
    combined_df = new.selectExpr(*keys, *how)
    if output.parts(table):
        combined_df = combined_df.unionByName(
            output.read(table).selectExpr(*keys, *how)
        )
    return combined_df.groupBy(*keys).agg(
        *named(**{column: f"{agg_func}({column})" for column, agg_func in how.items()})
    )


def with_mean_and_bias(totals: DataFrame, lam: float, count: str = "n") -> DataFrame:
    """Add each key's ``mean_rating`` and regularised ``bias`` from the global mean, given its ``total`` and count."""
    measured = measure(totals, mu=f"try_divide(sum(total), sum({count}))")
    bias_sql = f"(total - {count} * {sql_number(measured.totals['mu'])}) / ({count} + {sql_number(lam)})"
    return measured.df.selectExpr(
        "*",
        f"try_divide(total, {count}) AS mean_rating",
        f"if({count} > 0, {bias_sql}, 0D) AS bias",
    )
