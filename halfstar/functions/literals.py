"""Convert Python values to SQL literals and small DataFrames."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit


def sql_number(value: float | None) -> str:
    """Format a number as an exact bigint or double literal. Spark would parse a bare ``4.25`` as a decimal."""
    if value is None:
        return "double(NULL)"
    return f"({value}L)" if isinstance(value, int) else f"({float(value)!r}D)"


def named(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by their keyword names, for use in ``agg`` and ``select``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few summary rows that can be evaluated without a Python worker."""
    parsed = from_json(
        lit(json.dumps(list(rows))), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, 1, 1).select(inline(parsed))
