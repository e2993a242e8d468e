"""Materialised tables with size statistics collected during the write."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from halfstar.runtime.scratch import checkpoint

WORD_BYTES = 8
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class MeasuredTable:
    """A materialised table with the statistics used to choose a join strategy.

    ``weight`` names the column holding the number of fact rows that each row represents. ``totals`` holds the
    aggregates requested by the caller, plus ``weight_sum`` and ``weight_max`` for a weighted table.
    """

    df: DataFrame
    n_rows: int
    variable_bytes: Mapping[str, int]
    null_columns: tuple[str, ...]
    weight: str | None = None
    totals: Mapping[str, Any] = field(default_factory=dict)

    @cached_property
    def n_bytes(self) -> int:
        """Estimated uncompressed size. A renamed variable-width column is assumed to match the largest measured."""
        max_bytes = max(self.variable_bytes.values(), default=0)
        column_bytes = (
            self.variable_bytes.get(name, max_bytes)
            for name in _variable_width_columns(self.df)
        )
        return self.n_rows * WORD_BYTES * (len(self.df.columns) + 1) + sum(column_bytes)

    def select(self, *expressions: str) -> MeasuredTable:
        """Drop or rename columns, or derive numeric ones. A join key that contains nulls must not be renamed."""
        df = self.df.selectExpr(*expressions)
        return replace(
            self, df=df, weight=self.weight if self.weight in df.columns else None
        )

    def where(self, condition: str) -> MeasuredTable:
        """Filter the rows. The statistics are not recomputed, so they become upper bounds."""
        return replace(self, df=self.df.where(condition))

    def gathered(self) -> DataFrame:
        """Coalesce partitions based on the row count. A single partition can then be grouped without a shuffle."""
        return self.df.coalesce(1 + self.n_rows // ROWS_PER_TASK)


def measure(
    df: DataFrame,
    weight: str | None = None,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
    **totals: str,
) -> MeasuredTable:
    """Materialise ``df``, collecting its size statistics and the SQL aggregates in ``totals`` in the same pass."""
    if weight:
        totals |= {
            "weight_sum": f"coalesce(sum({weight}), 0)",
            "weight_max": f"coalesce(max({weight}), 0)",
        }
    nullable_columns = [column.name for column in df.schema if column.nullable]
    size_exprs = _variable_width_columns(df)
    metric_exprs = {
        "_rows": "count(1)",
        **{
            f"_bytes_{name}": f"coalesce(sum({size_sql}), 0)"
            for name, size_sql in size_exprs.items()
        },
        **{f"_filled_{name}": f"count(`{name}`)" for name in nullable_columns},
        **totals,
    }
    observation = Observation()
    fields_sql = ", ".join(f"{sql} AS `{name}`" for name, sql in metric_exprs.items())
    materialised_df = store(
        df.observe(observation, F.expr(f"struct({fields_sql}) AS metrics"))
    )
    metrics = observation.get["metrics"]
    return MeasuredTable(
        df=materialised_df,
        n_rows=metrics["_rows"],
        variable_bytes={name: metrics[f"_bytes_{name}"] for name in size_exprs},
        null_columns=tuple(
            name
            for name in nullable_columns
            if metrics[f"_filled_{name}"] < metrics["_rows"]
        ),
        weight=weight,
        totals={name: metrics[name] for name in totals},
    )


def _variable_width_columns(df: DataFrame) -> dict[str, str]:
    return {
        c.name: size_sql
        for c in df.schema
        if (size_sql := _variable_bytes_sql(f"`{c.name}`", c.dataType))
    }


def _variable_bytes_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for a value's size in bytes beyond its one-word slot in the row; None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_sql = _variable_bytes_sql("element", data_type.elementType)
        nested_sql = (
            f" + aggregate({expr}, 0L, (so_far, element) -> so_far + {element_sql})"
            if element_sql
            else ""
        )
        return f"coalesce({WORD_BYTES}L * array_size({expr}){nested_sql}, 0)"
    if isinstance(data_type, MapType):
        keys_sql = _variable_bytes_sql(
            f"map_keys({expr})", ArrayType(data_type.keyType)
        )
        return f"{keys_sql} + {_variable_bytes_sql(f'map_values({expr})', ArrayType(data_type.valueType))}"
    if isinstance(data_type, StructType):
        field_exprs = (
            _variable_bytes_sql(f"{expr}.`{subfield.name}`", subfield.dataType)
            for subfield in data_type
        )
        return " + ".join(
            [str(WORD_BYTES * len(data_type)), *filter(None, field_exprs)]
        )
    return None
