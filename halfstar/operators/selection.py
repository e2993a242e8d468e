"""Exact order statistics and quantiles without sorting the rows.

Each pass builds a histogram with a bounded number of bins, which Spark combines on the map side, and finds
the bins that contain the requested ranks. The next pass refines only those bins, until each holds a single value.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named, sql_number

BINS = 1 << 16


@dataclass(frozen=True)
class ValueRange:
    """A range of ``n`` values from ``low`` to ``high``, preceded by ``n_below`` smaller ones in a group of ``size``."""

    group: int
    low: float
    high: float
    n_below: int = 0
    n: int = 0
    size: int = 0


def order_statistics(
    df: DataFrame,
    value: str,
    ranks: Sequence[str],
    near: tuple[float, float],
    group: str = "0",
    n_groups: int = 1,
) -> dict[tuple[int, int], ValueRange]:
    """Map each requested ``(group, rank)`` to the range of equal values at that 1-based rank.

    ``value``, ``group`` and ``ranks`` are SQL expressions. Groups are numbered from 0, and a rank may reference
    its group's ``size``. ``near`` estimates the range that contains the results: a good estimate saves passes,
    and a bad one does not affect correctness.
    """
    rows = df.selectExpr(f"{group} AS parent", f"{value} AS value")
    ranges = _bins_at_ranks(
        rows, ranks, [ValueRange(group_id, *near) for group_id in range(n_groups)]
    )
    return refine_order_statistics(df, value, ranks, group, ranges)


def refine_order_statistics(
    df: DataFrame,
    value: str,
    ranks: Sequence[str],
    group: str,
    ranges: dict[tuple[int, int], ValueRange],
) -> dict[tuple[int, int], ValueRange]:
    """Complete ``order_statistics`` by narrowing ``ranges`` that are known to contain the ranks."""
    rows = df.selectExpr(f"{group} AS parent", f"{value} AS value")
    while unresolved := list(
        {span for span in ranges.values() if span.low != span.high}
    ):
        cases = (
            f"WHEN parent = {span.group} AND value BETWEEN {sql_number(span.low)} AND {sql_number(span.high)} THEN {i}"
            for i, span in enumerate(unresolved)
        )
        rows_in_range = rows.selectExpr(
            f"CASE {' '.join(cases)} END AS parent", "value"
        ).where("parent IS NOT NULL")
        ranges |= _bins_at_ranks(rows_in_range, ranks, unresolved)
    return ranges


@dataclass(frozen=True)
class JointHistogram:
    """A two-dimensional histogram over the bin of a value and the *slot* of a low-cardinality target.

    Slot ``2 * i + 1`` holds the i-th ``likely`` target value, and the even slots hold the intervals around those. One
    pass thus gives the target's quantiles and, for any grouping of slots, the first pass of ``order_statistics``. There
    are at most ``BINS + 3`` counts per slot, regardless of the row count.
    """

    target: str
    likely: Sequence[float]
    counts: pd.DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        target: str,
        likely: Sequence[float],
        value: str,
        near: tuple[int, int],
        *group_by: str,
    ) -> Self:
        """Build the histogram of ``df``, additionally grouped by the ``group_by`` columns."""
        slot_expr = " + ".join(
            f"int({target} {op} {sql_number(x)})" for x in likely for op in (">=", ">")
        )
        rows = df.selectExpr(
            *group_by, f"coalesce({slot_expr}, 0) AS slot", f"{value} AS value"
        )
        grouped = rows.groupBy(
            *group_by, "slot", *named(bin=_bin_sql(*map(sql_number, near)))
        )
        return cls(
            target,
            likely,
            grouped.agg(
                *named(n="count(1)", low="min(value)", high="max(value)")
            ).toPandas(),
        )

    def recount(
        self,
        subset: DataFrame,
        removed_col: str,
        value: str,
        near: tuple[int, int],
        greatest: int,
    ) -> Self:
        """Rebuild the histogram over a new ``value`` for the remaining rows, scanning only a ``subset`` of the rows.

        ``subset`` must include every removed row, flagged by ``removed_col``. All rows outside it must have the
        ``greatest`` value.
        """
        scanned = self.of(
            subset, self.target, self.likely, value, near, removed_col
        ).counts
        n_unscanned = (
            pd.concat([self.counts, scanned.assign(n=-scanned.n)])
            .groupby("slot")
            .n.sum()
        )
        unscanned = (
            n_unscanned[n_unscanned > 0]
            .reset_index()
            .assign(bin=BINS, low=greatest, high=greatest)
        )
        counts = pd.concat(
            [scanned[~scanned[removed_col]].drop(columns=removed_col), unscanned],
            ignore_index=True,
        )
        # Equal values must share a bin.
        return replace(self, counts=counts.assign(bin=counts.bin.clip(upper=BINS)))

    def quantiles(
        self, probabilities: Sequence[float]
    ) -> tuple[int, list[float]] | None:
        """Return the target's row count and quantiles, or None unless every rank falls on a ``likely`` value."""
        cumulative_counts = self.counts.groupby("slot").n.sum().cumsum()
        size = int(self.counts.n.sum())
        ranks = {
            round_fn(1 + (size - 1) * p)
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
            if size
        }
        slots = {
            rank: cumulative_counts.index[cumulative_counts.searchsorted(rank)]
            for rank in ranks
        }
        if not all(slot % 2 for slot in slots.values()):
            return None
        return _interpolate_quantiles(
            size,
            {rank: self.likely[slot // 2] for rank, slot in slots.items()},
            probabilities,
        )

    def spans(
        self, breaks: Sequence[float], rank_fn: Callable[[int], int]
    ) -> dict[tuple[int, int], ValueRange]:
        """Split the targets at the quantiles in ``breaks`` and return each group's bin at rank ``rank_fn(size)``."""
        last_slots = 2 * np.searchsorted(self.likely, breaks, side="right") - 1
        ranges = {}
        for group, group_counts in self.counts.groupby(
            np.searchsorted(last_slots, self.counts.slot)
        ):
            bins = group_counts.groupby("bin").agg(
                {"n": "sum", "low": "min", "high": "max"}
            )
            size = int(group_counts.n.sum())
            bin_idx = bins.n.cumsum().searchsorted(rank_fn(size))
            n, low, high = map(int, bins.iloc[bin_idx])
            ranges[int(group), rank_fn(size)] = ValueRange(
                int(group), low, high, int(bins.n.iloc[:bin_idx].sum()), n, size
            )
        return ranges


def quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], near: tuple[float, float]
) -> tuple[int, list[float]]:
    """Return the row count and the exact, linearly interpolated quantiles. Empty input yields no quantiles."""
    ranks = [
        f"{round_fn}(1 + (size - 1) * {sql_number(float(p))})"
        for p in probabilities
        for round_fn in ("floor", "ceil")
    ]
    ranges = order_statistics(df, value, ranks, near)
    size = max((span.size for span in ranges.values()), default=0)
    return _interpolate_quantiles(
        size, {rank: span.low for (_, rank), span in ranges.items()}, probabilities
    )


def _interpolate_quantiles(
    size: int, value_by_rank: Mapping[int, float], probabilities: Sequence[float]
) -> tuple[int, list[float]]:
    def interpolate(position: float) -> float:
        lower = value_by_rank[math.floor(position)]
        upper = value_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return size, [interpolate(1 + (size - 1) * p) for p in probabilities if size]


def _bin_sql(low: str, high: str) -> str:
    return f"floor(least(greatest((value - {low}) / ({high} - {low}) * {BINS}, -1), {BINS + 1}))"


def _bins_at_ranks(
    rows: DataFrame, ranks: Sequence[str], parents: list[ValueRange]
) -> dict[tuple[int, int], ValueRange]:
    """Split each ``parent`` range into bins, plus underflow and overflow bins, and return the bin at each rank."""

    def parent_field_sql(field: str) -> str:
        return f"array({', '.join(sql_number(getattr(parent, field)) for parent in parents)})[parent]"

    selected_bins = (
        rows.groupBy(
            "parent",
            *named(bin=_bin_sql(parent_field_sql("low"), parent_field_sql("high"))),
        )
        .agg(
            *named(
                n="count(1)",
                n_filled="count(value)",
                low="min(value)",
                high="max(value)",
            )
        )
        .selectExpr(
            "*",
            f"{parent_field_sql('group')} AS group",
            f"{parent_field_sql('n_below')} + sum(n) OVER (PARTITION BY parent ORDER BY bin) - n AS n_below",
            f"greatest({parent_field_sql('size')}, sum(n) OVER (PARTITION BY parent)) AS size",
            "bool_or(n_filled < n OR isnan(0D * low + 0D * high)) OVER (PARTITION BY parent) AS is_faulty",
        )
        .selectExpr("*", f"explode(array({', '.join(ranks)})) AS rank")
        .where("rank > n_below AND rank <= n_below + n")
        .collect()
    )
    if any(row.is_faulty for row in selected_bins):
        raise DataCheckError("missing or infinite values cannot be ranked")
    return {
        (row.group, row.rank): ValueRange(
            *(row[field.name] for field in fields(ValueRange))
        )
        for row in selected_bins
    }
