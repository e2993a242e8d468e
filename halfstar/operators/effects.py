"""Fit additive effects sequentially, evaluating many regularization settings in the same passes.

Each setting, called a *variant*, has its own residual column and its own bias column ``b<i>``. A full grid search
therefore needs only the scans and shuffles of a single fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.functions.literals import named, sql_number
from halfstar.operators.arrays import flat, group_indices, dictionary_encode
from halfstar.operators.blocks import RATINGS_PER_BLOCK, choose_num_blocks
from halfstar.operators.bundles import apply_by_block
from halfstar.operators.lookup import get_broadcast_threshold, lookup
from halfstar.runtime.measured import ROWS_PER_TASK, MeasuredTable, measure

# High-cardinality keys: grouping by one of these plus other keys would produce about as many groups as rows.
ID_KEYS = frozenset({"user_id", "movie_id"})


@dataclass(frozen=True)
class Residuals:
    """Rating residuals for each variant, optionally pre-aggregated.

    Each row represents ``n`` ratings. ``sums`` lists each variant's residual sum column; variants share
    a column until their residuals diverge.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    sums: tuple[str, ...] = ("r0",)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], residual_expr: str, n_variants: int = 1
    ) -> Residuals:
        """Initialize every variant's residual from the same SQL expression."""
        return cls(
            df.selectExpr(*keys, "1L AS n", f"{residual_expr} AS r0"),
            tuple(keys),
            ("r0",) * n_variants,
        )

    def biases(self, on: Sequence[str], lambdas: Sequence[float]) -> DataFrame:
        """Return ``n`` and each variant's regularized bias, ``sum(residual) / (n + lambda)``, per key."""
        biases = {
            f"b{i}": f"sum({column}) / (sum(n) + {sql_number(lam)})"
            for i, (column, lam) in enumerate(zip(self.sums, lambdas, strict=True))
        }
        return self.rows.groupBy(*on).agg(*named(n="sum(n)", **biases))

    def effect(self, on: Sequence[str], lambdas: Sequence[float]) -> MeasuredTable:
        """Compute and materialize the ``biases``."""
        return measure(self.biases(on, lambdas), weight="n")

    def minus(self, effect: MeasuredTable, on: Sequence[str]) -> Residuals:
        """Subtract an effect from the residuals. Keys missing from the effect have a bias of 0."""
        exprs = {
            f"r{i}": f"{column} - n * coalesce(b{i}, 0D) AS r{i}"
            for i, column in enumerate(self.sums)
        }
        joined = lookup(self.rows, effect, on, [f"b{i}" for i in range(len(exprs))])
        return Residuals(
            joined.selectExpr(*self.keys, "n", *exprs.values()), self.keys, tuple(exprs)
        )

    def pooled(self, keys: Sequence[str]) -> Residuals:
        """Pre-aggregate the residuals by ``keys``, so the same effects can be fitted from far fewer rows."""
        cells = self.rows.groupBy(*keys).agg(
            *named(**{column: f"sum({column})" for column in ("n", *self.sums)})
        )
        return Residuals(cells, tuple(keys), self.sums)

    def pooled_minus_users(
        self, effect: MeasuredTable, keys: Sequence[str]
    ) -> Residuals:
        """Apply ``minus`` and ``pooled`` in one pass over user blocks, given the user effect fitted on these rows."""
        input_cols = self.sums
        output_cols = tuple(f"r{i}" for i in range(len(self.sums)))
        sum_cols = ["n", *dict.fromkeys(input_cols)]

        def subtract_user_effect(_: int, rows: pa.Table, users: pa.Table) -> pa.Table:
            group_ids, key_indices = group_indices(
                (dictionary_encode(rows[key])[1] for key in keys), rows.num_rows
            )
            user_indices = pc.index_in(
                rows["user_id"], value_set=users["user_id"].combine_chunks()
            )
            n = flat(rows["n"])
            cells = {key: rows[key].take(key_indices) for key in keys} | {
                "n": np.bincount(group_ids, n).astype(np.int64)
            }
            for i, column in enumerate(input_cols):
                biases = flat(users[f"b{i}"].take(user_indices).fill_null(0))
                cells[output_cols[i]] = np.bincount(
                    group_ids, flat(rows[column].fill_null(0)) - n * biases
                )
            return pa.table(cells)

        dtypes = dict(self.rows.dtypes)
        inputs = [self.rows.select("user_id", *keys, *sum_cols), effect.df.drop("n")]
        schema = ", ".join(
            [
                *(f"{key} {dtypes[key]}" for key in keys),
                "n bigint",
                *(f"{r} double" for r in output_cols),
            ]
        )
        n_blocks = choose_num_blocks(
            self.rows.sparkSession, effect.totals["weight_sum"], RATINGS_PER_BLOCK
        )
        return Residuals(
            apply_by_block(inputs, n_blocks, subtract_user_effect, schema, sum_cols),
            tuple(keys),
            output_cols,
        ).pooled(keys)

    def rmse(self) -> list[float | None]:
        """Return each variant's RMSE, or None if there are no rows. The rows must not be pre-aggregated."""
        return list(
            self.rows.selectExpr(
                *(f"sqrt(avg({r} * {r}))" for r in self.sums)
            ).collect()[0]
        )


@dataclass(frozen=True)
class FittedEffects:
    """The global mean of ``n`` ratings and one effect table per key, in fitting order."""

    mu: float | None
    n: int
    tables: dict[str, MeasuredTable]
    n_variants: int

    def residuals(self, df: DataFrame, keep: Sequence[str] = ()) -> Residuals:
        """Subtract the global mean and all effects from the ratings in ``df``.

        The largest table is joined first, so that if it needs a shuffle the rows still have only one residual column.
        """
        residuals = Residuals.of(
            df,
            [*self.tables, *keep],
            f"rating - {sql_number(self.mu)}",
            self.n_variants,
        )
        for key in sorted(self.tables, key=lambda key: -self.tables[key].n_rows):
            residuals = residuals.minus(self.tables[key], [key])
        return residuals

    def pooled_residuals(self, train: DataFrame, keys: Sequence[str]) -> Residuals:
        """Return the ``residuals`` of the training data, aggregated by additional ``keys``."""
        other_effects = dict(self.tables)
        user_effect = other_effects.pop("user_id", None)
        if (
            not self.n
            or user_effect is None
            or user_effect.n_bytes <= get_broadcast_threshold(train.sparkSession)
        ):
            return self.residuals(train, keep=keys).pooled(keys)
        return (
            replace(self, tables=other_effects)
            .residuals(train, keep=["user_id", *keys])
            .pooled_minus_users(user_effect, keys)
        )


def fit_effects(
    train: DataFrame,
    keys: Sequence[str],
    variants: Sequence[Sequence[float]],
    movies: MeasuredTable | None = None,
) -> FittedEffects:
    """Fit one effect per key, in order. Each variant lists its lambda for every key.

    The ratings are scanned once per effect up to the last ID key, and once more for all remaining effects.
    Keys missing from ``train`` are looked up in ``movies``. If they come after the ID keys, they are joined only
    after the ratings have been aggregated by movie, which avoids a join on individual ratings.
    """
    if any(lam < 0 for variant in variants for lam in variant):
        raise ValueError("lambda must not be negative")
    lambdas = dict(zip(keys, zip(*variants, strict=True), strict=True))
    n_row_level = max(
        (position for position, key in enumerate(keys, start=1) if key in ID_KEYS),
        default=1,
    )
    if len(keys) == n_row_level + 1:
        n_row_level += 1
    if missing_keys := [key for key in keys[:n_row_level] if key not in train.columns]:
        train = lookup(train, movies, "movie_id", missing_keys)

    # Derive the global mean from the first key's sums to save a scan.
    sums = train.groupBy(*keys[:1]).agg(*named(n="count(1)", total="sum(rating)"))
    key_stats = measure(sums, weight="n", mu="sum(total) / sum(n)")
    fitted = FittedEffects(
        key_stats.totals["mu"], key_stats.totals["weight_sum"], {}, len(variants)
    )
    for key in keys[:1]:
        biases = (
            f"(total - n * {sql_number(fitted.mu)}) / (n + {sql_number(lam)})"
            for lam in lambdas[key]
        )
        fitted.tables[key] = key_stats.select(
            key, "n", *(f"{bias} AS b{i}" for i, bias in enumerate(biases))
        )

    for key in keys[1:n_row_level]:
        fitted.tables[key] = fitted.residuals(train, keep=[key]).effect(
            [key], lambdas[key]
        )
    if remaining := {key: lambdas[key] for key in keys[n_row_level:]}:
        fitted.tables.update(
            _fit_on_cells(_cells(train, fitted, list(remaining), movies), remaining)
        )
    return fitted


def _cells(
    train: DataFrame,
    fitted: FittedEffects,
    keys: Sequence[str],
    movies: MeasuredTable | None,
) -> Residuals:
    """Pre-aggregate the residuals of ``fitted`` to a grain from which the effects of ``keys`` can still be fitted."""
    train_keys = [key for key in keys if key in train.columns]
    if len(train_keys) == len(keys):
        return fitted.pooled_residuals(train, keys)
    row_effects = replace(
        fitted,
        tables={
            key: table for key, table in fitted.tables.items() if key != "movie_id"
        },
    )
    cells = row_effects.pooled_residuals(train, ["movie_id", *train_keys])
    if "movie_id" in fitted.tables:
        cells = cells.minus(fitted.tables["movie_id"], ["movie_id"])
    enriched = lookup(
        cells.rows, movies, "movie_id", [key for key in keys if key not in train_keys]
    )
    return Residuals(enriched.drop("movie_id"), tuple(keys), cells.sums)


def _fit_on_cells(
    cells: Residuals, lambdas: Mapping[str, Sequence[float]]
) -> dict[str, MeasuredTable]:
    """Materialize the pre-aggregated residuals and fit the effects on them in order.

    If the residual sums fit in one task, recomputing an effect on use is cheaper than materializing it, and the size of
    the cells is an upper bound on its size. If that bound is too large to broadcast, the effect is materialized to get
    its actual size.
    """
    materialized, tables = measure(cells.rows), {}
    can_broadcast = materialized.n_bytes <= get_broadcast_threshold(
        materialized.df.sparkSession
    )
    should_inline = (
        can_broadcast and materialized.n_rows * len(cells.sums) < ROWS_PER_TASK
    )
    residuals = replace(
        cells, rows=materialized.gathered() if should_inline else materialized.df
    )
    for key, key_lambdas in lambdas.items():
        tables[key] = (
            replace(materialized, df=residuals.biases([key], key_lambdas))
            if should_inline
            else residuals.effect([key], key_lambdas)
        )
        residuals = residuals.minus(tables[key], [key])
    return tables
