"""Cross-validation of many additive models, without storing or shuffling any per-user, per-model state.

Ratings are shuffled once into blocks partitioned by user. Each block computes its user biases locally on demand.
For every other effect it emits one row of partial sums per key, which Spark aggregates and joins back in later passes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from halfstar.functions.literals import named
from halfstar.functions.vectors import vector_sum_sql
from halfstar.operators.arrays import (
    flat,
    group_indices,
    dictionary_encode,
    to_list_array,
    to_matrix,
)
from halfstar.operators.blocks import (
    RATINGS_PER_BLOCK,
    choose_num_blocks,
    held_in_place,
    map_blocks,
)
from halfstar.operators.bundles import apply_by_block, decode, encode, with_user_columns
from halfstar.operators.lookup import get_broadcast_threshold
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.settings import MAX_RATING, MIN_RATING

# Fold ID for rows that are never used for training and are scored only by ``final_error``.
EXCLUDED_FOLD = -1

_USER_KEY = "user_id"
_PACKED_SCHEMA = "block int, sizes array<double>, totals array<double>, labels array<string>, cells binary, entries binary"


class Trial(NamedTuple):
    """A model scored on one fold and fitted on all others, defined by its ordered ``(key, lambda)`` effects."""

    fold: int
    effects: tuple[tuple[str, float], ...] = ()

    def first(self, n_effects: int) -> Trial:
        return Trial(self.fold, self.effects[:n_effects])

    def then(self, key: str, lam: float) -> Trial:
        return Trial(self.fold, (*self.effects, (key, lam)))


@dataclass(frozen=True)
class Folds:
    """Packed ratings, the fold ``sizes``, and the training mean for each fold that can be scored.

    ``sums`` holds each pass's aggregates: per key, its training count for each fold, followed by its residual sum for
    each trial that ends with its effect. ``places`` maps such a trial to its pass and column. See ``folded_ratings``.
    """

    packed: DataFrame
    n_blocks: int
    sizes: Sequence[int]
    means: Mapping[int, float]
    sums: list[MeasuredTable] = field(default_factory=list)
    places: dict[Trial, tuple[int, int]] = field(default_factory=dict)

    def errors(self, trials: Sequence[Trial]) -> list[float | None]:
        """Return each trial's RMSE, or None if it has no training or test rows. An unseen key contributes 0.

        Effects at the same depth are fitted in one pass, and trials with a common prefix share its fitted effects.
        """
        valid_trials = self._fitted(trials)
        if not valid_trials:
            return [None] * len(trials)

        def score_block(block: _Block) -> pa.Table:
            return pa.table(
                {
                    "trial": np.arange(len(valid_trials)),
                    "squares": list(map(block.squared_errors, valid_trials)),
                }
            )

        sse_rows = (
            self._pass(valid_trials, score_block, "trial bigint, squares double")
            .groupBy("trial")
            .sum("squares")
            .collect()
        )
        rmse_by_trial = {
            valid_trials[index]: math.sqrt(sse / self.sizes[valid_trials[index].fold])
            for index, sse in sse_rows
        }
        return [rmse_by_trial.get(trial) for trial in trials]

    def final_error(self, trial: Trial) -> float | None:
        """Like ``errors``, but scored on the ``EXCLUDED_FOLD`` rows, with predictions clipped to the rating scale."""
        if not self._fitted([trial]):
            return None
        sse_df = self._pass(
            [trial],
            lambda block: block.final_squares(trial),
            "n double, squares double",
        )
        return sse_df.selectExpr("sqrt(try_divide(sum(squares), sum(n)))").collect()[0][
            0
        ]

    def _fitted(self, trials: Sequence[Trial]) -> list[Trial]:
        """Fit any effects that are not fitted yet, and return the distinct trials that can be scored."""
        if any(lam < 0 for trial in trials for _, lam in trial.effects):
            raise ValueError("lambda must not be negative")
        valid_trials = sorted({trial for trial in trials if trial.fold in self.means})
        unfitted_prefixes = _shared_prefixes(valid_trials) - self.places.keys()
        for depth in sorted({len(prefix.effects) for prefix in unfitted_prefixes}):
            self._fit(
                sorted(
                    prefix
                    for prefix in unfitted_prefixes
                    if len(prefix.effects) == depth
                )
            )
        return valid_trials

    def _fit(self, trials: Sequence[Trial]) -> None:
        """Aggregate the counts and residual sums needed for each trial's last effect."""
        trials_by_key = defaultdict(list)
        n_folds = len(self.sizes)
        for trial in trials:
            trials_by_key[trial.effects[-1][0]].append(trial)
        width = n_folds + max(map(len, trials_by_key.values()))

        def compute_partial_sums(block: _Block) -> pa.Table:
            return pa.concat_tables(
                [
                    block.sums(key, key_trials, n_folds, width)
                    for key, key_trials in trials_by_key.items()
                ]
            )

        prefixes = [trial.first(-1) for trial in trials]
        partial_sums_df = self._pass(
            prefixes,
            compute_partial_sums,
            "key string, label string, vector array<double>",
        )
        self.sums.append(
            measure(
                partial_sums_df.groupBy("key", "label").agg(
                    *named(vector=vector_sum_sql("vector", width))
                )
            )
        )
        for key_trials in trials_by_key.values():
            self.places.update(
                {
                    trial: (len(self.sums) - 1, column)
                    for column, trial in enumerate(key_trials, n_folds)
                }
            )

    def _pass(
        self, trials: Sequence[Trial], kernel: Callable[[_Block], pa.Table], schema: str
    ) -> DataFrame:
        """Run ``kernel`` on each block, supplying the sums that ``trials`` need for that block's keys."""
        means = self.means
        sum_locations = {
            prefix: self.places[prefix] for prefix in _shared_prefixes(trials)
        }
        keys_by_pass = defaultdict(set)
        for prefix, (pass_index, _) in sum_locations.items():
            keys_by_pass[pass_index].add(prefix.effects[-1][0])
        if not keys_by_pass:
            return self.packed.groupBy("block").applyInArrow(
                lambda row: kernel(_Block(row, None, means, {})), schema
            )

        pass_dfs = (
            self.sums[i]
            .df.where(col("key").isin(keys_by_pass[i]))
            .selectExpr("*", f"{i} AS number")
            for i in keys_by_pass
        )
        sums_df = reduce(DataFrame.union, pass_dfs)
        if can_broadcast := sum(
            self.sums[pass_index].n_bytes for pass_index in keys_by_pass
        ) <= get_broadcast_threshold(sums_df.sparkSession):
            sums_df = broadcast(sums_df)
        routing_df = self.packed.selectExpr(
            "block AS to_block", "posexplode(labels) AS (position, label)"
        )
        block_sums_df = routing_df.join(sums_df, "label").select(
            "to_block", "number", "position", "vector"
        )

        def run_kernel(row: pa.Table, received: pa.Table) -> pa.Table:
            return kernel(_Block(row, received, means, sum_locations))

        return map_blocks(
            self.packed, self.n_blocks, block_sums_df, can_broadcast, run_kernel, schema
        )


def _shared_prefixes(trials: Iterable[Trial]) -> set[Trial]:
    """Return the trial prefixes that end in a non-user effect, which requires aggregation across blocks."""
    return {
        trial.first(n)
        for trial in trials
        for n, (key, _) in enumerate(trial.effects, start=1)
        if key != _USER_KEY
    }


@contextmanager
def folded_ratings(
    rows: DataFrame,
    keys: Iterable[str],
    n_folds: int,
    users: DataFrame | None = None,
    n_rows: int | None = None,
) -> Iterator[Folds]:
    """Pack ratings into blocks and yield them as ``Folds``.

    ``rows`` needs a ``rating``, a ``fold`` (zero-based or ``EXCLUDED_FOLD``) and the ``keys`` of all effects to evaluate.
    Keys may also come from ``users``, which has one row per ``user_id``. Passing ``n_rows`` avoids counting the rows.
    """
    keys, user_dfs = list(dict.fromkeys(keys)), [] if users is None else [users]
    shared_keys = [key for key in keys if key != _USER_KEY]
    row_keys = [key for key in shared_keys if not user_dfs or key not in users.columns]
    n_blocks = choose_num_blocks(
        rows.sparkSession, rows.count() if n_rows is None else n_rows, RATINGS_PER_BLOCK
    )
    # If nothing depends on the user, rows need not be co-located by user and can go to any block.
    partition_key_sql = (
        _USER_KEY
        if user_dfs or _USER_KEY in keys
        else f"xxhash64({', '.join([*shared_keys, 'rating'])}) AS {_USER_KEY}"
    )
    entries = rows.selectExpr(
        partition_key_sql, *row_keys, "fold", "double(rating) AS rating", "1L AS n"
    )

    def pack(block_id: int, *tables: pa.Table) -> pa.Table:
        return _pack_block(
            block_id, reduce(with_user_columns, tables), shared_keys, n_folds
        )

    packed = apply_by_block([entries, *user_dfs], n_blocks, pack, _PACKED_SCHEMA, ["n"])
    measured = measure(
        packed, **{name: vector_sum_sql(name, n_folds) for name in ("sizes", "totals")}
    )
    sizes, totals = (
        [value or 0 for value in measured.totals[name]] for name in ("sizes", "totals")
    )
    means = {
        i: (sum(totals) - totals[i]) / (sum(sizes) - n)
        for i, n in enumerate(sizes)
        if 0 < n < sum(sizes)
    }
    with held_in_place(measured.df, n_blocks) as blocks_df:
        yield Folds(blocks_df, n_blocks, list(map(int, sizes)), means)


def _pack_block(
    block_id: int, rows: pa.Table, keys: Sequence[str], n_folds: int
) -> pa.Table:
    """Dictionary-encode a block's ratings into a single row.

    Each entry references a user and a cell (a distinct combination of key values). Each cell references a label per key.
    """
    labels, label_indices = [], {}
    for key in keys:
        values, codes = dictionary_encode(rows[key])
        label_indices[key] = codes + len(labels)
        labels += [
            key if value is None else f"{key}={value}" for value in values.to_pylist()
        ]
    cell_ids, representative_rows = group_indices(label_indices.values(), rows.num_rows)
    fold, rating, n = (flat(rows[name]) for name in ("fold", "rating", "n"))
    entries = {
        "user": dictionary_encode(rows[_USER_KEY])[1],
        "cell": cell_ids,
        "fold": fold,
        "rating": rating,
        "n": n,
    }
    # The first bin collects the EXCLUDED_FOLD rows and is dropped.
    sizes, totals = (
        np.bincount(fold - EXCLUDED_FOLD, weights, 1 + n_folds)[1:]
        for weights in (n, n * rating)
    )
    return pa.table(
        {
            "block": np.int32([block_id]),
            "sizes": [sizes],
            "totals": [totals],
            "labels": pa.array([labels], pa.list_(pa.string())),
            "cells": [
                encode(
                    pa.table(
                        {
                            key: indices[representative_rows]
                            for key, indices in label_indices.items()
                        }
                    )
                )
            ],
            "entries": [encode(pa.table(entries))],
        }
    )


class _Entries:
    """A subset of a block's ratings, with counts and rating totals for every user and cell in the block."""

    def __init__(self, entries: pa.Table, n_users: int, n_cells: int):
        self.user, self.cell = (
            flat(entries[name]).astype(np.intp) for name in ("user", "cell")
        )
        self.n = flat(entries["n"]).astype(np.float64)
        self.rating = flat(entries["rating"])
        self.user_n, self.user_total = (
            np.bincount(self.user, x, n_users) for x in (self.n, self.n * self.rating)
        )
        self.cell_n, self.cell_total = (
            np.bincount(self.cell, x, n_cells) for x in (self.n, self.n * self.rating)
        )


class _Block:
    """One block's decoded ratings, with the aggregated sums for its keys."""

    def __init__(
        self,
        packed: pa.Table,
        received: pa.Table | None,
        means: Mapping[int, float],
        sum_locations: Mapping[Trial, tuple[int, int]],
    ):
        self.means = means
        self.places = sum_locations
        self.labels = packed["labels"][0].values
        cells = decode(packed["cells"][0])
        entries = decode(packed["entries"][0])
        self.positions = {
            key: flat(cells[key]).astype(np.intp) for key in cells.column_names
        }
        self.n_users, self.n_cells = shape = [
            flat(entries[name]).max() + 1 for name in ("user", "cell")
        ]
        folds = flat(entries["fold"])
        # Trials are sorted by fold, so caching one fold at a time is enough.
        self.train = lru_cache(1)(
            lambda fold: _Entries(
                entries.filter((folds != fold) & (folds != EXCLUDED_FOLD)), *shape
            )
        )
        self.test = lru_cache(1)(
            lambda fold: _Entries(entries.filter(folds == fold), *shape)
        )
        self.received = {}
        for pass_index in {pass_index for pass_index, _ in sum_locations.values()}:
            pass_sums = received.filter(flat(received["number"]) == pass_index)
            vectors = to_matrix(pass_sums["vector"]).T
            self.received[pass_index] = np.zeros((len(vectors), len(self.labels)))
            self.received[pass_index][:, flat(pass_sums["position"])] = vectors

    def predictions(self, trial: Trial) -> tuple[np.ndarray, np.ndarray]:
        """Return the two additive prediction terms: per cell (including the training mean) and per user."""
        cell_effects = np.full(self.n_cells, self.means[trial.fold])
        user_effects = np.zeros(self.n_users)
        for n_effects, (key, lam) in enumerate(trial.effects, start=1):
            if key == _USER_KEY:
                train = self.train(trial.fold)
                explained = np.bincount(
                    train.user, train.n * cell_effects[train.cell], self.n_users
                )
                user_effects += _regularised_mean(
                    train.user_total - explained - train.user_n * user_effects,
                    train.user_n,
                    lam,
                )
            else:
                pass_index, column = self.places[trial.first(n_effects)]
                sums = self.received[pass_index]
                cell_effects += _regularised_mean(sums[column], sums[trial.fold], lam)[
                    self.positions[key]
                ]
        return cell_effects, user_effects

    def sums(
        self, key: str, trials: Sequence[Trial], n_folds: int, width: int
    ) -> pa.Table:
        """Return this block's partial aggregates for ``Folds.sums``, for trials whose last effect is on ``key``."""
        label_indices = self.positions[key]
        sums = np.zeros((len(self.labels), width))
        for column, trial in enumerate(trials, n_folds):
            train, (cell_effects, user_effects) = self.train(
                trial.fold
            ), self.predictions(trial.first(-1))
            residuals = train.cell_total - train.cell_n * cell_effects
            if user_effects.any():
                residuals -= np.bincount(
                    train.cell, train.n * user_effects[train.user], self.n_cells
                )
            sums[:, trial.fold] = np.bincount(label_indices, train.cell_n, len(sums))
            sums[:, column] = np.bincount(label_indices, residuals, len(sums))
        label_range = np.arange(label_indices.min(), label_indices.max() + 1)
        return pa.table(
            {
                "key": [key] * len(label_range),
                "label": self.labels.take(label_range),
                "vector": to_list_array(sums[label_range]),
            }
        )

    def squared_errors(self, trial: Trial) -> float:
        test, (cell_effects, user_effects) = self.test(trial.fold), self.predictions(
            trial
        )
        return float(
            np.sum(
                test.n
                * (test.rating - cell_effects[test.cell] - user_effects[test.user]) ** 2
            )
        )

    def final_squares(self, trial: Trial) -> pa.Table:
        """Return the ``EXCLUDED_FOLD`` row count and the sum of squared errors of those rows' clipped predictions."""
        holdout, (cell_effects, user_effects) = self.test(
            EXCLUDED_FOLD
        ), self.predictions(trial)
        predicted = np.clip(
            cell_effects[holdout.cell] + user_effects[holdout.user],
            MIN_RATING,
            MAX_RATING,
        )
        return pa.table(
            {
                "n": [holdout.n.sum()],
                "squares": [np.sum(holdout.n * (holdout.rating - predicted) ** 2)],
            }
        )


def _regularised_mean(total: np.ndarray, n: np.ndarray, lam: float) -> np.ndarray:
    return np.divide(total, n + lam, out=np.zeros(len(n)), where=n > 0)
