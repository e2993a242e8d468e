"""Exact, deterministic, stratified holdout splits in which every held-out key also occurs in the training set.

Rows are ranked by a seeded hash without being sorted: ``selection`` finds the cutoff hash at which each stratum's
quota is reached, so sampling becomes a filter. One shuffle of all rows' keys normally serves both sampling stages. Only
candidate rows, which a stage might sample, have their hash stored or are joined, and the second stage reads no others.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.errors import check_count
from halfstar.functions.hashing import hex_digits_sql, md5_sql
from halfstar.functions.literals import named, sql_number
from halfstar.operators.lookup import get_broadcast_threshold, lookup
from halfstar.operators.selection import (
    ValueRange,
    JointHistogram,
    refine_order_statistics,
    order_statistics,
    quantiles,
)
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill
from halfstar.settings import HOLDOUT_FRACTION, MAX_RATING, MIN_RATING, SEED

# Maps each flag that explains why a sampled row was returned to training to the key column it checks.
COVERED_KEYS = {
    "new_movie": "movie_id",
    "new_user": "user_id",
    "new_age": "years_to_rating",
}

_QUARTILES = (0, 0.25, 0.5, 0.75, 1)
_HALF_STAR_RATINGS = [
    half_stars / 2 for half_stars in range(int(2 * MIN_RATING), int(2 * MAX_RATING) + 1)
]
_HASH_HEX_DIGITS = 15
_HASH_RANGE = 16**_HASH_HEX_DIGITS
# Bitmask of the row's keys that the next stage might leave unseen in training; null if that stage cannot sample the row.
_AT_RISK = "_at_risk"
_REACH_RESERVE = 1.02
# Default when the table size is unknown. The hash bound is slightly loose for larger tables, and may be too tight for
# much smaller ones.
_MIN_EXPECTED_ROWS = 10_000

_spill_compressed = partial(spill, tight=True)


@dataclass(frozen=True)
class StratifiedSample:
    """SQL for a row's stratum and for whether it is sampled, with the sample size and the largest sampled hash.

    ``tally`` is the histogram of the input rows, or None if the input was empty.
    """

    stratum: str
    drawn: str
    n_drawn: int
    last_ticket: int
    tally: JointHistogram | None = None


@dataclass(frozen=True)
class StratifiedSampler:
    """Samples the first rows of each quartile of ``target``, ordered by a seeded hash of ``id_columns``."""

    target: str = "rating"
    id_columns: Sequence[str] = ("user_id", "movie_id", "ts")
    seed: int = SEED

    def issue_tickets(
        self, df: DataFrame, hash_bounds: Mapping[int, int]
    ) -> MeasuredTable:
        """Materialise the rows with each stage's hash prefix (``_ticket<stage>``), so later passes need not rehash.

        Hashes above their stage's bound are stored as null, as random digits would take more space than the rows
        themselves. The stored ``_serial`` breaks ties if a cutoff falls among duplicate rows.
        """

        def bounded_hash_sql(stage: int, upper_bound: int) -> str:
            max_digest = (
                f"{min(upper_bound, _HASH_RANGE - 1):0{_HASH_HEX_DIGITS}x}".ljust(
                    32, "f"
                )
            )
            return f"if({self._digest(stage)} <= '{max_digest}', {self._ticket(stage)}, NULL) AS _ticket{stage}"

        hashed_df = df.selectExpr(
            "*",
            *starmap(bounded_hash_sql, hash_bounds.items()),
            "monotonically_increasing_id() AS _serial",
        )
        return measure(hashed_df, store=_spill_compressed)

    def draw(
        self,
        hashed_df: DataFrame,
        n_rows: int,
        fraction: float,
        stage: int,
        histogram: JointHistogram | None = None,
    ) -> StratifiedSample:
        """Sample ``ceil(n * fraction)`` of each stratum's ``n`` rows.

        If the target is in half-star steps, one pass finds both its quartiles and the cutoffs, and a precomputed
        ``histogram`` saves that pass. If a cutoff lies above the stored hashes, the missing hashes are recomputed.
        """
        if not 0 < fraction < 1:
            raise ValueError(
                f"fraction must lie strictly between 0 and 1, not {fraction}"
            )
        if not n_rows:
            return StratifiedSample("0", "false", 0, 0)
        hash_sql = _stored_hash_sql(stage)
        cutoff_range = _estimate_cutoff_range(fraction, n_rows)
        histogram = histogram or JointHistogram.of(
            hashed_df, self.target, _HALF_STAR_RATINGS, hash_sql, cutoff_range
        )
        histogram_quartiles = histogram.quantiles(_QUARTILES)
        _, quartiles = histogram_quartiles or quantiles(
            hashed_df, self.target, _QUARTILES, (MIN_RATING, MAX_RATING)
        )
        bin_edges = sorted(set(quartiles))[1:-1]

        def stratum_case_sql(values: Sequence[str | int]) -> str:
            """Return SQL that selects the entry of ``values`` for the row's stratum."""
            conditions = (f"{self.target} <= {sql_number(edge)}" for edge in bin_edges)
            cases = (
                f"WHEN {condition} THEN {value}"
                for condition, value in zip(conditions, values[:-1], strict=True)
            )
            return (
                f"CASE {' '.join(cases)} ELSE {values[-1]} END"
                if bin_edges
                else f"({values[-1]})"
            )

        n_strata = len(bin_edges) + 1
        stratum_sql = stratum_case_sql(range(n_strata))

        exact_fraction = Fraction(str(fraction))
        quota_sql = f"(size * {exact_fraction.numerator}BD + {exact_fraction.denominator - 1}) div {exact_fraction.denominator}"
        if histogram_quartiles:
            initial_ranges = histogram.spans(
                bin_edges, lambda size: math.ceil(size * exact_fraction)
            )
            cutoffs = refine_order_statistics(
                hashed_df, hash_sql, [quota_sql], stratum_sql, initial_ranges
            )
        else:
            cutoffs = order_statistics(
                hashed_df, hash_sql, [quota_sql], cutoff_range, stratum_sql, n_strata
            )
        if any(cutoff.low == _HASH_RANGE for cutoff in cutoffs.values()):
            hash_sql = f"coalesce(_ticket{stage}, {self._ticket(stage)})"
            cutoffs = order_statistics(
                hashed_df, hash_sql, [quota_sql], cutoff_range, stratum_sql, n_strata
            )
        predicates = ["false"] * n_strata
        for (index, quota), cutoff in cutoffs.items():
            stratum_df = hashed_df.where(f"{stratum_sql} = {index}")
            predicates[index] = _cutoff_predicate_sql(
                stratum_df, hash_sql, cutoff, quota, self._tie_breakers(stage)
            )
        n_sampled = sum(quota for _, quota in cutoffs)
        max_hash = max(cutoff.low for cutoff in cutoffs.values())
        return StratifiedSample(
            stratum_sql, stratum_case_sql(predicates), n_sampled, max_hash, histogram
        )

    def _digest(self, stage: int) -> str:
        return md5_sql(self.seed, stage, *self.id_columns)

    def _ticket(self, stage: int) -> str:
        return hex_digits_sql(self._digest(stage), 1, _HASH_HEX_DIGITS)

    def _tie_breakers(self, stage: int) -> list[str]:
        """Return sort keys for equal hash prefixes: the remaining digits, the target, then an arbitrary row ID."""
        offsets = (1 + _HASH_HEX_DIGITS, 1 + 2 * _HASH_HEX_DIGITS)
        return [
            *(
                hex_digits_sql(self._digest(stage), offset, _HASH_HEX_DIGITS)
                for offset in offsets
            ),
            self.target,
            "_serial",
        ]


def _stored_hash_sql(stage: int) -> str:
    """Return SQL for a row's stored hash, replacing null with a sentinel one above the largest possible hash."""
    return f"coalesce(_ticket{stage}, {sql_number(_HASH_RANGE)})"


def _hash_upper_bound(fraction: float, about_rows: int) -> int:
    """Estimate the largest hash likely to be sampled from roughly ``about_rows`` rows."""
    return int(_REACH_RESERVE * _estimate_cutoff_range(fraction, about_rows)[1])


def _estimate_cutoff_range(fraction: float, n_rows: int) -> tuple[int, int]:
    """Estimate the range that contains a stratum's cutoff hash.

    Hashes are uniformly distributed, so the cutoff lies within a few standard errors of the fraction.
    """
    margin = 4 * math.sqrt(abs(fraction * (1 - fraction)) * 8 / max(n_rows, 1))
    return int(max(0.0, fraction - margin) * _HASH_RANGE), int(
        min(1.0, fraction + margin) * _HASH_RANGE
    )


def _cutoff_predicate_sql(
    rows: DataFrame, key: str, last: ValueRange, quota: int, tie_breakers: Sequence[str]
) -> str:
    """Return a SQL predicate matching exactly the first ``quota`` rows, given the ties at the cutoff in ``last``."""
    cutoff_sql = sql_number(last.low)
    remaining_quota = quota - last.n_below
    if remaining_quota == last.n:
        return f"{key} <= {cutoff_sql}"
    tied_df = rows.where(f"{key} = {cutoff_sql}")
    ranges = tied_df.selectExpr(
        *(
            f"array(min({tie_breaker}), max({tie_breaker}))"
            for tie_breaker in tie_breakers
        )
    ).first()
    first_varying_index = next(
        index for index, (low, high) in enumerate(ranges) if low != high
    )
    tie_breaker, *remaining_tie_breakers = tie_breakers[first_varying_index:]
    (tie_cutoff,) = order_statistics(
        tied_df,
        tie_breaker,
        [sql_number(remaining_quota)],
        tuple(ranges[first_varying_index]),
    ).values()
    return f"if({key} = {cutoff_sql}, {_cutoff_predicate_sql(tied_df, tie_breaker, tie_cutoff, remaining_quota, remaining_tie_breakers)}, {key} < {cutoff_sql})"


@dataclass(frozen=True)
class Holdout:
    """A holdout sample after rows with unseen keys have been returned to training.

    ``kept`` holds the rows that stay held out. ``returned`` holds the sampled rows with an unseen key, with one flag
    per key. ``rest`` is the training set: the unsampled and the returned rows. ``contested`` holds the sampled rows and
    the next stage's candidates, with an ``_is_kept`` column.
    """

    rest: DataFrame
    kept: DataFrame
    returned: DataFrame
    contested: DataFrame
    n_kept: int
    n_returned: int


def _cast_to_common_type(rows: DataFrame, keys: Mapping[str, str]) -> list[str]:
    """Return SQL that casts the keys to a common type, so that one narrow aggregation covers them all."""
    dtypes = dict(rows.dtypes)
    common_type = (
        "bigint"
        if all(dtypes[key].endswith("int") for key in keys.values())
        else "string"
    )
    return [f"{common_type}({key})" for key in keys.values()]


def _uncovered_values(
    rows: DataFrame, drawn: str, in_reach: str, keys: Mapping[str, str]
) -> MeasuredTable:
    """Return ``(_value, n, marks)`` for the key values that are, or may become, unseen in training.

    In the ``marks`` bitmask, bit ``i`` is set for a value of the i-th key that occurs in no unsampled row, and bit
    ``len(keys) + i`` for one that occurs only in sampled rows or the next stage's candidates.

    For each key's flag, the totals hold the number of rows with an unseen value, then the number of marked values.
    """
    both_bits = 1 + (1 << len(keys))
    coverage_df = rows.selectExpr(
        "*",
        f"CASE WHEN {drawn} THEN 0 WHEN {in_reach} THEN 1 ELSE {both_bits} END AS _cover",
    )
    explode_sql = f"posexplode(array({', '.join(_cast_to_common_type(rows, keys))})) AS (place, _value)"
    exploded_df = coverage_df.where(f"{_AT_RISK} != 0").selectExpr(
        explode_sql, "_cover", _AT_RISK
    )
    counts = {flag: f"count_if(place = {i})" for i, flag in enumerate(keys)}
    present_mask_sql = " + ".join(
        f"if({flag} > 0, {both_bits << i}, 0)" for i, flag in enumerate(keys)
    )
    marked_df = (
        exploded_df.where(f"getbit({_AT_RISK}, place) = 1")
        .groupBy("_value")
        .agg(*named(covered="bit_or(shiftleft(_cover, place))", **counts))
        .selectExpr(
            "*", f"{' + '.join(keys)} AS n", f"({present_mask_sql}) & ~covered AS marks"
        )
    )
    totals = {
        flag: f"array(coalesce(sum({flag} * getbit(marks, {i})), 0), count_if(marks & {both_bits << i} != 0))"
        for i, flag in enumerate(keys)
    }
    return measure(marked_df.where("marks != 0"), weight="n", **totals).select(
        "_value", "n", "marks"
    )


def _with_marks(
    rows: DataFrame, uncovered: MeasuredTable, keys: Mapping[str, str]
) -> DataFrame:
    """Add the ``_marks`` bitmask for each row's keys. If ``uncovered`` is small enough, all keys reuse one broadcast."""
    can_broadcast = uncovered.n_bytes <= get_broadcast_threshold(rows.sparkSession)
    marked_df, mask_exprs = rows, ["0"]
    for i, (flag, value_sql) in enumerate(
        zip(keys, _cast_to_common_type(rows, keys), strict=True)
    ):
        if n_values := uncovered.totals[flag][1]:
            key_mask = 1 << i | 1 << i + len(keys)
            join_key_sql = f"{value_sql} AS _value"
            lookup_table = (
                uncovered
                if can_broadcast
                else replace(
                    uncovered.where(f"marks & {key_mask} != 0"), n_rows=n_values
                )
            )
            keyed_df = marked_df.selectExpr("*", join_key_sql)
            join_keys_df = rows.selectExpr(join_key_sql)
            marked_df = lookup(
                keyed_df,
                lookup_table,
                "_value",
                [f"marks AS {flag}"],
                hot_among=join_keys_df,
            ).drop("_value")
            mask_exprs.append(f"coalesce({flag} & {key_mask}, 0)")
    return marked_df.selectExpr(*rows.columns, f"{' | '.join(mask_exprs)} AS _marks")


def repair_holdout(
    rows: DataFrame,
    drawn: str,
    keys: Mapping[str, str] = COVERED_KEYS,
    next_candidates_sql: str | None = None,
) -> Holdout:
    """Move sampled rows back to training if one of their keys occurs in no unsampled row.

    Each key is checked independently, and only once. To verify that every held-out key occurs in training, the number
    of rows returned for each key must equal the row count of its unseen values.

    ``next_candidates_sql`` is a predicate matching every row that the next stage might sample. If it is given, the
    training rows record which of their keys are at risk, and the next repair checks only those.
    """
    columns = [name for name in rows.columns if name != _AT_RISK]
    if _AT_RISK in rows.columns:
        # Nearly all candidates are sampled. Rewriting the others too means the training set never rereads their old table.
        is_candidate = f"({_AT_RISK} IS NOT NULL)"
    else:
        is_candidate = f"({drawn} OR {next_candidates_sql or 'false'})"
        rows = rows.selectExpr("*", f"{(1 << len(keys)) - 1} AS {_AT_RISK}")
    uncovered = _uncovered_values(rows, drawn, next_candidates_sql or "false", keys)

    flags = {flag: f"getbit(_marks, {i}) = 1" for i, flag in enumerate(keys)}
    has_unseen_key = f"(_marks % {1 << len(keys)} != 0)"
    is_held_out = f"({drawn} AND NOT {has_unseen_key})"
    conditions = {"n_kept": "_is_kept", "n_returned": has_unseen_key, **flags}
    counts = {name: f"count_if({condition})" for name, condition in conditions.items()}
    marked_df = _with_marks(rows.where(is_candidate), uncovered, keys)
    candidates = measure(
        marked_df.selectExpr(*columns, "_marks", f"{is_held_out} AS _is_kept"),
        store=_spill_compressed,
        **counts,
    )
    for flag, key in keys.items():
        check_count(
            f"held-out rows sent back for an unseen {key}",
            candidates.totals[flag],
            uncovered.totals[flag][0],
        )

    candidates_df = candidates.gathered()
    non_candidates_df = rows.where(f"NOT {is_candidate}")
    at_risk_sql = f"coalesce(shiftright(_marks, {len(keys)}), 0) AS {_AT_RISK}"
    train_candidates_df = candidates_df.where("NOT _is_kept").selectExpr(
        *columns, at_risk_sql
    )
    train_df = non_candidates_df.selectExpr(*columns, f"int(NULL) AS {_AT_RISK}").union(
        train_candidates_df
    )
    return Holdout(
        rest=train_df if next_candidates_sql else train_df.drop(_AT_RISK),
        kept=candidates.df.where("_is_kept").selectExpr(*columns),
        returned=candidates_df.where(has_unseen_key).select(*columns, *named(**flags)),
        contested=candidates_df,
        n_kept=candidates.totals["n_kept"],
        n_returned=candidates.totals["n_returned"],
    )


def stratified_split(
    df: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    sampler: StratifiedSampler = StratifiedSampler(),
    stage: int = 1,
) -> DataFrame:
    """Add each row's ``stratum`` and a ``held_out`` flag."""
    hashed = sampler.issue_tickets(
        df, {stage: _hash_upper_bound(fraction, _MIN_EXPECTED_ROWS)}
    )
    sample = sampler.draw(hashed.df, hashed.n_rows, fraction, stage)
    return hashed.df.selectExpr(
        *df.columns, f"{sample.stratum} AS stratum", f"{sample.drawn} AS held_out"
    )


@dataclass(frozen=True)
class Splits:
    """The train, test and validation sets, their sizes, and the sampled rows that each stage returned to training."""

    train: DataFrame
    test: DataFrame
    validation: DataFrame
    returned: DataFrame
    sizes: Mapping[str, int]

    @property
    def development(self) -> DataFrame:
        """The union of the train and test sets."""
        return self.train.unionByName(self.test)

    def labelled(
        self, names: Sequence[str] = ("train", "test", "validation")
    ) -> DataFrame:
        """Union the named sets into one DataFrame with a ``split`` column."""
        return reduce(
            DataFrame.unionByName,
            (getattr(self, name).withColumn("split", lit(name)) for name in names),
        )


def train_validation_test_split(
    df: DataFrame,
    validation: float = HOLDOUT_FRACTION,
    test: float = HOLDOUT_FRACTION,
    sampler: StratifiedSampler = StratifiedSampler(),
    keys: Mapping[str, str] = COVERED_KEYS,
    about_rows: int = _MIN_EXPECTED_ROWS,
) -> Splits:
    """Hold out validation rows from ``df``, then test rows from the remainder, applying ``repair_holdout`` to each.

    ``about_rows`` is the estimated row count of ``df``. It affects performance only, never the result.
    """
    hash_bounds = {
        1: _hash_upper_bound(validation, about_rows),
        2: _hash_upper_bound(test, about_rows),
    }
    hashed = sampler.issue_tickets(df, hash_bounds)
    train_df = hashed.df
    holdout_dfs = {}
    returned_dfs = []
    sizes = {"train": hashed.n_rows}
    histogram = None
    stages = [("validation", validation, "_ticket2 IS NOT NULL"), ("test", test, None)]
    for stage, (name, fraction, next_candidates_sql) in enumerate(stages, start=1):
        sample = sampler.draw(train_df, sizes["train"], fraction, stage, histogram)
        if sample.last_ticket > hash_bounds[stage]:
            # A tiny stratum or many duplicates can push the cutoff past the estimated bound, putting every key at risk.
            train_df = train_df.drop(_AT_RISK)
        holdout = repair_holdout(train_df, sample.drawn, keys, next_candidates_sql)
        check_count(
            f"kept and returned {name} rows",
            holdout.n_kept + holdout.n_returned,
            sample.n_drawn,
        )
        if next_candidates_sql and sample.tally:
            cutoff_range = _estimate_cutoff_range(test, sizes["train"] - holdout.n_kept)
            histogram = sample.tally.recount(
                holdout.contested,
                "_is_kept",
                _stored_hash_sql(stage + 1),
                cutoff_range,
                _HASH_RANGE,
            )
        holdout_dfs[name] = holdout.kept.selectExpr(*df.columns)
        returned_dfs.append(
            holdout.returned.selectExpr(f"{stage} AS stage", *df.columns, *keys)
        )
        sizes |= {name: holdout.n_kept, "train": sizes["train"] - holdout.n_kept}
        train_df = holdout.rest
    return Splits(
        train_df.selectExpr(*df.columns),
        returned=reduce(DataFrame.unionByName, returned_dfs),
        sizes=sizes,
        **holdout_dfs,
    )
