"""Tune the bias model's regularisation, effects and effect order by unclamped RMSE on held-out data."""

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import batched, permutations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from halfstar.functions.hashing import hex_digits_sql, md5_sql
from halfstar.models.bias import FIVE_EFFECTS
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import SCORE_DECIMALS
from halfstar.operators.trials import EXCLUDED_FOLD, Folds, Trial, folded_ratings
from halfstar.runtime.measured import MeasuredTable
from halfstar.settings import LAMBDA, LAMBDA_RANGE

# Spark disables whole-stage codegen for rows with over 100 fields, and each variant's sum uses up to two.
MAX_VARIANTS_PER_FIT = 40
MAX_SEARCH_NODES = 120
_TIE_DECIMALS = 13


def lambda_grid(start: float, stop: float, step: float) -> list[float]:
    """Return evenly spaced lambdas from ``start`` to ``stop``, inclusive."""
    return [
        float(start + step * i)
        for i in range(math.floor((stop - start) / step + 1e-9) + 1)
    ]


LAMBDA_GRID = tuple(lambda_grid(*LAMBDA_RANGE))


def select_best_setting[Setting](
    errors: Mapping[Setting, float | None],
) -> Setting | None:
    """Return the setting with the lowest error (the smallest setting on ties), or None if no error is available."""
    candidates = [
        (round(error, _TIE_DECIMALS), setting)
        for setting, error in errors.items()
        if error is not None
    ]
    return min(candidates)[1] if candidates else None


def compute_variant_errors(
    train: DataFrame,
    test: DataFrame,
    variants: Sequence[Sequence[float]],
    effects: Mapping[str, str] = FIVE_EFFECTS,
    movies: MeasuredTable | None = None,
    packed: Folds | None = None,
) -> list[float | None]:
    """Return the test RMSE of each variant, given as one lambda per effect. Unseen keys get a bias of 0.

    To reuse the fits afterwards, pass ``packed`` folds built from the same train and test rows.
    """
    keys = list(effects.values())
    if missing_keys := [key for key in keys if key not in train.columns]:
        train = lookup(train, movies, "movie_id", missing_keys)
    with (
        nullcontext(packed) if packed else _train_test_folds(train, test, keys)
    ) as folds:
        return _evaluate_trials(
            folds,
            [Trial(0, tuple(zip(keys, variant, strict=True))) for variant in variants],
        )


def _evaluate_trials(folds: Folds, trials: Sequence[Trial]) -> list[float | None]:
    return [
        error
        for batch in batched(trials, MAX_VARIANTS_PER_FIT)
        for error in folds.errors(batch)
    ]


def sweep_lambdas(
    train: DataFrame,
    test: DataFrame,
    lambdas: Sequence[float] = LAMBDA_GRID,
    effects: Mapping[str, str] = FIVE_EFFECTS,
    movies: MeasuredTable | None = None,
    packed: Folds | None = None,
) -> dict[float, float | None]:
    """Return the test RMSE for each lambda, applied to all effects. See ``BiasModel.fit`` for ``movies``."""
    errors = compute_variant_errors(
        train, test, [[lam] * len(effects) for lam in lambdas], effects, movies, packed
    )
    return dict(zip(lambdas, errors, strict=True))


class ValidationResult(NamedTuple):
    """A model's lambda, the count and mean of its training ratings, and its validation RMSE."""

    lam: float
    n_fit: int
    mu: float | None
    rmse: float | None


def tune_and_validate(
    train: DataFrame, test: DataFrame, validation: DataFrame, n_rows: int | None = None
) -> ValidationResult | None:
    """Select the best model with ``sweep_lambdas`` and compute its clamped RMSE on ``validation``.

    Returns None if ``train`` or ``test`` is empty. The model fitted during the sweep is scored without refitting.
    Validation rows are packed with the others (``n_rows`` in total) but affect neither fitting nor model selection.
    Unseen keys get a bias of 0.
    """
    keys = FIVE_EFFECTS.values()
    with _train_test_folds(train, test, keys, aside=validation, n_rows=n_rows) as folds:
        best_lam = select_best_setting(sweep_lambdas(train, test, packed=folds))
        if best_lam is None:
            return None
        return ValidationResult(
            best_lam,
            n_fit=folds.sizes[1],
            mu=folds.means[0],
            rmse=folds.final_error(_make_trial(keys, best_lam)),
        )


def cross_validate(
    ratings: DataFrame, lambdas: Sequence[float], n_folds: int
) -> list[dict[float, float]]:
    """Return the RMSE by lambda for each fold that has both training and test rows.

    Folds are assigned by a hash of user and movie, so repeat ratings cannot leak between training and test data.
    """
    fold_sql = (
        f"int({hex_digits_sql(md5_sql('user_id', 'movie_id'), 1, 8)} % {n_folds})"
    )
    keys = FIVE_EFFECTS.values()
    with folded_ratings(
        ratings.selectExpr("rating", *keys, f"{fold_sql} AS fold"), keys, n_folds
    ) as folds:
        trials = {
            (i, lam): _make_trial(keys, lam, i) for i in folds.means for lam in lambdas
        }
        errors = dict(zip(trials, folds.errors(list(trials.values())), strict=True))
    return [{lam: errors[i, lam] for lam in lambdas} for i in folds.means]


def _make_trial(keys: Iterable[str], lam: float, fold: int = 0) -> Trial:
    return Trial(fold, tuple((key, lam) for key in keys))


def _train_test_folds(
    train: DataFrame,
    test: DataFrame,
    keys: Collection[str],
    users: DataFrame | None = None,
    aside: DataFrame | None = None,
    n_rows: int | None = None,
) -> AbstractContextManager[Folds]:
    """Assign test rows to fold 0 and training rows to fold 1. Rows in ``aside`` are excluded from both."""
    combined_df = test.withColumn("fold", lit(0)).unionByName(
        train.withColumn("fold", lit(1)), allowMissingColumns=True
    )
    if aside is not None:
        combined_df = combined_df.unionByName(
            aside.withColumn("fold", lit(EXCLUDED_FOLD)), allowMissingColumns=True
        )
    return folded_ratings(combined_df, keys, 2, users, n_rows)


def search_lambda(
    train: DataFrame,
    test: DataFrame,
    low: float,
    high: float,
    also: Sequence[float] = (),
    tolerance: float = 1e-7,
    n_nodes: int = 15,
) -> dict[float, float]:
    """Search from ``low`` to ``high`` for the lambda with the lowest RMSE, and return the RMSE of every lambda tried.

    The squared error is a rational function of lambda with all its poles at -1 or below. In
    ``log(1 + lambda)``, interpolation at Chebyshev nodes therefore converges fast, and one sweep approximates
    the whole curve, including local minima. A second fit evaluates the interpolated minimum; if the result
    differs from the estimate by more than ``tolerance``, the number of nodes is doubled.
    """
    with _train_test_folds(train, test, FIVE_EFFECTS.values()) as folds:
        return _search_lambda_on_folds(folds, low, high, also, tolerance, n_nodes)


def _search_lambda_on_folds(
    folds: Folds,
    low: float,
    high: float,
    also: Sequence[float],
    tolerance: float,
    n_nodes: int,
) -> dict[float, float]:
    log_bounds = np.log1p([low, high])
    errors: dict[float, float] = {}

    def evaluate_lambdas(lambdas: Sequence[float]) -> None:
        pending = sorted(set(lambdas) - set(errors))
        errors.update(
            zip(
                pending,
                _evaluate_trials(
                    folds, [_make_trial(FIVE_EFFECTS.values(), lam) for lam in pending]
                ),
                strict=True,
            )
        )

    def to_lambda(log_lam: float) -> float:
        return float(np.clip(round(math.expm1(log_lam), 10), low, high))

    while n_nodes <= MAX_SEARCH_NODES:
        nodes = (
            log_bounds[0]
            + (log_bounds[1] - log_bounds[0])
            * (1 - np.cos(np.linspace(0, np.pi, n_nodes)))
            / 2
        )
        lambdas = [to_lambda(node) for node in nodes]
        evaluate_lambdas([*lambdas, *also])
        mse_interpolant = np.polynomial.Chebyshev.fit(
            nodes, [errors[lam] ** 2 for lam in lambdas], n_nodes - 1
        )
        log_lambdas, mse_estimates = mse_interpolant.linspace(20_001)
        best_lam = to_lambda(log_lambdas[mse_estimates.argmin()])
        evaluate_lambdas([best_lam])
        if (
            abs(errors[best_lam] - math.sqrt(max(0.0, mse_estimates.min())))
            <= tolerance
        ):
            return errors
        n_nodes = 2 * n_nodes - 1
    raise ArithmeticError(
        f"the error curve was not pinned down to {tolerance} with {MAX_SEARCH_NODES} lambdas"
    )


def evaluate_effect_orders(
    train: DataFrame,
    test: DataFrame,
    leading: Mapping[str, str],
    trailing: Mapping[str, str],
    lam: float = LAMBDA,
    permute_leading: bool = False,
) -> dict[tuple[str, ...], float | None]:
    """Return the test RMSE of the ``leading`` effects followed by each permutation of the ``trailing`` effects.

    With ``permute_leading``, the leading effects are permuted too. All orders are fitted in the same passes.
    """
    keys = {**leading, **trailing}
    prefixes = permutations(leading) if permute_leading else [tuple(leading)]
    orders = [
        prefix + suffix for prefix in prefixes for suffix in permutations(trailing)
    ]
    with _train_test_folds(train, test, keys.values()) as folds:
        return dict(
            zip(
                orders,
                folds.errors(
                    [_make_trial(map(keys.get, order), lam) for order in orders]
                ),
                strict=True,
            )
        )


def select_effects(
    train: DataFrame,
    test: DataFrame,
    candidates: Mapping[str, str],
    lam: float = LAMBDA,
    min_gain: float = 1e-5,
    users: DataFrame | None = None,
) -> list[tuple[str, float | None]]:
    """Run greedy forward selection and return each selected effect, starting with ``mu``, with the resulting test RMSE.

    All remaining candidates are fitted in one pass and scored in another. Keys that depend only on the user are cheaper
    to omit from the ratings and supply through ``users``, which has one row per ``user_id``.
    """
    with _train_test_folds(train, test, candidates.values(), users) as folds:
        model, remaining = Trial(0), dict(candidates)
        selected = [("mu", *folds.errors([model]))]
        while remaining and selected[-1][1] is not None:
            errors = dict(
                zip(
                    remaining,
                    folds.errors([model.then(key, lam) for key in remaining.values()]),
                    strict=True,
                )
            )
            best_effect = min(
                remaining, key=lambda name: round(errors[name], SCORE_DECIMALS)
            )
            if selected[-1][1] - errors[best_effect] <= min_gain:
                break
            selected.append((best_effect, errors[best_effect]))
            model = model.then(remaining.pop(best_effect), lam)
    return selected
