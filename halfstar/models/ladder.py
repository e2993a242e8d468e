"""Ablation study of bias models, from the global-mean baseline to the regularised and clamped model."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from halfstar.functions.literals import literal_table
from halfstar.functions.ratings import clamp, round_metric
from halfstar.models.bias import FIVE_EFFECTS, ModelGrid
from halfstar.models.metrics import rmse_sql
from halfstar.models.tuning import LAMBDA_GRID, select_best_setting
from halfstar.runtime.measured import MeasuredTable
from halfstar.settings import LAMBDA, TARGET_RMSE


@dataclass(frozen=True)
class AblationResult:
    """Test RMSE per model. A value is None if the test set is empty or contains a key that the model has not seen.

    ``plain`` holds the unregularised RMSE of the global mean and then after each added effect. ``curve`` holds the
    full model's RMSE at each lambda tried, and ``final`` its RMSE at ``lam``. Only ``final`` uses clamped predictions.
    """

    effects: tuple[str, ...]
    plain: list[float | None]
    curve: dict[float, float | None]
    lam: float
    final: float | None

    def scoreboard(self, spark: SparkSession, target: float = TARGET_RMSE) -> DataFrame:
        """``(step, model, features, rmse)``: the error to beat, and then every rung. Only the first is rounded."""
        formulas = [
            " + ".join(["mean", *self.effects[:n_effects]])
            for n_effects in range(len(self.plain))
        ]
        tuned_rmse = self.curve.get(select_best_setting(self.curve))
        entries = [
            ("Target", "the error to beat", target),
            ("Base Model", formulas[0], self.plain[0]),
            *(
                (f"Model{i}", formulas[i], self.plain[i])
                for i in range(1, len(formulas))
            ),
            (
                f"Model{len(formulas)}",
                f"{formulas[-1]}, best lambda of the grid",
                tuned_rmse,
            ),
            ("Final Model", f"{formulas[-1]}, lambda {self.lam}, clamped", self.final),
        ]
        rows = (
            dict(step=i, model=model, features=features, rmse=rmse)
            for i, (model, features, rmse) in enumerate(entries)
        )
        scores_df = literal_table(
            spark, rows, "step bigint, model string, features string, rmse double"
        )
        return scores_df.withColumn(
            "rmse", when(col("step") == 1, round_metric("rmse")).otherwise(col("rmse"))
        )


def run_ablation(
    train: DataFrame,
    test: DataFrame,
    effects: Mapping[str, str] = FIVE_EFFECTS,
    lambdas: Sequence[float] = LAMBDA_GRID,
    lam: float = LAMBDA,
    movies: MeasuredTable | None = None,
) -> AblationResult:
    """Fit and evaluate all ablation models at the cost of a single fit. See ``BiasModel.fit`` for ``movies``.

    An effect does not change earlier ones, so each unregularised model is a partial sum of the fit at lambda 0. All
    lambdas share the passes over ``train``, and all errors are computed in one pass over ``test``.
    """
    grid = ModelGrid.fit(train, [0.0, *lambdas, lam], effects, movies)
    unregularised_exprs = [
        grid.sum_sql(0.0, n_effects) for n_effects in range(len(effects) + 1)
    ]
    pred_exprs = [*unregularised_exprs, *map(grid.sum_sql, lambdas)]
    scored_df = grid.attach_biases(test).select(
        "rating",
        expr(f"array({', '.join(pred_exprs)}) AS raw"),
        clamp(grid.sum_sql(lam)).alias("pred"),
    )
    final_rmse, *errors = scored_df.selectExpr(
        rmse_sql(), *(rmse_sql(f"raw[{i}]") for i in range(len(pred_exprs)))
    ).collect()[0]
    curve = dict(zip(lambdas, errors[len(unregularised_exprs) :], strict=True))
    return AblationResult(
        tuple(effects), errors[: len(unregularised_exprs)], curve, lam, final_rmse
    )
