"""Additive bias model: the global mean plus one regularised bias for each of a rating's keys.

    prediction = mu + b[movie] + b[user] + b[popularity] + b[genres] + b[age]
    b[key]     = sum(rating - mu - earlier biases) / (n + lambda), over the key's n training rows

Each effect is fitted once, on the residuals of the preceding effects, so their order matters.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.literals import literal_table, sql_number
from halfstar.functions.ratings import clamp
from halfstar.operators.effects import FittedEffects, fit_effects
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable
from halfstar.settings import LAMBDA
from halfstar.sources.output import OutputFolder, WriteSpec

# Effect name to key column, in fitting order.
MOVIE_EFFECT = {"movie": "movie_id"}
MOVIE_AND_USER_EFFECTS = {**MOVIE_EFFECT, "user": "user_id"}
FIVE_EFFECTS = {
    **MOVIE_AND_USER_EFFECTS,
    "popularity": "num_ratings_movie",
    "genres": "genres",
    "age": "years_to_rating",
}

_METADATA_NAME = "bias_model"


@dataclass(frozen=True)
class BiasModel:
    """A bias model fitted on ``n`` ratings. ``tables`` holds one distributed ``(key, n, bias)`` table per effect.

    The recorded table sizes are upper bounds, which is sufficient for choosing a join strategy.
    """

    spark: SparkSession
    mu: float | None
    n: int
    lam: float
    effects: Mapping[str, str]
    tables: Mapping[str, MeasuredTable]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        effects: Mapping[str, str] = FIVE_EFFECTS,
        lam: float = LAMBDA,
        movies: MeasuredTable | None = None,
    ) -> BiasModel:
        """Fit on rows with non-null ratings. When ``lam`` is 0, the biases are unregularised mean residuals.

        For keys that depend only on the movie, it is cheaper to omit them from ``train_df`` and pass ``movies``.
        """
        return ModelGrid.fit(train_df, [lam], effects, movies).model(lam)

    def without(self, effect: str) -> BiasModel:
        """Return a copy of the model that excludes one effect, without refitting the others."""
        return replace(
            self,
            effects={name: key for name, key in self.effects.items() if name != effect},
        )

    def attach_biases(
        self,
        df: DataFrame,
        as_trained: bool = False,
        movies: MeasuredTable | None = None,
        hot_among: DataFrame | None = None,
    ) -> DataFrame:
        """Add a ``b_<effect>`` column for each effect, which is null for keys not seen in training.

        Hot keys are detected in ``df``, or in ``hot_among`` if a cheaper equivalent is given. Set ``as_trained`` to
        skip detection when ``df`` is the training data. Key columns missing from ``df`` are looked up in ``movies``.
        User biases are joined first, so that the rows are still narrow if that join needs a shuffle.
        """
        hot_among = None if as_trained else hot_among or df
        joined_df = df
        for name, key in sorted(
            self.effects.items(), key=lambda effect: effect[1] != "user_id"
        ):
            if movies and key not in joined_df.columns:
                missing_keys = [
                    column
                    for column in self.effects.values()
                    if column not in df.columns
                ]
                joined_df = lookup(
                    joined_df, movies, "movie_id", missing_keys, hot_among=hot_among
                )
                hot_among = hot_among and joined_df
            joined_df = lookup(
                joined_df,
                self.tables[name],
                key,
                [f"bias AS b_{name}"],
                hot_among=hot_among,
            )
        bias_cols = [f"b_{name}" for name in self.effects]
        return (
            joined_df.selectExpr(f"* EXCEPT ({', '.join(bias_cols)})", *bias_cols)
            if bias_cols
            else df
        )

    def sum_sql(self, n_effects: int | None = None, fallback: bool = False) -> str:
        """Build SQL for the mean plus the first ``n_effects`` bias columns. With ``fallback``, nulls count as 0."""
        template = "coalesce(b_{}, 0D)" if fallback else "b_{}"
        return f"({' + '.join([sql_number(self.mu), *map(template.format, list(self.effects)[:n_effects])])})"

    def predict(
        self,
        df: DataFrame,
        fallback: bool = False,
        movies: MeasuredTable | None = None,
        hot_among: DataFrame | None = None,
    ) -> DataFrame:
        """Add the bias columns, ``pred_raw`` (the mean plus the biases) and ``pred`` (clamped to the rating scale).

        A row with an unseen key gets null predictions, unless ``fallback`` is set.
        """
        joined_df = self.attach_biases(df, movies=movies, hot_among=hot_among)
        scored_df = joined_df.selectExpr(
            "*", f"{self.sum_sql(fallback=fallback)} AS pred_raw"
        )
        return scored_df.withColumn("pred", clamp("pred_raw"))

    def listing(self) -> DataFrame:
        """Return all parameters as ``(effect, effect_key, n, bias)`` rows, with the mean under the effect ``mu``."""
        mean_df = literal_table(
            self.spark,
            [{"effect": "mu", "n": self.n, "bias": self.mu}],
            "effect string, effect_key string, n bigint, bias double",
        )
        bias_dfs = (
            self.tables[name].df.selectExpr(
                f"'{name}' AS effect", f"string({key}) AS effect_key", "n", "bias"
            )
            for name, key in self.effects.items()
        )
        return reduce(DataFrame.unionByName, bias_dfs, mean_df)

    def save(
        self, output: OutputFolder, version: str = "model", inputs: dict | None = None
    ) -> None:
        """Publish a new version, which becomes the current one once all its tables are written."""
        metadata = {
            "mu": self.mu,
            "n": self.n,
            "lam": self.lam,
            "effects": list(self.effects.items()),
        }
        tables = {
            f"{name}_effect": WriteSpec(table.df, weight="n")
            for name, table in self.tables.items()
        }
        output.publish(
            version, notes={_METADATA_NAME: metadata}, inputs=inputs, **tables
        )

    @classmethod
    def load(cls, output: OutputFolder, version: str | None = None) -> BiasModel:
        """Load the given version of a saved model, defaulting to the current one."""
        model_steps = [
            step
            for step in output.steps.values()
            if _METADATA_NAME in step.notes and version in (None, step.name)
        ]
        if not model_steps:
            raise LookupError(
                f"{output.path} holds no bias model"
                + (f" named {version!r}" if version else "")
            )
        metadata = model_steps[-1].notes[_METADATA_NAME]
        parts = model_steps[-1].parts
        effects = dict(metadata["effects"])
        tables = {name: output.load([parts[f"{name}_effect"]]) for name in effects}
        return cls(
            output.spark,
            metadata["mu"],
            metadata["n"],
            metadata["lam"],
            effects,
            tables,
        )

    @classmethod
    def load_or_fit(
        cls, output: OutputFolder, fit_fn: Callable[[], BiasModel]
    ) -> BiasModel:
        """Load the saved model, fitting and saving it on the first run so that restarts use the same model."""
        if not output.step("model"):
            fit_fn().save(output, "model")
        return cls.load(output, "model")


@dataclass(frozen=True)
class ModelGrid:
    """Bias models for several lambdas, fitted in shared passes over the ratings."""

    spark: SparkSession
    lambdas: tuple[float, ...]
    effects: Mapping[str, str]
    fitted: FittedEffects

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        lambdas: Sequence[float],
        effects: Mapping[str, str] = FIVE_EFFECTS,
        movies: MeasuredTable | None = None,
    ) -> ModelGrid:
        unique_lambdas = tuple(dict.fromkeys(lambdas))
        fitted = fit_effects(
            train_df,
            list(effects.values()),
            [[lam] * len(effects) for lam in unique_lambdas],
            movies,
        )
        return cls(train_df.sparkSession, unique_lambdas, effects, fitted)

    def model(self, lam: float) -> BiasModel:
        bias_expr = f"b{self.lambdas.index(lam)} AS bias"
        tables = {
            name: self.fitted.tables[key].select(key, "n", bias_expr)
            for name, key in self.effects.items()
        }
        return BiasModel(
            self.spark, self.fitted.mu, self.fitted.n, lam, self.effects, tables
        )

    def attach_biases(self, df: DataFrame) -> DataFrame:
        """Add the biases of all lambdas for use in ``sum_sql``, with one lookup per effect, largest table first."""
        for name, key in sorted(
            self.effects.items(),
            key=lambda effect: -self.fitted.tables[effect[1]].n_rows,
        ):
            bias_cols = ", ".join(f"b{i}" for i in range(len(self.lambdas)))
            df = lookup(
                df, self.fitted.tables[key], key, [f"array({bias_cols}) AS b_{name}"]
            )
        return df

    def sum_sql(self, lam: float, n_effects: int | None = None) -> str:
        """Build SQL for the mean plus the first ``n_effects`` biases of the given lambda."""
        terms = (
            f"b_{name}[{self.lambdas.index(lam)}]"
            for name in list(self.effects)[:n_effects]
        )
        return f"({' + '.join([sql_number(self.fitted.mu), *terms])})"

    def curve(
        self, test_df: DataFrame, lambdas: Sequence[float]
    ) -> dict[float, float | None]:
        """Compute the unclamped RMSE for the given fitted lambdas in one pass. Unseen keys contribute 0."""
        rmse_by_lambda = dict(
            zip(self.lambdas, self.fitted.residuals(test_df).rmse(), strict=True)
        )
        return {lam: rmse_by_lambda[lam] for lam in lambdas}
