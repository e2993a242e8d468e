"""LOESS smoothing of group means, with an optional confidence band (Cleveland and Devlin 1988)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named, sql_number
from halfstar.functions.student import t_quantile
from halfstar.operators.arrays import to_matrix
from halfstar.runtime.measured import MeasuredTable, measure

# A confidence band needs an n-by-n matrix. Distinct ages are bounded by the calendar and stay far below this limit.
MAX_CONFIDENCE_BAND_ROWS = 4096

_OVER_POINT_SQL = "OVER (PARTITION BY point)"
_HAS_ENOUGH_POINTS_SQL = "count(DISTINCT if(w > 0, x, NULL)) >= 3"
_QUADRATIC_AT_POINT_SQL = "(centre * (centre + tilt) - lift)"
_CURVATURE_SQL = (
    "try_divide(sum(w * (rest - slope * line) * bend), sum(w * bend * bend))"
)
_TREND_SQL = f"if({_HAS_ENOUGH_POINTS_SQL}, first(level - slope * centre) + {_CURVATURE_SQL} * first({_QUADRATIC_AT_POINT_SQL}), NULL)"
# A row's smoother weight at an evaluation point. The trend is linear in y, and the weights depend only on x.
_SMOOTHER_WEIGHT_SQL = f"""w * (try_divide(1, sum(w) {_OVER_POINT_SQL}) - try_divide(line * centre, sum(w * line * line) {_OVER_POINT_SQL})
    + try_divide(bend * {_QUADRATIC_AT_POINT_SQL}, sum(w * bend * bend) {_OVER_POINT_SQL})) AS share"""


def smooth(
    df: DataFrame,
    x: str,
    y: str,
    span: float = 0.75,
    points: int = 80,
    y_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Return ``(point, at, trend)`` on an evenly spaced grid from the minimum to the maximum ``x``.

    The trend is the value of a quadratic fitted to the nearest ``span`` fraction of the rows with tricube weights. It
    is null where fewer than three distinct ``x`` have positive weight. Rows outside ``y_range`` are filtered out first.
    Every row is replicated for every grid point, so pass one row per ``x`` rather than raw ratings.
    """
    observations = _prepare_observations(df, x, y, y_range)
    return (
        _build_local_bases(
            observations, _replicate_over_grid(observations, points), span
        )
        .groupBy("point", "at")
        .agg(*named(trend=_TREND_SQL))
    )


def smooth_with_confidence_band(
    df: DataFrame,
    x: str,
    y: str,
    span: float = 0.75,
    points: int = 80,
    y_range: tuple[float, float] | None = None,
    level: float = 0.95,
) -> DataFrame:
    """Return the output of ``smooth`` plus ``std_error``, degrees of freedom ``df`` and the bounds ``low`` and ``high``.

    The fitted values at the observed ``x`` are ``L @ y``. With ``M = (I - L)' (I - L)``, the residual variance is the
    residual sum of squares over ``trace(M)``, and the band uses Student's t with ``trace(M) ** 2 / trace(M @ M)``
    degrees of freedom. The four added columns are null if ``span`` covers fewer than five rows, or if the trend is
    undefined at any observed ``x``.
    """
    observations = _prepare_observations(df, x, y, y_range)
    if observations.n_rows > MAX_CONFIDENCE_BAND_ROWS:
        raise DataCheckError(
            f"a band through {observations.n_rows} rows is too large; pass the means of bins of {x}"
        )
    residual_std, dof = (
        _estimate_residual_std(observations, span)
        if math.floor(span * observations.n_rows) >= 5
        else (None, None)
    )
    margin_sql = f"{sql_number(dof and t_quantile((1 + level) / 2, dof))} * std_error"
    weights_df = _build_local_bases(
        observations, _replicate_over_grid(observations, points), span
    ).selectExpr("*", _SMOOTHER_WEIGHT_SQL)
    std_error_sql = f"if({_HAS_ENOUGH_POINTS_SQL}, {sql_number(residual_std)} * sqrt(sum(share * share)), NULL)"
    fits = weights_df.groupBy("point", "at").agg(
        *named(trend=_TREND_SQL, std_error=std_error_sql)
    )
    return fits.select(
        "*",
        *named(
            df=sql_number(dof),
            low=f"trend - {margin_sql}",
            high=f"trend + {margin_sql}",
        ),
    )


def _prepare_observations(
    df: DataFrame, x: str, y: str, y_range: tuple[float, float] | None
) -> MeasuredTable:
    xy_df = df.selectExpr(f"double({x}) AS x", f"double({y}) AS y").dropna()
    if y_range:
        xy_df = xy_df.where(
            f"y BETWEEN {sql_number(y_range[0])} AND {sql_number(y_range[1])}"
        )
    indexed_df = xy_df.selectExpr("*", "monotonically_increasing_id() AS row")
    return measure(indexed_df, low="min(x)", spread="max(x) - min(x)")


def _replicate_over_grid(observations: MeasuredTable, points: int) -> DataFrame:
    x_min = sql_number(observations.totals["low"])
    x_range = sql_number(observations.totals["spread"])
    replicated_df = observations.gathered().selectExpr(
        "*", f"explode(sequence(0, {points - 1})) AS point"
    )
    return replicated_df.selectExpr(
        "*", f"{x_min} + {x_range} * point / {points - 1} AS at"
    )


def _projection_sql(value: str, basis: str) -> str:
    """Return SQL for the weighted least-squares coefficient of ``value`` on ``basis`` at each point."""
    return f"try_divide(sum(w * {value} * {basis}) {_OVER_POINT_SQL}, sum(w * {basis} * {basis}) {_OVER_POINT_SQL})"


def _build_local_bases(
    observations: MeasuredTable, replicated_df: DataFrame, span: float
) -> DataFrame:
    """Add tricube weights, and a polynomial basis orthogonal under those weights, to rows replicated per ``point``."""
    weighted_df = (
        replicated_df.selectExpr("*", "x - at AS u")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY point ORDER BY abs(u)) AS nearness"
        )
        .selectExpr(
            "*",
            f"max(if(nearness = {math.floor(span * observations.n_rows)}, abs(u), NULL)) {_OVER_POINT_SQL} AS reach",
        )
        .selectExpr(
            "*", "if(abs(u) < reach, pow(1 - pow(abs(u) / reach, 3), 3), 0D) AS w"
        )
    )
    # Orthogonal polynomials stay numerically stable when an outlying x makes the normal equations nearly singular.
    return (
        weighted_df.selectExpr(
            "*",
            f"{_projection_sql('u', '1')} AS centre",
            f"{_projection_sql('y', '1')} AS level",
        )
        .selectExpr("*", "u - centre AS line", "y - level AS rest")
        .selectExpr(
            "*",
            f"{_projection_sql('line * line', 'line')} AS tilt",
            f"{_projection_sql('line * line', '1')} AS lift",
            f"{_projection_sql('rest', 'line')} AS slope",
        )
        .selectExpr("*", "line * (line - tilt) - lift AS bend")
    )


def _estimate_residual_std(
    observations: MeasuredTable, span: float
) -> tuple[float | None, float | None]:
    """Return the estimated residual standard deviation and its degrees of freedom."""
    eval_points = observations.df.select("row", "x").collect()
    points_sql = ", ".join(
        f"struct({sql_number(row_id)} AS point, {sql_number(x)} AS at)"
        for row_id, x in eval_points
    )
    weights_df = _build_local_bases(
        observations,
        observations.df.selectExpr("*", f"inline(array({points_sql}))"),
        span,
    ).selectExpr("*", _SMOOTHER_WEIGHT_SQL)
    matrix_row_sql = (
        "sort_array(collect_list(struct(row, int(row = point) - share AS entry))).entry"
    )
    fits = weights_df.groupBy("point").agg(
        *named(
            residual=f"max(if(row = point, y, NULL)) - {_TREND_SQL}",
            entries=matrix_row_sql,
        )
    )
    fits = measure(fits, squares="sum(residual * residual)")
    if "residual" in fits.null_columns:
        return None, None
    trace, square_trace = (
        fits.df.groupBy()
        .applyInArrow(_compute_traces, "trace double, square_trace double")
        .first()
    )
    return math.sqrt(fits.totals["squares"] / trace), max(1.0, trace**2 / square_trace)


def _compute_traces(fits: pa.Table) -> pa.Table:
    """Compute ``trace(M)`` and ``trace(M @ M)`` from the rows of ``I - L``, given in any order."""
    matrix = to_matrix(fits["entries"])
    gram = matrix.T @ matrix
    return pa.table({"trace": [np.trace(gram)], "square_trace": [np.vdot(gram, gram)]})
