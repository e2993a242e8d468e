"""Evaluation metrics for DataFrames that contain both predicted and actual ratings."""

from pyspark.sql import DataFrame

from halfstar.settings import MAX_RATING, MIN_RATING, TARGET_RMSE


def rmse_sql(prediction_col: str = "pred", label_col: str = "rating") -> str:
    """Return a SQL aggregate expression for the root mean squared error.

    The result is null if any prediction is null. ``avg`` alone would skip those rows and overstate the accuracy.
    """
    error_sql = f"({prediction_col} - {label_col})"
    return (
        f"if(count({error_sql}) = count(1), sqrt(avg({error_sql} * {error_sql})), NULL)"
    )


def meets_target_sql(rmse: str = "rmse") -> str:
    return f"{rmse} < {TARGET_RMSE}D"


def evaluate(predictions: DataFrame, prediction_col: str = "pred") -> DataFrame:
    """Return one row with ``n_rows``, ``n_missing`` (null predictions), ``rmse`` and ``meets_target``."""
    return predictions.selectExpr(
        "count(1) AS n_rows",
        f"count_if({prediction_col} IS NULL) AS n_missing",
        f"{rmse_sql(prediction_col)} AS rmse",
        f"{meets_target_sql(rmse_sql(prediction_col))} AS meets_target",
    )


def count_out_of_range(predictions: DataFrame) -> DataFrame:
    """Return one row with counts of out-of-range raw predictions and the RMSE before and after clamping."""
    return predictions.selectExpr(
        "count(1) AS n_rows",
        f"count_if(pred_raw < {MIN_RATING}D) AS n_below",
        f"count_if(pred_raw > {MAX_RATING}D) AS n_above",
        f"{rmse_sql('pred_raw')} AS rmse_raw",
        f"{rmse_sql('pred')} AS rmse_clamped",
    )
