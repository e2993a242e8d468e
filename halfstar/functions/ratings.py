"""Expressions for validating, clamping and rounding ratings."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr

from halfstar.functions.literals import sql_number
from halfstar.settings import MAX_RATING, MIN_RATING


def on_scale(rating: str = "rating") -> Column:
    """Return whether a rating is within the valid range. A null rating yields false, not null."""
    return expr(
        f"{rating} IS NOT NULL AND {rating} >= {MIN_RATING}D AND {rating} <= {MAX_RATING}D"
    )


def clamp(value: str, low: float = MIN_RATING, high: float = MAX_RATING) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    low_sql = sql_number(low)
    high_sql = sql_number(high)
    return expr(
        f"CASE WHEN {value} < {low_sql} THEN {low_sql} WHEN {value} > {high_sql} THEN {high_sql} ELSE {value} END"
    )


def round_to_half_star(value: str) -> Column:
    """Round to the nearest multiple of 0.5, with ties rounded up."""
    return expr(f"floor(2 * ({value}) + 0.5D) / 2D")


def round_metric(value: str, digits: int = 5) -> Column:
    """Round an error metric to reporting precision using half-even rounding."""
    return bround(value, digits)
