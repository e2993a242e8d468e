"""Adjust predictions using repeat ratings, for models trained on deduplicated user-movie pairs.

Deduplication prevents a large number of duplicates from biasing the whole model. For the repeated pair
itself, however, those ratings predict the next rating better than any model does.
"""

from pyspark.sql import DataFrame

from halfstar.functions.literals import sql_number
from halfstar.functions.ratings import clamp
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.settings import LAMBDA
from halfstar.sources.schemas import PAIR_KEYS


def repeated_pairs(pairs: DataFrame) -> MeasuredTable:
    """Return the user-movie pairs rated more than once, given each pair's ``n_ratings`` and mean ``rating``."""
    repeated_df = pairs.where("n_ratings > 1").selectExpr(
        *PAIR_KEYS, "n_ratings - 1 AS _n_repeats", "rating AS _repeated"
    )
    return measure(repeated_df, weight="_n_repeats")


def blend_with_repeat_ratings(
    predictions: DataFrame,
    repeats: MeasuredTable,
    lam: float = LAMBDA,
    hot_among: DataFrame | None = None,
) -> DataFrame:
    """Blend ``pred`` with the pair's mean rating, whose weight increases with the number of repeats."""
    adjustment_sql = f"coalesce((_repeated - pred) * _n_repeats / (_n_repeats + {sql_number(lam)}), 0D)"
    joined_df = lookup(predictions, repeats, PAIR_KEYS, hot_among=hot_among)
    return joined_df.withColumn("pred", clamp(f"pred + {adjustment_sql}")).drop(
        "_n_repeats", "_repeated"
    )
