"""Group each user's ratings into sessions."""

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import measure


def sessionize(ratings: DataFrame, gap_seconds: int) -> DataFrame:
    """Return one row per user session, starting a new session after more than ``gap_seconds`` of inactivity.

    Ratings in the same ``gap_seconds``-long time slot always share a session. The window therefore runs over
    a user's non-empty slots, whose number per day is bounded, rather than over individual ratings.
    """
    slotted = ratings.selectExpr(
        "user_id", "movie_id", "rating", "ts", f"floor(ts / {gap_seconds}) AS slot"
    )
    user_window = "PARTITION BY user_id ORDER BY slot"
    slots = (
        slotted.groupBy("user_id", "slot")
        .agg(*named(n="count(1)", first_ts="min(ts)", last_ts="max(ts)"))
        .selectExpr(
            "*",
            f"if(first_ts - lag(last_ts) OVER ({user_window}) <= {gap_seconds}, NULL, first_ts) AS opens_at",
        )
        .selectExpr(
            "user_id",
            "slot",
            "n",
            f"max(opens_at) OVER ({user_window} ROWS UNBOUNDED PRECEDING) AS start_ts",
        )
    )
    return (
        lookup(slotted, measure(slots, weight="n"), ["user_id", "slot"], ["start_ts"])
        .groupBy("user_id", "start_ts")
        .agg(
            *named(
                end_ts="max(ts)",
                n="count(1)",
                n_movies="count(DISTINCT movie_id)",
                mean_rating="avg(rating)",
            )
        )
    )
