"""Reduce historical ratings and feed events to the current rating for each user and movie.

Each pair has one row, ``(user_id, movie_id, rating, ts, event_id)``. The highest ``ts`` wins, then the highest
``event_id``; nulls sort lowest in both, so feed events win ties with history. A retracted pair keeps a tombstone
row with a null rating, so that an older, late-arriving event cannot restore it.
"""

from pyspark.sql import DataFrame

from halfstar.functions.events import is_retraction, is_valid_rate
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.ranking import top_k
from halfstar.runtime.measured import measure
from halfstar.sources.schemas import PAIR_KEYS

PAIR_COLUMNS = (*PAIR_KEYS, "rating", "ts", "event_id")


def get_latest_ratings(valid_ratings: DataFrame) -> DataFrame:
    """Return the latest historical rating for each pair, breaking timestamp ties by highest rating."""
    latest = top_k(valid_ratings, PAIR_KEYS, "ts DESC NULLS LAST, rating DESC", 1)
    return latest.selectExpr(*PAIR_KEYS, "rating", "ts", "bigint(NULL) AS event_id")


def compute_rating_changes(events: DataFrame, current_ratings: KeyedTable) -> DataFrame:
    """Return the rows to upsert into ``current_ratings`` for a batch of events, each with its ``old_rating``.

    Events that are no newer than the stored row are ignored, so redeliveries and replays are idempotent.
    """
    valid = events.where(is_valid_rate() | is_retraction())
    candidates = valid.selectExpr(
        *PAIR_KEYS, "if(event_kind = 'rate', rating, NULL) AS rating", "ts", "event_id"
    )
    latest = top_k(candidates, PAIR_KEYS, "ts DESC, event_id DESC", 1).drop("place")
    if not current_ratings.exists():
        return latest.selectExpr("*", "double(NULL) AS old_rating")
    updates = measure(latest)
    existing = current_ratings.read(only=updates).selectExpr(
        *PAIR_KEYS, "rating AS old_rating", "struct(ts, event_id) AS old_clock"
    )
    joined = updates.df.join(existing, list(PAIR_KEYS), "left")
    return joined.where("old_clock IS NULL OR struct(ts, event_id) > old_clock").drop(
        "old_clock"
    )
