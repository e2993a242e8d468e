"""Predicates that classify events from the live feed. None of them evaluates to null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from halfstar.functions.ratings import on_scale
from halfstar.settings import LATE_AFTER_SECONDS


def is_valid_rate() -> Column:
    """Return whether the event is an in-range rating from a signed-in user."""
    return expr("event_kind <=> 'rate' AND user_id IS NOT NULL") & on_scale()


def is_retraction() -> Column:
    """Return whether the event is a rating retraction from a signed-in user."""
    return expr("event_kind <=> 'retract' AND user_id IS NOT NULL")


def is_late(threshold_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Return whether the event was received more than ``threshold_seconds`` after its event time."""
    return expr(f"unix_micros(received_at) > (ts + {threshold_seconds}) * 1000000")
