"""A forward as-of join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import measure


def with_next_event(
    df: DataFrame, events: DataFrame, keys: Sequence[str], within: int
) -> DataFrame:
    """Add ``next_event``: the earliest event with matching keys from 0 to ``within`` seconds after the row's ``ts``.

    The value is a struct of the event's ``ts`` and its other non-key columns, which break ties in order, or null
    if there is no match. Null keys never match. Both sides are first aggregated to one row per key and second, then
    bucketed into periods of ``within`` seconds, so a window spans at most two periods regardless of key skew.
    """
    payload_sql = ", ".join(
        column for column in events.columns if column not in (*keys, "ts")
    )
    queries_df = df.selectExpr(*keys, "ts")
    event_structs_df = events.selectExpr(
        *keys, "ts", f"struct(ts, {payload_sql}) AS event"
    )
    per_second_df = (
        queries_df.unionByName(event_structs_df, allowMissingColumns=True)
        .dropna(subset=list(keys))
        .groupBy(*keys, "ts")
        .agg(*named(is_asked="bool_or(event IS NULL)", event="min(event)"))
        .selectExpr("*", f"floor(ts / {within}) AS own_period")
    )
    # Replicate each event into the previous period, since it can also match rows there.
    timeline_df = per_second_df.selectExpr(
        "*",
        "explode(sequence(own_period - int(event IS NOT NULL), own_period)) AS period",
    )
    window_sql = f"PARTITION BY {', '.join(keys)}, period ORDER BY ts DESC ROWS UNBOUNDED PRECEDING"
    backfilled_df = timeline_df.selectExpr(
        "*", f"last(event) IGNORE NULLS OVER ({window_sql}) AS next_event"
    )
    matched_df = backfilled_df.where(
        f"is_asked AND period = own_period AND next_event.ts - ts <= {within}"
    )
    return lookup(
        df, measure(matched_df.selectExpr(*keys, "ts", "next_event")), [*keys, "ts"]
    )
