"""Real-time rating activity: trending movies and user sessions. Late events are routed to ``late_events``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, unix_date
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import epoch_date
from halfstar.functions.events import is_late, is_valid_rate
from halfstar.functions.literals import named
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import top_k
from halfstar.operators.sessions import sessionize
from halfstar.operators.summaries import combine_summaries
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.output import OutputFolder, append
from halfstar.sources.replay import REPLAY_BATCHES, replay_rating_events
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.streaming.batches import Tables, publish_batches, with_deduplication

SESSION_GAP_SECONDS = 1800


def start_trending(
    events: DataFrame,
    output: OutputFolder,
    k: int = 10,
    window_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``k`` most-rated movies per sliding window of ``window_days`` UTC days in ``trending``.

    Events are aggregated once into daily counts, and only the windows affected by a batch are re-ranked. Counts never
    decrease, so a window's new ranking always fully replaces the previous one.
    """

    def process_batch(batch: DataFrame) -> Tables:
        ratings = batch.where(is_valid_rate() & ~is_late())
        by_day = ratings.groupBy(unix_date(epoch_date()).alias("day"), "movie_id")
        new_counts = measure(
            by_day.agg(*named(n="count(1)", total="sum(rating)")),
            first_start=f"coalesce(min(day), 0) - {window_days - 1}",
            last_start="coalesce(max(day), 0)",
        )
        first_start = new_counts.totals["first_start"]
        last_start = new_counts.totals["last_start"]
        counts = new_counts.df
        if output.parts("daily_counts"):
            counts = counts.unionByName(
                output.read_between(
                    "daily_counts", "day", first_start, last_start + window_days - 1
                )
            )
        window_stats = (
            counts.selectExpr(
                "*", f"explode(sequence(day - {window_days - 1}, day)) AS first_day"
            )
            .where(f"first_day BETWEEN {first_start} AND {last_start}")
            .groupBy(date_from_unix_date("first_day").alias("window_start"), "movie_id")
            .agg(*named(n="sum(n)", mean_rating="sum(total) / sum(n)"))
        )
        return {
            "daily_counts": append(new_counts.df, clock="day"),
            "trending": _trending_table(output).upsert(
                top_k(window_stats, ["window_start"], "n DESC, movie_id", k)
            ),
            "late_events": append(batch.where(is_late())),
        }

    return publish_batches(
        events, output, with_deduplication(output, process_batch), interval
    )


def _trending_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "trending", ["window_start"])


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Return the ten most-rated movies per sliding seven-day window, including windows that are still open."""
    output_folder = OutputFolder(spark, output)
    start_trending(
        replay_rating_events(data_dir, output_folder, n_batches), output_folder
    ).awaitTermination()
    return (
        _trending_table(output_folder)
        .read()
        .select("window_start", "place", "movie_id", "n", "mean_rating")
    )


def start_sessions(
    events: DataFrame,
    output: OutputFolder,
    gap: int = SESSION_GAP_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's sessions, including open ones, in ``sessions``. Read them with ``read_sessions``.

    Each batch reopens the stored sessions that its ratings could extend or merge, and recomputes them from the
    ``rates`` table. A session that is merged into another, or now starts earlier, leaves a tombstone with ``n = 0``.
    """
    sessions = _sessions_table(output)

    def process_batch(batch: DataFrame) -> Tables:
        new_ratings = batch.where(is_valid_rate() & ~is_late()).selectExpr(
            *RATINGS_SCHEMA.names
        )
        updates = (
            recompute_sessions(new_ratings)
            if sessions.exists()
            else sessionize(new_ratings, gap)
        )
        late_events = batch.where(is_late())
        return {
            "rates": append(new_ratings, clock="ts"),
            "sessions": sessions.upsert(updates),
            "late_events": append(late_events),
        }

    def recompute_sessions(new_ratings: DataFrame) -> DataFrame:
        users = measure(
            new_ratings.groupBy("user_id").agg(*named(since="min(ts)")),
            since="coalesce(min(since), 0)",
        )
        recent_sessions = sessions.read(
            only=users, lasting=f"end_ts >= {users.totals['since'] - gap}"
        ).where("n > 0")
        reopened = checkpoint(
            lookup(recent_sessions, users, "user_id", how="inner").where(
                f"end_ts >= since - {gap}"
            )
        )
        start_times = users.df.unionByName(
            reopened.selectExpr("user_id", "start_ts AS since")
        )
        cutoffs = measure(
            start_times.groupBy("user_id").agg(*named(since="min(since)")),
            since="coalesce(min(since), 0)",
        )
        history = lookup(
            output.read_between("rates", "ts", cutoffs.totals["since"]),
            cutoffs,
            "user_id",
            how="inner",
        )
        recomputed = sessionize(
            new_ratings.unionByName(history.where("ts >= since").drop("since")), gap
        )
        tombstones = reopened.selectExpr(*sessions.keys, "end_ts", "0L AS n")
        return combine_summaries([recomputed, tombstones], sessions.keys)

    return publish_batches(
        events, output, with_deduplication(output, process_batch), interval
    )


def _sessions_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "sessions", ["user_id", "start_ts"])


def read_sessions(output: OutputFolder) -> DataFrame:
    """Read the sessions as of the last committed batch, excluding tombstones."""
    return _sessions_table(output).read().where("n > 0")


def stream_rating_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Sessionize streamed ratings per user, to show how many arrive in bursts and how they score."""
    output_folder = OutputFolder(spark, output)
    start_sessions(
        replay_rating_events(data_dir, output_folder, n_batches), output_folder
    ).awaitTermination()
    return read_sessions(output_folder)
