"""Incrementally update movie and user biases between full refits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.events import is_valid_rate
from halfstar.functions.literals import named, sql_number
from halfstar.models.bias import MOVIE_EFFECT, BiasModel
from halfstar.operators.changes import PAIR_COLUMNS, compute_rating_changes
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.totals import merge_aggregates, with_mean_and_bias
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import checkpoint
from halfstar.settings import LAMBDA
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import (
    REPLAY_BATCHES,
    replay_rating_events,
    open_replay_output,
)
from halfstar.sources.schemas import PAIR_KEYS
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.batches import Tables, publish_batches, with_deduplication


def start_movie_effects(
    events: DataFrame,
    output: OutputFolder,
    lam: float = LAMBDA,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``movie_effects`` over the current ratings by applying the deltas of each batch's changes to ``pairs``.

    The latest event per (user, movie) pair wins, so out-of-order and duplicate events do not affect the result.
    """
    pairs_table = KeyedTable(output, "pairs", PAIR_KEYS)

    def process_batch(batch: DataFrame) -> Tables:
        changes = checkpoint(compute_rating_changes(batch, pairs_table))
        deltas = changes.selectExpr(
            "movie_id",
            "bigint(rating IS NOT NULL) - bigint(old_rating IS NOT NULL) AS n",
            "coalesce(rating, 0D) - coalesce(old_rating, 0D) AS total",
        )
        totals = merge_aggregates(
            output, "movie_effects", deltas, ["movie_id"], n="sum", total="sum"
        )
        return {
            "pairs": pairs_table.upsert(changes.selectExpr(*PAIR_COLUMNS)),
            "movie_effects": with_mean_and_bias(totals.where("n > 0"), lam),
        }

    return publish_batches(events, output, process_batch, interval)


def stream_movie_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
    lam: float = LAMBDA,
) -> DataFrame:
    """Update each movie's regularised bias as ratings are added, updated and retracted."""
    output_folder = open_replay_output(spark, data_dir, output, lam=lam)
    start_movie_effects(
        replay_rating_events(data_dir, output_folder, batches), output_folder, lam
    ).awaitTermination()
    return output_folder.read("movie_effects").select(
        "movie_id", "n", "mean_rating", "bias"
    )


def start_user_effects(
    events: DataFrame,
    history: DataFrame,
    output: OutputFolder,
    lam: float = LAMBDA,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each active user's bias into ``user_effects``, computed over their historical and streamed ratings.

    The global mean, movie biases and per-user historical residuals are persisted on the first run and stay frozen.
    """
    model = BiasModel.load_or_fit(
        output, lambda: BiasModel.fit(history, MOVIE_EFFECT, lam)
    )
    history_table = KeyedTable(output, "user_history", ["user_id"])
    effects_table = _user_effects_table(output)

    def aggregate_user_residuals(ratings: DataFrame, suffix: str) -> DataFrame:
        agg_exprs = {
            f"n_{suffix}": "count(1)",
            f"sum_{suffix}": "sum(rating - pred_raw)",
        }
        return (
            model.predict(ratings, fallback=True)
            .groupBy("user_id")
            .agg(*named(**agg_exprs))
        )

    if not output.step("history"):
        output.publish(
            "history",
            user_history=history_table.replace(
                aggregate_user_residuals(history, "history"), about_rows=model.n
            ),
        )

    def process_batch(ratings: DataFrame) -> Tables:
        batch_residuals = measure(aggregate_user_residuals(ratings, "feed"))
        feed_residuals = (
            batch_residuals.df.unionByName(
                effects_table.read(only=batch_residuals).select(
                    *batch_residuals.df.columns
                )
            )
            if effects_table.exists()
            else batch_residuals.df
        )
        biases = (
            feed_residuals.groupBy("user_id")
            .agg(*named(n_feed="sum(n_feed)", sum_feed="sum(sum_feed)"))
            .join(history_table.read(only=batch_residuals), "user_id", "left")
            .fillna(0, ["n_history", "sum_history"])
            .selectExpr(
                "user_id",
                "n_history",
                "n_feed",
                "sum_feed",
                f"(sum_history + sum_feed) / (n_history + n_feed + {sql_number(model.lam)}) AS bias",
            )
        )
        return {"user_effects": effects_table.upsert(biases)}

    return publish_batches(
        events.where(is_valid_rate()),
        output,
        with_deduplication(output, process_batch),
        interval,
    )


def _user_effects_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "user_effects", ["user_id"])


def stream_user_effects(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
    lam: float = LAMBDA,
) -> DataFrame:
    """Update new and existing users' biases from streamed ratings, keeping the global mean and movie biases frozen."""
    output_folder = open_replay_output(spark, data_dir, output, "ratings", lam=lam)
    history = read_valid_ratings(spark, data_dir)
    start_user_effects(
        replay_rating_events(data_dir, output_folder, batches),
        history,
        output_folder,
        lam,
    ).awaitTermination()
    return _user_effects_table(output_folder).read().drop("sum_feed")
