"""Serve predictions, join requests to subsequent ratings, and monitor online prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.dates import SECONDS_PER_DAY, epoch_date
from halfstar.functions.events import is_late, is_valid_rate
from halfstar.functions.literals import named
from halfstar.functions.ratings import on_scale
from halfstar.models.bias import MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.models.metrics import meets_target_sql
from halfstar.operators.asof import with_next_event
from halfstar.operators.enrich import join_movie_features, movie_features
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.lookup import lookup
from halfstar.operators.totals import merge_aggregates
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.settings import LAMBDA
from halfstar.sources.output import OutputFolder, WriteSpec, append
from halfstar.sources.replay import (
    REPLAY_BATCHES,
    replay_rating_events,
    open_replay_output,
    replay_requests,
)
from halfstar.sources.schemas import PAIR_KEYS, SCORE_REQUESTS_SCHEMA
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.streaming.batches import Tables, publish_batches, with_deduplication


def predict_requests(
    requests: DataFrame, movies: MeasuredTable, model: BiasModel
) -> DataFrame:
    """Return a prediction per request with known-user and known-movie flags. Unseen keys contribute a bias of 0."""
    return model.predict(
        join_movie_features(requests, movies), fallback=True
    ).selectExpr(
        "request_id",
        "b_user IS NOT NULL AS known_user",
        "b_movie IS NOT NULL AS known_movie",
        "pred",
    )


def start_prediction_serving(
    requests: DataFrame,
    movies: MeasuredTable,
    model: BiasModel,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate requests by ``request_id`` and append the output of ``predict_requests`` to ``answers``."""

    def process_batch(batch: DataFrame) -> Tables:
        return {"answers": append(predict_requests(batch, movies, model))}

    deduplicate_and_process = with_deduplication(
        output, process_batch, "request_id", "ts", hour=3600
    )
    return publish_batches(requests, output, deduplicate_and_process, interval)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
    lam: float = LAMBDA,
) -> DataFrame:
    """Score the request stream with a saved model, fitted once on all valid historical ratings."""
    output_folder = open_replay_output(
        spark, data_dir, output, "ratings", "movies", lam=lam
    )
    history = read_table(spark, data_dir, "ratings")
    if not output_folder.step("features"):
        features = movie_features(history, read_table(spark, data_dir, "movies"))
        output_folder.publish(
            "features", movies=WriteSpec(features.df, weight=features.weight)
        )
    movies = output_folder.measured("movies")
    valid_ratings = join_movie_features(history.where(on_scale()), movies).drop(
        "genres", "num_ratings_movie"
    )
    model = BiasModel.load_or_fit(
        output_folder, lambda: BiasModel.fit(valid_ratings, lam=lam, movies=movies)
    )
    start_prediction_serving(
        replay_requests(data_dir, output_folder, batches), movies, model, output_folder
    ).awaitTermination()
    return output_folder.read("answers")


def start_error_monitor(
    events: DataFrame,
    model: BiasModel,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain error metrics per rating date in ``daily_errors``. Late events update the row for their event date."""

    def process_batch(ratings: DataFrame) -> Tables:
        sum_exprs = {
            "n": "1L",
            "n_new_user": "bigint(b_user IS NULL)",
            "error": "pred - rating",
            "squared_error": "pow(pred - rating, 2)",
        }
        errors = model.predict(ratings, fallback=True).select(
            epoch_date().alias("rating_date"), *named(**sum_exprs)
        )
        daily_totals = merge_aggregates(
            output,
            "daily_errors",
            errors,
            ["rating_date"],
            **dict.fromkeys(sum_exprs, "sum")
        )
        metrics = named(
            mean_error="error / n",
            rmse="sqrt(squared_error / n)",
            meets_target=meets_target_sql(),
        )
        return {"daily_errors": daily_totals.select("*", *metrics)}

    return publish_batches(
        events.where(is_valid_rate()),
        output,
        with_deduplication(output, process_batch),
        interval,
    )


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
    lam: float = LAMBDA,
) -> DataFrame:
    """Monitor the daily error of a frozen movie and user bias model on streamed ratings and compare it to the target."""
    output_folder = open_replay_output(spark, data_dir, output, "ratings", lam=lam)
    history = read_valid_ratings(spark, data_dir)
    model = BiasModel.load_or_fit(
        output_folder, lambda: BiasModel.fit(history, MOVIE_AND_USER_EFFECTS, lam)
    )
    start_error_monitor(
        replay_rating_events(data_dir, output_folder, batches), model, output_folder
    ).awaitTermination()
    return output_folder.read("daily_errors").drop("error", "squared_error")


def start_outcome_matching(
    requests: DataFrame,
    events: DataFrame,
    output: OutputFolder,
    within: int = SECONDS_PER_DAY,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert into ``outcomes`` the first on-time rating that follows each request by at most ``within`` seconds.

    Both streams are persisted, and each batch recomputes the as-of join only for the requests it can affect. A
    watermarked stream-stream join would instead pair every request with every rating for a hot (user, movie) key,
    and would not emit unmatched requests until both watermarks had advanced.
    """
    rating_columns = ("event_id", *PAIR_KEYS, "rating", "ts")
    ratings = events.where(is_valid_rate() & ~is_late()).selectExpr(*rating_columns)

    def process_batch(batch: DataFrame) -> Tables:
        new_rows = {
            "requests": batch.where("request_id IS NOT NULL").selectExpr(
                *SCORE_REQUESTS_SCHEMA.names
            ),
            "rates": batch.where("event_id IS NOT NULL").selectExpr(*rating_columns),
        }
        time_ranges = (
            batch.where("user_id IS NOT NULL")
            .groupBy(*PAIR_KEYS)
            .agg(*named(first="min(ts)", last="max(ts)"))
        )
        affected_keys = measure(
            time_ranges, first="coalesce(min(first), 0)", last="coalesce(max(last), 0)"
        )
        min_ts = affected_keys.totals["first"]
        max_ts = affected_keys.totals["last"]

        def union_with_stored(table_name: str, end_ts: int) -> DataFrame:
            if not output.parts(table_name):
                return new_rows[table_name]
            stored = output.read_between(table_name, "ts", min_ts - within, end_ts)
            return new_rows[table_name].unionByName(
                lookup(stored, affected_keys, PAIR_KEYS, how="semi")
            )

        affected_requests = union_with_stored("requests", max_ts).distinct()
        matched = with_next_event(
            affected_requests,
            union_with_stored("rates", max_ts + within),
            PAIR_KEYS,
            within,
        )
        outcomes = matched.selectExpr(
            "request_id",
            "next_event.event_id",
            "next_event.rating",
            "next_event.ts - ts AS wait_seconds",
        )
        appends = {
            table_name: append(df, clock="ts") for table_name, df in new_rows.items()
        }
        return {**appends, "outcomes": _get_outcomes_table(output).upsert(outcomes)}

    return publish_batches(
        requests.unionByName(ratings, allowMissingColumns=True),
        output,
        process_batch,
        interval,
    )


def _get_outcomes_table(output: OutputFolder) -> KeyedTable:
    return KeyedTable(output, "outcomes", ["request_id"])


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Join each request to the rating the user gave within a day, so that predictions can be evaluated."""
    output_folder = OutputFolder(spark, output)
    requests = replay_requests(data_dir, output_folder, batches)
    events = replay_rating_events(data_dir, output_folder, batches)
    start_outcome_matching(requests, events, output_folder).awaitTermination()
    return _get_outcomes_table(output_folder).read()
