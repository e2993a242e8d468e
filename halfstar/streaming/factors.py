"""Incrementally update the factor model between full refits."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.events import is_valid_rate
from halfstar.functions.literals import named, sql_number
from halfstar.models.factors import (
    FIT_TOLERANCE,
    FactorModel,
    fold_in_ratings,
    factor_table,
)
from halfstar.operators.lookup import key_counts
from halfstar.runtime.measured import measure
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import SEED
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import (
    REPLAY_BATCHES,
    replay_rating_events,
    open_replay_output,
)
from halfstar.sources.tables import read_valid_ratings
from halfstar.streaming.batches import Tables, publish_batches, with_deduplication


def start_factor_updates(
    events: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Fold each batch's valid ratings into the factor model saved in ``output``.

    Re-solves the batch's user factors with the movie factors fixed, then its movie factors given the updated users.
    New users and movies start with no prior state, and historical ratings are not re-read. Retractions are not
    applied until the next full refit.
    """
    model = FactorModel.load(output)

    def process_batch(ratings: DataFrame) -> Tables:
        user_table = factor_table(output, "user")
        movie_table = factor_table(output, "movie")
        existing_users, existing_movies = run_concurrently(
            output.spark,
            lambda: user_table.read(only=key_counts(ratings, ["user_id"])),
            lambda: measure(movie_table.read(only=key_counts(ratings, ["movie_id"]))),
        )
        pairs = ratings.groupBy("user_id", "movie_id").agg(
            *named(centred=f"avg(rating) - {sql_number(model.mu)}")
        )
        users, movies = fold_in_ratings(
            model.settings,
            pairs,
            existing_users,
            existing_movies,
            user_table.n_buckets(),
        )
        return {
            "user_factors": user_table.upsert(users, is_dealt=True),
            "movie_factors": movie_table.upsert(movies),
        }

    return publish_batches(
        events.where(is_valid_rate()),
        output,
        with_deduplication(output, process_batch),
        interval,
    )


def load_updated_model(output: OutputFolder) -> FactorModel:
    """Load the saved model with all published updates applied, ready for prediction."""
    users, movies = (
        measure(factor_table(output, entity).read(), weight="n")
        for entity in ("user", "movie")
    )
    return replace(FactorModel.load(output), users=users, movies=movies)


@frees_scratch
def stream_factor_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
    tolerance: float = FIT_TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Fit the model once on historical ratings, update it from the feed, and return the latest user and movie factors.

    The result has one row per ``entity`` and ``entity_id``, with its rating count ``n``, ``bias`` and factors.
    """
    output_folder = open_replay_output(
        spark, data_dir, output, "ratings", tolerance=tolerance, seed=seed
    )
    if not output_folder.step("factors"):
        FactorModel.fit(
            read_valid_ratings(spark, data_dir), tolerance=tolerance, seed=seed
        ).save(output_folder)
    start_factor_updates(
        replay_rating_events(data_dir, output_folder, batches), output_folder
    ).awaitTermination()
    factor_columns = [
        f"factors[{i}] AS factor_{i + 1}"
        for i in range(FactorModel.load(output_folder).settings.rank)
    ]

    def read_latest_factors(entity: str) -> DataFrame:
        key_columns = (f"'{entity}' AS entity", f"{entity}_id AS entity_id")
        return (
            factor_table(output_folder, entity)
            .read()
            .selectExpr(*key_columns, "n", "bias", *factor_columns)
        )

    return read_latest_factors("user").unionByName(read_latest_factors("movie"))
