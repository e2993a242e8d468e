"""Streaming ingestion of rating files and feed events."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.functions.events import is_late, is_valid_rate
from halfstar.functions.literals import literal_table
from halfstar.functions.movies import release_year
from halfstar.operators.enrich import with_age_features
from halfstar.operators.lookup import lookup
from halfstar.operators.totals import merge_aggregates
from halfstar.runtime.measured import measure
from halfstar.sources.output import OutputFolder, append
from halfstar.sources.replay import (
    REPLAY_BATCHES,
    replay_rating_events,
    open_replay_output,
    restore_text_files,
)
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import read_table
from halfstar.sources.text import RATING_FILES, parse_ratings, read_lines
from halfstar.streaming.batches import Tables, publish_batches, with_deduplication


def start_file_loader(
    lines: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Parse a ``read_lines`` stream into ``ratings``, send rejected lines to ``quarantine``, and update ``movie_stats``."""

    def process_batch(batch: DataFrame) -> Tables:
        ratings, rejected = parse_ratings(batch)
        increments = ratings.selectExpr(
            "movie_id", "1L AS n", "rating AS total", "ts AS last_ts"
        )
        totals = merge_aggregates(
            output,
            "movie_stats",
            increments,
            ["movie_id"],
            n="sum",
            total="sum",
            last_ts="max",
        )
        return {
            "ratings": append(ratings),
            "quarantine": append(rejected),
            "movie_stats": totals.selectExpr("*", "total / n AS mean_rating"),
        }

    return publish_batches(lines, output, process_batch, interval)


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Ingest each archived rating file once, in micro-batches, and return per-movie count, mean and latest timestamp."""
    output_folder = OutputFolder(spark, output)
    input_path = (
        f"{restore_text_files(data_dir, output_folder, RATING_FILES)}/{RATING_FILES}"
    )
    files_per_batch = math.ceil(
        len(read_lines(spark, input_path).inputFiles()) / batches
    )
    if not files_per_batch:
        return literal_table(
            spark, [], "movie_id bigint, n bigint, mean_rating double, last_ts bigint"
        )
    start_file_loader(
        read_lines(spark, input_path, files_per_batch=files_per_batch), output_folder
    ).awaitTermination()
    return output_folder.read("movie_stats").select(
        "movie_id", "n", "mean_rating", "last_ts"
    )


def start_feed_ingest(
    events: DataFrame,
    movies: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Append valid ratings, enriched with movie and age features, to ``rates``, and the rest to ``other_events``."""
    movie_lookup = measure(
        movies.select("movie_id", "genres", release_year().alias("release_year"))
    )

    def process_batch(batch: DataFrame) -> Tables:
        ratings = with_age_features(
            lookup(batch.where(is_valid_rate()), movie_lookup, "movie_id")
        ).withColumn("is_late", is_late())
        columns = (
            "event_id",
            *RATINGS_SCHEMA.names,
            "genres",
            "rating_date",
            "years_to_rating",
            "is_late",
        )
        return {
            "rates": append(ratings.selectExpr(*columns)),
            "other_events": append(batch.where(~is_valid_rate())),
        }

    return publish_batches(
        events, output, with_deduplication(output, process_batch), interval
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Validate and deduplicate the feed, add movie and age features, and write each rating exactly once."""
    output_folder = open_replay_output(spark, data_dir, output, "movies")
    movies = read_table(spark, data_dir, "movies")
    start_feed_ingest(
        replay_rating_events(data_dir, output_folder, batches), movies, output_folder
    ).awaitTermination()
    return output_folder.read("rates")
