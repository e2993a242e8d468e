"""Incremental update jobs for the stored tables and the saved model. Every job can be resumed after interruption.

If the output folder was built from different inputs, a job either updates it or raises ``StaleOutputError``.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, lit, trunc, when

from halfstar.errors import StaleOutputError
from halfstar.functions.dates import epoch_date
from halfstar.functions.events import is_retraction, is_valid_rate
from halfstar.functions.literals import named
from halfstar.functions.movies import release_year
from halfstar.functions.ratings import on_scale
from halfstar.models.bias import BiasModel
from halfstar.operators.changes import (
    PAIR_COLUMNS,
    compute_rating_changes,
    get_latest_ratings,
)
from halfstar.operators.enrich import (
    ENRICHED_COLUMNS,
    enrich,
    movie_features,
    with_age_features,
)
from halfstar.operators.keyed import KeyedTable
from halfstar.operators.lookup import lookup
from halfstar.operators.summaries import count_by, combine_summaries
from halfstar.operators.totals import merge_aggregates, with_mean_and_bias
from halfstar.runtime.measured import measure
from halfstar.runtime.parallel import map_concurrently
from halfstar.runtime.scratch import checkpoint, frees_scratch, spill
from halfstar.settings import LAMBDA
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import REPLAY_BATCHES
from halfstar.sources.schemas import MOVIES_SCHEMA, PAIR_KEYS, RATINGS_SCHEMA
from halfstar.sources.tables import fingerprint_tables, read_table, read_valid_ratings
from halfstar.sources.text import deduplicate_movies, parse_movies

# Salt each movie's enriched ratings across this many keys, so that a hot movie is spread over many buckets.
SHARDS_PER_MOVIE = 1 << 16
_MOVIE_TOTALS = {
    "num_ratings_movie": "sum",
    "n_valid": "sum",
    "total": "sum",
    "last_ts": "max",
}


def merge_events(folder: OutputFolder, events: DataFrame, step: str) -> None:
    """Merge a batch of events into ``current_ratings`` as a single idempotent step.

    Only changed (user, movie) pairs are written. Insert, update and delete counts are recorded in the step's
    notes, and invalid events go to ``quarantine``.
    """
    current_ratings = KeyedTable(folder, "current_ratings", PAIR_KEYS)
    changes = measure(
        compute_rating_changes(events, current_ratings),
        inserted="count_if(old_rating IS NULL AND rating IS NOT NULL)",
        updated="count_if(old_rating IS NOT NULL AND rating IS NOT NULL)",
        deleted="count_if(old_rating IS NOT NULL AND rating IS NULL)",
    )
    invalid_events = events.where(~(is_valid_rate() | is_retraction())).distinct()
    folder.publish(
        step,
        notes=changes.totals,
        current_ratings=current_ratings.upsert(changes.df.select(*PAIR_COLUMNS)),
        quarantine=KeyedTable(folder, "quarantine", ["event_id"]).upsert(
            invalid_events
        ),
    )


def merge_rating_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Apply the feed's inserts, updates and retractions to the current rating of each (user, movie) pair.

    Historical ratings are loaded once. The feed is then merged in ``batches`` equal windows of arrival time, and
    is reprocessed whenever it changes.
    """
    folder = OutputFolder(spark, output)
    current_ratings = KeyedTable(folder, "current_ratings", PAIR_KEYS)
    if not folder.is_done(
        "history", inputs := fingerprint_tables(spark, data_dir, "ratings")
    ):
        history = get_latest_ratings(read_valid_ratings(spark, data_dir))
        n_ratings = read_table(spark, data_dir, "ratings").count()
        folder.publish(
            "history",
            inputs=inputs,
            current_ratings=current_ratings.replace(history, about_rows=n_ratings),
        )

    events = read_table(spark, data_dir, "rating_events")
    (feed_fingerprint,) = fingerprint_tables(spark, data_dir, "rating_events").values()
    min_ts, max_ts = events.selectExpr(
        "min(unix_micros(received_at))", "max(unix_micros(received_at))"
    ).collect()[0]
    if min_ts is not None:
        interval = math.ceil((max_ts + 1 - min_ts) / batches)
        for start in range(min_ts, max_ts + 1, interval):
            if not folder.step(
                step := f"feed-{feed_fingerprint}-{start}-{start + interval}"
            ):
                in_batch = f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({start + interval})"
                merge_events(folder, events.where(in_batch), step)

    origin_expr = "if(event_id IS NULL, 'history', 'feed') AS origin"
    return (
        current_ratings.read()
        .where("rating IS NOT NULL")
        .selectExpr(*RATINGS_SCHEMA.names, origin_expr)
    )


def catalog_tables(folder: OutputFolder) -> tuple[KeyedTable, KeyedTable]:
    """Return the keyed tables for the movie ``catalog`` and the ``enriched`` ratings."""
    return KeyedTable(folder, "catalog", ["movie_id"]), KeyedTable(
        folder, "enriched", ["movie_id", "shard"]
    )


def merge_movie_lines(
    folder: OutputFolder, lines: DataFrame, step: str, inputs: dict | None = None
) -> None:
    """Upsert ``(line_no, line)`` rows into the stored ``catalog`` and rewrite the ``enriched`` rows of changed movies.

    Also publishes the ``merge_report`` and a ``quarantine`` of lines without a valid id. The merge is idempotent:
    repeating it reports every movie as unchanged and writes no catalog or rating rows.
    """
    catalog, enriched = catalog_tables(folder)
    parsed = parse_movies(lines)
    existing = catalog.read().selectExpr("movie_id", "struct(title, genres) AS stored")
    incoming = deduplicate_movies(parsed, "line_no").selectExpr(
        "movie_id", "struct(title, genres) AS delivered"
    )
    status_expr = """CASE WHEN stored IS NULL THEN 'inserted' WHEN delivered IS NULL THEN 'kept'
                     WHEN stored <=> delivered THEN 'unchanged' ELSE 'updated' END"""
    merged = measure(
        existing.join(incoming, "movie_id", "full")
        .selectExpr(
            "movie_id",
            "coalesce(delivered, stored) AS entry",
            f"{status_expr} AS status",
        )
        .selectExpr("movie_id", "entry.*", "status")
        .withColumn("release_year", release_year())
    )
    changed = merged.where("status IN ('inserted', 'updated')")
    update_cols = ["title", "genres", "release_year"]
    affected = with_age_features(
        lookup(
            enriched.read().drop(*update_cols),
            changed,
            "movie_id",
            update_cols,
            "inner",
        )
    )
    report = merged.df.join(count_by(affected, "movie_id"), "movie_id", "left")
    folder.publish(
        step,
        inputs=inputs,
        catalog=catalog.upsert(changed.df.select(*MOVIES_SCHEMA.names)),
        enriched=enriched.upsert(affected.select(*ENRICHED_COLUMNS, "shard")),
        quarantine=parsed.where("movie_id IS NULL").select(*lines.columns),
        merge_report=report.selectExpr(
            *MOVIES_SCHEMA.names, "status", "coalesce(n, 0) AS n_ratings_affected"
        ),
    )


def merge_movie_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None, edition: str = "1"
) -> DataFrame:
    """Upsert a newer movie file into the catalog, refresh the affected enriched ratings, and report per-movie status.

    Each ``edition`` of the file is applied once per output folder; a changed file requires a new edition.
    """
    folder = OutputFolder(spark, output)
    if not folder.is_done(
        "start", inputs := fingerprint_tables(spark, data_dir, "ratings", "movies")
    ):
        ratings = read_table(spark, data_dir, "ratings")
        movies = read_table(spark, data_dir, "movies")
        shard_expr = f"int(pmod(bigint(hash(user_id)) + spark_partition_id(), {SHARDS_PER_MOVIE})) AS shard"
        (catalog, enriched), sharded_df = catalog_tables(folder), enrich(
            ratings, movies
        ).selectExpr("*", shard_expr)
        folder.publish(
            "start",
            inputs=inputs,
            catalog=catalog.replace(movies),
            enriched=enriched.replace(sharded_df, about_rows=ratings.count()),
        )
    if not folder.is_done(
        step := f"edition-{edition}",
        inputs := fingerprint_tables(spark, data_dir, "movie_lines"),
    ):
        merge_movie_lines(
            folder, read_table(spark, data_dir, "movie_lines"), step, inputs
        )
    return folder.load([folder.step(step).parts["merge_report"]]).df


def add_movie_ratings(
    folder: OutputFolder, ratings: DataFrame, period: str, lam: float = LAMBDA
) -> None:
    """Aggregate a period's ratings into ``movie_stats``, replacing any previous totals for the same period."""
    increments = ratings.withColumn("valid", on_scale()).selectExpr(
        "movie_id",
        "1L AS num_ratings_movie",
        "bigint(valid) AS n_valid",
        "if(valid, rating, 0D) AS total",
        "ts AS last_ts",
    )
    agg_df = increments.groupBy("movie_id").agg(
        *named(**{name: f"{fn}({name})" for name, fn in _MOVIE_TOTALS.items()})
    )
    period_totals = measure(agg_df, n_ratings="coalesce(sum(num_ratings_movie), 0)")
    delta = period_totals.df
    if prev_step := folder.step(period):
        negated = (
            f"-{name} AS {name}" if fn == "sum" else name
            for name, fn in _MOVIE_TOTALS.items()
        )
        delta = delta.unionByName(
            folder.load([prev_step.parts["period_totals"]]).df.selectExpr(
                "movie_id", *negated
            )
        )
    totals = merge_aggregates(
        folder, "movie_stats", delta, ["movie_id"], **_MOVIE_TOTALS
    )
    stats = with_mean_and_bias(totals, lam, "n_valid")
    folder.publish(
        period,
        inputs={**period_totals.totals, "lam": lam},
        period_totals=period_totals.df,
        movie_stats=stats,
    )


@frees_scratch
def refresh_movie_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = "2023-01-01",
    lam: float = LAMBDA,
) -> DataFrame:
    """Incrementally update each movie's popularity, mean rating and bias as ratings are appended.

    The initial load covers ratings before the UTC date ``since``. Each later calendar quarter is then merged using
    only that quarter's rows. Subsequent runs count rows per period and reprocess only the periods that have grown.
    """
    folder = OutputFolder(spark, output)
    ratings = read_table(spark, data_dir, "ratings")
    is_incremental = col("ts") >= int(
        datetime.fromisoformat(since).replace(tzinfo=UTC).timestamp()
    )
    quarter = concat(lit("quarter-"), trunc(epoch_date(), "quarter").cast("string"))
    with_period = ratings.withColumn(
        "period", when(is_incremental, quarter).otherwise("start")
    )
    row_counts = {"start": 0} | dict(sorted(count_by(with_period, "period").collect()))
    if stale_periods := [
        name
        for name, step in folder.steps.items()
        if step.inputs["n_ratings"] > row_counts.get(name, 0)
    ]:
        raise StaleOutputError(
            f"{folder.path} has counted ratings that are now gone from {', '.join(stale_periods)}"
        )

    pending = [
        name
        for name, n in row_counts.items()
        if not folder.is_done(name, {"n_ratings": n, "lam": lam}, may_redo=True)
    ]
    if "start" in pending:
        add_movie_ratings(
            folder, ratings.where(isnull("ts") | ~is_incremental), pending.pop(0), lam
        )
    if pending:
        staged = spill(
            with_period.where(is_incremental & col("period").isin(pending)),
            partition_by="period",
        )
        for period in pending:
            add_movie_ratings(
                folder, staged.where(col("period") == period), period, lam
            )
    stats = folder.read("movie_stats")
    return stats.select(
        "movie_id", "num_ratings_movie", "n_valid", "mean_rating", "bias", "last_ts"
    )


def compare_models(old: BiasModel, new: BiasModel) -> DataFrame:
    """Return each key's ``n`` and ``bias`` in both models, with 0 and null respectively where a model lacks the key."""
    keys = ["effect", "effect_key"]
    bias_dfs = [
        model.listing().toDF(*keys, f"n_{label}", f"bias_{label}")
        for label, model in (("old", old), ("new", new))
    ]
    return combine_summaries(bias_dfs, keys).fillna(0, ["n_old", "n_new"])


def refresh_bias_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    version: str = "with-feed",
    lam: float = LAMBDA,
) -> DataFrame:
    """Refit the model on history plus feed, publish it as a new ``version``, and compare the old and new biases.

    The history-only model is saved first and remains current until the new one is fully written.
    A feed with additional events requires a new ``version``.
    """
    folder = OutputFolder(spark, output)

    def fit_version(name: str) -> BiasModel:
        ratings = read_table(spark, data_dir, "ratings")
        if name == version:
            feed = read_table(spark, data_dir, "rating_events").where(is_valid_rate())
            feed_ratings = (
                feed.select("event_id", *RATINGS_SCHEMA.names)
                .distinct()
                .drop("event_id")
            )
            ratings = ratings.unionByName(checkpoint(feed_ratings))
        movies = movie_features(ratings, read_table(spark, data_dir, "movies"))
        valid_ratings = enrich(ratings, movies).where(on_scale())
        return BiasModel.fit(
            valid_ratings.drop("genres", "num_ratings_movie"), lam=lam, movies=movies
        )

    inputs = {
        "history": {
            **fingerprint_tables(spark, data_dir, "ratings", "movies"),
            "lam": lam,
        }
    }
    inputs[version] = inputs["history"] | fingerprint_tables(
        spark, data_dir, "rating_events"
    )
    missing_versions = [
        name for name in inputs if not folder.is_done(name, inputs[name])
    ]
    for name, model in zip(
        missing_versions,
        map_concurrently(spark, fit_version, missing_versions),
        strict=True,
    ):
        model.save(folder, name, inputs[name])
    return compare_models(
        BiasModel.load(folder, "history"), BiasModel.load(folder, version)
    )
