"""Approximate distinct counts, quantiles and frequent items using fixed-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from halfstar.functions.dates import rating_year
from halfstar.functions.literals import named, sql_number
from halfstar.operators.lookup import lookup
from halfstar.operators.summaries import activity
from halfstar.runtime.measured import measure
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import read_table

# 2^14 registers keep a HyperLogLog sketch at about 16 KiB or less, with a standard error of 0.8%.
SKETCH_PRECISION_BITS = 14
QUANTILE_PROBABILITIES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct users, movies and genre combinations per year and overall.

    Publishes one row of ``sketches`` per year. The overall row is their union; any range of years can be merged
    the same way.
    """
    # HLL sketches ignore nulls and empty strings, so hash the genre combinations and use 0 for null.
    catalog = read_table(spark, data_dir, "movies").where("genres IS NOT NULL")
    genre_hashes = measure(
        catalog.selectExpr("movie_id", "xxhash64(genres) AS genres_hash")
    )
    key_exprs = {
        "users": "user_id",
        "movies": "movie_id",
        "genres": "coalesce(genres_hash, 0L)",
    }
    sketches = (
        lookup(read_table(spark, data_dir, "ratings"), genre_hashes, "movie_id")
        .groupBy(rating_year().alias("period"))
        .agg(
            *named(
                n_rows="count(1)",
                **{
                    name: f"hll_sketch_agg({v}, {SKETCH_PRECISION_BITS})"
                    for name, v in key_exprs.items()
                },
            )
        )
        .withColumn("period", expr("coalesce(string(period), 'unknown')"))
    )
    stored_sketches = (
        OutputFolder(spark, output)
        .publish("sketch", sketches=sketches)
        .read("sketches")
    )
    estimate_exprs = {
        f"n_{name}": f"hll_sketch_estimate(hll_union_agg({name}))" for name in key_exprs
    }
    return (
        stored_sketches.selectExpr(
            "explode(array(period, 'all')) AS period", "* EXCEPT (period)"
        )
        .groupBy("period")
        .agg(*named(n_rows="sum(n_rows)", **estimate_exprs))
    )


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 1e-4
) -> DataFrame:
    """Estimate quantiles of ratings per movie and per user, each within ``rank_error`` of its true rank."""
    probabilities = f"array({', '.join(map(sql_number, QUANTILE_PROBABILITIES))})"
    return (
        activity(read_table(spark, data_dir, "ratings"))
        .groupBy("entity")
        .agg(
            *named(
                n_keys="count(1)",
                counts=f"percentile_approx(n, {probabilities}, {math.ceil(1 / rank_error)})",
            )
        )
        .selectExpr(
            "entity",
            "n_keys",
            f"explode(map_from_arrays({probabilities}, counts)) AS (p, n_ratings)",
        )
        .select("entity", "p", "n_keys", "n_ratings")
    )


def approx_most_rated(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find the movies that account for at least ``share`` of a year's ratings, using a frequent-items sketch.

    The sketch is sized for an error below ``share / 4``, and the reporting threshold is ``0.75 * share``.
    As a result, no movie at or above ``share`` is missed, and none below ``share / 2`` is reported.
    """
    top_k_expr = (
        f"approx_top_k(movie_id, {math.ceil(2 / share)}, {math.ceil(16 / share)})"
    )
    return (
        read_table(spark, data_dir, "ratings")
        .where("ts IS NOT NULL")
        .groupBy(rating_year().alias("rating_year"))
        .agg(*named(n_year="count(1)", leaders=top_k_expr))
        .selectExpr(
            "rating_year", "n_year", "inline(leaders) AS (movie_id, n_estimate)"
        )
        .where(f"n_estimate >= {sql_number(0.75 * share)} * n_year")
        .select("rating_year", "movie_id", "n_year", "n_estimate")
    )
