"""Regression, classification and clustering on user and movie features, using Spark MLlib."""

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.functions.events import is_valid_rate
from halfstar.functions.hashing import in_hash_eighth_sql
from halfstar.functions.literals import named, sql_number
from halfstar.functions.movies import release_year, split_genres
from halfstar.functions.ratings import clamp
from halfstar.models.factors import FactorModel
from halfstar.models.features import FeatureModel
from halfstar.models.metrics import evaluate
from halfstar.operators.enrich import genre_lists, with_age_features
from halfstar.operators.lookup import lookup
from halfstar.operators.summaries import count_by, mean_by
from halfstar.plans.study import StudyData, publish_predictions
from halfstar.runtime.measured import measure
from halfstar.runtime.parallel import run_concurrently
from halfstar.runtime.scratch import frees_scratch
from halfstar.settings import LAMBDA, MIN_LIKED_RATING, MAX_PASSES, MID_RATING, SEED
from halfstar.sources.output import OutputFolder
from halfstar.sources.schemas import RATINGS_SCHEMA
from halfstar.sources.tables import read_table, read_valid_ratings

# Overrides CountVectorizer's default vocabulary size limit.
ALL_GENRES = (1 << 31) - 1
# A trailing number in a title is only treated as a release year within this range.
PLAUSIBLE_YEARS = (1880, 2100)


def compare_with_bias_model(
    fit_model: Callable[[], FactorModel | FeatureModel],
    study: StudyData,
    folder: OutputFolder,
) -> DataFrame:
    """Fit and save a model, publish its validation error alongside the bias model's, and return its predictions."""
    splits = study.splits
    model, baseline = run_concurrently(folder.spark, fit_model, study.fit)
    model.save(folder)
    publish_predictions(
        model.predict(splits.validation), splits.sizes["validation"], folder
    )
    model_metrics = evaluate(folder.read("predictions")).selectExpr(
        "'learned' AS model", "*"
    )
    baseline_metrics = evaluate(baseline.predict(splits.validation)).selectExpr(
        "'bias' AS model", "*"
    )
    return folder.publish(
        "compare", errors=model_metrics.unionByName(baseline_metrics)
    ).read("predictions")


@frees_scratch
def feature_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = SEED,
    splits_dir: str | None = None,
) -> DataFrame:
    """Predict every validation row with a regression whose features include the user's history in the movie's genres.

    Publishes the model and its feature tables, the ``predictions``, and ``errors`` for both it and the bias model.
    """
    study = StudyData.read(spark, data_dir, seed, splits_dir)
    return compare_with_bias_model(
        lambda: FeatureModel.fit(study.splits.development, study.movies.df),
        study,
        OutputFolder(spark, output),
    )


@frees_scratch
def liked_probability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a classifier for four stars or more on historical ratings, then score the feed's rate events."""
    movies = read_table(spark, data_dir, "movies")
    release_years = measure(
        movies.select("movie_id", release_year().alias("release_year"))
    )
    feed = (
        read_table(spark, data_dir, "rating_events")
        .where(is_valid_rate())
        .select("event_id", *RATINGS_SCHEMA.names)
    )
    history, all_events, distinct_events = (
        with_age_features(lookup(df, release_years, "movie_id"))
        for df in (read_valid_ratings(spark, data_dir), feed, feed.distinct())
    )
    model = FeatureModel.fit(history, movies, liked=True)
    model.save(OutputFolder(spark, output))
    scored = model.predict(distinct_events, hot_among=all_events)
    return scored.selectExpr(
        "event_id", f"rating >= {MIN_LIKED_RATING} AS liked", "pred AS probability"
    )


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = 8,
    min_movies: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Cluster active users with k-means on the genre distribution of the movies they rated.

    Publishes ``segments``, with each segment's size and mean genre shares. There are fewer than ``k`` segments if
    there are fewer than ``k`` distinct genre distributions.
    """
    pairs = (
        read_table(spark, data_dir, "ratings").select("user_id", "movie_id").distinct()
    )
    # Pairs are deduplicated, so each user's collected list is bounded by the catalog size.
    users = measure(
        lookup(
            pairs,
            genre_lists(read_table(spark, data_dir, "movies")),
            "movie_id",
            how="inner",
        )
        .groupBy("user_id")
        .agg(*named(n_movies="count(1)", tags="flatten(collect_list(genre_list))"))
        .where(f"n_movies >= {min_movies}")
    )
    assignments = users.df.withColumn("segment", lit(0))
    if users.n_rows > 1:
        stages = [
            CountVectorizer(inputCol="tags", outputCol="counts", vocabSize=ALL_GENRES),
            Normalizer(inputCol="counts", outputCol="features", p=1),
            KMeans(
                k=k,
                seed=seed,
                tol=2e-3,
                maxIter=MAX_PASSES,
                solver="row",
                predictionCol="segment",
            ),
        ]
        assignments = Pipeline(stages=stages).fit(users.df).transform(users.df)

    sizes = count_by(assignments, "segment").withColumnRenamed("n", "n_users")
    tags = assignments.selectExpr(
        "segment", "1 / size(tags) AS share", "explode(tags) AS genre"
    )
    shares = (
        tags.groupBy("segment", "genre")
        .agg(*named(total="sum(share)"))
        .join(sizes, "segment")
    )
    mean_shares = named(
        mean_shares="map_from_entries(sort_array(collect_list(struct(genre, total / n_users))))"
    )
    OutputFolder(spark, output).publish(
        "segment", segments=shares.groupBy("segment", "n_users").agg(*mean_shares)
    )
    return assignments.select("user_id", "n_movies", "segment")


def new_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean rating of cold-start movies using only their genres and the release year in their title.

    Scores all unrated movies, plus one eighth of the rated movies, which are held out for evaluation. The remaining
    movies form the training set, where those with more ratings get more weight because their means are more reliable.
    """
    means = mean_by(read_valid_ratings(spark, data_dir), ["movie_id"])
    metadata = read_table(spark, data_dir, "movies").select(
        "movie_id", split_genres().alias("genre_list"), release_year().alias("year")
    )
    has_year = "year BETWEEN {} AND {}".format(*PLAUSIBLE_YEARS)
    catalog = measure(
        metadata.join(means, "movie_id", "left").selectExpr(
            "* EXCEPT (n)",
            "coalesce(n, 0) AS n",
            f"if({has_year}, (year - 2000) / 10, 0D) AS decade",
            f"n / (n + {sql_number(LAMBDA)}) AS weight",
            f"n IS NULL OR {in_hash_eighth_sql('movie_id')} AS is_new",
        ),
        n_known="count_if(NOT is_new)",
    )
    new_movies = catalog.df.where("is_new")
    if catalog.totals["n_known"]:
        stages = [
            CountVectorizer(
                inputCol="genre_list", outputCol="genre_flags", vocabSize=ALL_GENRES
            ),
            VectorAssembler(inputCols=["genre_flags", "decade"], outputCol="features"),
            LinearRegression(labelCol="mean_rating", weightCol="weight", regParam=0.01),
        ]
        predictions = (
            Pipeline(stages=stages)
            .fit(catalog.df.where("NOT is_new"))
            .transform(new_movies)
        )
    else:
        predictions = new_movies.withColumn("prediction", lit(MID_RATING))
    return predictions.select(
        "movie_id", "n", "mean_rating", clamp("prediction").alias("pred")
    )
