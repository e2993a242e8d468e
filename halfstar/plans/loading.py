"""Load raw text files, plain or zipped, into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import frees_scratch
from halfstar.sources.delivery import ParsedDelivery
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import restore_text_files
from halfstar.sources.schemas import MOVIES_SCHEMA
from halfstar.sources.text import MOVIE_FILE, RATING_FILES, read_movies, read_ratings


def load_ratings(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a rating file, or a folder of them, and return the typed rows without deduplicating.

    Publishes ``ratings``, and ``quarantine`` with each rejected line, its source file and the rejection reason.
    A rerun overwrites both.
    """
    ratings, rejected = read_ratings(spark, path)
    return (
        OutputFolder(spark, output)
        .publish("load", ratings=ratings, quarantine=rejected)
        .read("ratings")
    )


def load_movies(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a movie file, one row per line with text fields unchanged, and publish it as ``movies``."""
    movies = read_movies(spark, path).select(*MOVIES_SCHEMA.names)
    return OutputFolder(spark, output).publish("load", movies=movies).read("movies")


@frees_scratch
def load_archives(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load zipped files with Unix or Windows line endings, and join the ratings to their titles and genres.

    ``path`` is a zip archive or a folder of archives containing ``ratings.dat`` and ``movies.dat``, each a file or a
    folder of part files. Duplicates are kept, as are ratings of unknown movies, whose title and genres are null.
    Publishes ``rated_movies``, with invalid lines in ``quarantine`` and ``movie_quarantine``. A rerun overwrites all.
    """
    delivery = ParsedDelivery.from_archives(spark, path)
    joined = lookup(delivery.ratings, measure(delivery.movies), "movie_id")
    rejects = {
        "quarantine": delivery.quarantine,
        "movie_quarantine": delivery.movie_quarantine,
    }
    return (
        OutputFolder(spark, output)
        .publish("load", rated_movies=joined, **rejects)
        .read("rated_movies")
    )


def load_rating_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived rating files into a typed table and quarantine invalid lines."""
    folder = OutputFolder(spark, output)
    landing_dir = restore_text_files(data_dir, folder, RATING_FILES, redeliver=True)
    return load_ratings(spark, f"{landing_dir}/{RATING_FILES}", folder.path)


def load_movie_file(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the archived movie file into a typed table, preserving titles exactly."""
    folder = OutputFolder(spark, output)
    landing_dir = restore_text_files(data_dir, folder, MOVIE_FILE, redeliver=True)
    return load_movies(spark, f"{landing_dir}/{MOVIE_FILE}", folder.path)
