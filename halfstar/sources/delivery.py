"""Parse a plain or zipped delivery (rating files and a movie file) into the tables that a load publishes."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.text import (
    MOVIE_FILE,
    RATING_FILES,
    deduplicate_movies,
    parse_movies,
    parse_ratings,
    read_lines,
    read_movies,
)
from halfstar.sources.zipped import ZIP_SUFFIX, read_zipped_lines

# Line separators for plain files, by option name. With None, Spark accepts LF, CRLF and CR.
LINE_ENDINGS = {"lf": "\n", "crlf": "\r\n", "any": None}


def find_archives(spark: SparkSession, path: str) -> str | None:
    """Return ``path`` if it is a zip archive, or a glob for the archives it contains.

    Returns None if there are no archives or if plain rating files are present.
    """
    names = HadoopFileSystem(spark, path).names(path)
    if RATING_FILES in names or not any(name.endswith(ZIP_SUFFIX) for name in names):
        return None
    return path if path.endswith(ZIP_SUFFIX) else f"{path}/*{ZIP_SUFFIX}"


class ParsedDelivery(NamedTuple):
    """Typed ratings (duplicates included), movies deduplicated to the last line per id, and both quarantine tables."""

    ratings: DataFrame
    quarantine: DataFrame
    movies: DataFrame
    movie_quarantine: DataFrame

    @classmethod
    def from_files(
        cls, spark: SparkSession, input_dir: str, line_end: str = "lf"
    ) -> ParsedDelivery:
        """Read ``RATING_FILES`` and ``MOVIE_FILE`` from ``input_dir``, each a file or a directory of part files."""
        if line_end not in LINE_ENDINGS:
            raise ValueError(
                f"the line end must be one of {', '.join(LINE_ENDINGS)}, not {line_end!r}"
            )
        movie_lines = read_movies(
            spark, f"{input_dir}/{MOVIE_FILE}", line_end=LINE_ENDINGS[line_end]
        )
        return cls._of(
            read_lines(spark, f"{input_dir}/{RATING_FILES}", LINE_ENDINGS[line_end]),
            movie_lines,
        )

    @classmethod
    def from_archives(cls, spark: SparkSession, path: str) -> ParsedDelivery:
        """Read ``RATING_FILES`` and ``MOVIE_FILE`` from a zip archive or a directory of archives.

        The files may use any line endings, be spread across archives and be nested at any depth; other members are
        ignored. A quarantined rating line records its ``archive`` and its member name as ``file_name``. For a part
        file, that name is relative to the ``RATING_FILES`` directory.
        """
        ratings_regex, movies_regex = (
            f"(^|/){re.escape(name)}(/|$)" for name in (RATING_FILES, MOVIE_FILE)
        )
        lines = read_zipped_lines(spark, path, f"{ratings_regex}|{movies_regex}")
        is_rating = col("member").rlike(ratings_regex)
        file_name = regexp_replace(
            "member", f"(?s)^(.*?/)??{re.escape(RATING_FILES)}/", ""
        ).alias("file_name")
        movie_lines = parse_movies(lines.where(~is_rating).select("position", "line"))
        return cls._of(
            lines.where(is_rating).select("archive", file_name, "line"), movie_lines
        )

    @classmethod
    def _of(cls, rating_lines: DataFrame, movie_lines: DataFrame) -> ParsedDelivery:
        movie_quarantine = movie_lines.where("movie_id IS NULL").select("line")
        return cls(
            *parse_ratings(rating_lines),
            deduplicate_movies(movie_lines),
            movie_quarantine,
        )
