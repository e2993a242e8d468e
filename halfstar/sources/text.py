"""Read raw rating and movie files: headerless, ``::``-delimited UTF-8 text with no quoting."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_like,
    repeat,
    size,
    split,
    split_part,
    when,
)

from halfstar.functions.literals import named
from halfstar.functions.ratings import on_scale
from halfstar.runtime.files import HadoopFileSystem
from halfstar.sources.schemas import RATINGS_SCHEMA, cast_to_schema
from halfstar.sources.tables import file_stream_reader

RATING_FILES = "ratings.dat"
MOVIE_FILE = "movies.dat"
SEPARATOR = "::"
ESCAPED_COLUMN = "escaped"
REJECT_REASONS = ("bad_fields", "bad_id", "bad_rating", "bad_ts")

# Validation patterns for each field, excluding surrounding spaces.
_ID_PATTERN = "[0-9]{1,18}"
_FIELD_PATTERNS = {
    "user_id": _ID_PATTERN,
    "movie_id": _ID_PATTERN,
    "rating": r"[0-9]+(?:\.[0-9]+)?",
    "ts": "-?[0-9]{1,10}",
}


def escape_lines(lines: DataFrame) -> DataFrame:
    """Escape a leading U+FEFF, which would be stripped as a byte-order mark at the start of a part file.

    Affected lines get a leading backslash and ``ESCAPED_COLUMN`` set to 1. Partition the output by that column so
    that the readers in this module can unescape them.
    """
    escape_flag = col("line").startswith("\ufeff").eqNullSafe(True).cast("int")
    return lines.withColumns(
        {
            "line": concat(repeat(lit("\\"), escape_flag), "line"),
            ESCAPED_COLUMN: escape_flag,
        }
    )


def _line_sql(text_df: DataFrame) -> str:
    return (
        f"if({ESCAPED_COLUMN} = 1, substr(value, 2), value) AS line"
        if ESCAPED_COLUMN in text_df.columns
        else "value AS line"
    )


def read_lines(
    spark: SparkSession,
    path: str,
    line_end: str | None = "\n",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``(file_name, line)`` rows from a text file or folder, as a stream if ``files_per_batch`` is given.

    A large file may arrive as part files in a partition folder named ``file_name=<its name>``. If ``line_end`` is
    None, LF, CRLF and CR are all treated as line terminators.
    """
    is_partitioned = any(
        name.startswith("file_name=")
        for name in HadoopFileSystem(spark, path).names(path)
    )
    reader = (
        file_stream_reader(spark, files_per_batch) if files_per_batch else spark.read
    )
    if is_partitioned:
        reader = reader.schema("value string, file_name string")
    file_name_sql = (
        "file_name"
        if is_partitioned
        else "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    )
    text_df = reader.text(path, lineSep=line_end)
    return text_df.selectExpr(f"{file_name_sql} AS file_name", _line_sql(text_df))


def _matches(field: str, pattern: str) -> Column:
    return regexp_like(field, lit(rf"\A *{pattern} *\z"))


def _split_and_validate(
    lines: DataFrame, separator: str
) -> tuple[DataFrame, Column, Column]:
    """Return the lines with four string fields added, a validity predicate, and an invalid line's first reject reason."""
    fields = {
        name: split_part("line", lit(separator), lit(i))
        for i, name in enumerate(RATINGS_SCHEMA.names, start=1)
    }
    field_checks = {
        name: _matches(name, pattern) for name, pattern in _FIELD_PATTERNS.items()
    }
    in_range = on_scale("try_cast(rating AS double)")
    is_valid = (
        _matches("line", f" *{re.escape(separator)} *".join(_FIELD_PATTERNS.values()))
        & in_range
    )
    reject_reason = (
        when(
            size(split("line", re.escape(separator))) != len(RATINGS_SCHEMA),
            "bad_fields",
        )
        .when(~(field_checks["user_id"] & field_checks["movie_id"]), "bad_id")
        .when(~(field_checks["rating"] & in_range), "bad_rating")
        .otherwise("bad_ts")
    )
    return lines.withColumns(fields), is_valid, reject_reason


def validate_rating_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add the four string fields and ``fault``: the first of ``REJECT_REASONS`` that applies, or null if valid."""
    split_df, is_valid, reject_reason = _split_and_validate(lines, separator)
    return split_df.withColumn("fault", when(~is_valid, reject_reason))


def parse_ratings(
    lines: DataFrame, separator: str = SEPARATOR
) -> tuple[DataFrame, DataFrame]:
    """Split lines into typed ratings and rejected lines. Rejects keep their original columns and gain ``fault``."""
    split_df, is_valid, reject_reason = _split_and_validate(lines, separator)
    valid_df = cast_to_schema(
        split_df.where(is_valid).selectExpr(*RATINGS_SCHEMA.names), RATINGS_SCHEMA
    )
    return valid_df, split_df.where(~is_valid).select(
        *lines.columns, reject_reason.alias("fault")
    )


def read_ratings(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    line_end: str | None = "\n",
) -> tuple[DataFrame, DataFrame]:
    """Read a rating file or folder and return the typed ratings and the rejected lines."""
    return parse_ratings(read_lines(spark, path, line_end), separator)


def parse_movies(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Add ``movie_id`` (null if invalid) and the unmodified ``title`` and ``genres``.

    Lines are split on the first two separators; later ones stay in ``genres``. Missing fields become empty strings.
    """
    split_df = lines.withColumn("fields", split("line", re.escape(separator), 3))
    fields_df = split_df.selectExpr(
        *lines.columns,
        "fields[0] AS movie_id",
        "coalesce(get(fields, 1), '') AS title",
        "coalesce(get(fields, 2), '') AS genres",
    )
    return fields_df.withColumn(
        "movie_id",
        when(_matches("movie_id", _ID_PATTERN), expr("try_cast(movie_id AS bigint)")),
    )


def read_movies(
    spark: SparkSession,
    path: str,
    separator: str = SEPARATOR,
    line_end: str | None = "\n",
) -> DataFrame:
    """Parse a movie file or its part files into one row per line, with a ``position`` that sorts in file order."""
    text_df = spark.read.text(path, lineSep=line_end)
    lines = text_df.selectExpr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS row) AS position",
        _line_sql(text_df),
    )
    return parse_movies(lines, separator)


def deduplicate_movies(
    parsed_df: DataFrame, order_column: str = "position"
) -> DataFrame:
    """Build the movie catalog by dropping rows with a null ``movie_id`` and keeping the last row for each ID."""
    by_movie = parsed_df.where("movie_id IS NOT NULL").groupBy("movie_id")
    return by_movie.agg(
        *named(last=f"max_by(struct(title, genres), {order_column})")
    ).selectExpr("movie_id", "last.*")
