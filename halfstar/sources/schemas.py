"""Schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from halfstar.errors import DataCheckError


def _make_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LONG, _TEXT = LongType(), StringType()

RATINGS_SCHEMA = _make_schema(
    user_id=_LONG, movie_id=_LONG, rating=DoubleType(), ts=_LONG
)
MOVIES_SCHEMA = _make_schema(movie_id=_LONG, title=_TEXT, genres=_TEXT)
RATING_LINES_SCHEMA = _make_schema(line_id=_LONG, file_name=_TEXT, line=_TEXT)
MOVIE_LINES_SCHEMA = _make_schema(line_no=_LONG, line=_TEXT)
RATING_EVENTS_SCHEMA = _make_schema(
    event_id=_LONG,
    user_id=_LONG,
    movie_id=_LONG,
    rating=DoubleType(),
    ts=_LONG,
    event_kind=_TEXT,
    received_at=TimestampType(),
)
SCORE_REQUESTS_SCHEMA = _make_schema(
    request_id=_LONG, user_id=_LONG, movie_id=_LONG, ts=_LONG
)

PAIR_KEYS = ("user_id", "movie_id")

TABLE_SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": RATING_LINES_SCHEMA,
    "movie_lines": MOVIE_LINES_SCHEMA,
    "rating_events": RATING_EVENTS_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
}


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise ``DataCheckError`` if an expected column is missing or has the wrong type. Extra columns are allowed."""
    actual_types = {column.name: column.dataType for column in actual}
    mismatches = [
        column.simpleString()
        for column in expected
        if actual_types.get(column.name) != column.dataType
    ]
    if mismatches:
        raise DataCheckError(
            f"{table} lacks {', '.join(mismatches)}; it is {actual.simpleString()}"
        )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns by position to match ``schema``. Values that cannot be cast become null."""
    pairs = zip(df.columns, schema, strict=True)
    return df.selectExpr(
        *(
            f"try_cast(`{name}` AS {field.dataType.simpleString()}) AS {field.name}"
            for name, field in pairs
        )
    )
