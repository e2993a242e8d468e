"""Features extracted from a movie's title and genres."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_extract, substring


def release_year(title: str = "title") -> Column:
    """Parse the year from a title such as ``Harbor (1998)``, or return null if there is none.

    Reads the four characters before the last one. Parentheses are not validated and the title is not trimmed.
    """
    digits = regexp_extract(substring(title, -5, 4), r"\A *([0-9]+) *\z", 1)
    return digits.try_cast("int")


def split_genres(genres: str = "genres") -> Column:
    """Split a ``|``-delimited string into distinct lowercase genre names. Null yields an empty array."""
    split_sql = f"split(lower(coalesce({genres}, '')), '[|]')"
    return expr(
        f"array_except(transform({split_sql}, piece -> trim(piece)), array(''))"
    )
