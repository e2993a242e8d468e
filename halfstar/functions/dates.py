"""Calendar features derived from epoch seconds, always in UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, year

SECONDS_PER_DAY = 86400


def epoch_date(ts: str = "ts") -> Column:
    """Convert epoch seconds to a UTC date. Avoids the timestamp type, so the session time zone has no effect."""
    return expr(f"date_from_unix_date(int(floor({ts} / {SECONDS_PER_DAY})))")


def rating_year(ts: str = "ts") -> Column:
    """Extract the UTC calendar year from epoch seconds."""
    return year(epoch_date(ts))


def years_to_rating(ts: str = "ts", released: str = "release_year") -> Column:
    """Return the calendar years from a movie's release to a rating; negative if the rating predates the release."""
    return rating_year(ts) - expr(released)
