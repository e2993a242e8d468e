from datetime import date

import pytest

from halfstar.functions.dates import epoch_date, rating_year, years_to_rating
from halfstar.functions.literals import sql_number
from halfstar.functions.movies import release_year, split_genres
from halfstar.functions.ratings import clamp, round_to_half_star, on_scale, round_metric


@pytest.fixture
def apply(table):
    """Provide a function that checks a column expression against a mapping of input values to expected results."""

    def check(column, schema, expected):
        results = (
            table(schema, [(value,) for value in expected])
            .select("*", column)
            .collect()
        )
        assert dict(results) == expected

    return check


def test_release_year_is_parsed_by_position(apply):
    expected_years = {
        "Port (Le Port) (1990)": 1990,
        "Gate 1234": 123,
        "12": 1,
        "Padded ( 99 )": 99,
        "1984\U0001f3ac": 1984,
        "Trailing space (2001) ": None,
        "Signed (-199)": None,
        "Wide (１９９９)": None,
        "7": None,
        "": None,
        None: None,
    }
    apply(release_year(), "title string", expected_years)


def test_dates_use_utc_regardless_of_session_time_zone(apply):
    expected_dates = {
        946684800: date(2000, 1, 1),
        946684799: date(1999, 12, 31),
        -1: date(1969, 12, 31),
        None: None,
    }
    apply(epoch_date(), "ts bigint", expected_dates)
    apply(
        rating_year(),
        "ts bigint",
        {946684799: 1999, -9999999999: 1653, 9999999999: 2286},
    )
    apply(years_to_rating(released="2001"), "ts bigint", {946684800: -1, None: None})


def test_split_genres_trims_lowercases_and_deduplicates(apply):
    apply(
        split_genres(),
        "genres string",
        {" Spy |DRAMA|drama||": ["spy", "drama"], "": [], None: []},
    )


def test_on_scale_accepts_only_ratings_in_range(apply, spark):
    apply(
        on_scale(),
        "rating double",
        {0.5: True, 3.75: True, 5.0: True, 0.49: False, 5.5: False, None: False},
    )
    assert spark.range(1).select(on_scale("double('NaN')")).first()[0] is False


def test_clamp_preserves_nulls_and_does_not_round(apply):
    apply(clamp("pred"), "pred double", {0.1: 0.5, 3.21: 3.21, 5.7: 5.0, None: None})


def test_stars_round_half_up_and_metrics_round_half_even(apply):
    apply(round_to_half_star("pred"), "pred double", {3.24: 3.0, 3.25: 3.5, 3.75: 4.0})
    apply(round_metric("rmse"), "rmse double", {1.060054: 1.06005, 0.000025: 0.00002})


def test_number_literals_are_exact(spark):
    values = [0.1 + 0.2, -1e-300, 2**62 + 1, -7, None]
    assert list(spark.range(1).selectExpr(*map(sql_number, values)).first()) == values
