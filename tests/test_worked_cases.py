"""End-to-end job tests on synthetic ratings small enough to compute the expected results by hand.

The global mean of ``TRAIN`` is 3.5. Movies 1 to 3 each have two 2-star ratings and movies 4 to 6 two 5-star ratings,
so their biases are -/+ 3 / 6.25 = 0.48. That leaves a residual of -/+ 1.02 per rating: user 1 has a bias of
2.04 / 6.25 = 0.3264, user 2 has -0.3264, and all other users have zero bias.
"""

import hashlib
import itertools
import math
import statistics

import pytest

from halfstar.plans.audits import split_audit
from halfstar.plans.diagnostics import model_gain_significance, prediction_intervals
from halfstar.plans.exploration import mean_by_age
from halfstar.plans.recommendations import ranking_quality
from halfstar.plans.similarity import liked_together_rules, neighbour_predictions
from halfstar.plans.temporal import yearly_backtest
from halfstar.plans.tuning import kfold_lambda_tuning
from tests.datasets import SECONDS_PER_DAY, write_tables
from tests.support import rows

MOVIES_BY_USER = {1: (4, 5), 2: (1, 2), 3: (1, 4), 4: (2, 5), 5: (3, 6), 6: (3, 6)}


def rating(user_id: int, movie_id: int, stars: float, split: str = "train") -> tuple:
    """Build a rating with the earliest timestamp that hashes low for ``split`` and high for other holdout splits."""

    def hash_matches_split(ts: int, stage: int, holdout_split: str) -> bool:
        first_digit = hashlib.md5(
            f"1:{stage}:{user_id}:{movie_id}:{ts}".encode()
        ).hexdigest()[0]
        return first_digit == ("0" if split == holdout_split else "f")

    timestamps = (
        ts
        for ts in itertools.count()
        if hash_matches_split(ts, 1, "validation") and hash_matches_split(ts, 2, "test")
    )
    return user_id, movie_id, stars, next(timestamps)


TRAIN = [
    rating(user_id, movie_id, 5.0 if movie_id > 3 else 2.0)
    for user_id, movie_ids in MOVIES_BY_USER.items()
    for movie_id in movie_ids
]
TEST = [rating(1, 6, 5.0, "test"), rating(2, 3, 5.0, "test")]
VALIDATION = [rating(3, 6, 5.0, "validation"), rating(4, 3, 2.0, "validation")]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_job_output(job, expected: list[tuple], **tables: list[tuple]) -> None:
        assert rows(job(spark, write_tables(tmp_path, **tables))) == [
            pytest.approx(row, abs=1e-9) for row in expected
        ]

    return assert_job_output


def test_model_gain_significance(expect):
    def compute_gain_stats(
        first_error_reduction: float, second_error_reduction: float
    ) -> tuple:
        gain = (first_error_reduction + second_error_reduction) / 2
        std_error = abs(first_error_reduction - second_error_reduction) / math.sqrt(8)
        return 2, gain, std_error, gain / std_error

    expected = [
        (1, "movie", *compute_gain_stats(1.5**2 - 1.02**2, 1.5**2 - 1.98**2)),
        (2, "user", *compute_gain_stats(1.02**2 - 0.6936**2, 1.98**2 - 2.3064**2)),
        *(
            (step, effect, 2, 0, 0, None)
            for step, effect in enumerate(["popularity", "genres", "age"], start=3)
        ),
    ]
    expect(model_gain_significance, expected, ratings=TRAIN + TEST + VALIDATION)


def test_ranking_quality(expect):
    # Only user 3 likes a validation movie (movie 6). Their ranking is 5, 6, 2, 3 by bias and 2, 3, 5, 6 by popularity.
    expected = [
        ("bias", 1, 0.1, 1, 1 / math.log2(3), 4),
        ("popularity", 1, 0.1, 1, 1 / math.log2(5), 4),
    ]
    expect(ranking_quality, expected, ratings=TRAIN + TEST + VALIDATION)


def test_prediction_intervals_span_full_rating_scale_with_few_test_rows(expect):
    expected = [
        (*row, 1, 1, pred, 4.5, 0.5, 5)
        for row, pred in zip(VALIDATION, (3.98, 3.02), strict=True)
    ]
    expect(prediction_intervals, expected, ratings=TRAIN + TEST + VALIDATION)


def test_split_audit(expect):
    # Two of the three duplicates fill the validation quota and one stays in train. User 1 also rates movie 4 in train.
    held_out = [*[VALIDATION[0]] * 3, rating(1, 4, 5.0, "test"), TEST[1]]
    expected = [
        ("test", 2, 5, 0, 6 / 13, 1, 0),
        ("train", 13, 47 / 13, 3 * math.sqrt(6 * 7 / (13 * 12)), 0, 13, 13),
        ("validation", 2, 5, 0, 6 / 13, 2, 2),
    ]
    expect(split_audit, expected, ratings=TRAIN + held_out)


def test_yearly_backtest(expect):
    backtest_ratings = [
        (1, 6, 5.0, 400 * SECONDS_PER_DAY),
        (9, 1, 2.0, 400 * SECONDS_PER_DAY),
        (2, 99, 5.0, 400 * SECONDS_PER_DAY),
        (1, 1, 5.0, None),
    ]
    rmse = math.hypot(5 - 4.3064, 2 - 3.02, 5 - 3.1736) / math.sqrt(3)
    expect(
        yearly_backtest,
        [(1971, 12, 3, 1, 1, rmse, 1.5)],
        ratings=TRAIN + backtest_ratings,
    )


def test_kfold_lambda_tuning(expect):
    # Each rating is in its own fold. With the 2-star rating held out, the prediction is 5. With a 5-star rating held
    # out, the movie and popularity effects each explain 1 / (1 + lambda) of the residual left by the earlier effects.
    def build_expected_row(lam: float) -> tuple:
        residual_fraction = lam / (1 + lam)
        errors = [
            3,
            *[
                1.5
                * (residual_fraction - residual_fraction**2 * (1 - residual_fraction))
            ]
            * 2,
        ]
        return lam, statistics.mean(errors), statistics.stdev(errors), lam == 2

    ratings = [(1, 1, 5.0, 0), (3, 1, 5.0, 0), (2, 2, 2.0, 0)]
    expect(
        kfold_lambda_tuning,
        [build_expected_row(2 + step / 4) for step in range(17)],
        ratings=ratings,
    )


def test_neighbour_predictions(expect):
    # Six users give both movies the same rating, so the movies have zero bias and a similarity of 1.
    # User 7's bias is 1.5 / 5.25.
    ratings = [
        (user_id, movie_id, 5.0 if user_id % 2 else 2.0, 0)
        for user_id in range(1, 9)
        for movie_id in (1, 2)[: 1 + (user_id < 7)]
    ]
    baseline = 3.5 + 2 / 7
    expected = [
        (1, baseline, 1, baseline + (5 - baseline) / 2),
        (2, baseline, 0, baseline),
        (3, 3.5, 0, 3.5),
    ]
    requests = [(1, 7, 2, 0), (2, 7, 1, 0), (3, None, 2, 0)]
    expect(neighbour_predictions, expected, ratings=ratings, score_requests=requests)


def test_mean_by_age_includes_only_movies_with_over_4000_ratings(expect):
    ratings = [(1, 1, 1.0, 0)] * 4000 + [(1, 2, 4.0, 0)] * 3996
    ratings += [
        (1, 2, 2.0, 400 * SECONDS_PER_DAY),
        (1, 2, 3.0, 400 * SECONDS_PER_DAY),
        (1, 2, 5.0, -1),
        (1, 2, 5.0, None),
        (1, 2, None, 0),
    ]
    movies = [(1, "One (1970)", None), (2, "Two (1970)", None)]
    expect(mean_by_age, [(0, 3996, 4), (1, 2, 2.5)], ratings=ratings, movies=movies)


def test_liked_together_rules(expect):
    # Of 40 users, 10 like movies 2, 3 and 10, another 10 like 2 and 10, and the others like 10 alone or with 4.
    baskets = [(2, 3, 10)] * 10 + [(2, 10)] * 10 + [(4, 10)] * 9 + [(10,)] * 11
    ratings = [
        (user_id, movie_id, 4.0, 0)
        for user_id, basket in enumerate(baskets)
        for movie_id in basket
    ] * 2
    expected = [
        ("10", 2, 20, 0.5, 1),
        ("10", 3, 10, 0.25, 1),
        ("2", 3, 10, 0.5, 2),
        ("2", 10, 20, 1, 1),
        ("2,10", 3, 10, 0.5, 2),
        ("2,3", 10, 10, 1, 1),
        ("3", 2, 10, 1, 2),
        ("3", 10, 10, 1, 1),
        ("3,10", 2, 10, 1, 2),
    ]
    expect(
        liked_together_rules,
        expected,
        ratings=[*ratings, (39, 4, 3.5, 0), (39, 4, 45.0, 0), (99, 4, None, 0)],
    )
