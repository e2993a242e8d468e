"""Model tests on two synthetic user clusters, each of which prefers and mostly rates its own half of the movies."""

import random

import pytest

from halfstar.functions.events import is_valid_rate
from halfstar.models.factors import Factorisation, FactorModel
from halfstar.models.features import FeatureModel
from halfstar.models.implicit import ImplicitFeedbackModel
from halfstar.models.metrics import evaluate
from halfstar.models.repeats import blend_with_repeat_ratings, repeated_pairs
from halfstar.plans.learning import taste_segments
from halfstar.sources.output import OutputFolder
from halfstar.sources.replay import replay_rating_events
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.streaming.factors import start_factor_updates, load_updated_model
from tests.datasets import SECONDS_PER_DAY, FEED_START, make_event, write_tables
from tests.support import rows

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, years_to_rating int"
N_MOVIES = 20
# Users 0 and 1 have rated neither movie 0 nor movie 1.
UNRATED = [(user, movie, None, 1) for user in (0, 1) for movie in (0, 1)]


@pytest.fixture
def history(table):
    rng = random.Random(4)
    pairs = [
        (user, movie, user % 2 == movie % 2)
        for user in range(120)
        for movie in range(N_MOVIES)
    ]
    sampled = [
        pair
        for pair in pairs
        if max(pair[:2]) > 1 and rng.random() < (0.8 if pair[2] else 0.3)
    ]
    return table(
        RATINGS_SCHEMA,
        [(user, movie, 4.5 if liked else 1.5, 1) for user, movie, liked in sampled],
    )


def predict_likes(model, pairs_df) -> list[bool]:
    return [row[-1] > 3 for row in rows(model.predict(pairs_df))]


def test_factor_model_learns_clusters_and_folds_in_new_users_and_movies(
    spark, table, history, tmp_path
):
    folder = OutputFolder(spark, tmp_path / "model")
    FactorModel.fit(history, Factorisation(rank=2)).save(folder)
    assert predict_likes(FactorModel.load(folder), table(RATINGS_SCHEMA, UNRATED)) == [
        True,
        False,
        False,
        True,
    ]

    new_user = [(999, movie, 4.5 if movie % 2 else 1.5) for movie in range(2, N_MOVIES)]
    new_movie = [(user, 999, 1.5 if user % 2 else 4.5) for user in range(2, 40)]
    feed_dir = write_tables(
        tmp_path,
        rating_events=[
            make_event(i, *row, at=i) for i, row in enumerate(new_user + new_movie)
        ],
    )
    start_factor_updates(
        replay_rating_events(feed_dir, folder, batches=2), folder
    ).awaitTermination()
    requests_df = table(
        "user_id bigint, movie_id bigint", [(0, 999), (1, 999), (999, 0), (999, 1)]
    )
    assert predict_likes(load_updated_model(folder), requests_df) == [
        True,
        False,
        False,
        True,
    ]


def test_saved_feature_model_uses_genres_and_handles_cold_start(
    spark, table, history, tmp_path
):
    movies_df = table(
        "movie_id bigint, genres string",
        [(m, ["Spy|Sport", "Drama"][m % 2]) for m in range(N_MOVIES)],
    )
    FeatureModel.fit(history, movies_df).save(OutputFolder(spark, tmp_path))
    model = FeatureModel.load(OutputFolder(spark, tmp_path))
    assert predict_likes(model, table(RATINGS_SCHEMA, UNRATED)) == [
        True,
        False,
        False,
        True,
    ]
    assert (
        0.5
        <= model.predict(table(RATINGS_SCHEMA, [(None, 999, None, None)])).first().pred
        <= 5
    )


def test_saved_implicit_model_recommends_preferred_movie_per_cluster(
    spark, table, history, tmp_path
):
    ImplicitFeedbackModel.fit(history.select("user_id", "movie_id"), rank=3).save(
        OutputFolder(spark, tmp_path)
    )
    seen_df = table(
        "user_id bigint, movie_id bigint",
        [(user, m) for user in (0, 1) for m in range(2, N_MOVIES)],
    )
    recommendations_df = ImplicitFeedbackModel.load(
        OutputFolder(spark, tmp_path)
    ).recommend(seen_df, k=1)
    assert rows(
        recommendations_df.where("user_id < 2").select("user_id", "movie_id")
    ) == [(0, 0), (1, 1)]


def test_blending_only_adjusts_repeatedly_rated_pairs(table):
    pairs_df = table(
        "user_id bigint, movie_id bigint, rating double, n_ratings bigint",
        [(1, 1, 5, 4), (1, 2, 5, 1)],
    )
    repeats = repeated_pairs(pairs_df)
    predictions_df = table(
        "user_id bigint, movie_id bigint, pred double",
        [(1, movie, 3) for movie in (1, 2, 3)],
    )
    assert rows(blend_with_repeat_ratings(predictions_df, repeats, lam=1)) == [
        (1, 1, 4.5),
        (1, 2, 3),
        (1, 3, 3),
    ]


def test_streaming_updates_reduce_rmse_on_later_ratings(spark, test_data, tmp_path):
    data_dir = f"{test_data}/sf0.01"
    folder = OutputFolder(spark, tmp_path)
    is_early = f"unix_seconds(received_at) < {FEED_START + 42 * SECONDS_PER_DAY}"
    FactorModel.fit(read_valid_ratings(spark, data_dir)).save(folder)
    start_factor_updates(
        replay_rating_events(data_dir, folder).where(is_early), folder
    ).awaitTermination()
    later_df = (
        read_table(spark, data_dir, "rating_events")
        .where(is_valid_rate())
        .where(f"NOT {is_early}")
    )
    models = FactorModel.load(folder), load_updated_model(folder)
    baseline_rmse, updated_rmse = (
        evaluate(model.predict(later_df)).first().rmse for model in models
    )
    assert updated_rmse < baseline_rmse


def test_fit_raises_when_it_does_not_converge(history, monkeypatch):
    monkeypatch.setattr("halfstar.models.factors.MAX_PASSES", 2)
    monkeypatch.setattr("halfstar.operators.eigen.MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="did not settle"):
        FactorModel.fit(history)
    with pytest.raises(ArithmeticError, match="did not settle"):
        ImplicitFeedbackModel.fit(
            history.select("user_id", "movie_id"), rank=3, tolerance=1e-6
        )


def test_rare_genres_keep_distinct_features_in_large_catalog(table, history):
    movies = [(m, ["Rare", "Rarer"][m % 2]) for m in range(N_MOVIES)]
    movies += [
        (100 + m, "|".join(f"genre {i}" for i in range(300))) for m in range(N_MOVIES)
    ]
    model = FeatureModel.fit(history, table("movie_id bigint, genres string", movies))
    assert predict_likes(model, table(RATINGS_SCHEMA, UNRATED)) == [
        True,
        False,
        False,
        True,
    ]


@pytest.mark.parametrize(("n_tastes", "n_users"), [(1, 1), (1, 5), (2, 160), (8, 160)])
def test_one_segment_per_taste_even_with_few_users_or_rare_genres(
    spark, tmp_path, n_tastes, n_users
):
    movies = [(m, None, f"rare {m // 10}") for m in range(80)]
    movies += [
        (100 + m, None, "|".join(f"genre {i}" for i in range(300))) for m in range(11)
    ]
    ratings = [
        (user, 10 * (user % n_tastes) + m, None, None)
        for user in range(n_users)
        for m in range(10)
    ]
    ratings += [(user, 100, None, None) for user in range(n_users) if n_tastes > 1]
    actual = rows(
        taste_segments(spark, write_tables(tmp_path, ratings=ratings, movies=movies))
    )
    assert len(actual) == n_users
    assert (
        len({segment for _, _, segment in actual})
        == len({(u % n_tastes, s) for u, _, s in actual})
        == n_tastes
    )
