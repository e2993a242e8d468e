import random

import pandas as pd
import pytest

from halfstar.models.bias import FIVE_EFFECTS, MOVIE_AND_USER_EFFECTS, BiasModel
from halfstar.models.ladder import run_ablation
from halfstar.models.metrics import count_out_of_range, evaluate
from halfstar.models.tuning import (
    LAMBDA_GRID,
    select_best_setting,
    sweep_lambdas,
    tune_and_validate,
)
from halfstar.operators.enrich import enrich, movie_features
from halfstar.operators.split import train_validation_test_split
from halfstar.runtime.measured import measure
from halfstar.sources.output import OutputFolder
from tests.support import rows

SCHEMA = "user_id bigint, movie_id bigint, rating double"
TRAIN = [(1, 10, 5), (1, 20, 3), (2, 10, 4), (2, 30, 1), (3, 20, 4.5), (3, 30, 3.5)]
HELD_OUT = [(3, 10, 5), (1, 30, 2), (2, 20, 3)]
USER_FIRST = dict(reversed(MOVIE_AND_USER_EFFECTS.items()))


@pytest.mark.parametrize(
    ("effects", "lam", "movies", "users", "errors"),
    [
        (
            MOVIE_AND_USER_EFFECTS,
            0,
            [1, 0.25, -1.25],
            [-0.125, -0.875, 1],
            (0.306186, 0.102062),
        ),
        (
            MOVIE_AND_USER_EFFECTS,
            2,
            [0.5, 0.125, -0.625],
            [0.09375, -0.46875, 0.375],
            (0.671693, 0.671693),
        ),
        (USER_FIRST, 0, [1.25, -0.25, -1], [0.5, -1, 0.5], (0.735980, 0.721688)),
    ],
)
def test_fit_matches_hand_computed_values(table, effects, lam, movies, users, errors):
    model = BiasModel.fit(table(SCHEMA, TRAIN), effects, lam)
    assert (model.mu, model.n) == (3.5, 6)
    assert [row[-1] for row in rows(model.listing())] == pytest.approx(
        [*movies, 3.5, *users]
    )
    summary = count_out_of_range(model.predict(table(SCHEMA, HELD_OUT))).first()
    assert (summary.rmse_raw, summary.rmse_clamped) == pytest.approx(errors, abs=1e-6)


def test_model_without_effects_predicts_global_mean(table):
    ablation = run_ablation(table(SCHEMA, TRAIN), table(SCHEMA, HELD_OUT), effects={})
    assert [*ablation.plain, ablation.final] == pytest.approx([1.258306] * 2, abs=1e-6)


def test_scoreboard_matches_hand_computed_values(spark, table):
    ablation = run_ablation(
        table(SCHEMA, TRAIN),
        table(SCHEMA, HELD_OUT),
        MOVIE_AND_USER_EFFECTS,
        lambdas=[1e12, 2.0],
        lam=0.0,
    )
    assert ablation.curve == pytest.approx({1e12: 1.258306, 2.0: 0.671693}, abs=1e-6)
    assert rows(ablation.scoreboard(spark, target=0.5)) == [
        (0, "Target", "the error to beat", 0.5),
        (1, "Base Model", "mean", 1.25831),
        (2, "Model1", "mean + movie", pytest.approx((0.875 / 3) ** 0.5)),
        (3, "Model2", "mean + movie + user", pytest.approx(0.306186, abs=1e-6)),
        (
            4,
            "Model3",
            "mean + movie + user, best lambda of the grid",
            pytest.approx(0.671693, abs=1e-6),
        ),
        (
            5,
            "Final Model",
            "mean + movie + user, lambda 0.0, clamped",
            pytest.approx(0.102062, abs=1e-6),
        ),
    ]


def test_unseen_key_gives_null_rmse_only_for_ablation_steps_using_it(table):
    ablation = run_ablation(
        table(SCHEMA, TRAIN),
        table(SCHEMA, [(4, 10, 3)]),
        MOVIE_AND_USER_EFFECTS,
        lambdas=[2.0],
    )
    assert (ablation.plain, ablation.curve, ablation.final) == (
        [0.5, 1.5, None],
        {2.0: None},
        None,
    )


@pytest.mark.parametrize(
    ("order", "are_cells_many"),
    [
        (list(FIVE_EFFECTS), False),
        (list(FIVE_EFFECTS), True),
        (["genres", "user", "age", "popularity"], False),
    ],
)
def test_fit_with_movie_lookup_table_matches_row_level_biases(
    table, monkeypatch, order, are_cells_many
):
    rng = random.Random(0)
    movies = [(movie, rng.choice(["A", "A|B", None]), movie % 4) for movie in range(20)]
    ratings = [
        (i % 30, rng.randrange(20), rng.randint(1, 5), rng.choice([0, 7, None]))
        for i in range(300)
    ]
    if are_cells_many:
        monkeypatch.setattr("halfstar.operators.effects.ROWS_PER_TASK", 10)
    model = BiasModel.fit(
        table(f"{SCHEMA}, years_to_rating int", ratings),
        {name: FIVE_EFFECTS[name] for name in order},
        movies=measure(
            table("movie_id bigint, genres string, num_ratings_movie bigint", movies)
        ),
    )
    joined = [
        (row[2], *map(str, (*row[:2], row[3], *movies[row[1]][1:]))) for row in ratings
    ]
    joined = pd.DataFrame(
        joined, columns=["rating", "user", "movie", "age", "genres", "popularity"]
    )
    residuals = joined.rating - joined.rating.mean()
    expected = {("mu", "None"): joined.rating.mean()}
    for name in order:
        biases = residuals.groupby(joined[name]).sum() / (
            joined[name].value_counts() + 4.25
        )
        expected |= {(name, key): bias for key, bias in biases.items()}
        residuals -= joined[name].map(biases)
    assert {
        (name, str(key)): bias for name, key, _, bias in model.listing().collect()
    } == pytest.approx(expected)


def test_unseen_key_gives_null_rmse_unless_fallback_is_enabled(table):
    model = BiasModel.fit(table(SCHEMA, TRAIN), MOVIE_AND_USER_EFFECTS, 0)
    holdout_df = table(SCHEMA, [*HELD_OUT, (4, 10, 3)])
    assert rows(evaluate(model.predict(holdout_df))) == [(4, 1, None, None)]
    assert (
        model.predict(holdout_df, fallback=True).where("user_id = 4").first().pred
        == 4.5
    )


def test_batched_lambda_sweep_matches_separate_fits(table, monkeypatch):
    monkeypatch.setattr("halfstar.models.tuning.MAX_VARIANTS_PER_FIT", 2)
    rmse_by_lambda = sweep_lambdas(
        table(SCHEMA, TRAIN),
        table(SCHEMA, HELD_OUT),
        [0.0, 1e12, 2.0],
        MOVIE_AND_USER_EFFECTS,
    )
    assert rmse_by_lambda == pytest.approx(
        {0.0: 0.306186, 1e12: 1.258306, 2.0: 0.671693}, abs=1e-6
    )


def test_tuned_model_validation_rmse_matches_separate_fit(table, monkeypatch):
    monkeypatch.setattr("halfstar.operators.blocks._SMALLEST_BLOCK_SHARE", 1e-6)
    schema = f"{SCHEMA}, num_ratings_movie bigint, genres string, years_to_rating int"
    movies = {
        10: (9, "Drama", 1),
        20: (9, None, None),
        30: (4, "", 1),
        None: (0, None, None),
    }

    def make_enriched_df(ratings: list[tuple]):
        return table(schema, [(*rating, *movies[rating[1]]) for rating in ratings])

    # Cover null keys, duplicates, and a high-bias user whose prediction for the top movie exceeds the rating scale.
    train_df = make_enriched_df(
        [
            *TRAIN,
            *TRAIN,
            (None, None, 0.5),
            *[(4, 30, 5)] * 30,
            *[(2, 30, 1)] * 30,
            *[(1, 10, 5)] * 30,
        ]
    )
    test_df = make_enriched_df(HELD_OUT)
    validation_df = make_enriched_df(
        [(4, 10, 4), (4, 10, 4), (None, 20, 1), (1, None, 2)]
    )
    lam = select_best_setting(sweep_lambdas(train_df, test_df))
    model = BiasModel.fit(train_df, lam=lam)
    predictions_df = model.predict(validation_df)
    assert predictions_df.where("pred < pred_raw").count() == 2
    expected = (lam, model.n, model.mu, evaluate(predictions_df).first().rmse)
    assert tune_and_validate(train_df, test_df, validation_df) == pytest.approx(
        expected, abs=1e-12
    )
    assert tune_and_validate(train_df, test_df, make_enriched_df([])) == pytest.approx(
        (*expected[:3], None)
    )
    assert tune_and_validate(train_df, make_enriched_df([]), validation_df) is None


def test_lambda_grid_and_best_lambda_selection():
    assert LAMBDA_GRID == tuple(2 + step / 4 for step in range(17))
    assert select_best_setting({5: None, 4: 0.8, 3: 0.8, 2: 0.9}) == 3
    assert select_best_setting({5: None}) is None


def test_rejects_negative_lambda(table):
    with pytest.raises(ValueError, match="negative"):
        BiasModel.fit(table(SCHEMA, TRAIN), MOVIE_AND_USER_EFFECTS, -1)


def test_saved_versions_preserve_effect_order_and_biases(spark, table, tmp_path):
    first, second = (
        BiasModel.fit(table(SCHEMA, TRAIN), effects, 2)
        for effects in (USER_FIRST, MOVIE_AND_USER_EFFECTS)
    )
    first.save(OutputFolder(spark, tmp_path), "first")
    second.save(OutputFolder(spark, tmp_path), "second")
    for version, original in (("first", first), (None, second)):
        loaded = BiasModel.load(OutputFolder(spark, tmp_path), version)
        assert (loaded.mu, loaded.lam, list(loaded.effects)) == (
            3.5,
            2,
            list(original.effects),
        )
        assert rows(loaded.listing()) == rows(original.listing())


SYNTHETIC_MOVIES_SQL = """
    SELECT p_partkey AS movie_id, p_name || ' (' || (1930 + (p_partkey * 29) % 68) || ')' AS title,
           p_type || if(p_size % 3 = 0, '', '|' || split_part(p_name, ' ', 1)) AS genres
    FROM {part}"""
SYNTHETIC_RATINGS_SQL = """
    SELECT user_id, movie_id, ts,
           least(10, greatest(1, (movie_id * 7) % 5 + (user_id * 3) % 7 + noise + int(movie_id < 60)
                                 + int((movie_id * 29) % 68 < 30) - 4 * int(user_id % 23 = 0))) / 2D AS rating
    FROM (SELECT o_custkey AS user_id, floor(l_partkey / l_quantity) AS movie_id,
                 (l_orderkey + l_suppkey + l_linenumber) % 3 AS noise,
                 86400L * unix_date(date(l_shipdate)) + (l_orderkey * 131 + l_suppkey * 7 + l_linenumber) % 86400 AS ts
          FROM {lineitem} JOIN {orders} ON l_orderkey = o_orderkey)"""


def test_matches_reference_metrics_on_ratings_with_synthetic_effects(spark, test_data):
    """The ratings are derived from the TPC-H tables, and the expected values were computed outside this library."""
    utc_session = spark.newSession()
    utc_session.conf.set("spark.sql.session.timeZone", "UTC")
    paths = (
        f"{test_data}/sf0.001/{name}.parquet" for name in ("part", "orders", "lineitem")
    )
    part, orders, lineitem = map(utc_session.read.parquet, paths)
    ratings = utc_session.sql(SYNTHETIC_RATINGS_SQL, lineitem=lineitem, orders=orders)
    movies = utc_session.sql(SYNTHETIC_MOVIES_SQL, part=part)
    splits = train_validation_test_split(enrich(ratings, movies))
    assert splits.sizes == {"train": 4869, "test": 535, "validation": 596}
    narrow_train_df = splits.train.drop("genres", "num_ratings_movie")
    ablation = run_ablation(
        narrow_train_df, splits.test, movies=movie_features(ratings, movies)
    )
    assert ablation.plain == pytest.approx(
        [1.189513, 1.101270, 0.429020, 0.424066, 0.420749, 0.427205], abs=1e-6
    )
    final_metrics = evaluate(
        BiasModel.fit(splits.train).predict(splits.validation)
    ).first()
    assert final_metrics.rmse == pytest.approx(0.411850, abs=1e-6)
