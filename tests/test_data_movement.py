"""Tests for shuffle, spill and write volume per rating when there are too many users to broadcast."""

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pytest

from halfstar.functions.literals import named
from halfstar.jobs import find_jobs
from halfstar.models.factors import (
    FactorModel,
    Factorisation,
    fold_in_ratings,
    factor_table,
)
from halfstar.models.features import FeatureTables
from halfstar.operators.blocks import Block, user_blocks
from halfstar.operators.bundles import (
    ARROW_BATCH_BYTES_KEY,
    apply_by_block,
    narrow_rows,
)
from halfstar.operators.cooccurrence import common_rater_sums, choose_num_shards
from halfstar.operators.minhash import find_similar_users
from halfstar.operators.ranking import score_order_sql, top_k
from halfstar.operators.split import StratifiedSampler
from halfstar.operators.summaries import (
    activity,
    count_by,
    mean_by,
    profile,
    profile_counts,
    aggregate_by_grouping_sets,
    value_shares,
)
from halfstar.runtime.scratch import spill
from halfstar.settings import LAMBDA
from halfstar.sources.output import OutputFolder
from halfstar.sources.schemas import PAIR_KEYS
from halfstar.sources.tables import read_table, read_valid_ratings
from halfstar.statements import load_statements
from tests.datasets import make_event, write_tables
from tests.support import assert_same_rows, rows, run_sql, collect_stage_metrics

N_RATINGS, N_USERS, N_MOVIES = 40_000, 5_000, 40


@pytest.fixture(scope="module")
def crowd(tmp_path_factory) -> str:
    """Write unsorted synthetic ratings and score requests for many users and few movies, and return the directory."""
    rng = np.random.default_rng(3)
    users = rng.integers(N_USERS, size=N_RATINGS)
    movies = rng.integers(N_MOVIES, size=N_RATINGS)
    stars = (
        np.clip(np.rint(4 + users % 3 + movies % 4 + rng.normal(size=N_RATINGS)), 1, 10)
        / 2
    )
    timestamps = rng.integers(1_500_000_000, 1_600_000_000, N_RATINGS)
    ratings = list(
        zip(
            users.tolist(),
            movies.tolist(),
            stars.tolist(),
            timestamps.tolist(),
            strict=True,
        )
    )
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        ratings=ratings,
        movies=[
            (i, f"Film {i} ({1990 + i % 7})", f"Kind {i % 5}|Mood {i % 3}")
            for i in range(N_MOVIES)
        ],
        score_requests=[
            (i, user, movie, ts)
            for i, (user, movie, _, ts) in enumerate(ratings[:2000])
        ],
    )


@pytest.fixture
def small_broadcasts(spark) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def shuffled_per_rating(stages: list) -> float:
    bytes_written = (
        stage.shuffleWriteBytes() + stage.diskBytesSpilled() + stage.outputBytes()
        for stage in stages
    )
    return sum(bytes_written) / N_RATINGS


def count_full_scans(stages: list) -> float:
    """Return the number of input records the stages read, as a multiple of the ratings row count."""
    return sum(stage.inputRecords() for stage in stages) / N_RATINGS


@pytest.fixture
def run(spark, crowd, small_broadcasts) -> Callable[[str], list]:
    """Provide a function that runs a job, checks it against its reference SQL, if any, and returns stage metrics."""

    def run_job(name: str) -> list:
        results = []
        stages = collect_stage_metrics(
            spark, lambda: results.append(find_jobs()[name](spark, crowd).toArrow())
        )
        if name in load_statements():
            assert_same_rows(results[0], run_sql(crowd, load_statements()[name]))
        return stages

    return run_job


def test_hot_key_duplicates_are_pre_aggregated_before_reaching_their_block(spark):
    skewed_df = spark.range(0, 9000, 1, 3).selectExpr(
        "if(id % 3 = 0, id, -1) AS user_id", "1L AS n"
    )

    def count_rows(_, block: pa.Table) -> pa.Table:
        return pa.table(
            {"n_rows": [block.num_rows], "n": [sum(block["n"].to_pylist())]}
        )

    sizes = rows(
        apply_by_block([skewed_df], 10, count_rows, "n_rows bigint, n bigint", ["n"])
    )
    assert sum(n for _, n in sizes) == 9000 and max(n_rows for n_rows, _ in sizes) < 400


def test_cross_validation_avoids_shuffling_rows_per_user_and_lambda(run):
    assert shuffled_per_rating(run("kfold_lambda_tuning")) < 130


def test_effect_selection_shuffles_ratings_once_for_all_steps(run):
    assert shuffled_per_rating(run("greedy_effect_selection")) < 110


def test_feature_regression_uses_colocated_joins_for_users_and_pairs(run):
    assert shuffled_per_rating(run("feature_model_predictions")) < 105


def test_vectorised_posterior_solve_matches_explicit_inverse(monkeypatch):
    settings = Factorisation()
    inputs = np.random.default_rng(1).normal(size=(5000, 9, 7))
    gram, rhs = inputs.mT @ inputs, inputs.sum(axis=1)
    inverse = np.linalg.inv(gram + settings.penalty * np.eye(7))
    monkeypatch.delattr(np.linalg, "inv")
    mean, covariance = settings.posterior(
        np.hstack([gram[:, *np.triu_indices(7)], rhs])
    )
    np.testing.assert_allclose(
        covariance, settings.noise_variance * inverse, atol=1e-13
    )
    np.testing.assert_allclose(mean, np.einsum("nij,nj->ni", inverse, rhs), atol=1e-13)


@pytest.fixture
def block_per_core(monkeypatch) -> None:
    monkeypatch.setattr("halfstar.operators.blocks._SMALLEST_BLOCK_SHARE", 1e-6)


def test_user_factors_are_saved_without_a_shuffle(
    spark, crowd, block_per_core, no_broadcasts, tmp_path
):
    model = FactorModel.fit(read_valid_ratings(spark, crowd), tolerance=1)
    output = OutputFolder(spark, tmp_path)
    stages = collect_stage_metrics(spark, lambda: model.save(output))
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= N_MOVIES
    saved_df = factor_table(output, "user").read(only=model.users.select("user_id"))
    assert rows(saved_df) == rows(model.users.df)


def test_neighbour_predictions_join_residuals_within_blocks(run):
    assert shuffled_per_rating(run("neighbour_predictions")) < 75


def test_neighbour_predictions_reuse_rater_counts_from_bias_fit(run):
    assert count_full_scans(run("neighbour_predictions")) < 5.8


def max_shuffle_records_per_task(stages: list) -> float:
    return max(
        stage.shuffleReadRecords() / max(1, stage.numTasks()) for stage in stages
    )


def test_similar_user_search_scales_task_count_to_bound_task_size(
    spark, crowd, monkeypatch
):
    ratings = read_valid_ratings(spark, crowd)
    results = []

    def search() -> None:
        results.append(
            rows(
                find_similar_users(
                    ratings,
                    k=5,
                    min_movies=5,
                    seed=1,
                    min_quality=0,
                    orders=2,
                    run_length=50,
                )
            )
        )

    baseline_records = max_shuffle_records_per_task(
        collect_stage_metrics(spark, search)
    )
    bytes_per_task = 1_000_000 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr("halfstar.operators.minhash.BYTES_PER_TASK", bytes_per_task)
    assert (
        max_shuffle_records_per_task(collect_stage_metrics(spark, search))
        < baseline_records / 2
        and results[0] == results[1]
    )


def test_bias_fit_subtracts_user_biases_within_blocks(run):
    assert shuffled_per_rating(run("refresh_bias_model")) < 40


def test_factor_updates_do_not_shuffle_bucketed_user_statistics(
    spark, block_per_core, tmp_path
):
    rng = np.random.default_rng(4)
    users = np.arange(9000) // 3
    movies = rng.integers(N_MOVIES, size=9000)
    stars = rng.uniform(1, 5, 9000)
    ratings = list(
        zip(users.tolist(), movies.tolist(), stars.tolist(), [0] * 9000, strict=True)
    )
    events = [
        make_event(user, user, user % N_MOVIES, 4.0, user) for user in range(1000, 3100)
    ]
    data_dir = write_tables(tmp_path / "data", ratings=ratings, rating_events=events)
    output = OutputFolder(spark)
    model = FactorModel.fit(read_valid_ratings(spark, data_dir), tolerance=1)
    model.save(output)
    user_table = factor_table(output, "user")
    pairs = read_table(spark, data_dir, "rating_events").selectExpr(
        "user_id", "movie_id", "rating - 3 AS centred"
    )

    def update_factors() -> None:
        updated_users, _ = fold_in_ratings(
            model.settings,
            pairs,
            user_table.read(),
            model.movies,
            user_table.n_buckets(),
        )
        output.publish(
            "batch", user_factors=user_table.upsert(updated_users, is_dealt=True)
        )

    assert sum(
        stage.shuffleWriteBytes()
        for stage in collect_stage_metrics(spark, update_factors)
    ) < 50 * len(events)
    expected = Counter(dict(rows(model.users.df.select("user_id", "n")))) + Counter(
        range(1000, 3100)
    )
    assert rows(user_table.read().select("user_id", "n")) == sorted(expected.items())


def test_high_cardinality_column_is_profiled_with_bounded_task_size(spark, monkeypatch):
    monkeypatch.setattr("halfstar.operators.summaries.VALUES_PER_TASK", 500)
    df = spark.range(0, 12_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS ts", "string(id % 7) AS genres"
    )
    actual = []
    stages = collect_stage_metrics(
        spark,
        lambda: actual.extend(rows(profile(df, many_valued=["ts"], about_rows=12_000))),
    )
    assert actual == rows(profile(df)) and max_shuffle_records_per_task(stages) < 500


def test_popularity_is_recomputed_per_movie_instead_of_shuffled_with_ratings(run):
    assert shuffled_per_rating(run("train_only_popularity")) < 55


def test_ratings_are_not_reshuffled_per_tile(spark, crowd):
    pairs = spill(
        read_valid_ratings(spark, crowd)
        .groupBy("user_id", "movie_id")
        .agg({"ts": "avg"})
        .toDF(*PAIR_KEYS, "x")
    )

    def measure_shuffle_bytes(movies_per_band: int) -> int:
        stages = collect_stage_metrics(
            spark,
            lambda: common_rater_sums(
                pairs, "x", movies_per_band=movies_per_band
            ).collect(),
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(N_MOVIES // 8) < 1.2 * measure_shuffle_bytes(N_MOVIES)


@pytest.mark.parametrize(("n_bands", "cores"), [(6, 12), (7, 16), (7, 32)])
def test_large_tiles_are_sharded_only_when_ratings_far_outnumber_cells(n_bands, cores):
    n_tiles = n_bands * (n_bands + 1) // 2
    rater_counts = np.full((n_bands, 1400), 15_000)
    assert choose_num_shards(rater_counts, n_tiles, cores) == 1
    assert choose_num_shards(20 * rater_counts, n_tiles, cores) > 1
    assert choose_num_shards(rater_counts[:1], 1, cores) >= cores // 2


def test_tile_pruning_preserves_top_k_neighbours(table):
    values = np.random.default_rng(5).normal(size=(12, 120))
    # Eight movies tie after rounding, and one is a zero vector with undefined cosine similarity.
    values[:, 1:8] = values[:, :1] + 1e-12 * values[:, 1:8]
    values[:, 8] = 0
    pairs = table(
        "user_id bigint, movie_id bigint, x double",
        [(*index, float(x)) for index, x in np.ndenumerate(values)],
    )
    pairs = spill(pairs)

    def find_neighbours(nearest: int | None) -> tuple[int, list[tuple]]:
        sums = spill(common_rater_sums(pairs, "x", movies_per_band=60, nearest=nearest))
        symmetric_pairs_sql = "stack(2, movie_x, movie_y, movie_y, movie_x) AS (a, b)"
        cosines = sums.selectExpr(
            symmetric_pairs_sql, "try_divide(xy, sqrt(xx * yy)) AS cosine"
        ).dropna()
        return sums.count(), rows(
            top_k(cosines, ["a"], score_order_sql("cosine", "b"), 3)
        )

    (n_total, expected), (n_retained, actual) = find_neighbours(None), find_neighbours(
        3
    )
    assert actual == expected and len(actual) == 3 * 119 and n_retained < n_total / 8


def test_effect_order_comparison_shuffles_ratings_once(run):
    assert shuffled_per_rating(run("effect_order_comparison")) < 60


def test_liked_probability_does_not_materialise_training_examples(run):
    assert shuffled_per_rating(run("liked_probability")) < 60


def test_hot_user_detection_does_not_add_an_event_shuffle(
    spark, crowd, small_broadcasts, tmp_path
):
    tables = {
        name: rows(read_table(spark, crowd, name)) for name in ("ratings", "movies")
    }
    events = [make_event(i, i % N_USERS, i % N_MOVIES, 4.0, i) for i in range(20_000)]
    data_dir = write_tables(tmp_path, rating_events=events, **tables)
    stages = collect_stage_metrics(
        spark, lambda: find_jobs()["liked_probability"](spark, data_dir).toArrow()
    )
    # Expect two shuffles: one to deduplicate redelivered events and one to join with the users.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.2 * len(events)


def test_features_cover_all_genres_and_codegen_stays_under_jit_limit(
    spark, table, capsys
):
    genre_counts = np.arange(1, 11)
    stars = np.arange(1, 11) / 2
    movies = table(
        "movie_id bigint, genres string",
        [(n, "|".join("abcdefghij"[:n])) for n in genre_counts.tolist()],
    )
    ratings = [
        (1, movie, rating, 0)
        for movie, rating in zip(genre_counts.tolist(), stars.tolist(), strict=True)
    ]
    pairs = spill(
        table(
            "user_id bigint, movie_id bigint, rating double, years_to_rating int",
            ratings,
        )
    )
    examples = FeatureTables.of(pairs, 3.0, movies).attach(pairs, leave_out_own=True)

    residuals = (stars - 3) * LAMBDA / (1 + LAMBDA)
    expected = []
    for n_genres in genre_counts:
        bias = residuals[genre_counts != n_genres].sum() / (9 + LAMBDA)
        residuals_by_genre = [
            residuals[(genre_counts != n_genres) & (genre_counts > genre)]
            for genre in range(n_genres)
        ]
        genre_affinity = np.mean(
            [
                (group - bias).sum() / (len(group) + LAMBDA)
                for group in residuals_by_genre
            ]
        )
        expected.append(
            (
                n_genres,
                genre_affinity,
                np.mean([len(group) for group in residuals_by_genre]) / (9 + LAMBDA),
            )
        )
    np.testing.assert_allclose(
        rows(examples.select("movie_id", "genre_liking", "genre_habit")),
        expected,
        atol=1e-12,
    )

    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        examples.explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_narrow_rows_temporarily_overrides_only_the_default_byte_limit(spark):
    def get_byte_limit() -> str | None:
        return spark.sparkContext.getLocalProperty(ARROW_BATCH_BYTES_KEY)

    with narrow_rows(spark):
        assert (
            get_byte_limit() == str(2**31 - 1)
            and spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
        )
    spark.conf.set(ARROW_BATCH_BYTES_KEY, "4096")
    try:
        with narrow_rows(spark):
            assert get_byte_limit() == "4096"
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
    assert get_byte_limit() is None


def test_split_stores_sequence_numbers_compactly(spark):
    ratings = spark.range(N_RATINGS).selectExpr(
        "id div 8 AS user_id", "id % 8 AS movie_id", "3D AS rating", "id AS ts"
    )
    assert (
        shuffled_per_rating(
            collect_stage_metrics(
                spark,
                lambda: StratifiedSampler().issue_tickets(ratings.coalesce(1), {1: 0}),
            )
        )
        < 2
    )


def test_user_biases_are_materialised_only_for_selected_lambda(run):
    assert shuffled_per_rating(run("tune_refit_validate")) < 95


def test_tuned_model_is_validated_without_refitting(run):
    assert count_full_scans(run("tune_refit_validate")) < 12


def test_report_tables_share_ratings_scans(run):
    assert count_full_scans(run("exploration_report")) < 12


@pytest.mark.parametrize("copies", [0, 3])
def test_pre_aggregated_summaries_match_row_level_summaries(table, copies):
    records = [
        (1, 1, 4.0, "A"),
        (1, 2, None, ""),
        (None, None, None, None),
        (2, 1, 0.5, "A"),
        (2, 1, 4.0, "a"),
    ]
    df = table(
        "user_id bigint, movie_id bigint, rating double, title string",
        records * copies + records[:copies],
    )
    rating_counts, title_counts = aggregate_by_grouping_sets(
        df, [("movie_id", "rating"), ("title",)], n="count(1)"
    )
    user_counts = count_by(df, "user_id")
    assert rows(mean_by(rating_counts, ["movie_id"], weight="n")) == rows(
        mean_by(df, ["movie_id"])
    )
    assert rows(mean_by(rating_counts, weight="n")) == rows(mean_by(df))
    assert rows(value_shares(rating_counts, "rating", weight="n")) == rows(
        value_shares(df, "rating")
    )
    assert rows(activity(rating_counts, weight="n", users=user_counts)) == rows(
        activity(df)
    )
    profile_df = profile(rating_counts, "n", only=["movie_id", "rating"]).union(
        profile(title_counts, "n", only=["title"])
    )
    assert rows(profile_df.union(profile_counts(user_counts, "user_id"))) == rows(
        profile(df)
    )


def test_lambda_search_shuffles_ratings_once_for_all_trials(run):
    assert shuffled_per_rating(run("lambda_search")) < 85


def test_activity_effect_is_fitted_from_per_user_aggregates(run):
    assert shuffled_per_rating(run("user_activity_effect")) < 50


def test_genre_profiles_are_aggregated_within_user_blocks(run):
    assert (
        sum(stage.shuffleWriteRecords() for stage in run("user_genre_profile"))
        < N_USERS
    )


def test_serving_model_is_fitted_on_narrow_rows(run):
    assert shuffled_per_rating(run("stream_score_requests")) < 20


def test_row_chunked_block_sums_match_dense_matrix_product(monkeypatch):
    monkeypatch.setattr("halfstar.operators.blocks._ENTRIES_AT_ONCE", 16)
    rng = np.random.default_rng(2)
    is_rated = rng.random((90, 30)) < 0.1
    is_rated[0] = is_rated[:, 0] = True
    values = rng.normal(size=(90, 30)) * is_rated
    user_vectors = rng.random((90, 4))
    movie_vectors = rng.random((30, 4))
    block = Block(np.arange(90), np.arange(30), *np.nonzero(is_rated), {})
    for matrix, weights in ((is_rated, None), (values, values[is_rated])):
        np.testing.assert_allclose(
            block.sum_by_user(movie_vectors, weights), matrix @ movie_vectors
        )
        np.testing.assert_allclose(
            block.sum_by_movie(user_vectors, weights), matrix.T @ user_vectors
        )


def test_factor_fit_packs_ratings_in_one_shuffle_without_intermediate_writes(
    spark, crowd
):
    ratings = read_valid_ratings(spark, crowd)
    models = []
    stages = collect_stage_metrics(
        spark, lambda: models.append(FactorModel.fit(ratings, tolerance=1))
    )
    assert (
        sum(stage.outputBytes() for stage in stages) == 0
        and shuffled_per_rating(stages) < 30
    )
    pairs = ratings.groupBy(*PAIR_KEYS).agg(
        *named(n_repeats="count(1) - 1", rating="avg(rating)")
    )
    assert rows(models[0].repeats.df) == rows(pairs.where("n_repeats > 0"))
    assert rows(models[0].users.df.select("user_id", "n")) == rows(
        pairs.groupBy("user_id").count()
    )


@pytest.mark.parametrize("n_movies", [255, 257, 65_537])
def test_packed_blocks_preserve_movie_ids_at_integer_width_boundaries(spark, n_movies):
    pairs = spark.range(n_movies).selectExpr(
        "id % 7 AS user_id", "id AS movie_id", "double(id) AS x"
    )
    movie_vectors = pairs.selectExpr("movie_id", "array(1D) AS vector")

    def unpack_block(block: Block, _) -> dict[str, np.ndarray]:
        return {
            "user_id": block.users[block.row],
            "movie_id": block.movies[block.column],
            **block.values,
        }

    with user_blocks(pairs, n_movies, n_movies) as blocks:
        assert rows(
            blocks.apply(
                movie_vectors,
                1,
                unpack_block,
                "user_id bigint, movie_id bigint, x double",
            )
        ) == rows(pairs)
