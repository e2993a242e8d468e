"""Force the code paths for large or skewed data on small inputs and compare them with brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from halfstar.models.bias import BiasModel
from halfstar.operators.asof import with_next_event
from halfstar.operators.blocks import user_blocks
from halfstar.operators.bootstrap import bootstrap_means
from halfstar.operators.components import connected_components
from halfstar.operators.cooccurrence import common_rater_sums
from halfstar.operators.itemsets import find_frequent_itemsets
from halfstar.operators.lookup import lookup
from halfstar.operators.matching import top_k_by_inner_product
from halfstar.operators.minhash import find_similar_users
from halfstar.operators.ranking import top_k_unseen, top_k
from halfstar.operators.running import with_prior_stats
from halfstar.plans.exploration import mean_by_popularity
from halfstar.plans.genres import genre_year_trends
from halfstar.plans.study import validation_rmse
from halfstar.runtime.measured import measure
from halfstar.statements import load_statements
from tests.support import assert_same_rows, get_query_plan, rows, run_sql


def generate_skewed_ratings(
    n_users: int, n_movies: int
) -> dict[tuple[int, int], float]:
    """Generate random ratings in which user 0 rates every movie and every user rates movie 0."""
    rng = random.Random(5)
    pairs = ((user, movie) for user in range(n_users) for movie in range(n_movies))
    return {
        pair: rng.uniform(-2, 2) for pair in pairs if 0 in pair or rng.random() < 0.25
    }


@pytest.fixture
def pair_table(table):
    return lambda pairs: table(
        "user_id bigint, movie_id bigint, x double", [(*p, x) for p, x in pairs.items()]
    )


def test_lookup_broadcasts_only_within_size_threshold(spark, table):
    texts = measure(
        table(
            "key bigint, n bigint, text string",
            [(i, 1, "x" * 1000) for i in range(100)],
        ),
        weight="n",
    )
    facts_df = spark.range(10**6).selectExpr("id % 100 AS key")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        has_hint = [
            "strategy=broadcast"
            in get_query_plan(lookup(facts_df, texts, "key", [column]))
            for column in ("n", "text")
        ]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert has_hint == [True, False]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(table, no_broadcasts, how):
    keys = [1] * 300 + [None] * 200 + [7] * 100 + list(range(2, 6))
    labels = {1: "one", None: "null", 2: "two", 99: "unused"}
    facts_df = table("key bigint", [(key,) for key in keys]).repartition(6)
    joined_df = lookup(
        facts_df,
        measure(table("key bigint, label string", list(labels.items()))),
        "key",
        how=how,
    )
    expected = {
        "left": [(key, labels.get(key)) for key in keys],
        "inner": [(key, labels[key]) for key in keys if key in labels],
        "semi": [(key,) for key in keys if key in labels],
        "anti": [(key,) for key in keys if key not in labels],
    }
    assert "_salt" in get_query_plan(joined_df) and Counter(rows(joined_df)) == Counter(
        expected[how]
    )


def test_hot_key_with_duplicate_rows_is_spread_across_partitions(
    spark, table, no_broadcasts
):
    facts_df = spark.range(0, 9000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = lookup(
            facts_df, measure(table("key bigint, label string", [(0, "hot")])), "key"
        )
        partition_ids = rows(
            joined_df.where("label <=> 'hot' OR key < 0").selectExpr(
                "spark_partition_id()"
            )
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_ids) == 3000 and max(Counter(partition_ids).values()) < 1500


def test_requests_with_null_or_unseen_users_are_spread_across_partitions(
    spark, table, no_broadcasts
):
    history_df = table(
        "user_id bigint, rating double", [(user, 1 + user % 5) for user in range(300)]
    )
    model = BiasModel.fit(history_df, {"user": "user_id"}, lam=0)
    user_expr = (
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id % 300 END AS user_id"
    )
    requests_df = spark.range(0, 9000, 1, 4).selectExpr("id AS request_id", user_expr)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        scored = rows(
            model.predict(requests_df, fallback=True).selectExpr(
                "request_id", "pred", "spark_partition_id()"
            )
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert [pred for _, pred, _ in scored] == [
        1 + i % 5 if i % 3 == 2 else 3 for i in range(9000)
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in scored).values())
        < 2 * 9000 / 8
    )


def test_duplicate_rows_get_independent_bootstrap_weights(spark, monkeypatch):
    values_df = spark.range(6000).selectExpr("id % 2 AS x")
    means = rows(bootstrap_means(values_df, "x", ["x"], 400, seed=1))
    assert np.std([mean for _, mean in means]) == pytest.approx(
        0.5 / 6000**0.5, rel=0.15
    )
    monkeypatch.setattr("halfstar.operators.bootstrap.COPIES_PER_RUN", 7)
    assert (
        rows(bootstrap_means(values_df.repartition(5), "x", ["x"], 400, seed=1))
        == means
    )


def test_full_study_works_without_broadcast_joins(spark, odd_data, no_broadcasts):
    assert_same_rows(
        validation_rmse(spark, odd_data).toArrow(),
        run_sql(odd_data, load_statements()["validation_rmse"]),
    )


def test_running_totals_with_hot_keys(table, no_broadcasts):
    rng = random.Random(1)
    timestamps = [
        -(2**20) - 1,
        -1,
        0,
        2**20 - 1,
        2**20,
        *(rng.randrange(10**7) for _ in range(40)),
    ]
    history = [
        (
            rng.choice([1, 1, rng.randint(2, 30)]),
            rng.choice(timestamps),
            rng.randint(1, 5),
        )
        for _ in range(300)
    ]
    df = table("key bigint, ts bigint, rating double", history)
    actual = rows(with_prior_stats(df, df, "key", "prior"))
    assert [row[:3] for row in actual] == sorted(history)
    for key, ts, _, n, mean in actual:
        prior_ratings = [
            rating
            for other_key, other_ts, rating in history
            if other_key == key and other_ts < ts
        ]
        assert (n, mean) == (
            len(prior_ratings),
            sum(prior_ratings) / len(prior_ratings) if prior_ratings else None,
        )


def test_next_event_has_inclusive_bounds_and_crosses_time_buckets(table):
    events_df = table(
        "key int, ts bigint, id int",
        [(1, 100, 9), (1, 100, 8), (1, 105, 1), (1, -3, 2), (None, 100, 3)],
    )
    requests = [
        (1, 89),
        (1, 90),
        (1, 90),
        (1, 100),
        (1, 101),
        (1, 106),
        (1, -13),
        (2, 100),
        (None, 100),
    ]
    matched_df = with_next_event(
        table("key int, ts bigint", requests), events_df, ["key"], within=10
    )
    expected = [None, 8, 8, 8, 1, None, 2, None, None]
    actual = Counter(rows(matched_df.select("key", "ts", "next_event.id")))
    assert actual == Counter(
        (*row, match) for row, match in zip(requests, expected, strict=True)
    )


def test_top_k_unseen_skips_any_number_of_seen_movies(table):
    scores = {movie: float(-(movie // 2)) for movie in range(60)}
    seen = {
        1: set(),
        2: {0, 2},
        3: set(range(60)) - {31, 58, 59},
        4: set(range(59)),
        5: set(range(60)),
    }
    recommendations_df = top_k_unseen(
        table("user_id bigint", [(user,) for user in seen]),
        table(
            "user_id bigint, movie_id bigint",
            [(user, movie) for user in seen for movie in seen[user]] * 2,
        ),
        table("movie_id bigint, merit double", list(scores.items())),
        k=2,
    )
    expected = [
        (1, 1, 0),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 31),
        (3, 2, 58),
        (4, 1, 59),
    ]
    assert rows(recommendations_df.drop("merit")) == expected


def test_common_rater_sums_across_multiple_tiles_and_shards(pair_table, monkeypatch):
    monkeypatch.setattr("halfstar.operators.cooccurrence.PRODUCTS_AT_ONCE", 50)
    pairs = generate_skewed_ratings(40, 25)
    expected = defaultdict(lambda: np.zeros(4))
    for ((user, a), x), ((other_user, b), y) in combinations(pairs.items(), 2):
        if user == other_user:
            expected[a, b] += (1, x * y, x * x, y * y)
    sums = common_rater_sums(
        pair_table(pairs), "x", min_common=3, movies_per_band=7, ratings_per_task=60
    ).collect()
    assert len(sums) == sum(totals[0] >= 3 for totals in expected.values())
    for row in sums:
        (a, aa), (b, bb) = sorted([(row.movie_x, row.xx), (row.movie_y, row.yy)])
        np.testing.assert_allclose((row.n_common, row.xy, aa, bb), expected[a, b])


def test_common_rater_sums_accepts_counts_with_duplicates_and_null_keys(table):
    pairs = [
        (user, movie, 1.0 + (movie or 0))
        for user in (1, 2, None)
        for movie in (1, 2, None)
    ] + [(1, 3, 2.0)]
    pairs = table("user_id bigint, movie_id bigint, x double", pairs)
    # Movie 3 has only one distinct rater, regardless of its rating count.
    counts = table(
        "movie_id bigint, n bigint", [(1, 2), (1, 1), (2, 50), (3, 9), (None, 4)]
    )

    def collect_sums(pairs_df, counts_df) -> list[tuple]:
        sums_df = common_rater_sums(pairs_df, "x", min_common=3, counts=counts_df)
        return rows(
            sums_df.selectExpr("movie_x", "movie_y", "n_common", "xy", "xx", "yy")
        )

    expected = [
        (None, 1, 3, 6.0, 3.0, 12.0),
        (None, 2, 3, 9.0, 3.0, 27.0),
        (1, 2, 3, 18.0, 12.0, 27.0),
    ]
    assert collect_sums(pairs, counts) == collect_sums(pairs, None) == expected
    assert collect_sums(pairs.limit(0), counts.limit(0)) == []


@pytest.mark.parametrize("ratings_per_task", [60, 10**6])
def test_pruning_by_rater_count_keeps_all_similar_pairs(pair_table, ratings_per_task):
    n_raters = [1 + movie * movie // 4 for movie in range(20)]
    pairs_df = pair_table(
        {(user, movie): 0.0 for movie, n in enumerate(n_raters) for user in range(n)}
    )
    sums_df = common_rater_sums(
        pairs_df, min_share=0.5, movies_per_band=4, ratings_per_task=ratings_per_task
    )
    actual = {
        tuple(sorted((row.movie_x, row.movie_y))): row.n_common
        for row in sums_df.collect()
    }
    assert actual == {
        (a, b): n_raters[a]
        for a, b in combinations(range(20), 2)
        if n_raters[a] >= n_raters[b] // 2
    }


def test_block_product_matches_dense_product_without_shuffling_blocks(
    table, pair_table, no_broadcasts
):
    pairs = generate_skewed_ratings(50, 12)
    matrix = np.zeros((50, 12))
    vectors = np.random.default_rng(0).normal(size=(12, 3))
    matrix[*zip(*pairs, strict=True)] = list(pairs.values())
    vectors_df = table(
        "movie_id bigint, vector array<double>", list(enumerate(vectors.tolist()))
    )
    with user_blocks(pair_table(pairs), len(pairs), 12, pairs_per_block=15) as blocks:
        product_df = blocks.sum_by_movie(
            vectors_df,
            3,
            lambda b, v: b.sum_by_movie(b.sum_by_user(v, b.values["x"]), b.values["x"]),
            3,
        )
        plan_above_cache = (
            get_query_plan(product_df)
            .split("== Physical Plan ==")[1]
            .split("InMemoryTableScan")[0]
        )
        actual = [vector for _, vector in rows(product_df)]
    np.testing.assert_allclose(actual, matrix.T @ matrix @ vectors)
    assert blocks.n_blocks > 8 and plan_above_cache.count("Exchange") == 1


def test_blocks_recover_from_lost_cache_and_shuffle_files(spark, table, pair_table):
    pairs = generate_skewed_ratings(50, 12)
    ones_df = table(
        "movie_id bigint, vector array<double>", [(movie, [1.0]) for movie in range(12)]
    )

    def compute_product(blocks):
        return rows(
            blocks.sum_by_movie(
                ones_df, 1, lambda block, v: block.sum_by_movie(block.sum_by_user(v)), 1
            )
        )

    with user_blocks(pair_table(pairs), len(pairs), 12, pairs_per_block=50) as blocks:
        before = compute_product(blocks)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        assert compute_product(blocks) == before


def test_top_k_by_inner_product_across_multiple_tiles(table):
    queries, movies = np.random.default_rng(0).normal(size=(2, 30, 4))
    query_rows = [
        (i, vector, list(range(i))) for i, vector in enumerate(queries.tolist())
    ]
    matches_df = top_k_by_inner_product(
        measure(
            table(
                "query_id bigint, vector array<double>, excluded array<bigint>",
                query_rows,
            )
        ),
        measure(
            table(
                "movie_id bigint, vector array<double>",
                list(enumerate(movies.tolist())),
            )
        ),
        k=3,
        movies_per_tile=4,
    )
    scores = queries @ movies.T
    best = {i: i + np.argsort(-scores[i, i:])[:3] for i in range(30)}
    assert rows(matches_df.drop("score")) == [
        (i, rank, m) for i in best for rank, m in enumerate(best[i], start=1)
    ]


def test_similar_users_handles_many_identical_users_with_small_run_length(table):
    ratings = [(user, movie) for user in range(300) for movie in range(3)] + [
        (999, movie) for movie in (7, 8, 9)
    ]
    df = table("user_id bigint, movie_id bigint", ratings)
    actual = rows(
        find_similar_users(df, k=2, min_movies=3, seed=1, orders=3, run_length=10)
    )
    assert [(user, rank, jaccard) for user, rank, _, jaccard in actual] == [
        (user, rank, 1.0) for user in range(300) for rank in (1, 2)
    ]


def test_similar_users_are_deterministic_and_close_to_exact_neighbours(table):
    rng = random.Random(6)
    movie_sets = [set(rng.sample(range(40), 8)) for _ in range(120)]
    ratings_df = table(
        "user_id bigint, movie_id bigint",
        [(user, m) for user, seen in enumerate(movie_sets) for m in seen],
    )
    first_run, second_run = (
        rows(find_similar_users(df, k=2, min_movies=3, seed=1, orders=8, run_length=8))
        for df in (ratings_df, ratings_df.repartition(7))
    )
    exact_total = sum(
        sum(sorted(len(a & b) / len(a | b) for b in movie_sets if b is not a)[-2:])
        for a in movie_sets
    )
    assert (
        first_run == second_run
        and sum(row[3] for row in first_run) >= 0.9 * exact_total
    )


def test_each_long_chain_forms_one_connected_component(table):
    shuffled = random.Random(2).sample(range(100, 164), 64)
    edges = (
        [(i, i + 1) for i in range(40)]
        + list(zip(shuffled, shuffled[1:]))
        + [(500, 500)]
    )
    roots = connected_components(table("a bigint, b bigint", edges))
    assert rows(roots.df) == [(node, 0) for node in range(1, 41)] + [
        (node, 100) for node in range(101, 164)
    ]


def test_top_k_applies_partial_limit_before_shuffle(spark):
    assert "Partial" in get_query_plan(
        top_k(spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id", 3)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_data):
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in get_query_plan(
        mean_by_popularity(spark, odd_data)
    )
    plan = get_query_plan(genre_year_trends(spark, odd_data))
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert not any(
        node in plan
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "EvalPython")
    )


def test_frequent_itemsets_are_unchanged_when_hot_movie_candidates_are_sharded(
    pair_table, monkeypatch
):
    monkeypatch.setattr("halfstar.operators.itemsets.SETS_PER_TASK", 6)
    pairs = generate_skewed_ratings(80, 9)
    counts = Counter()
    for user in range(80):
        rated = [movie for movie in range(9) if (user, movie) in pairs]
        counts.update(
            subset
            for size in range(1, len(rated) + 1)
            for subset in combinations(rated, size)
        )
    actual = [
        (tuple(movies), n)
        for movies, n in rows(
            find_frequent_itemsets(pair_table(pairs).drop("x"), min_users=5)
        )
    ]
    assert actual == sorted((subset, n) for subset, n in counts.items() if n >= 5)


def test_full_study_runs_fewer_than_40_spark_jobs(spark, test_data):
    spark.sparkContext.setJobGroup("study", "counted")
    try:
        validation_rmse(spark, f"{test_data}/sf0.01").collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("study")) < 40
