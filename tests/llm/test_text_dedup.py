import itertools
import math
import random
import re
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import text_dedup
from halfstar.llm.buckets import map_tiles, build_star_edges
from halfstar.llm.jobs import text_duplicates
from halfstar.llm.shingles import OnePermutationHasher, choose_lsh_bands, shingle_sets
from halfstar.llm.statements import TEXT_DUPLICATES_SQL
from halfstar.llm.text_dedup import (
    SimilarityConfig,
    drop_near_duplicate_texts,
    near_duplicate_texts,
)
from tests.llm.support import DOCUMENTS_SCHEMA, components, generate_text, run_sql
from tests.support import assert_same_rows, rows

TRIGRAM_SIMILARITY = SimilarityConfig(3, 0.85)


def shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        if words
        else set()
    )


def brute_force_dedup(documents: list[tuple]) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text in documents}
    pairs = itertools.combinations(sets.items(), 2)
    component_ids = components(
        sets,
        [
            (a, b)
            for (a, x), (b, y) in pairs
            if x and 100 * len(x & y) >= 85 * len(x | y)
        ],
    )
    return sorted(
        (
            doc_id,
            len(sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, _ in documents
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def test_shingle_counts_match_reference_tokenizer():
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b",
        " A\x0bb\x0cc\rd ",
        "a a a a a",
        "É é É é",
        "a\xa0b\x1cc\x85d e",
    ]
    assert [len(hashes) for hashes in shingle_sets(pa.array(texts), 3)] == [
        len(shingles(text)) for text in texts
    ]


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_minhash_estimates_jaccard_even_with_mostly_empty_bins(size):
    hasher = OnePermutationHasher(256)
    rng = np.random.default_rng(0)
    match_rates = []
    for union in rng.integers(1 << 64, size=(50, size), dtype=np.uint64):
        left = np.sort(union[: size * 5 // 6])
        right = np.sort(union[size // 3 :])
        assert np.isin(hasher.signature(left), left).all()
        match_rates.append(np.mean(hasher.signature(left) == hasher.signature(right)))
    assert np.mean(match_rates) == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.8, 0.85, 0.99, 1])
def test_lsh_bands_meet_false_negative_bound(threshold):
    n_bands, band_width = choose_lsh_bands(threshold, 1e-5)
    assert (1 - threshold**band_width) ** n_bands <= 1e-5


def test_star_edges_link_bucket_members_to_highest_degree_node(frame):
    memberships = [(node, 1) for node in range(5)] + [(3, 2), (9, 2), (7, 3)]
    actual = rows(
        build_star_edges(frame("node long, bucket long", memberships)).select(
            "node", "bucket", "centre"
        )
    )
    assert actual == sorted((node, bucket, 3) for node, bucket in memberships[:-1])


def test_skewed_buckets_and_edge_case_texts_match_brute_force(frame, no_broadcasts):
    rng = random.Random(2)
    base = generate_text(rng, 120)
    long_text = generate_text(rng, 60_000)
    numbered_words = [f"w{i}" for i in range(22)]
    # Each variant is too dissimilar to match the base but gets its own near-duplicate below.
    # A single star graph per bucket would miss these pairs.
    variants = [apply_random_edits(rng, base, 4) for _ in range(25)]
    chain = list(
        itertools.accumulate(
            range(12),
            lambda text, _: apply_random_edits(rng, text, 2),
            initial=generate_text(rng, 100),
        )
    )
    texts = [
        None,
        None,
        "",
        " ",
        "a",
        "A",
        "a b",
        "a  B",
        "É",
        "é",
        long_text,
        apply_random_edits(rng, long_text, 50),
        *[base] * 40,
    ]
    texts += [
        *variants,
        *(apply_random_edits(rng, text, 3) for text in variants),
        *chain,
    ]
    texts += [apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(80)]
    texts += [" ".join(numbered_words[:n]) for n in (22, 19)]
    rng.shuffle(texts)
    documents = [(2**62 - 7 * i if i % 2 else -i, text) for i, text in enumerate(texts)]
    conflicting_columns_df = frame(DOCUMENTS_SCHEMA, documents).selectExpr(
        "*", "1 AS node", "2 AS kept", "3 AS n"
    )
    assert rows(
        near_duplicate_texts(
            conflicting_columns_df, TRIGRAM_SIMILARITY, block_shingles=5000
        )
    ) == brute_force_dedup(documents)


def test_distinct_texts_with_shared_template_avoid_all_pairs_comparison(frame):
    rng = random.Random(4)
    template = generate_text(rng, 200)
    documents = [(i, f"{template} {generate_text(rng, 24)}") for i in range(300)]
    with mock.patch.object(text_dedup, "map_tiles", wraps=map_tiles) as map_tiles_spy:
        actual = rows(
            near_duplicate_texts.__wrapped__(
                frame(DOCUMENTS_SCHEMA, documents),
                TRIGRAM_SIMILARITY,
                block_shingles=1000,
            )
        )
    assert (
        actual == brute_force_dedup(documents)
        and map_tiles_spy.call_args.args[0].count() < 100
    )


def test_boilerplate_texts_are_compared_only_on_rare_shingles(frame, monkeypatch):
    monkeypatch.setattr(text_dedup, "CROWDED_ABOVE", 1)
    monkeypatch.setattr(text_dedup, "PAIRS_PER_MEMBER", 1)
    rng = random.Random(5)
    template = generate_text(rng, 120)
    boilerplate = [generate_text(rng, 8) for _ in range(40)]
    texts = [" ".join([template, *rng.sample(boilerplate, 8)]) for _ in range(500)]
    texts += [apply_random_edits(rng, text, rng.randint(3, 6)) for text in texts[:60]]
    texts += [text.rsplit(" ", rng.randint(24, 30))[0] for text in texts[60:100]]
    documents = list(enumerate(texts))
    with mock.patch.object(text_dedup, "map_tiles", wraps=map_tiles) as map_tiles_spy:
        actual = rows(
            near_duplicate_texts.__wrapped__(
                frame(DOCUMENTS_SCHEMA, documents),
                TRIGRAM_SIMILARITY,
                block_shingles=20_000,
            )
        )
    pools = map_tiles_spy.call_args.args[0].toPandas().groupby("pool").is_settled
    assert (
        actual == brute_force_dedup(documents)
        and sum(not is_kept for *_, is_kept in actual) > 30
    )
    n_compared = sum(
        math.comb(len(is_settled), 2) - math.comb(is_settled.sum(), 2)
        for _, is_settled in pools
    )
    assert n_compared < 0.1 * math.comb(len(texts), 2)


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_longer_prefix_keys_reduce_candidates_without_losing_matches(
    frame, monkeypatch, threshold
):
    rng = random.Random(8)
    config = SimilarityConfig(3, threshold)
    boilerplate = [range(100 * i, 100 * i + rng.randint(1, 4)) for i in range(1, 25)]
    sets = [
        set(range(12)).union(*rng.sample(boilerplate, rng.randint(0, 7)))
        for _ in range(400)
    ]
    shingles_df = frame(
        "node long, label long, shingles array<long>",
        [(i, i, sorted(hashes)) for i, hashes in enumerate(sets)],
    )

    def get_candidate_pairs(pairs_per_member: int) -> set[tuple]:
        monkeypatch.setattr(text_dedup, "PAIRS_PER_MEMBER", pairs_per_member)
        pools = (
            text_dedup._prefix_filter_pools(shingles_df, config)
            .toPandas()
            .groupby("pool")
        )
        return {
            (min(a, b), max(a, b))
            for _, pool in pools
            for a in pool.node[~pool.is_settled]
            for b in pool.node
        }

    pairs = itertools.combinations(enumerate(sets), 2)
    matching_pairs = {
        (a, b)
        for (a, x), (b, y) in pairs
        if 100 * len(x & y) >= round(100 * threshold) * len(x | y)
    }
    assert matching_pairs and matching_pairs <= get_candidate_pairs(
        0
    ) < get_candidate_pairs(10**6)


def test_pool_is_not_split_when_its_key_alone_can_meet_threshold(frame, monkeypatch):
    monkeypatch.setattr(text_dedup, "PAIRS_PER_MEMBER", 0)
    shingles_df = frame(
        "node long, label long, shingles array<long>",
        [(i, i, [*range(20), 100 + i]) for i in range(50)],
    )
    assert rows(
        text_dedup._prefix_filter_pools(shingles_df, TRIGRAM_SIMILARITY)
        .groupBy("pool")
        .count()
        .drop("pool")
    ) == [(50,)]


def test_empty_texts_do_not_cause_partition_skew(spark, no_broadcasts):
    documents_df = spark.range(4000, numPartitions=4).selectExpr(
        "id AS doc_id", "if(id % 100 = 0, 'same', '') AS text"
    )
    result_df = near_duplicate_texts(documents_df).selectExpr(
        "spark_partition_id() AS task", "n_shingles = 0 AS is_empty"
    )
    assert (
        max(n for _, n in result_df.where("is_empty").groupBy("task").count().collect())
        < 2000
    )


def test_rows_with_same_id_belong_to_same_component(frame):
    first = generate_text(random.Random(6), 200)
    second = generate_text(random.Random(7), 200)
    documents_df = frame(
        DOCUMENTS_SCHEMA,
        [(1, first + " x"), (2, first), (2, second), (3, second + " y"), (4, "other")],
    )
    actual = rows(near_duplicate_texts(documents_df).select("doc_id", "component_id"))
    assert actual == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


def test_handles_duplicate_rows_and_null_ids(frame):
    documents_df = frame(
        DOCUMENTS_SCHEMA, [(1, "x y"), (2, "x y"), (2, "x y"), (None, "x y")]
    )
    assert rows(near_duplicate_texts(documents_df)) == [
        (None, 1, None, True),
        (1, 1, 1, True),
        *[(2, 1, 1, False)] * 2,
    ]
    conflicting_columns_df = documents_df.union(
        documents_df.where("doc_id = 1")
    ).selectExpr("*", "7 AS id", "8 AS row")
    deduplicated_df = drop_near_duplicate_texts(conflicting_columns_df)
    assert rows(deduplicated_df) == [(None, "x y", 7, 8), (1, "x y", 7, 8)]


def test_heavily_duplicated_rows_are_compared_once(frame):
    text = generate_text(random.Random(3), 200)
    actual = rows(
        near_duplicate_texts(
            frame(DOCUMENTS_SCHEMA, [(1, text), (2, text + " x")] * 3000)
        ).drop("n_shingles")
    )
    assert actual == [(1, 1, True)] * 3000 + [(2, 1, False)] * 3000


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_texts(frame(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        text_duplicates(spark, corpus).toArrow(), run_sql(corpus, TEXT_DUPLICATES_SQL)
    )
