import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import vector_dedup
from halfstar.llm.jobs import embedding_duplicates
from halfstar.llm.stable_hashing import PStableHasher, collision_probability
from halfstar.llm.vector_dedup import near_duplicate_vectors
from halfstar.operators.arrays import to_list_array
from tests.llm.support import VECTORS_SCHEMA, components, read
from tests.support import rows


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def brute_force_dedup(ids: list[int], matrix: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(adjacency))]
    )
    return sorted(
        (i, n, component_ids[i], component_ids[i] == i)
        for i, n in zip(ids, adjacency.sum(axis=1).tolist(), strict=True)
    )


def test_collision_rate_matches_theory_at_threshold_and_is_low_for_unrelated_pairs():
    rng = np.random.default_rng(0)
    base, unrelated = l2_normalize(rng.standard_normal((2, 2000, 64)))
    similar = 0.95 * base + math.sqrt(1 - 0.95**2) * l2_normalize(
        unrelated - (unrelated * base).sum(axis=1, keepdims=True) * base
    )
    hasher = PStableHasher.designed_for(10_000, 0.95, 1e-3)
    base_keys, similar_keys, unrelated_keys = (
        hasher.buckets(pa.array(list(matrix)))
        for matrix in (base, 7 * similar, unrelated)
    )
    expected = (
        collision_probability(math.sqrt(0.1), hasher.width) ** hasher.n_projections
    )
    assert (base_keys == similar_keys).mean() == pytest.approx(expected, rel=0.1)
    assert (base_keys == similar_keys).any(axis=1).mean() >= 0.995 and (
        base_keys == unrelated_keys
    ).any(axis=1).mean() <= 0.005


def test_tight_loose_and_chained_clusters_match_brute_force(frame, no_broadcasts):
    rng = np.random.default_rng(1)
    tight_centroid, loose_centroid, duplicate, x, y = l2_normalize(
        rng.standard_normal((5, 16))
    )
    clusters = [
        tight_centroid + 0.01 * rng.standard_normal((120, 16)),
        loose_centroid + 0.06 * rng.standard_normal((120, 16)),
        np.array([duplicate] * 60 + [3 * duplicate]),
        np.array(
            [
                math.cos(angle) * x + math.sin(angle) * y
                for angle in np.arange(0, 3, 0.15)
            ]
        ),
        rng.standard_normal((100, 16)),
    ]
    matrix = np.concatenate(clusters)
    ids = (rng.permutation(len(matrix)) * 2**50 - 2**55).tolist()
    conflicting_columns_df = frame(
        VECTORS_SCHEMA, list(zip(ids, matrix.tolist(), strict=True))
    ).selectExpr("*", "1 AS id", "2 AS vector")
    assert rows(
        near_duplicate_vectors(conflicting_columns_df, miss_chance=1e-7, block_rows=32)
    ) == brute_force_dedup(ids, matrix)


def make_correlated_vectors(n_rows: int) -> np.ndarray:
    """Return non-duplicate unit vectors with a pairwise cosine similarity of about 0.7."""
    noise = l2_normalize(np.random.default_rng(n_rows).standard_normal((n_rows, 64)))
    return l2_normalize(math.sqrt(0.7) / 8 + math.sqrt(0.3) * noise)


def test_candidate_rate_for_correlated_vectors_is_low_and_decreases_with_dataset_size():
    matrix = make_correlated_vectors(2000)
    candidate_rates = []
    distances = np.linalg.norm(matrix[:1000] - matrix[1000:], axis=1)
    for n_vectors in (5_000, 10_000, 20_000):
        keys = PStableHasher.designed_for(
            n_vectors, 0.95, 1e-3, distances=distances
        ).buckets(to_list_array(matrix))
        bucket_sizes = np.unique(keys, return_counts=True)[1]
        candidate_rates.append(
            (bucket_sizes * (bucket_sizes - 1)).sum() / (2000 * 1999)
        )
    assert (
        candidate_rates == sorted(set(candidate_rates), reverse=True)
        and candidate_rates[-1] < 0.01
    )


def test_correlated_vectors_are_compared_only_within_buckets(frame):
    matrix = make_correlated_vectors(1500)
    matrix[:200] = matrix[200:400] + 0.038 * np.random.default_rng(2).standard_normal(
        (200, 64)
    )
    embeddings_df = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    with mock.patch.object(
        vector_dedup, "_check_groups", wraps=vector_dedup._check_groups
    ) as check_groups_spy:
        actual = rows(near_duplicate_vectors.__wrapped__(embeddings_df))
    assert (
        actual == brute_force_dedup(list(range(1500)), matrix)
        and sum(not is_kept for *_, is_kept in actual) > 100
    )
    assert (
        check_groups_spy.call_args.args[0].selectExpr("sum(size - 1)").first()[0]
        < 0.05 * 1500**2
    )


def test_different_vectors_with_same_id_are_matched_independently(frame):
    embeddings_df = frame(
        VECTORS_SCHEMA,
        [
            (1, [1.0, 0.0]),
            (2, [1.0, 0.1]),
            (2, [0.0, 1.0]),
            (2, [1.0]),
            (3, [0.1, 1.0]),
        ],
    )
    expected = [
        (1, 1, 1, True),
        (2, 0, 2, True),
        (2, 1, 1, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
    ]
    assert rows(near_duplicate_vectors(embeddings_df)) == expected


def test_invalid_vectors_have_no_matches(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    valid_rows = [
        (20, [1e200, 1e200]),
        (21, [1e-200, 1e-200]),
        (22, [1.0, 1.0, 0.0]),
        *[(23, [1.0, -1.0])] * 2,
    ]
    actual = rows(
        near_duplicate_vectors(
            frame(
                VECTORS_SCHEMA,
                [(None, [1.0, 1.0]), *enumerate(invalid_vectors), *valid_rows],
            )
        )
    )
    assert actual[:13] == [(i, 0, i, True) for i in [None, *range(12)]]
    assert actual[13:] == [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        *[(23, 1, 23, True)] * 2,
    ]


def test_empty_input_returns_no_rows(frame):
    assert near_duplicate_vectors(frame(VECTORS_SCHEMA, [])).isEmpty()


def test_job_matches_brute_force(spark, corpus):
    embeddings = read(corpus, "embeddings")
    expected = brute_force_dedup(
        embeddings.vec_id.tolist(), np.stack(embeddings.embedding).astype(np.float64)
    )
    assert rows(embedding_duplicates(spark, corpus)) == expected
