import math

import numpy as np
import pytest

from halfstar.errors import DataCheckError
from halfstar.llm.jobs import nearest_embeddings
from halfstar.llm.search import top_k
from halfstar.llm.statements import NEAREST_EMBEDDINGS_SQL
from tests.llm.support import VECTORS_SCHEMA, run_sql
from tests.support import assert_same_rows, rows


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def quantize_valid_records(records: list[tuple]) -> list[tuple]:
        non_null = [
            (i, v)
            for i, v in records
            if i is not None and v is not None and None not in v
        ]
        return [
            (i, [math.floor(64 * x) for x in v])
            for i, v in non_null
            if all(map(math.isfinite, v))
        ]

    results = []
    for query_id, query_vector in quantize_valid_records(queries):
        scores = [
            (-sum(map(int.__mul__, query_vector, candidate_vector)), i)
            for i, candidate_vector in quantize_valid_records(candidates)
            if i != query_id
        ]
        results += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def test_matches_brute_force_with_ties_across_blocks(frame, no_broadcasts):
    rng = np.random.default_rng(0)
    vectors = (rng.integers(-2, 3, (150, 3)) / 64).tolist() + [
        [2 / 64, 2 / 64, 2 / 64]
    ] * 80
    vectors += [
        None,
        [],
        [0.0] * 3,
        [0.02],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [-0.001] * 4,
    ]
    records = list(
        zip((rng.permutation(len(vectors)) - 40).tolist(), vectors, strict=True)
    )
    records += [records[0], (None, [1.0] * 3)]
    queries = records[:40] + records[-12:]
    colliding_columns_df = frame(VECTORS_SCHEMA, records).selectExpr(
        "*", "1 AS key", "2 AS score", "3 AS rank"
    )
    result_df = top_k(
        frame(VECTORS_SCHEMA, queries),
        colliding_columns_df,
        k=7,
        bits_per_pass=2,
        block_rows=30,
    )
    assert rows(result_df) == brute_force_top_k(queries, records, 7)


def test_large_scores_are_exact_and_fewer_than_k_candidates_are_all_returned(frame):
    records = [(i, [2.0**22, (i - 2) / 64]) for i in range(5)]
    vectors_df = frame(VECTORS_SCHEMA, records)
    assert rows(top_k(vectors_df, vectors_df, bits_per_pass=15)) == brute_force_top_k(
        records, records, 20
    )
    with pytest.raises(DataCheckError, match="64 bits"):
        top_k(vectors_df, frame(VECTORS_SCHEMA, [(9, [1e30, 1.0])]))


@pytest.mark.parametrize(
    "queries, candidates", [([], []), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])]
)
def test_returns_no_rows_without_eligible_candidates(frame, queries, candidates):
    assert top_k(
        frame(VECTORS_SCHEMA, queries), frame(VECTORS_SCHEMA, candidates)
    ).isEmpty()


def test_job_matches_reference_sql(spark, corpus):
    assert_same_rows(
        nearest_embeddings(spark, corpus).toArrow(),
        run_sql(corpus, NEAREST_EMBEDDINGS_SQL),
    )
