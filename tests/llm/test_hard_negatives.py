import math

import numpy as np
import pytest

from halfstar.errors import DataCheckError
from halfstar.llm.bond import ColumnarVectors
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.jobs import hard_negatives
from tests.llm.support import read
from tests.support import rows

LABELLED_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(
    anchors: list[tuple], candidates: list[tuple]
) -> list[tuple]:
    def quantize_valid_records(records: list[tuple]) -> list[tuple]:
        return [
            (vec_id, [math.floor(256 * float(x)) for x in vector], label)
            for vec_id, vector, label in records
            if vec_id is not None and label is not None and vector is not None
            if all(x is not None and math.isfinite(x) for x in vector)
        ]

    results, candidates = [], quantize_valid_records(candidates)
    for anchor_id, anchor_vector, anchor_label in quantize_valid_records(anchors):
        ranked = sorted(
            (-sum(map(math.prod, zip(anchor_vector, vector))), vec_id, label)
            for vec_id, vector, label in candidates
        )
        positives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negatives = [
            (vec_id, -negated_score)
            for negated_score, vec_id, label in ranked
            if label != anchor_label
        ]
        for positive_id, positive_score in positives[:5]:
            top_negatives = [
                (vec_id, score)
                for vec_id, score in negatives
                if 30 * positive_score <= 100 * score <= 90 * positive_score
            ][:10]
            results += [
                (anchor_id, positive_id, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(top_negatives, 1)
            ]
    return sorted(results)


@pytest.mark.parametrize("seed", range(6))
def test_scan_returns_top_k_per_score_window_including_ties(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-4, 5, (30, 400)).astype(np.int8)
    anchor = rng.integers(-3, 4, 30) ** 3
    is_candidate = rng.random(400) < 0.8
    windows = np.array([[-(10**9), 10**9], [10, 90], [0, 0], [5, -5]])
    indices, scores = ColumnarVectors(matrix).scan(anchor, is_candidate, windows, k=4)
    exact_scores = anchor @ matrix
    assert np.array_equal(scores, exact_scores[indices])
    expected = set()
    for low, high in windows:
        in_window = np.flatnonzero(
            is_candidate & (exact_scores >= low) & (exact_scores <= high)
        )
        expected |= {
            row
            for row in in_window
            if (exact_scores[in_window] > exact_scores[row]).sum() < 4
        }
    assert set(indices) == expected


def test_scan_prunes_reads_when_few_dimensions_dominate(monkeypatch):
    rng = np.random.default_rng(0)
    read_counts = []
    original_read = ColumnarVectors._read
    matrix = rng.integers(-99, 100, (64, 5000))
    anchor = rng.permutation([250] * 6 + [1] * 58)
    monkeypatch.setattr(
        ColumnarVectors,
        "_read",
        lambda *args: read_counts.append(len(args[1]) * len(args[2]))
        or original_read(*args),
    )
    indices, _ = ColumnarVectors(matrix).scan(
        anchor, np.ones(5000, bool), np.array([[0, 10**9]]), k=10
    )
    assert (
        set(indices) >= set(np.argsort(anchor @ matrix)[-10:])
        and sum(read_counts) < 0.15 * matrix.size
    )


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 17, "anchors_per_task": 6}])
def test_matches_brute_force_with_edge_cases_ties_and_duplicate_vectors(frame, sizes):
    rng = np.random.default_rng(1)
    records = [(i, (rng.integers(-2, 4, 20) / 128).tolist(), i % 3) for i in range(400)]
    records += [(i, records[0][1], i % 2) for i in range(400, 600)]
    edge_cases = [
        None,
        [],
        [0.0] * 20,
        [1.0],
        [9.0] * 25,
        [None] * 20,
        [math.nan] * 20,
        [-math.inf] * 20,
        [-700.0] * 20,
    ]
    records += [(1000 + 20 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    records += [
        (None, [1.0] * 20, 1),
        (2000, [1.0] * 20, None),
        (2020, [0.5] * 20, 77),
        records[20],
        records[21],
    ]
    anchors = [record for record in records if not (record[0] or 0) % 20]
    result_df = mine_hard_negatives(
        frame(LABELLED_SCHEMA, anchors), frame(LABELLED_SCHEMA, records), **sizes
    )
    assert rows(result_df) == brute_force_hard_negatives(anchors, records)


def test_matches_hand_computed_result_with_custom_column_names(frame):
    points = [
        ("cat", 1),
        ("cat", 10),
        ("cat", -10),
        ("dog", 10),
        ("dog", 9),
        ("dog", 3),
        ("dog", 2),
    ]
    df = frame(
        "n long, kind string, v array<float>",
        [(n, kind, [x]) for n, (kind, x) in enumerate(points, 1)],
    )
    df = df.selectExpr("*", "0 AS id", "0 AS key", "0 AS label", "0 AS vector")
    result_df = mine_hard_negatives(
        df.where("n = 1"), df, scale=1, id_column="n", vector="v", label="kind"
    )
    assert rows(result_df) == [(1, 2, 1, 5, 10, 9), (1, 2, 2, 6, 10, 3)]


def test_empty_inputs_return_no_rows_and_score_overflow_raises(frame):
    vectors_df = frame(LABELLED_SCHEMA, [(1, [1e30], 0), (2, [1.0], 1)])
    empty_df = frame(LABELLED_SCHEMA, [])
    assert (
        rows(mine_hard_negatives(empty_df, vectors_df))
        == rows(mine_hard_negatives(vectors_df, empty_df))
        == []
    )
    with pytest.raises(DataCheckError, match="64 bits"):
        mine_hard_negatives(vectors_df, vectors_df)


def test_job_matches_brute_force_on_generated_embeddings(spark, corpus):
    records = list(
        read(corpus, "embeddings")[["vec_id", "embedding", "label"]].itertuples(
            index=False
        )
    )
    expected = brute_force_hard_negatives(
        [record for record in records if record[0] % 100 == 0], records
    )
    assert expected and rows(hard_negatives(spark, corpus)) == expected
