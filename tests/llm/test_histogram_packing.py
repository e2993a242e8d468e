import itertools
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from halfstar.errors import DataCheckError
from halfstar.llm.histogram_packing import split_into_windows, pack_by_histogram
from halfstar.llm.jobs import TOKENIZER_FILE, packed_windows
from halfstar.llm.nnls import nonnegative_least_squares
from halfstar.llm.recipes import (
    PackingStrategy,
    enumerate_exact_fills,
    build_greedy_strategies,
    solve_strategies_nnls,
)
from halfstar.llm.vocabulary import Vocabulary
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read
from tests.support import rows

PIECES_SCHEMA = "doc_id long, start long, length long, ids binary"


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir) -> Tokenizer:
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    tokenizer.encode_special_tokens = True
    return tokenizer


def token_ids(tokenizer: Tokenizer, text: str | None) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def make_numbered_pieces(sizes: list[int]) -> list[tuple]:
    ends = itertools.accumulate(sizes)
    return [
        (end, 0, size, np.arange(end - size, end, dtype="<u4").tobytes())
        for size, end in zip(sizes, ends)
    ]


def sequence_sizes(packed_pdf: pd.DataFrame) -> np.ndarray:
    """Return the token count of each sequence, asserting that sequence IDs and offsets are contiguous."""
    packed_pdf = packed_pdf.sort_values(["sequence_id", "offset"])
    sequences = packed_pdf.groupby("sequence_id")["length"]
    assert (
        sequences.cumsum() - packed_pdf["length"] == packed_pdf["offset"]
    ).all() and (packed_pdf["length"] > 0).all()
    assert list(sequences.groups) == list(range(sequences.ngroups))
    return sequences.sum().to_numpy()


def histogram_from_recipes(
    strategies: list[PackingStrategy], capacity: int
) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for strategy in strategies:
        for length, count in strategy.contents:
            histogram[length] += count * strategy.repeats
    return histogram


@pytest.mark.parametrize("depth", [1, 2, 3, 4])
def test_enumerates_each_exact_fill_once(depth):
    histogram = np.array([0, 3, 0, 1, 9, 2, 2, 0, 1, 1, 0, 5, 1])
    combinations = itertools.combinations_with_replacement(
        [*np.flatnonzero(histogram)[::-1], 0], depth
    )
    assert sorted(map(tuple, enumerate_exact_fills(histogram, depth))) == sorted(
        c for c in combinations if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(8))
def test_nnls_matches_brute_force_over_column_subsets(seed):
    rng = np.random.default_rng(seed)
    entries = rng.integers(6, size=(9, 3))
    target = rng.integers(50, size=6)
    weights = rng.random(6) + 0.1
    matrix = (
        np.array([np.bincount(column, minlength=6) for column in entries]).T
        * np.sqrt(weights)[:, None]
    )
    residual_norms = []
    for subset in itertools.chain.from_iterable(
        itertools.combinations(range(9), n) for n in range(1, 7)
    ):
        solution = np.linalg.lstsq(matrix[:, subset], target * np.sqrt(weights))[0]
        if solution.min() >= 0:
            residual_norms.append(
                np.linalg.norm(matrix[:, subset] @ solution - target * np.sqrt(weights))
            )
    actual = nonnegative_least_squares(entries, target, weights)
    assert actual.min() >= 0
    assert np.linalg.norm(matrix @ actual - target * np.sqrt(weights)) == pytest.approx(
        min(residual_norms), abs=1e-7
    )


def test_plan_for_billions_of_pieces_is_compact_and_recovers_exact_fills():
    rng = np.random.default_rng(0)
    histogram = np.zeros(257, np.int64)
    for _ in range(2000):
        lengths = np.diff(np.sort(rng.integers(257, size=2)), prepend=0, append=256)
        np.add.at(histogram, lengths[lengths > 0], rng.integers(10**8))
    nnls_strategies, residual = solve_strategies_nnls(histogram, depth=3)
    greedy_strategies = build_greedy_strategies(residual)
    assert np.array_equal(
        histogram_from_recipes(nnls_strategies + greedy_strategies, 256), histogram
    )
    assert {strategy.n_tokens for strategy in nnls_strategies} == {256} and max(
        strategy.n_tokens for strategy in greedy_strategies
    ) <= 256
    assert (
        len(nnls_strategies) <= 256
        and len(greedy_strategies) <= 3 * 256
        and residual.sum() < 1e-6 * histogram.sum()
    )


def test_greedy_strategies_match_best_fit_decreasing():
    histogram = np.append(0, np.random.default_rng(1).integers(12, size=40))
    free_capacities = []
    for length in np.repeat(np.arange(41), histogram)[::-1]:
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or 40) - length)
    actual = [
        40 - strategy.n_tokens
        for strategy in build_greedy_strategies(histogram)
        for _ in range(strategy.repeats)
    ]
    assert sorted(actual) == sorted(free_capacities)


@pytest.mark.parametrize(
    "sizes",
    [[38] * 300, [1] * 500, [64] * 9, random.Random(2).choices(range(1, 65), k=900)],
)
def test_packs_each_token_once_and_fills_all_but_last_sequence(frame, sizes):
    packed_pdf = pack_by_histogram(
        frame(PIECES_SCHEMA, make_numbered_pieces(sizes)), capacity=64, max_padding=0
    ).toPandas()
    *full_sizes, last_size = sequence_sizes(packed_pdf)
    assert set(full_sizes) == {64} and last_size <= 64
    sorted_pdf = packed_pdf.sort_values(["doc_id", "start"])
    assert b"".join(sorted_pdf["ids"]) == np.arange(sum(sizes), dtype="<u4").tobytes()
    assert (
        sorted_pdf["ids"].map(len) == 4 * sorted_pdf["length"]
    ).all() and packed_pdf.groupby("doc_id").size().max() <= 2


def test_padding_avoids_splits_and_result_is_independent_of_partitioning(frame):
    pieces_df = frame(PIECES_SCHEMA, make_numbered_pieces([38] * 50 + [20] * 9))
    packed_df = pack_by_histogram(pieces_df, capacity=64, max_padding=64)
    assert sorted(sequence_sizes(packed_df.toPandas())) == [38] * 41 + [58] * 9
    assert rows(packed_df) == rows(
        pack_by_histogram(pieces_df.repartition(7), capacity=64, max_padding=64)
    )


def test_handles_edge_case_documents_and_column_name_collisions(
    frame, tokenizer, tokenizer_dir
):
    records = [
        (1, None),
        (2, ""),
        (3, generate_text(random.Random(3), 60_000)),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, records).selectExpr(
        "*", "0 AS start", "0 AS ids"
    )
    pieces_df = split_into_windows(
        documents_df,
        Vocabulary.from_tokenizer_file(f"{tokenizer_dir}/{TOKENIZER_FILE}"),
    )
    packed_pdf = pack_by_histogram(
        pieces_df.selectExpr("*", "-1 AS offset", "7 AS key", "8 AS address")
    ).toPandas()
    assert sequence_sizes(packed_pdf).max() == 1024 and set(
        zip(packed_pdf["key"], packed_pdf["address"])
    ) == {(7, 8)}
    assert b"".join(packed_pdf.sort_values(["doc_id", "start"])["ids"]) == b"".join(
        token_ids(tokenizer, text).tobytes() for _, text in records
    )


def test_empty_input_returns_no_rows_and_invalid_lengths_or_depth_raise(frame):
    assert rows(pack_by_histogram(frame(PIECES_SCHEMA, []))) == []
    with pytest.raises(DataCheckError, match="3 pieces"):
        pack_by_histogram(
            frame(
                PIECES_SCHEMA, [(1, 0, length, None) for length in (None, 0, 5, 1025)]
            )
        )
    with pytest.raises(ValueError, match="cannot plan"):
        pack_by_histogram(frame(PIECES_SCHEMA, []), depth=4)


def test_job_packs_generated_documents_with_low_padding_and_few_splits(
    spark, corpus, tokenizer
):
    packed_pdf = packed_windows(spark, corpus).toPandas()
    sizes = sequence_sizes(packed_pdf)
    assert sizes.max() == 1024 and sizes[:-1].min() >= 1020
    texts_by_id = read(corpus, "documents").set_index("doc_id")["text"]
    n_windows = 0
    assert set(packed_pdf["doc_id"]) == set(texts_by_id.index)
    for doc_id, doc_pieces in packed_pdf.sort_values("start").groupby("doc_id"):
        ids = token_ids(tokenizer, texts_by_id[doc_id])
        chunks = np.split(ids, doc_pieces["start"].to_numpy()[1:])
        assert [(len(chunk), zlib.crc32(chunk), len(ids)) for chunk in chunks] == list(
            zip(doc_pieces["length"], doc_pieces["ids_crc32"], doc_pieces["doc_tokens"])
        )
        n_windows += -(-len(ids) // 1024)
    assert len(packed_pdf) < 1.05 * n_windows
