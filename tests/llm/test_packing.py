import functools
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.errors import DataCheckError
from halfstar.llm.bins import best_fit_decreasing, bin_count_lower_bound, repack
from halfstar.llm.jobs import TOKENIZER_FILE, packed_pieces
from halfstar.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from halfstar.llm.vocabulary import Vocabulary
from tests.llm.support import DOCUMENTS_SCHEMA, read
from tests.support import rows

PIECES_SCHEMA = "doc_id long, piece int, length long"
BYTE_VOCABULARY = Vocabulary.from_ranks({bytes([byte]): byte for byte in range(256)})


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @functools.cache
    def find_min_bins(n_placed: int, loads: tuple[int, ...]) -> int:
        if n_placed == len(sizes):
            return len(loads)
        options = (
            (*loads[:i], load + sizes[n_placed], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        )
        return min(
            find_min_bins(n_placed + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return find_min_bins(0, ())


def assert_valid_packing(packed_pdf: pd.DataFrame, capacity: int) -> None:
    packed_pdf = packed_pdf.fillna({"length": 0}).sort_values(
        ["sequence_id", "offset", "length"]
    )
    ends = packed_pdf.groupby("sequence_id").length.cumsum()
    assert (
        packed_pdf.offset == ends - packed_pdf.length
    ).all() and ends.max() <= capacity
    for _, partition in packed_pdf.groupby("partition"):
        assert (partition.partition_sequences == partition.sequence_id.nunique()).all()
        assert partition.partition_bound.between(
            partition.length.sum() / capacity, partition.sequence_id.nunique()
        ).all()


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 30).flatmap(
        lambda c: st.tuples(
            st.just(c), st.lists(st.integers(1, c), min_size=1, max_size=9)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, sizes = case
    loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in loads if load + size <= capacity]
        loads.append(
            size
            + (loads.pop(loads.index(max(feasible_loads))) if feasible_loads else 0)
        )
    assert sorted(
        np.bincount(best_fit_decreasing(np.array(sizes), capacity), sizes)
    ) == sorted(loads)
    assert (
        sum(sizes) / capacity
        <= bin_count_lower_bound(np.array(sizes), capacity)
        <= optimal_bin_count(sizes, capacity)
        <= len(loads)
    )


@pytest.mark.parametrize(
    "sizes, bound", [([51] * 10, 10), ([34] * 10, 5), ([80] * 5 + [25] * 8, 7)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bound):
    assert bin_count_lower_bound(np.array(sizes), 100) == bound > -(-sum(sizes) // 100)


def test_repack_keeps_existing_assignment_when_best_fit_is_worse():
    sizes = np.array([10, 6, 4, 8, 8, 4])
    assert best_fit_decreasing(sizes, 21).max() == 2
    assert repack(sizes, np.array([7, 7, 7, 9, 9, 9]), 21).tolist() == [
        0,
        0,
        0,
        1,
        1,
        1,
    ]


def test_splits_only_oversized_documents_with_remainder_first(frame):
    documents_df = frame(
        DOCUMENTS_SCHEMA,
        [(None, "n"), (1, None), (2, ""), (3, "abc"), (4, "abcd"), (5, "abcdefg")],
    )
    pieces_df = split_into_pieces(
        documents_df.selectExpr("*", "1 AS piece", "2 AS ids"),
        BYTE_VOCABULARY,
        capacity=4,
    )
    assert [
        (*row[:4], bytes(np.frombuffer(row[4], "<u4").tolist()))
        for row in rows(pieces_df)
    ] == [
        (None, 0, 0, 2, b"n\0"),
        (1, 0, 0, 1, b"\0"),
        (2, 0, 0, 1, b"\0"),
        (3, 0, 0, 4, b"abc\0"),
        (4, 0, 0, 1, b"a"),
        (4, 1, 1, 4, b"bcd\0"),
        (5, 0, 0, 4, b"abcd"),
        (5, 1, 4, 4, b"efg\0"),
    ]
    sequences = assemble_sequences(pack_pieces(pieces_df, capacity=4)).collect()
    assert sorted((row.n_tokens, len(row.ids)) for row in sequences) == [
        (1, 4),
        *[(4, 16)] * 5,
    ]


def test_exchanges_reduce_sequence_count_in_partitions_above_lower_bound(frame):
    sizes = np.random.default_rng(0).integers(20, 50, 800).tolist()
    pieces_df = frame(PIECES_SCHEMA, [(i, 0, size) for i, size in enumerate(sizes)])
    before, after = (
        pack_pieces(pieces_df, 100, partition_size=50, exchanges=n).toPandas()
        for n in (0, 4)
    )
    assert_valid_packing(after, 100)
    assert (
        sorted(after.doc_id) == list(range(800))
        and after.sequence_id.nunique() < before.sequence_id.nunique()
    )
    already_optimal = before[before.partition_sequences == before.partition_bound]
    assert len(already_optimal.merge(after)) == len(already_optimal)


def test_packs_duplicate_and_null_rows_without_partition_skew(frame):
    records = [(1, 0, 3)] * 200 + [(None, None, 10), (2, 0, None), (3, 0, 0)]
    colliding_columns_df = frame(PIECES_SCHEMA, records).selectExpr(
        "*", "'mine' AS key", "'old' AS offset"
    )
    packed_pdf = pack_pieces(colliding_columns_df, 10, partition_size=50).toPandas()
    assert_valid_packing(packed_pdf, 10)
    assert (
        packed_pdf.key.tolist() == ["mine"] * 203
        and packed_pdf.partition.value_counts().max() <= 50
    )
    assert pack_pieces(frame(PIECES_SCHEMA, [])).isEmpty()
    with pytest.raises(DataCheckError, match="do not fit"):
        pack_pieces(colliding_columns_df, 9)


def test_job_matches_reference_tokenizer_and_packs_with_low_padding(
    spark, corpus, tokenizer_dir
):
    documents_pdf = read(corpus, "documents")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
    expected = []
    for document in documents_pdf.itertuples():
        ids = np.array(
            [*tokenizer.encode(document.text, add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        chunks = enumerate(zip(starts, np.split(ids, starts[1:]), strict=True))
        expected += [
            (document.doc_id, i, start, len(chunk), zlib.crc32(chunk))
            for i, (start, chunk) in chunks
        ]
    packed_pdf = packed_pieces(spark, corpus, tokenizer_dir).toPandas()
    assert sorted(packed_pdf.iloc[:, :5].itertuples(index=False, name=None)) == sorted(
        expected
    )
    assert_valid_packing(packed_pdf, 2048)
    assert packed_pdf.sequence_id.nunique() <= 1.01 * packed_pdf.length.sum() / 2048
