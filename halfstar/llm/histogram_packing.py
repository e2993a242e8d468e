"""Pack documents into fixed-length sequences using one corpus-wide plan built from their length histogram."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    inline,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named
from halfstar.llm.bpe import encode_texts
from halfstar.llm.packing import ID_TYPE
from halfstar.llm.recipes import (
    Slot,
    build_greedy_strategies,
    assign_slots,
    solve_strategies_nnls,
)
from halfstar.llm.texts import (
    binary_array,
    sizes_to_offsets,
    list_array,
    offsets_to_segment_ids,
)
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.arrays import flat, list_lengths
from halfstar.operators.ranking import with_position
from halfstar.runtime.scratch import frees_scratch, spill

WINDOW = 1024
# Bounds planner memory: it stores one value per pair of lengths and one per combination of ``depth - 1`` lengths.
MAX_PLAN_SIZE = 1 << 24


def split_into_windows(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = WINDOW,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into full windows plus a remainder.

    Returns ``(id, start, length, doc_tokens, ids)``, where ``ids`` holds little-endian unsigned 32-bit integers and
    ``start`` is the piece's token offset in its document. A null or empty text yields one piece containing only
    ``end_id``. Each row is processed independently and in full, even if its id is null or duplicated. Other columns are
    ignored regardless of their names. Empty input gives an empty result.
    """

    @arrow_udf(
        "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    )
    def tokenize_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _windows(token_lists, capacity, end_id)
            for token_lists in encode_texts(batches, vocabulary)
        )

    return documents.select(id_column, inline(tokenize_and_split(text)))


def _windows(token_lists: pa.Array, capacity: int, end_id: int) -> pa.Array:
    n_tokens = list_lengths(token_lists) + 1
    ids = np.insert(flat(token_lists), np.cumsum(n_tokens - 1), end_id).astype(ID_TYPE)
    offsets = sizes_to_offsets(-(-n_tokens // capacity))
    doc_idx = offsets_to_segment_ids(offsets)
    starts = capacity * (np.arange(offsets[-1]) - offsets[doc_idx])
    sizes = np.minimum(n_tokens[doc_idx] - starts, capacity)
    columns = [
        starts,
        sizes,
        n_tokens[doc_idx],
        binary_array(ids.view(np.uint8), ID_TYPE.itemsize * sizes_to_offsets(sizes)),
    ]
    return list_array(
        pa.StructArray.from_arrays(columns, ["start", "length", "doc_tokens", "ids"]),
        offsets,
    )


@frees_scratch
def pack_by_histogram(
    pieces: DataFrame,
    capacity: int = WINDOW,
    depth: int = 3,
    max_padding: int = 4,
    keys: tuple[str, ...] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each piece ``(start, length, ids, ...)`` a zero-based ``sequence_id`` and a gapless ``offset`` within it.

    1. Enumerate every combination of up to ``depth`` lengths that fills a sequence exactly. Solve for the repeat counts
       that best match the histogram with non-negative least squares, then round them.
    2. Pack the remaining pieces greedily, with no limit on pieces per sequence.
    3. Where that still leaves more than ``max_padding`` padding tokens, concatenate the pieces and split them at
       sequence boundaries, each at most once. Only the last sequence can then exceed ``max_padding``. If
       ``max_padding`` equals ``capacity``, no piece is split.

    Only the histogram is collected for planning. Pieces of equal length are assigned to slots in order of a hash of
    ``keys``, so the result is independent of the partitioning and a frequent length is spread across many tasks.

    Every row is packed, even if its keys are null or duplicated. Raises ``DataCheckError`` if a length is null or not
    between 1 and ``capacity``. Null ``ids`` stay null, extra columns are copied to both parts of a split piece, and
    existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input gives an empty result.
    """
    if capacity < 1 or depth < 1 or capacity ** max(2, depth - 1) > MAX_PLAN_SIZE:
        raise ValueError(
            f"cannot plan sequences of {capacity} tokens at a depth of {depth}"
        )
    key_columns = monotonically_increasing_id().alias("key"), xxhash64(*keys).alias(
        "tie"
    )
    spilled = spill(
        pieces.select(
            *key_columns, col("length").cast("long"), struct("*").alias("row")
        )
    )

    strategies, residual = solve_strategies_nnls(
        _length_histogram(spilled, capacity), depth
    )
    slots = list(
        assign_slots(
            [*strategies, *build_greedy_strategies(residual)], capacity, max_padding
        )
    )
    ranked = with_position(spilled.drop("row"), ["length", "tie", "key"])
    global_offsets = ranked.select(
        "key", _global_offset("position", slots, capacity).alias("address")
    )
    # A shuffle hash join built on the offsets avoids sorting the much wider piece rows.
    packed = spilled.join(global_offsets.hint("shuffle_hash"), "key")

    head_size = f"least(length, {capacity} - address % {capacity})"
    splits = f"array(struct(0L AS skip, {head_size} AS size), struct({head_size} AS skip, length - {head_size} AS size))"
    parts = packed.selectExpr("row", "address", f"inline({splits})").where("size > 0")
    overrides = {
        "start": expr("row.start + skip"),
        "length": col("size"),
        "ids": expr(
            f"substring(row.ids, int({ID_TYPE.itemsize} * skip + 1), int({ID_TYPE.itemsize} * size))"
        ),
    }
    placement = {
        "sequence_id": f"(address + skip) div {capacity}",
        "offset": f"(address + skip) % {capacity}",
    }
    piece_columns = (
        overrides.get(name, col("row")[name]).alias(name)
        for name in pieces.drop(*placement).columns
    )
    return parts.select(*piece_columns, *named(**placement))


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.groupBy(expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    ):
        histogram[length] = count
    if histogram[0]:
        raise DataCheckError(
            f"{histogram[0]} pieces have no length from 1 to {capacity}"
        )
    return histogram


def _global_offset(position_column: str, slots: list[Slot], capacity: int) -> Column:
    """Map a piece's position in length order to its token offset in the concatenation of all sequences."""
    sizes, base_offsets, counts, per_sequence = (
        np.array(sorted(slots), np.int64).reshape(-1, len(Slot._fields)).T
    )
    first_positions = sizes_to_offsets(counts)

    @arrow_udf("long")
    def compute_offsets(positions: pa.Array) -> pa.Array:
        slot = np.searchsorted(first_positions, flat(positions), side="right") - 1
        sequence_idx, piece_idx = np.divmod(
            flat(positions) - first_positions[slot], per_sequence[slot]
        )
        return pa.array(
            base_offsets[slot] + sequence_idx * capacity + piece_idx * sizes[slot]
        )

    return compute_offsets(position_column)
