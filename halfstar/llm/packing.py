"""Pack documents into fixed-length training sequences, splitting only documents that exceed the sequence length."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    xxhash64,
)

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named
from halfstar.llm.bins import best_fit_decreasing, bin_count_lower_bound, repack
from halfstar.llm.bpe import encode_texts
from halfstar.llm.buckets import aggregate_by_key
from halfstar.llm.texts import (
    binary_array,
    sizes_to_offsets,
    list_array,
    offsets_to_segment_ids,
)
from halfstar.llm.vocabulary import Vocabulary
from halfstar.operators.arrays import flat, list_lengths
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import with_position
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import spill

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")

PLACEMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "partition",
    "partition_sequences",
    "partition_bound",
)
_ITEM_COLUMNS = ("key", "tie", "length")
_PLACED_ITEM_SCHEMA = ", ".join(
    f"{name} long" for name in (*_ITEM_COLUMNS, *PLACEMENT_COLUMNS)
)


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``(id, piece, start, length, ids)``. Only a document's first piece can be shorter than ``capacity``.
    ``ids`` holds little-endian uint32 token ids, and ``start`` is the piece's token offset within the document.
    A null or empty text yields one piece containing only ``end_id``. Rows are split independently, even if their
    id is null or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    @arrow_udf("array<struct<start: long, length: long, ids: binary>>")
    def tokenise_and_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _split_token_lists(token_lists, capacity, end_id)
            for token_lists in encode_texts(batches, vocabulary)
        )

    exploded = documents.select(
        col(id_column).alias("id"),
        posexplode(tokenise_and_split(text)).alias("piece", "part"),
    )
    return exploded.select(col("id").alias(id_column), "piece", "part.*")


def _split_token_lists(token_lists: pa.Array, capacity: int, end_id: int) -> pa.Array:
    doc_lengths = list_lengths(token_lists) + 1
    ids = np.insert(flat(token_lists), np.cumsum(doc_lengths - 1), end_id).astype(
        ID_TYPE
    )
    offsets = sizes_to_offsets(-(-doc_lengths // capacity))
    doc_indices = offsets_to_segment_ids(offsets)
    ends = doc_lengths[doc_indices] - capacity * (
        offsets[doc_indices + 1] - 1 - np.arange(offsets[-1])
    )
    starts = np.maximum(ends - capacity, 0)
    id_bytes = binary_array(
        ids.view(np.uint8), ID_TYPE.itemsize * sizes_to_offsets(ends - starts)
    )
    return list_array(
        pa.StructArray.from_arrays(
            [starts, ends - starts, id_bytes], ["start", "length", "ids"]
        ),
        offsets,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    keys: tuple[str, ...] = ("doc_id", "piece"),
    length: str = "length",
    partition_size: int = 20_000,
    exchanges: int = 4,
) -> DataFrame:
    """Bin-pack pieces into sequences and add the ``PLACEMENT_COLUMNS``.

    These hold each piece's sequence, its offset in that sequence (pieces are contiguous), and its partition with
    the partition's sequence count and lower bound.

    Pieces are hash-partitioned by ``keys`` into partitions of about ``partition_size`` rows and packed with best-fit
    decreasing. A partition whose ``partition_sequences`` equals its ``partition_bound`` is provably optimal and is
    not revisited. For up to ``exchanges`` rounds, the others are paired pseudo-randomly and each pair's underfilled
    sequences are repacked together, which never increases the sequence count. Packing uses only the lengths, so the
    other columns are shuffled just once.

    Every row is placed, even with duplicate or null keys; a null length is treated as 0. A length below 0 or above
    ``capacity`` raises ``DataCheckError``. Existing placement columns are overwritten, and empty input produces
    empty output.
    """
    piece_length = coalesce(col(length).cast("long"), lit(0))
    keyed = pieces.select(
        monotonically_increasing_id().alias("key"),
        xxhash64(*keys).alias("tie"),
        piece_length.alias("length"),
        struct("*").alias("row"),
    )
    materialised = measure(
        keyed, store=spill, n_misfits=f"count_if(length NOT BETWEEN 0 AND {capacity})"
    )
    if materialised.totals["n_misfits"]:
        raise DataCheckError(
            f"{materialised.totals['n_misfits']} pieces do not fit a sequence of {capacity}"
        )

    n_partitions = max(1, -(-materialised.n_rows // partition_size))
    items = _assign_partitions(materialised.df.select(*_ITEM_COLUMNS), n_partitions)
    placed = items.groupBy("partition").applyInArrow(
        lambda group: _pack_partition(group, capacity), _PLACED_ITEM_SCHEMA
    )
    exceeds_bound = "partition_sequences > partition_bound"
    optimal_dfs = []
    for iteration in range(min(exchanges, n_partitions - 1)):
        placed = spill(placed)
        to_repack = aggregate_by_key(placed.where(exceeds_bound), "partition")
        if to_repack.n_rows < 2:
            break
        optimal_dfs.append(placed.where(f"NOT {exceeds_bound}"))
        permuted = with_position(
            to_repack.df.selectExpr("*", f"xxhash64(partition, {iteration}) AS lot"),
            ["lot", "partition"],
        )
        pair_ids = measure(
            permuted.selectExpr("partition", "n", "position div 2 AS pair"), weight="n"
        )
        pairs = lookup(
            placed.where(exceeds_bound), pair_ids, "partition", ["pair"]
        ).groupBy("pair")
        placed = pairs.applyInArrow(
            lambda group: _repack_partitions(group, capacity), _PLACED_ITEM_SCHEMA
        )

    placements = reduce(DataFrame.unionByName, optimal_dfs, placed).select(
        "key", struct(*PLACEMENT_COLUMNS).alias("place")
    )
    input_columns = (
        col("row")[name].alias(name) for name in pieces.drop(*PLACEMENT_COLUMNS).columns
    )
    # A shuffle hash join built on the placements avoids sorting the much wider piece rows.
    return materialised.df.join(placements.hint("shuffle_hash"), "key").select(
        *input_columns, "place.*"
    )


def _assign_partitions(items: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``partition`` from the hash of each item's keys. Duplicates use their unique row key instead, to avoid skew."""
    with_counts = lookup(items, aggregate_by_key(items, "tie", having="n > 1"), "tie")
    return with_counts.selectExpr(
        *_ITEM_COLUMNS,
        f"pmod(if(n IS NULL, tie, xxhash64(key)), {n_partitions}) AS partition",
    )


def _pack_partition(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by([("tie", "ascending"), ("key", "ascending")])
    bins = best_fit_decreasing(flat(items["length"]), capacity)
    return _build_placements(items, bins, items["partition"][0].as_py(), capacity)


def _repack_partitions(items: pa.Table, capacity: int) -> pa.Table:
    """Repack one or two partitions together, then redistribute the sequences between them round-robin."""
    items = items.sort_by([("tie", "ascending"), ("key", "ascending")])
    partitions = np.unique(flat(items["partition"]))
    bins, targets = np.divmod(
        repack(flat(items["length"]), flat(items["sequence_id"]), capacity),
        len(partitions),
    )
    tables = (
        _build_placements(
            items.filter(targets == i), bins[targets == i], partitions[i], capacity
        )
        for i in np.unique(targets)
    )
    return pa.concat_tables(tables)


def _build_placements(
    items: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    """Assign offsets within each bin, longest item first, and add the partition's bin count and its lower bound."""
    sizes = flat(items["length"])
    order = np.lexsort((-sizes, bins))
    sizes, bins = sizes[order], bins[order]
    starts = np.cumsum(sizes) - sizes
    partition_stats = (
        np.full(len(bins), value)
        for value in (partition, bins[-1] + 1, bin_count_lower_bound(sizes, capacity))
    )
    placement = (
        (partition << 32) + bins,
        starts - starts[np.searchsorted(bins, bins)],
        *partition_stats,
    )
    return pa.table(
        [*items.select(_ITEM_COLUMNS).take(order).columns, *placement],
        names=[*_ITEM_COLUMNS, *PLACEMENT_COLUMNS],
    )


def assemble_sequences(placed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Concatenate packed pieces into training rows of ``(sequence_id, n_tokens, documents, offsets, ids)``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", col(id_column).alias("id"), "ids"))
    ).alias("parts")
    sequences = placed.groupBy("sequence_id").agg(
        *named(n_tokens="sum(length)"), sorted_pieces
    )
    ids_sql = "aggregate(parts.ids, binary(''), (so_far, more) -> concat(so_far, more))"
    return sequences.select(
        "sequence_id",
        "n_tokens",
        *named(documents="parts.id", offsets="parts.offset", ids=ids_sql),
    )
