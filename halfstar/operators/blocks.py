"""A block-partitioned user-by-movie matrix for iterative algorithms.

Users far outnumber movies, so the ratings are shuffled once into blocks partitioned by user, and then cached.
Each pass sends a block the vectors of its own movies, computes all per-user values locally, and returns one
partial sum per movie. No per-user data is shuffled, and a hot movie costs only one row per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from halfstar.functions.literals import named
from halfstar.functions.vectors import vector_sum_sql
from halfstar.operators.arrays import flat, to_record_batch, to_list_array, to_matrix
from halfstar.operators.bundles import apply_by_block
from halfstar.operators.lookup import get_broadcast_threshold
from halfstar.runtime.measured import WORD_BYTES
from halfstar.runtime.scratch import checkpoint
from halfstar.sources.schemas import PAIR_KEYS

PAIRS_PER_BLOCK = 1_000_000
# Blocks can be larger when each user has a scalar bias instead of a vector.
RATINGS_PER_BLOCK = 2_000_000
_SMALLEST_BLOCK_SHARE = 0.03
_ENTRIES_AT_ONCE = 2048

# Each batch holds user or movie indices and a matrix of entry indices with one column per user or movie.
_SegmentBatches = list[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Block:
    """A sparse block in COO format: ``users[row[i]]`` rated ``movies[column[i]]``, with ``values[name][i]``."""

    users: np.ndarray
    movies: np.ndarray
    row: np.ndarray
    column: np.ndarray
    values: Mapping[str, np.ndarray]

    def sum_by_user(
        self, movie_vectors: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return, for each user, the weighted sum of the vectors of the movies they rated."""
        return _segment_sum(
            movie_vectors, self.column, self._user_runs, len(self.users), weights
        )

    def sum_by_movie(
        self, user_vectors: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Return, for each movie, the weighted sum of the vectors of the users who rated it."""
        return _segment_sum(
            user_vectors, self.row, self._movie_runs, len(self.movies), weights
        )

    @cached_property
    def _user_runs(self) -> _SegmentBatches:
        return _batch_segments_by_length(self.row)

    @cached_property
    def _movie_runs(self) -> _SegmentBatches:
        return _batch_segments_by_length(self.column)


def _batch_segments_by_length(segment_ids: np.ndarray) -> _SegmentBatches:
    """Group equal-length segments into rectangular batches, split to fit the CPU cache."""
    sizes = np.bincount(segment_ids)
    order = np.argsort(
        segment_ids.astype(np.min_scalar_type(len(sizes))), kind="stable"
    )
    starts = np.cumsum(sizes) - sizes
    ids_by_size = np.argsort(sizes, kind="stable")
    batches = []
    for same_size_ids in np.split(
        ids_by_size, np.flatnonzero(np.diff(sizes[ids_by_size])) + 1
    ):
        size = sizes[same_size_ids[0]]
        for first_offset in range(0, size, _ENTRIES_AT_ONCE):
            offsets = np.arange(
                first_offset, min(size, first_offset + _ENTRIES_AT_ONCE)
            )[:, None]
            batch_size = _ENTRIES_AT_ONCE // len(offsets)
            chunks = (
                same_size_ids[start : start + batch_size]
                for start in range(0, len(same_size_ids), batch_size)
            )
            batches += [
                (batch_ids, order[starts[batch_ids] + offsets]) for batch_ids in chunks
            ]
    return batches


def _segment_sum(
    matrix: np.ndarray,
    source_indices: np.ndarray,
    batches: _SegmentBatches,
    n_segments: int,
    weights: np.ndarray | None,
) -> np.ndarray:
    matrix, sums = np.ascontiguousarray(matrix), np.zeros((n_segments, matrix.shape[1]))
    for segment_ids, entries in batches:
        terms = matrix.take(source_indices[entries], axis=0)
        sums[segment_ids] += (
            terms.sum(axis=0)
            if weights is None
            else np.einsum("et,etw->tw", weights[entries], terms)
        )
    return sums


@dataclass(frozen=True)
class UserBlocks:
    """Packed blocks and a routing table, ``routes``, that lists the movies each block needs. See ``user_blocks``."""

    packed: DataFrame
    routes: DataFrame
    n_blocks: int
    n_movies: int

    def apply(
        self,
        vectors: DataFrame,
        width: int,
        kernel: Callable[[Block, np.ndarray], Mapping[str, np.ndarray]],
        schema: str,
    ) -> DataFrame:
        """Run ``kernel`` on each block and the matrix of its movie vectors; it must return the columns of ``schema``.

        ``vectors`` must have a ``movie_id`` and a ``vector`` of ``width`` doubles for every movie.
        """
        if use_broadcast := self.n_movies * (
            width + 4
        ) * WORD_BYTES <= get_broadcast_threshold(vectors.sparkSession):
            vectors = broadcast(vectors)

        def run_kernel(packed: pa.Table, movie_vectors: pa.Table) -> pa.Table:
            matrix = to_matrix(movie_vectors["vector"])[
                np.argsort(flat(movie_vectors["movie_id"]))
            ]
            return pa.Table.from_batches(
                [to_record_batch(kernel(_unpack(packed), matrix))]
            )

        return map_blocks(
            self.packed,
            self.n_blocks,
            self.routes.join(vectors, "movie_id"),
            use_broadcast,
            run_kernel,
            schema,
        )

    def sum_by_movie(
        self,
        vectors: DataFrame,
        width: int,
        kernel: Callable[[Block, np.ndarray], np.ndarray],
        output_width: int,
    ) -> DataFrame:
        """Return ``(movie_id, vector)``: the per-movie output rows of ``kernel``, summed across all blocks."""
        partial_sums_df = self.apply(
            vectors,
            width,
            lambda block, matrix: {
                "movie_id": block.movies,
                "vector": kernel(block, matrix),
            },
            "movie_id bigint, vector array<double>",
        )
        return partial_sums_df.groupBy("movie_id").agg(
            *named(vector=vector_sum_sql("vector", output_width))
        )


def choose_num_blocks(
    spark: SparkSession, n_pairs: int, pairs_per_block: int = PAIRS_PER_BLOCK
) -> int:
    """Return a block count that bounds the block size and fills every task wave, unless blocks would be too small."""
    cores = spark.sparkContext.defaultParallelism
    full_wave_blocks = cores * math.ceil(n_pairs / pairs_per_block / cores)
    return max(
        1,
        min(
            full_wave_blocks,
            math.ceil(n_pairs / (_SMALLEST_BLOCK_SHARE * pairs_per_block)),
        ),
    )


def _partition_by_block(
    df: DataFrame, n_blocks: int, block: str = "block"
) -> DataFrame:
    """Repartition so that each block has its own partition."""
    return df.repartitionById(n_blocks, block)


@contextmanager
def user_blocks(
    pairs: DataFrame,
    n_pairs: int,
    n_movies: int,
    pairs_per_block: int = PAIRS_PER_BLOCK,
) -> Iterator[UserBlocks]:
    """Pack rows that are unique on ``(user_id, movie_id)`` into blocks; other columns become a block's ``values``.

    ``n_pairs`` and ``n_movies`` may be upper bounds. Even the most active user adds at most one entry per movie.
    """
    n_blocks = choose_num_blocks(pairs.sparkSession, n_pairs, pairs_per_block)
    schema = packed_schema([name for name in pairs.columns if name not in PAIR_KEYS])
    with held_blocks(
        checkpoint(apply_by_block([pairs], n_blocks, pack, schema)), n_blocks, n_movies
    ) as blocks:
        yield blocks


@contextmanager
def held_blocks(
    stored: DataFrame, n_blocks: int, n_movies: int
) -> Iterator[UserBlocks]:
    """Cache the checkpointed output of ``pack`` while in use. Lost partitions are reloaded from the checkpoint."""
    with held_in_place(stored, n_blocks) as packed:
        routes = packed.selectExpr("block AS to_block", "explode(_movies) AS movie_id")
        yield UserBlocks(packed, routes, n_blocks, n_movies)


@contextmanager
def held_in_place(stored: DataFrame, n_blocks: int) -> Iterator[DataFrame]:
    """Partition and cache a stored table with one row per ``block``, for reuse across ``map_blocks`` calls."""
    packed = _partition_by_block(stored, n_blocks).persist()
    try:
        # Spark knows a cache's partitioning only once it is materialised, and would otherwise reshuffle the blocks.
        packed.count()
        yield packed
    finally:
        packed.unpersist()


def map_blocks(
    packed: DataFrame,
    n_blocks: int,
    routed_df: DataFrame,
    is_copartitioned: bool,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block's row with the ``routed_df`` rows whose ``to_block`` matches, and apply ``func``.

    Set ``is_copartitioned`` to skip the shuffle when ``routed_df`` comes from a broadcast join on the blocks' own rows.
    """
    partitioned_df = (
        routed_df
        if is_copartitioned
        else _partition_by_block(routed_df, n_blocks, "to_block")
    )
    return (
        packed.groupBy("block")
        .cogroup(partitioned_df.groupBy("to_block"))
        .applyInArrow(func, schema)
    )


def packed_schema(value_cols: Sequence[str]) -> str:
    """Return the output schema of ``pack`` for entries with the given value columns."""
    binary_fields = (
        f"{name} binary" for name in ("_users", "_sizes", "_column", *value_cols)
    )
    return ", ".join(["block int", "_movies array<bigint>", *binary_fields])


def pack(block: int, entries: pa.Table) -> pa.Table:
    """Serialise a block to one row, with entries sorted by user and movie indices in the smallest integer type."""
    users, row, sizes = np.unique(
        flat(entries["user_id"]), return_inverse=True, return_counts=True
    )
    movies, column = np.unique(flat(entries["movie_id"]), return_inverse=True)
    order = np.argsort(row * len(movies) + column)
    arrays = {
        "_users": users,
        "_sizes": sizes.astype(np.int32),
        "_column": column[order].astype(np.min_scalar_type(len(movies))),
        **{
            name: flat(entries[name])[order].astype(np.float64)
            for name in entries.column_names
            if name not in PAIR_KEYS
        },
    }
    binary_columns = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {
            "block": np.int32([block]),
            "_movies": to_list_array(movies[None]),
            **binary_columns,
        }
    )


def _unpack(packed: pa.Table) -> Block:
    def read_array(name: str, dtype: type | np.dtype) -> np.ndarray:
        return np.frombuffer(packed[name][0].as_buffer(), dtype)

    value_cols = [
        name
        for name in packed.column_names
        if name != "block" and not name.startswith("_")
    ]
    users = read_array("_users", np.int64)
    movies = flat(packed["_movies"])
    return Block(
        users=users,
        movies=movies,
        row=np.repeat(np.arange(len(users)), read_array("_sizes", np.int32)),
        column=read_array("_column", np.min_scalar_type(len(movies))).astype(np.intp),
        values={name: read_array(name, np.float64) for name in value_cols},
    )
