"""Conversions between Arrow list columns and NumPy, for the kernels that run inside tasks."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flat(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column to a 1-D NumPy array, flattening it if it is a list column."""
    array = _combine_chunks(column)
    return (array.flatten() if pa.types.is_list(array.type) else array).to_numpy(
        zero_copy_only=False
    )


def list_lengths(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each list."""
    return _combine_chunks(column).value_lengths().to_numpy().astype(np.int64)


def dictionary_encode(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values, including null, and each row's index into them."""
    encoded = _combine_chunks(column).dictionary_encode(null_encoding="encode")
    return encoded.dictionary, flat(encoded.indices)


def group_indices(
    keys: Iterable[np.ndarray], n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group by dictionary-encoded ``keys`` and return each row's group ID and a representative row index per group."""
    group_ids = np.zeros(n_rows, np.int32)
    for key in keys:
        _, group_ids = dictionary_encode(
            pa.array(group_ids.astype(np.int64) * (key.max() + 1) + key)
        )
    representative_rows = np.empty(group_ids.max() + 1, np.intp)
    representative_rows[group_ids] = np.arange(n_rows)
    return group_ids, representative_rows


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return flat(column).reshape(len(column), -1)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.int32(matrix.shape[1])
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_record_batch(columns: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    """Build a record batch from named arrays, converting matrices to list columns."""
    return pa.record_batch(
        {
            name: to_list_array(array) if array.ndim == 2 else array
            for name, array in columns.items()
        }
    )


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest scores, excluding ``-inf``."""
    k = min(k, scores.shape[1])
    columns = np.argpartition(scores, -k, axis=1)[:, -k:].ravel()
    rows = np.repeat(np.arange(len(scores)), k)
    is_valid = scores[rows, columns] > -np.inf
    return rows[is_valid], columns[is_valid]
