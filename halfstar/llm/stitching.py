"""Parallel Viterbi by rank convergence (Maleki, Musuvathi and Mytkowicz, 2014), with one chunk per DataFrame row.

After a few lattice rows, the cost vector is independent of its initial value, up to an additive constant. All chunks
therefore run in parallel from an initial guess, and only their last rows are recomputed once the neighbouring chunks'
vectors are known.
"""

import functools
import itertools
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, udf, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from halfstar.functions.literals import named
from halfstar.llm.viterbi import START, STATES, EditCosts, Lattice, only
from halfstar.runtime.measured import measure
from halfstar.runtime.scratch import spill

# If vectors never converge, as in a long run of duplicates, each fix-up round resolves only one more chunk. After this
# many rounds, fall back to the exact vectors, which requires one pass from every state.
MAX_FIX_UP_ROUNDS = 2
MATRICES_PER_TASK = 4096

_VECTOR = "array<double>"
_MATRIX = "array<array<double>>"


def lattice_udf(
    costs: EditCosts, kernel: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Build a UDF that calls ``kernel(lattice, *values)`` for each chunk, reusing one ``Lattice`` per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bound_kernel = functools.partial(kernel, Lattice(costs))
        for batch in batches:
            yield pa.array(
                list(
                    map(
                        bound_kernel,
                        *(column.to_pylist() for column in batch.flatten()),
                    )
                ),
                arrow_type,
            )

    return lambda *inputs: apply_kernel(
        struct(*named(**{f"input_{i}": sql for i, sql in enumerate(inputs)}))
    )


def resolve_chunk_boundaries(
    chunks: DataFrame, costs: EditCosts, chunk_rows: int
) -> DataFrame:
    """Return ``(start, after, state)``, the boundary conditions needed to trace back each chunk independently.

    The input chunks ``(start, symbols, is_last)`` are contiguous, one conversation after another. ``after`` is the
    cost vector at the end of a chunk, or null for the last chunk of a conversation. ``state`` is its entry state.
    """
    converged, n_rows = _converge_boundary_costs(chunks, costs, chunk_rows)

    def build_transition_matrix(
        lattice: Lattice, symbols: str, after: list[float], is_last: bool
    ) -> list:
        return (
            [only(START)] * len(STATES)
            if is_last
            else list(map(only, lattice.exits(symbols, after)))
        )

    matrix = lattice_udf(costs, build_transition_matrix, _MATRIX)(
        "symbols", "after", "is_last"
    )
    steps = converged.select(col("start").alias("index"), matrix.alias("matrix"))
    entry_vectors = _min_plus_prefix_scan(steps, n_rows, chunk_rows * MATRICES_PER_TASK)
    entry_states = entry_vectors.selectExpr(
        "index AS start", "int(array_position(vector, 0D)) - 1 AS state"
    )
    return converged.selectExpr("start", "if(is_last, NULL, after) AS after").join(
        entry_states, "start"
    )


def _converge_boundary_costs(
    chunks: DataFrame, costs: EditCosts, chunk_rows: int
) -> tuple[DataFrame, int]:
    """Add ``before`` and ``after`` cost vectors to each chunk, iterating until adjacent chunks agree.

    Return the chunks and the total number of lattice rows.
    """
    backward_udf = lattice_udf(
        costs,
        lambda lattice, symbols, after: lattice.backward(symbols, after)[0],
        _VECTOR,
    )
    fix_up_udf = lattice_udf(costs, Lattice.fix_up, _VECTOR)
    initial_guess = when(col("is_last"), lit(list(Lattice(costs).end))).otherwise(
        lit([0.0] * len(STATES))
    )
    initialised = chunks.withColumn("after", initial_guess).withColumn(
        "before", backward_udf("symbols", "after")
    )
    current = measure(initialised, store=spill, n_rows="sum(length(symbols))")
    n_rows = current.totals["n_rows"]

    for round_index in itertools.count():
        if round_index == MAX_FIX_UP_ROUNDS:
            boundary_costs = _exact_boundary_costs(
                current.df, costs, n_rows, chunk_rows
            )
        else:
            boundary_costs = current.df.selectExpr("start AS stop", "before AS offer")
        joined = current.df.withColumn("stop", expr("start + length(symbols)")).join(
            boundary_costs, "stop", "left"
        )
        joined = joined.withColumn("offer", expr("if(is_last, after, offer)"))
        updated = joined.select(
            *chunks.columns,
            *named(after="offer", earlier="before"),
            fix_up_udf("symbols", "after", "before", "offer").alias("before"),
        )
        current = measure(updated, store=spill, n_changed="count_if(before != earlier)")
        if not current.totals["n_changed"]:
            return current.df, n_rows


def _exact_boundary_costs(
    chunks: DataFrame, costs: EditCosts, n_rows: int, chunk_rows: int
) -> DataFrame:
    """Return ``(stop, offer)``, the exact cost vector at each chunk's end, from later chunks' transfer matrices."""

    def build_transfer_matrix(
        lattice: Lattice, symbols: str, before: list[float], is_last: bool
    ) -> list:
        return [before] * len(STATES) if is_last else lattice.transfer(symbols)

    matrix = lattice_udf(costs, build_transfer_matrix, _MATRIX)(
        "symbols", "before", "is_last"
    )
    steps = chunks.select(
        *named(index=f"{n_rows}L - start - length(symbols)"), matrix.alias("matrix")
    )
    entry_vectors = _min_plus_prefix_scan(steps, n_rows, chunk_rows * MATRICES_PER_TASK)
    return entry_vectors.selectExpr(f"{n_rows}L - index AS stop", "vector AS offer")


def _min_plus_prefix_scan(
    steps: DataFrame, n_indices: int, block_size: int
) -> DataFrame:
    """Return ``(index, vector)``, the min-plus product of ``only(START)`` and all matrices with a smaller index.

    Each block of steps is reduced to one matrix and the block products are scanned recursively, so no task needs more
    than one block at a time.
    """
    blocks = steps.groupBy(*named(run=f"index div {block_size}"))
    blocks = blocks.agg(*named(steps="sort_array(collect_list(struct(index, matrix)))"))
    if n_indices <= block_size:
        blocks = blocks.withColumn("vector", lit(list(only(START))))
    else:
        blocks = spill(blocks)
        product_udf = udf(
            lambda matrices: functools.reduce(_min_plus_multiply, matrices), _MATRIX
        )
        block_products = blocks.select(
            col("run").alias("index"), product_udf("steps.matrix").alias("matrix")
        )
        entry_vectors = _min_plus_prefix_scan(
            block_products, -(-n_indices // block_size), MATRICES_PER_TASK
        )
        blocks = blocks.join(entry_vectors.withColumnRenamed("index", "run"), "run")
    scan_udf = udf(
        lambda initial, matrices: list(
            itertools.accumulate(matrices[:-1], _min_plus_multiply, initial=initial)
        ),
        _MATRIX,
    )
    vectors = blocks.select(
        "steps.index", scan_udf("vector", "steps.matrix").alias("vector")
    )
    return vectors.selectExpr("inline(arrays_zip(index, vector))")


def _min_plus_multiply(left: Sequence, matrix: Sequence) -> list:
    return (np.asarray(left)[..., None] + matrix).min(axis=-2).tolist()
