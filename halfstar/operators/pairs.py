"""Aggregate ratings to one row per user and movie, partitioned by user."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from halfstar.operators.bundles import aggregate, apply_by_block, with_user_columns
from halfstar.runtime.scratch import spill_bucketed
from halfstar.sources.schemas import PAIR_KEYS

_PAIR_AGGREGATES = {"n_ratings": "sum", "total": "sum"}
_PAIR_INPUT_EXPRS = (*PAIR_KEYS, "1L AS n_ratings", "double(rating) AS total")


def pair_totals(
    ratings: DataFrame,
    n_blocks: int,
    greatest: Sequence[str] = (),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return each pair's ``n_ratings``, rating ``total`` and maximum of each ``greatest`` column, in user blocks.

    The columns of ``users``, which has one row per ``user_id``, are joined in the same pass.
    """
    aggregations = {**_PAIR_AGGREGATES, **dict.fromkeys(greatest, "max")}
    rows = ratings.selectExpr(*_PAIR_INPUT_EXPRS, *greatest)
    tables = [rows] if users is None else [rows, users]

    def aggregate_block(_: int, block: pa.Table, *user_tables: pa.Table) -> pa.Table:
        return reduce(
            with_user_columns, user_tables, aggregate(block, PAIR_KEYS, **aggregations)
        )

    schema = ", ".join(
        dict.fromkeys(" ".join(column) for table in tables for column in table.dtypes)
    )
    return apply_by_block(
        tables, n_blocks, aggregate_block, schema, list(_PAIR_AGGREGATES)
    )


def pair_means(
    ratings: DataFrame,
    n_blocks: int,
    greatest: Sequence[str] = (),
    users: DataFrame | None = None,
) -> DataFrame:
    """Return ``pair_totals`` with the mean ``rating`` in place of the total."""
    pairs = pair_totals(ratings, n_blocks, greatest, users)
    return pairs.selectExpr("* EXCEPT (total)", "total / n_ratings AS rating")


def apply_to_pairs(
    ratings: DataFrame,
    n_blocks: int,
    kernel: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``kernel`` with each block's id and its ``pair_means``, in the same task that computes them."""

    def process_block(block_id: int, block: pa.Table) -> pa.Table:
        pairs = aggregate(block, PAIR_KEYS, **_PAIR_AGGREGATES)
        means = pc.divide(pairs["total"], pairs["n_ratings"])
        return kernel(
            block_id, pairs.drop_columns("total").append_column("rating", means)
        )

    return apply_by_block(
        [ratings.selectExpr(*_PAIR_INPUT_EXPRS)],
        n_blocks,
        process_block,
        schema,
        list(_PAIR_AGGREGATES),
    )


def bucketed_by_user(n_blocks: int) -> Callable[[DataFrame], DataFrame]:
    """Return a function that stores user blocks as buckets, so joins and aggregations by user avoid a shuffle."""
    return partial(spill_bucketed, keys=["user_id"], n_buckets=n_blocks)
