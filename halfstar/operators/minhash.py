"""Approximate nearest users by Jaccard similarity, without comparing all pairs.

Users are sorted by a few MinHash values, which puts similar ones near each other, and are compared exactly
within short runs of that order. Several independent orders make up for the neighbours that one of them
separates. Unlike hash buckets, runs stay short even when a third of the users rate the same movies.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.operators.arrays import flat, list_lengths
from halfstar.operators.blocks import choose_num_blocks
from halfstar.operators.bundles import aggregate, apply_by_block
from halfstar.operators.ranking import top_k, with_position
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill

DEFAULT_SORT_ORDERS = 10
MAX_SORT_ORDERS = 1000
RUN_LENGTH = 400
MIN_QUALITY = 0.9
N_PROBES = 128
BYTES_PER_TASK = 64 << 20
_CANDIDATE_BYTES = 64
_HASHES_PER_ORDER = 3
_USERS_PER_CHUNK = 1024
_MOVIES_PER_CHUNK = 8192
_NEIGHBOURS_SCHEMA = "user_id bigint, neighbour_id bigint, jaccard double"


def find_similar_users(
    ratings: DataFrame,
    k: int,
    min_movies: int,
    seed: int,
    min_quality: float = MIN_QUALITY,
    orders: int = DEFAULT_SORT_ORDERS,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """``(user_id, place, neighbour_id, jaccard)`` among users with ``min_movies`` distinct movies or more.

    The choice of neighbours is approximate but repeatable, and each ``jaccard`` is exact and above 0. The effort
    follows the data: a few probe users are compared with everyone, and ``orders`` more are tried until the probes'
    lists reach ``min_quality`` times the summed similarity of their true ones.
    """
    active = measure(
        _collect_movie_sets(ratings).where(f"size(movies) >= {min_movies}"), store=spill
    )
    n_bytes = orders * max(active.n_bytes, active.n_rows * k * _CANDIDATE_BYTES)
    n_tasks = max(
        ratings.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_bytes / BYTES_PER_TASK),
    )
    probes = (
        active.df.orderBy(expr(f"xxhash64(user_id, {seed})")).limit(N_PROBES).toArrow()
    )

    def with_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _USERS_PER_CHUNK):
                yield from _top_k_by_jaccard(
                    probes, batch.slice(start, _USERS_PER_CHUNK), k
                ).to_batches()

    def best_of(candidates: DataFrame) -> MeasuredTable:
        lists = top_k(candidates, ["user_id"], "jaccard DESC, neighbour_id", k)
        is_probe = f"user_id IN ({', '.join(map(str, probes['user_id'].to_pylist())) or 'NULL'})"
        return measure(
            lists,
            store=spill,
            probed=f"round(coalesce(sum(if({is_probe}, jaccard, 0D)), 0D), 9)",
        )

    wanted = (
        min_quality
        * best_of(active.df.mapInArrow(with_probes, _NEIGHBOURS_SCHEMA)).totals[
            "probed"
        ]
    )
    best = None
    for first in range(0, MAX_SORT_ORDERS, orders):
        found = _find_neighbours_in_runs(
            active, range(first, first + orders), run_length, k, seed, n_tasks
        )
        found = found.unionByName(best.df.drop("place")) if best else found
        best = best_of(found.repartition(n_tasks, "user_id").distinct())
        if best.totals["probed"] >= wanted:
            return best.df.select("user_id", "place", "neighbour_id", "jaccard")
    raise ArithmeticError(
        f"the lists did not reach a quality of {min_quality} in {MAX_SORT_ORDERS} orders"
    )


def _collect_movie_sets(ratings: DataFrame) -> DataFrame:
    """Each user's distinct ``movies``."""

    def collect(_: int, own: pa.Table) -> pa.Table:
        return aggregate(own, ["user_id"], movies="distinct")

    rows = ratings.selectExpr("user_id", "movie_id AS movies", "1L AS n")
    kinds = dict(ratings.dtypes)
    schema = f"user_id {kinds['user_id']}, movies array<{kinds['movie_id']}>"
    return apply_by_block(
        [rows],
        choose_num_blocks(rows.sparkSession, rows.count()),
        collect,
        schema,
        ["n"],
    )


def _find_neighbours_in_runs(
    users: MeasuredTable,
    orders: range,
    run_length: int,
    k: int,
    seed: int,
    n_tasks: int,
) -> DataFrame:
    """Each user's best ``k`` in their run of each order. Runs are cut by position, whatever the partitioning."""

    def signature(order: int) -> str:
        hashes = (
            f"xxhash64(movie, {seed}, {order}, {i})" for i in range(_HASHES_PER_ORDER)
        )
        return f"array({', '.join(f'array_min(transform(movies, movie -> {one}))' for one in hashes)})"

    signatures = f"stack({len(orders)}, {', '.join(f'{i}, {signature(i)}' for i in orders)}) AS (ordering, signature)"
    entries = spill(
        users.df.selectExpr("user_id", signatures).selectExpr(
            "*", "xxhash64(user_id, ordering) AS luck"
        )
    )
    n_runs = math.ceil(users.n_rows / run_length)
    runs = with_position(
        entries, ["ordering", "signature", "luck", "user_id"], n_tasks
    ).selectExpr(
        "user_id",
        f"cast(position AS decimal(19)) * {n_runs} div {max(users.n_rows, 1)} AS run",
    )
    runs, sets = (df.repartition(n_tasks, "user_id") for df in (runs, users.df))
    members = runs.join(sets, "user_id").repartition(n_tasks, "run")
    return members.groupBy("run").applyInArrow(
        lambda run: _top_k_by_jaccard(run, run, k), _NEIGHBOURS_SCHEMA
    )


def _top_k_by_jaccard(
    askers: pa.Table, others: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Each asker's best ``k`` others, the smaller id first on ties, from a dense product over the movies in common."""
    others = others.sort_by("user_id")
    movies = np.intersect1d(flat(askers["movies"]), flat(others["movies"]))
    common = np.zeros((len(askers), len(others)))
    for first in range(0, len(movies), _MOVIES_PER_CHUNK):
        part = movies[first : first + _MOVIES_PER_CHUNK]
        common += _incidence_matrix(askers, part) @ _incidence_matrix(others, part).T

    users = flat(askers["user_id"])
    neighbours = flat(others["user_id"])
    common[users[:, None] == neighbours] = 0
    jaccard = common / (
        list_lengths(askers["movies"])[:, None]
        + list_lengths(others["movies"])
        - common
    )
    best = np.argsort(-jaccard, axis=1, kind="stable")[:, :k]
    rows, places = np.nonzero(np.take_along_axis(jaccard, best, axis=1))
    columns = best[rows, places]
    return pa.table(
        {
            "user_id": users[rows],
            "neighbour_id": neighbours[columns],
            "jaccard": jaccard[rows, columns],
        }
    )


def _incidence_matrix(
    users: pa.Table | pa.RecordBatch, movies: np.ndarray
) -> np.ndarray:
    """Whether each user has rated each of some sorted movies."""
    rated = flat(users["movies"])
    owners = np.repeat(np.arange(len(users)), list_lengths(users["movies"]))
    columns = np.searchsorted(movies, rated)
    is_listed = movies.take(columns, mode="clip") == rated
    matrix = np.zeros((len(users), len(movies)), np.float32)
    matrix[owners[is_listed], columns[is_listed]] = 1
    return matrix
