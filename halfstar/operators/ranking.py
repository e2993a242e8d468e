"""Top-k lists."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill

# Scores are rounded to this many decimals for comparison, so floating-point summation error cannot break a tie.
SCORE_DECIMALS = 9

_INITIAL_DEPTH_FACTOR = 16
_DEPTH_GROWTH = 16


def score_order_sql(score: str, tie_breaker: str) -> str:
    """Build a SQL sort order: ``score`` descending, then ``tie_breaker`` ascending."""
    return f"round({score}, {SCORE_DECIMALS}) DESC, {tie_breaker}"


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank as ``place``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so skewed groups are safe.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS place",
    )
    return ranked.where(f"place <= {k}")


def with_position(
    df: DataFrame, order_by: Sequence[str], n_tasks: int | None = None
) -> DataFrame:
    """Add each row's 0-based global ``position``. ``order_by`` must have no ties.

    Only the partition sizes are processed in a single task.
    """
    partitioned = (
        df.repartitionByRange(n_tasks, *order_by)
        if n_tasks
        else df.repartitionByRange(*order_by)
    )
    ordered = partitioned.sortWithinPartitions(*order_by)
    numbered = spill(
        ordered.selectExpr(
            "*", "spark_partition_id() AS _part", "monotonically_increasing_id() AS _id"
        )
    )
    partition_stats = numbered.groupBy("_part").agg(
        *named(n="count(1)", first="min(_id)")
    )
    offsets = measure(
        partition_stats.selectExpr(
            "_part", "n", "sum(n) OVER (ORDER BY _part) - n - first AS _shift"
        ),
        weight="n",
    )
    return lookup(numbered, offsets, "_part", ["_shift"]).selectExpr(
        *df.columns, "_id + _shift AS position"
    )


def top_k_unseen(
    users: DataFrame, seen: DataFrame, movies: DataFrame, k: int
) -> DataFrame:
    """For each row of ``users``, return the top ``k`` movies by ``merit``, excluding those the user has ``seen``.

    Adds ``place``, ``movie_id`` and ``merit``. All users share one ranking, which avoids a cross join with all
    movies: only the top is searched, and the depth is increased for the few users who have seen nearly all of it.
    """
    results = []
    depth = _INITIAL_DEPTH_FACTOR * k
    columns = users.columns
    while True:
        top_movies = _top_ranked_movies(movies, depth)
        seen_positions = lookup(
            seen.select("user_id", "movie_id"),
            top_movies,
            "movie_id",
            ["position"],
            "inner",
        )
        seen_positions = seen_positions.groupBy("user_id").agg(
            *named(taken="collect_set(position)")
        )
        max_position_expr = (
            f"least({top_movies.n_rows}, {k} + coalesce(array_size(taken), 0))"
        )
        unseen_expr = f"slice(array_except(sequence(0, {max_position_expr}), coalesce(taken, array())), 2, {k})"
        candidates = measure(
            users.join(seen_positions, "user_id", "left").selectExpr(
                *columns, f"{unseen_expr} AS free"
            ),
            n_short=f"count_if(size(free) < {k})",
        )
        is_done = top_movies.n_rows < depth or not candidates.totals["n_short"]
        complete = (
            candidates.df if is_done else candidates.df.where(f"size(free) = {k}")
        )
        exploded = complete.selectExpr(
            *columns, "posexplode(free) AS (index, position)"
        )
        results.append(
            lookup(exploded, top_movies, "position").selectExpr(
                *columns, "index + 1 AS place", "movie_id", "merit"
            )
        )
        if is_done:
            return reduce(DataFrame.unionByName, results)
        incomplete = measure(candidates.df.where(f"size(free) < {k}").drop("free"))
        users = incomplete.df
        seen = lookup(seen, incomplete, "user_id", how="semi")
        depth = depth * _DEPTH_GROWTH


def _top_ranked_movies(movies: DataFrame, depth: int) -> MeasuredTable:
    """Return the top ``depth`` movies with their 1-based ``position``, breaking ties by the smaller id."""
    with_sort_key = movies.selectExpr(
        f"-round(merit, {SCORE_DECIMALS}) AS demerit", "movie_id", "merit"
    )
    return measure(
        with_sort_key.orderBy("demerit", "movie_id")
        .limit(depth)
        .selectExpr(
            "sort_array(collect_list(struct(demerit, movie_id, merit))) AS leaders"
        )
        .selectExpr("posexplode(leaders) AS (index, leader)")
        .selectExpr("index + 1 AS position", "leader.movie_id", "leader.merit")
    )
