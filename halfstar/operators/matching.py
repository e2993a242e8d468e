"""Exact top-k inner product search using tiled matrix products, where each task emits only its local top k."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.operators.arrays import top_k_indices, flat, list_lengths, to_matrix
from halfstar.operators.ranking import top_k
from halfstar.runtime.measured import MeasuredTable

QUERIES_PER_TILE = 100_000
MOVIES_PER_TILE = 20_000
_QUERIES_PER_CHUNK = 128


def top_k_by_inner_product(
    queries: MeasuredTable,
    movies: MeasuredTable,
    k: int,
    movies_per_tile: int = MOVIES_PER_TILE,
) -> DataFrame:
    """Return ``(query_id, place, movie_id, score)`` for each query's top ``k`` movies by inner product.

    ``queries`` has ``query_id``, ``vector`` and the ``excluded`` movie ids; ``movies`` has ``movie_id``
    and ``vector``. Both sides are partitioned into tiles, so neither has to fit in a task or be broadcast.
    """
    n_cores = queries.df.sparkSession.sparkContext.defaultParallelism
    n_query_tiles = max(
        1,
        math.ceil(queries.n_rows / QUERIES_PER_TILE),
        min(n_cores, queries.n_rows // 500),
    )
    n_movie_tiles = max(1, math.ceil(movies.n_rows / movies_per_tile))
    catalog = (
        movies.df.repartition(n_query_tiles, "movie_id")
        if n_query_tiles > n_cores
        else movies.df
    )

    def replicate_to_tiles(
        df: DataFrame, shard_expr: str, n_replicas: int, tile_expr: str
    ) -> DataFrame:
        replicated = df.selectExpr(
            "*",
            f"{shard_expr} AS own",
            f"explode(sequence(0, {n_replicas - 1})) AS other",
        )
        tiled = replicated.selectExpr(*df.columns, f"int({tile_expr}) AS tile")
        return tiled.repartitionById(n_query_tiles * n_movie_tiles, "tile")

    tiled_queries = replicate_to_tiles(
        queries.df,
        f"pmod(xxhash64(query_id), {n_query_tiles})",
        n_movie_tiles,
        f"own + {n_query_tiles} * other",
    )
    tiled_movies = replicate_to_tiles(
        catalog,
        f"pmod(xxhash64(movie_id), {n_movie_tiles})",
        n_query_tiles,
        f"other + {n_query_tiles} * own",
    )
    tiles = tiled_queries.groupBy("tile").cogroup(tiled_movies.groupBy("tile"))
    candidates = tiles.applyInArrow(
        lambda a, b: _tile_top_k(a, b, k),
        "query_id bigint, movie_id bigint, score double",
    )
    return top_k(candidates, ["query_id"], "score DESC, movie_id", k).select(
        "query_id", "place", "movie_id", "score"
    )


def _tile_top_k(queries: pa.Table, movies: pa.Table, k: int) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "movie_id": pa.int64(), "score": pa.float64()}
    )
    if not queries.num_rows or not movies.num_rows:
        return schema.empty_table()
    movies = movies.sort_by("movie_id")
    movie_ids = flat(movies["movie_id"])
    vectors = to_matrix(movies["vector"])
    results = []
    for batch in queries.to_batches(_QUERIES_PER_CHUNK):
        scores = to_matrix(batch["vector"]) @ vectors.T
        excluded = flat(batch["excluded"])
        query_idx = np.repeat(
            np.arange(batch.num_rows), list_lengths(batch["excluded"])
        )
        movie_idx = np.minimum(np.searchsorted(movie_ids, excluded), len(movie_ids) - 1)
        is_in_tile = movie_ids[movie_idx] == excluded
        scores[query_idx[is_in_tile], movie_idx[is_in_tile]] = -np.inf
        rows, columns = top_k_indices(scores, k)
        results.append(
            pa.record_batch(
                [
                    flat(batch["query_id"])[rows],
                    movie_ids[columns],
                    scores[rows, columns],
                ],
                schema,
            )
        )
    return pa.Table.from_batches(results)
