"""Exact top-k inner product search, using histogram-based radix selection instead of sorting the scores."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named, sql_number
from halfstar.llm.vector_dedup import is_finite_sql
from halfstar.operators.arrays import flat, list_lengths
from halfstar.operators.lookup import get_shuffle_partitions
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import frees_scratch, spill

SCORE_BATCH_SIZE = 1 << 19
MAX_SCORE = 1 << 61
MAX_EXACT_DOUBLE = 1 << 53


@frees_scratch
def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    scale: float = 64,
    id_column: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    bits_per_pass: int = 8,
    block_rows: int = 4096,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``(query_id, rank, id, score)``; ties go to the smaller id.

    Each component ``x`` is quantised to ``floor(scale * x)``, so scores are exact integers. Each pass scores every
    query block against every candidate block and builds a histogram of ``2 ** bits_per_pass`` bins per query. The
    merged histogram identifies the bin containing the k-th score, and the next pass searches only that bin. Once the
    k-th score is known, a final pass selects the candidates at or above it. The full score matrix is never shuffled,
    and nothing is broadcast.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter vectors are
    zero-padded. Duplicate candidates are ranked separately, and duplicate queries each get their own results. Raises
    ``DataCheckError`` if scores could overflow 64 bits. Other columns are ignored regardless of name, and the result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    query_table, candidate_table = (
        _quantise(df, scale, id_column, vector) for df in (queries, candidates)
    )
    score_bound = (
        1.001 * (query_table.totals["square"] * candidate_table.totals["square"]) ** 0.5
    )
    if not score_bound < MAX_SCORE:
        raise DataCheckError(
            f"scores may reach {score_bound:.3g}, which is beyond 64 bits; lower the scale"
        )
    dtype = np.float64 if score_bound < MAX_EXACT_DOUBLE else np.int64
    n_query_blocks, n_candidate_blocks = (
        max(1, -(-table.n_rows // block_rows))
        for table in (query_table, candidate_table)
    )

    def score_all_pairs(
        state: DataFrame, reducer: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        def score_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            batches = _scores(query_block, candidate_block, dtype, skip_own_id)
            return pa.concat_tables(reducer(*batch) for batch in batches)

        query_tiles = _group_into_tiles(
            state, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
        )
        candidate_tiles = _group_into_tiles(
            candidate_table.df,
            "candidate_block",
            n_candidate_blocks,
            "query_block",
            n_query_blocks,
        )
        return query_tiles.cogroup(candidate_tiles).applyInArrow(score_tile, schema)

    # Invariant: each query's k-th score is in [low, low + 2 ** n_bits) and has descending rank `wanted` in that range.
    state = query_table.df.selectExpr(
        "*", f"{sql_number(-int(score_bound))} AS low", f"{k}L AS wanted"
    )
    n_bits = (2 * int(score_bound)).bit_length()
    while n_bits:
        shift = max(0, n_bits - bits_per_pass)
        build_histograms = partial(
            _build_score_histograms, shift=shift, n_bins=1 << (n_bits - shift)
        )
        state, n_bits = (
            spill(
                _narrow_score_range(
                    state,
                    score_all_pairs(
                        state, build_histograms, "key long, bin long, n long"
                    ),
                    shift,
                )
            ),
            shift,
        )

    top_candidates = score_all_pairs(
        state, _select_top_k, "key long, query_id long, id long, score long"
    )
    ranked = top_candidates.withColumn(
        "rank", expr("row_number() OVER (PARTITION BY key ORDER BY score DESC, id)")
    )
    return ranked.where(f"rank <= {k}").select(
        "query_id", "rank", col("id").alias(id_column), "score"
    )


def _quantise(
    df: DataFrame, scale: float, id_column: str, vector: str
) -> MeasuredTable:
    """Quantise the valid rows, assign each a unique key, and compute the maximum squared norm (at least 1)."""
    df = df.select(col(id_column).cast("long").alias("id"), col(vector).alias("vector"))
    df = df.where(f"id IS NOT NULL AND {is_finite_sql('vector')}").selectExpr(
        "monotonically_increasing_id() AS key",
        "id",
        f"transform(vector, x -> floor({sql_number(float(scale))} * double(x))) AS vector",
    )
    return measure(
        df,
        store=spill,
        square="greatest(1D, max(aggregate(vector, 0D, (sum, x) -> sum + pow(x, 2))))",
    )


def _group_into_tiles(
    df: DataFrame,
    block_column: str,
    n_blocks: int,
    other_column: str,
    n_other_blocks: int,
) -> GroupedData:
    """Hash rows into ``n_blocks`` blocks, replicate them for each block of the other side, and group by block pair."""
    replicated = df.select(
        "*", *named(**{block_column: f"pmod(xxhash64(key), {n_blocks})"})
    )
    replicated = replicated.withColumn(
        other_column, expr(f"explode(sequence(0L, {n_other_blocks - 1}L))")
    )
    tile_keys = sorted([block_column, other_column])
    # An explicit partition count stops AQE from coalescing by size, which is a poor proxy for a tile's compute cost.
    return replicated.repartition(
        get_shuffle_partitions(df.sparkSession), *tile_keys
    ).groupBy(*tile_keys)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int, dtype: type) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < list_lengths(vectors)[:, None]] = flat(vectors)
    return matrix


def _scores(
    queries: pa.Table, candidates: pa.Table, dtype: type, skip_own_id: bool
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each query batch with the sorted candidate ids and the scores minus each query's ``low``."""
    candidates = candidates.sort_by("id")
    width = max(
        list_lengths(table["vector"]).max(initial=0) for table in (queries, candidates)
    )
    ids = flat(candidates["id"])
    candidate_matrix = _to_padded_matrix(candidates["vector"], width, dtype)
    batch_size = max(1, SCORE_BATCH_SIZE // max(len(ids), 1 << 10))
    for start in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(start, batch_size)
        excess = (
            _to_padded_matrix(batch["vector"], width, dtype) @ candidate_matrix.T
        ).astype(np.int64)
        excess -= flat(batch["low"])[:, None]
        if skip_own_id:
            excess[flat(batch["id"])[:, None] == ids] = -1
        yield batch, ids, excess


def _build_score_histograms(
    queries: pa.Table, _: np.ndarray, excess: np.ndarray, shift: int, n_bins: int
) -> pa.Table:
    """Return each query's highest non-empty bins that cover ``wanted`` scores; lower bins cannot affect the result."""
    flat_bins = (
        np.clip(excess >> shift, -1, n_bins)
        + (1 + (n_bins + 2) * np.arange(len(queries)))[:, None]
    )
    counts = np.bincount(
        flat_bins.ravel(), minlength=(n_bins + 2) * len(queries)
    ).reshape(-1, n_bins + 2)[:, 1:-1]
    n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (n_above < flat(queries["wanted"])[:, None]))
    return pa.table(
        {"key": flat(queries["key"])[rows], "bin": bins, "n": counts[rows, bins]}
    )


def _narrow_score_range(state: DataFrame, counts: DataFrame, shift: int) -> DataFrame:
    """Narrow each query's range to the bin containing its k-th score, or its lowest score if it has fewer than k."""
    histograms = counts.groupBy("key", "bin").agg(*named(n="sum(n)"))
    bins = histograms.selectExpr(
        "key", "bin", "sum(n) OVER (PARTITION BY key ORDER BY bin DESC) - n AS n_above"
    )
    top_bins = bins.join(state.select("key", "wanted"), "key").where("n_above < wanted")
    cutoff_bins = top_bins.groupBy("key").agg(
        *named(bin="min(bin)", n_above="max(n_above)")
    )
    return state.join(cutoff_bins, "key").selectExpr(
        "key",
        "id",
        "vector",
        f"low + shiftleft(bin, {shift}) AS low",
        "wanted - n_above AS wanted",
    )


def _select_top_k(queries: pa.Table, ids: np.ndarray, excess: np.ndarray) -> pa.Table:
    """Select all candidates above the k-th score, plus up to ``wanted`` ties with the smallest ids."""
    is_tie = excess == 0
    rows, columns = np.nonzero(
        (excess > 0)
        | is_tie & (is_tie.cumsum(axis=1) <= flat(queries["wanted"])[:, None])
    )
    key, query_id, low = (flat(queries[name])[rows] for name in ("key", "id", "low"))
    return pa.table(
        {
            "key": key,
            "query_id": query_id,
            "id": ids[columns],
            "score": low + excess[rows, columns],
        }
    )
