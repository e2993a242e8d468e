"""Compute exact sums over the common raters of each movie pair, without materializing a row per rater and pair.

Movies are partitioned into bands of roughly a thousand, which splits the movie-by-movie matrix into tiles. Each task
processes one tile for one shard of users and accumulates their ratings in dense arrays, so it emits only the tile's
totals. Ratings are stored once, with one column per band, and a tile reads only its two columns. Heavy users are
spread across tiles and hot movies across shards, so skew is handled without capping or sampling ratings.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.arrays import flat, dictionary_encode
from halfstar.operators.blocks import PAIRS_PER_BLOCK, choose_num_blocks
from halfstar.operators.bundles import apply_by_block, decode, encode
from halfstar.operators.lookup import lookup
from halfstar.operators.ranking import SCORE_DECIMALS, with_position
from halfstar.operators.summaries import count_by
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill

MOVIES_PER_BAND = 1500
RATINGS_PER_TASK = 32_000_000
PRODUCTS_AT_ONCE = 1 << 16
_TASKS_PER_CORE = 2
_RATINGS_PER_SHUFFLED_CELL = 8

_CELL_KEYS = ("band_x", "slot_x", "band_y", "slot_y")


def common_rater_sums(
    pairs: DataFrame,
    value_col: str | None = None,
    min_common: int = 1,
    min_raters: int = 1,
    min_share: float = 0.0,
    movies_per_band: int = MOVIES_PER_BAND,
    ratings_per_task: int = RATINGS_PER_TASK,
    nearest: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pair of movies with at least ``min_raters`` raters each and ``min_common`` in common.

    ``pairs`` has one row per ``(user_id, movie_id)`` and is scanned twice. The result has ``movie_x`` and
    ``movie_y`` (in either order), their rater counts ``n_x`` and ``n_y``, and ``n_common``. With ``value_col``,
    it also has the sums of products ``xy``, ``xx`` and ``yy`` over the common raters.

    Pairs whose common raters are less than ``min_share`` of either movie's raters may be pruned. In that case bands
    are assigned by popularity, and tiles whose bands differ widely in popularity are skipped. With ``nearest`` and
    ``value_col``, pairs may also be pruned if their cosine similarity ``xy / sqrt(xx * yy)`` is in neither movie's
    top ``nearest``; ties at the cutoff are kept.

    Passing ``counts`` saves one scan of ``pairs``: a movie's rater count is then the sum of ``n`` over its rows in
    ``counts``. Overestimates, such as counts taken before deduplication, affect neither ``n_common`` nor the sums.
    """
    raters = (
        count_by(pairs, "movie_id")
        if counts is None
        else count_by(counts, "movie_id", weight="n")
    )
    movie_counts = measure(
        raters.where(f"n >= {max(min_common, min_raters)}"), weight="n"
    )
    n_bands = max(1, math.ceil(movie_counts.n_rows / movies_per_band))
    assignments = (
        _assign_bands_by_popularity(movie_counts, movies_per_band)
        if min_share
        else _assign_bands_evenly(movie_counts, n_bands)
    )
    # Rater counts by band and slot. Safe to collect because the size is bounded by the movie catalog.
    rater_counts = np.zeros((n_bands, assignments.totals["side"]), np.int64)
    collected = assignments.df.toArrow()
    rater_counts[flat(collected["band"]), flat(collected["slot"])] = flat(
        collected["n"]
    )
    min_overlap = np.where(
        rater_counts > 0,
        np.maximum(min_common, np.floor(min_share * rater_counts)),
        np.inf,
    )
    is_feasible = rater_counts.max(axis=1)[:, None] >= min_overlap.min(axis=1)

    n_blocks = choose_num_blocks(
        pairs.sparkSession, rater_counts.sum(), min(PAIRS_PER_BLOCK, ratings_per_task)
    )
    tiles = [
        tile
        for tile in combinations_with_replacement(range(n_bands), 2)
        if is_feasible[tile]
    ]
    cores = pairs.sparkSession.sparkContext.defaultParallelism
    n_shards = min(
        n_blocks, choose_num_shards(rater_counts, len(tiles), cores, ratings_per_task)
    )

    banded = lookup(pairs, assignments, "movie_id", ["band", "slot"], "inner")
    entries = banded.selectExpr(
        "user_id",
        "band",
        "slot",
        *([f"double({value_col}) AS value"] if value_col else []),
    )
    strip_schema = ", ".join(
        ["block int", *(f"band{band} binary" for band in range(n_bands))]
    )
    strips = spill(
        apply_by_block(
            [entries],
            n_blocks,
            lambda block, table: _pack_strips(block, table, n_bands),
            strip_schema,
        )
    )

    def select_tile(df: DataFrame, x: int, y: int) -> DataFrame:
        return df.selectExpr(
            f"{x} AS band_x",
            f"{y} AS band_y",
            f"band{x} AS strip_x",
            f"band{y} AS strip_y",
        )

    sum_cols = ["xy", "xx", "yy"] if value_col else []

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for tile, tile_rows in groupby(
            rows, lambda row: (row[0].as_py(), row[1].as_py())
        ):
            yield _aggregate_tile(
                tile,
                (row[2:] for row in tile_rows),
                sum_cols,
                rater_counts,
                min_overlap,
                nearest,
                is_whole=n_shards == 1,
            )

    schema = ", ".join(
        [
            *(f"{c} int" for c in _CELL_KEYS),
            "n_common bigint",
            *(f"{name} double" for name in sum_cols),
        ]
    )
    # Spark runs a union of only single-partition inputs as one task. The empty input keeps tiles in separate tasks.
    tile_dfs = [
        *(select_tile(strips, *tile).coalesce(n_shards) for tile in tiles),
        select_tile(strips.where("block < 0"), 0, 0),
    ]
    totals = _balanced_union(tile_dfs).mapInArrow(aggregate_partition, schema)
    if n_shards > 1:
        totals = totals.groupBy(*_CELL_KEYS).agg(
            *named(**{name: f"sum({name})" for name in ["n_common", *sum_cols]})
        )
    totals = totals.where(f"n_common >= {min_common}")
    for axis in "xy":
        join_keys = [f"band_{axis}", f"slot_{axis}"]
        movies = assignments.select(
            f"band AS band_{axis}", f"slot AS slot_{axis}", "movie_id", "n"
        )
        totals = lookup(
            totals,
            movies,
            join_keys,
            [f"movie_id AS movie_{axis}", f"n AS n_{axis}"],
            "inner",
        )
    return totals.drop(*_CELL_KEYS)


def choose_num_shards(
    rater_counts: np.ndarray,
    n_tiles: int,
    cores: int,
    ratings_per_task: int = RATINGS_PER_TASK,
) -> int:
    """Choose the number of user shards from the rater counts by band and slot.

    Multiple shards shuffle every cell of every tile, whereas a single shard needs no shuffle. The count is therefore
    capped at what keeps the cores busy, and at one full tile shuffled per core unless ratings far outnumber cells.
    """
    n_tiles = max(1, n_tiles)
    max_shards = math.ceil(_TASKS_PER_CORE * cores / n_tiles)
    target_shards = max(
        max_shards // _TASKS_PER_CORE // 2,
        math.ceil(2 * rater_counts.sum(axis=1).max() / ratings_per_task),
    )
    max_cells = max(
        cores * MOVIES_PER_BAND**2,
        int(rater_counts.sum()) // _RATINGS_PER_SHUFFLED_CELL,
    )
    return max(
        1,
        min(
            max_shards,
            target_shards,
            max_cells // (n_tiles * rater_counts.shape[1] ** 2),
        ),
    )


def _assign_bands_evenly(movie_counts: MeasuredTable, n_bands: int) -> MeasuredTable:
    banded = movie_counts.df.selectExpr(
        "*", f"int(pmod(xxhash64(movie_id), {n_bands})) AS band"
    )
    return _measure_band_assignments(
        banded.selectExpr(
            "*", "row_number() OVER (PARTITION BY band ORDER BY movie_id) - 1 AS slot"
        )
    )


def _assign_bands_by_popularity(
    movie_counts: MeasuredTable, movies_per_band: int
) -> MeasuredTable:
    band_exprs = (
        f"int(position div {movies_per_band}) AS band",
        f"int(position % {movies_per_band}) AS slot",
    )
    return _measure_band_assignments(
        with_position(movie_counts.df, ["n", "movie_id"]).selectExpr(
            "movie_id", "n", *band_exprs
        )
    )


def _measure_band_assignments(movies: DataFrame) -> MeasuredTable:
    return measure(movies, weight="n", side="coalesce(max(slot), 0) + 1")


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames as a balanced tree, to avoid building a longer query plan for every input."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


def _pack_strips(block: int, entries: pa.Table, n_bands: int) -> pa.Table:
    """Serialize a block into one row with a strip per band: its ratings, sorted by the block-local ``user`` index."""
    band, (_, user) = flat(entries["band"]), dictionary_encode(entries["user_id"])
    entries = entries.drop_columns(["user_id", "band"]).append_column(
        "user", pa.array(user)
    )
    by_band = np.split(
        np.lexsort((user, band)), np.cumsum(np.bincount(band, minlength=n_bands))[:-1]
    )
    strips = {
        f"band{band_id}": [encode(entries.take(indices))]
        for band_id, indices in enumerate(by_band)
    }
    return pa.table({"block": np.int32([block]), **strips})


def _filter_to_common_users(
    strips: Sequence[pa.Table],
) -> Iterator[dict[str, np.ndarray]]:
    """Yield each strip's per-user rating counts and flattened movie slots and values, for users in both strips."""
    users = [flat(strip["user"]) for strip in strips]
    n_users = 1 + max(strip_users.max(initial=0) for strip_users in users)
    rating_counts = [
        np.bincount(strip_users, minlength=n_users) for strip_users in users
    ]
    in_both = np.logical_and(*rating_counts)
    for strip, strip_users, counts in zip(strips, users, rating_counts, strict=True):
        indices = np.flatnonzero(in_both[strip_users])
        values = (
            flat(strip["value"])[indices]
            if "value" in strip.column_names
            else np.empty(0)
        )
        yield {
            "sizes": counts[in_both],
            "slots": flat(strip["slot"])[indices],
            "values": values,
        }


def _aggregate_tile(
    tile: tuple[int, int],
    strip_pairs: Iterator[Sequence[pa.Scalar]],
    sum_cols: list[str],
    rater_counts: np.ndarray,
    min_overlap: np.ndarray,
    nearest: int | None,
    is_whole: bool,
) -> pa.RecordBatch:
    """Aggregate one tile's strips and return the cells that reach ``min_overlap``, or could once shards are merged."""
    (band_x, band_y), tile_size = tile, rater_counts.shape[1]
    counts = np.zeros(tile_size * tile_size, dtype=np.int64)
    totals = {name: np.zeros(tile_size * tile_size) for name in sum_cols}
    for strip_pair in strip_pairs:
        x, y = _filter_to_common_users([decode(strip) for strip in strip_pair])
        row_starts = x["slots"].astype(np.int64) * tile_size
        for idx_x, idx_y in _iter_pair_indices(
            x["sizes"], y["sizes"], np.argsort(x["slots"])
        ):
            cells = row_starts[idx_x] + y["slots"][idx_y]
            np.add.at(counts, cells, 1)
            if sum_cols:
                vals_x = x["values"][idx_x]
                vals_y = y["values"][idx_y]
                for name, product in (
                    ("xy", vals_x * vals_y),
                    ("xx", vals_x * vals_x),
                    ("yy", vals_y * vals_y),
                ):
                    np.add.at(totals[name], cells, product)
    cells = np.flatnonzero(counts).astype(np.int32)
    x = (band_x, cells // tile_size)
    y = (band_y, cells % tile_size)
    max_overlap = (
        counts[cells] if is_whole else np.minimum(rater_counts[x], rater_counts[y])
    )
    cells = cells[max_overlap >= np.maximum(min_overlap[x], min_overlap[y])]
    if band_x == band_y:
        cells = cells[cells // tile_size < cells % tile_size]
    if is_whole and sum_cols and 0 < (nearest or 0) < tile_size:
        cells = _top_k_candidates(
            cells, totals, tile_size, nearest, is_mirrored=band_x == band_y
        )
    return pa.record_batch(
        {
            "band_x": np.full_like(cells, band_x),
            "slot_x": cells // tile_size,
            "band_y": np.full_like(cells, band_y),
            "slot_y": cells % tile_size,
            "n_common": counts[cells],
            **{name: total[cells] for name, total in totals.items()},
        }
    )


def _top_k_candidates(
    cells: np.ndarray,
    totals: dict[str, np.ndarray],
    tile_size: int,
    k: int,
    is_mirrored: bool,
) -> np.ndarray:
    """Return the cells whose cosine similarity could be in the top ``k`` of their row or column after rounding."""
    divisors = np.sqrt(totals["xx"][cells] * totals["yy"][cells])
    cells = cells[divisors != 0]
    divisors = divisors[divisors != 0]
    cosines, (x, y) = totals["xy"][cells] / divisors, np.divmod(cells, tile_size)
    matrix = np.full((tile_size, tile_size), -np.inf)
    matrix[x, y] = cosines
    if is_mirrored:
        matrix[y, x] = cosines
    row_cutoffs, col_cutoffs = (
        np.partition(scores, -k, axis=1)[:, -k] for scores in (matrix, matrix.T)
    )
    return cells[
        cosines
        >= np.minimum(row_cutoffs[x], col_cutoffs[y]) - 2 * 10.0**-SCORE_DECIMALS
    ]


def _iter_pair_indices(
    sizes_x: np.ndarray, sizes_y: np.ndarray, order_x: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs that join each rating in one strip to the same user's ratings in the other.

    Traversing the first strip in ``order_x`` (sorted by movie) keeps the cells being updated in the CPU cache.
    """
    n_matches = np.repeat(sizes_y.astype(np.int64), sizes_x)[order_x]
    match_starts = np.repeat(np.cumsum(sizes_y) - sizes_y, sizes_x)[order_x]
    splits = np.searchsorted(
        np.cumsum(n_matches),
        np.arange(PRODUCTS_AT_ONCE, n_matches.sum(), PRODUCTS_AT_ONCE),
    )
    for chunk, repeats, starts in zip(
        *(np.split(a, splits) for a in (order_x, n_matches, match_starts)), strict=True
    ):
        offsets = starts - (np.cumsum(repeats) - repeats)
        yield np.repeat(chunk, repeats), np.repeat(offsets, repeats) + np.arange(
            repeats.sum()
        )
