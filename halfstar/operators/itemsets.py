"""Level-wise mining of frequent movie itemsets with distributed support counting (Agrawal and Shafer 1996).

Pairs come from the tiled co-rating sums. A larger itemset is a candidate only if its subsets are frequent, and is
counted per user block by intersecting bitsets. A user's subsets are never enumerated, so a heavy user costs one bit.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.functions.literals import named
from halfstar.operators.arrays import flat, to_matrix
from halfstar.operators.blocks import choose_num_blocks
from halfstar.operators.cooccurrence import common_rater_sums
from halfstar.operators.lookup import lookup
from halfstar.operators.summaries import count_by
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill

SETS_PER_TASK = 200_000
_BITSET_WORDS_PER_CHUNK = 1 << 18


def find_frequent_itemsets(pairs: DataFrame, min_users: int) -> DataFrame:
    """Return ``(movies, n)`` for every itemset, as a sorted array, with a support of at least ``min_users`` users.

    ``pairs`` has one row per ``(user_id, movie_id)`` and is read several times.
    """
    frequent_items = measure(
        count_by(pairs, "movie_id").where(f"n >= {min_users}"), weight="n"
    )
    entries = measure(
        lookup(pairs, frequent_items, "movie_id", how="semi"), store=spill
    )
    frequent_pairs = common_rater_sums(entries.df, min_common=min_users)
    levels = [
        frequent_items.select("array(movie_id) AS movies", "n"),
        measure(
            frequent_pairs.selectExpr(
                "sort_array(array(movie_x, movie_y)) AS movies", "n_common AS n"
            ),
            store=spill,
        ),
    ]
    while (
        candidates := measure(
            _generate_candidates(levels[-1].df, len(levels)), store=spill
        )
    ).n_rows:
        levels.append(
            measure(
                _count_support(entries, candidates).where(f"n >= {min_users}"),
                store=spill,
            )
        )
    return reduce(DataFrame.unionByName, (level.df for level in levels))


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Return the ``size + 1`` itemsets that are frequent after dropping their first, last or second-to-last movie.

    Skewed join keys, where many itemsets overlap in the same movies, are salted across several tasks.
    """
    heads = frequent.selectExpr(
        "movies AS head", f"slice(movies, 2, {size - 1}) AS middle"
    )
    tails = frequent.selectExpr(
        f"slice(movies, 1, {size - 1}) AS middle", f"movies[{size - 1}] AS last"
    )
    by_key = (
        heads.selectExpr("middle", "true AS is_head")
        .union(tails.selectExpr("middle", "false"))
        .groupBy("middle")
    )
    hot_keys = by_key.agg(
        *named(
            n_salts=f"ceil(count_if(is_head) * count_if(NOT is_head) / {SETS_PER_TASK})"
        )
    )
    hot_keys = measure(hot_keys.where("n_salts > 1"))
    heads = lookup(heads, hot_keys, "middle").selectExpr(
        "*", "pmod(xxhash64(head), coalesce(n_salts, 1)) AS salt"
    )
    tails = lookup(tails, hot_keys, "middle").selectExpr(
        "*", "explode(sequence(0L, coalesce(n_salts, 1) - 1)) AS salt"
    )
    joined = heads.join(tails, ["middle", "salt"]).selectExpr(
        "array_append(head, last) AS movies",
        f"array_append(slice(head, 1, {size - 1}), last) AS subset",
    )
    return joined.join(
        frequent.selectExpr("movies AS subset"), "subset", "semi"
    ).select("movies")


def _count_support(entries: MeasuredTable, candidates: MeasuredTable) -> DataFrame:
    """Count the support of each candidate shard in each user block, then sum the partial counts."""
    n_blocks = choose_num_blocks(entries.df.sparkSession, entries.n_rows)
    n_shards = math.ceil(candidates.n_rows / SETS_PER_TASK)
    users = entries.df.selectExpr(
        "*",
        f"pmod(xxhash64(user_id), {n_blocks}) AS block",
        f"explode(sequence(0L, {n_shards - 1})) AS share",
    )
    sets = candidates.df.selectExpr(
        "movies",
        f"pmod(xxhash64(movies), {n_shards}) AS share",
        f"explode(sequence(0L, {n_blocks - 1})) AS block",
    )
    tiles = users.groupBy("block", "share").cogroup(sets.groupBy("block", "share"))
    counts = tiles.applyInArrow(_count_tile_support, "movies array<bigint>, n bigint")
    return counts.groupBy("movies").agg(*named(n="sum(n)"))


def _count_tile_support(entries: pa.Table, sets: pa.Table) -> pa.Table:
    counts = np.zeros(len(sets), np.int64)
    if len(sets):
        itemsets = to_matrix(sets["movies"])
        movies, movie_idx = np.unique(itemsets, return_inverse=True)
        entries = entries.filter(np.isin(flat(entries["movie_id"]), movies))
        # Only the few users with at least as many of these movies as the itemset size can contribute support.
        _, user_idx, movies_per_user = np.unique(
            flat(entries["user_id"]), return_inverse=True, return_counts=True
        )
        is_eligible = movies_per_user >= itemsets.shape[1]
        bit_idx = (np.cumsum(is_eligible) - 1)[user_idx]
        entry_mask = is_eligible[user_idx]
        bitsets = np.zeros((len(movies), 1 + is_eligible.sum() // 64), np.uint64)
        word_idx = (
            np.searchsorted(movies, flat(entries["movie_id"])[entry_mask]),
            bit_idx[entry_mask] // 64,
        )
        np.bitwise_or.at(
            bitsets,
            word_idx,
            np.uint64(1) << (bit_idx[entry_mask] % 64).astype(np.uint64),
        )
        for chunk in np.array_split(
            np.arange(len(sets)),
            math.ceil(len(sets) * bitsets.shape[1] / _BITSET_WORDS_PER_CHUNK),
        ):
            counts[chunk] = np.bitwise_count(
                np.bitwise_and.reduce(bitsets[movie_idx[chunk]], axis=1)
            ).sum(axis=1)
    return pa.table({"movies": sets["movies"], "n": counts}).filter(counts > 0)
