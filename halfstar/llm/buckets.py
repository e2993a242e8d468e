"""Convert hash buckets into star graphs of candidate pairs and into bounded-size tiles, regardless of bucket skew."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from halfstar.functions.literals import named
from halfstar.operators.arrays import flat
from halfstar.operators.lookup import lookup, get_shuffle_partitions
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import spill


def aggregate_by_key(
    df: DataFrame, key: str, having: str = "true", **aggregates: str
) -> MeasuredTable:
    """Aggregate and materialize one row per key, weighted by its row count ``n`` so that lookups salt hot keys."""
    return measure(
        df.groupBy(key).agg(*named(n="count(1)", **aggregates)).where(having),
        weight="n",
        store=spill,
    )


def build_star_edges(entries: DataFrame) -> DataFrame:
    """Return ``(node, bucket, centre, centre_reach)`` for each ``(node, bucket)`` entry, excluding singleton buckets.

    A node's reach is the total size of its buckets, and a bucket's centre is the member with the highest reach. Among
    near-duplicates, that is the one closest to the original, and usually the same node in all of the group's buckets.
    """
    members = spill(
        lookup(
            entries,
            aggregate_by_key(entries, "bucket", having="n > 1"),
            "bucket",
            how="inner",
        )
    )
    reach_df = members.selectExpr(
        "node", "bucket", "sum(n) OVER (PARTITION BY node) AS reach"
    )
    centres = aggregate_by_key(
        reach_df,
        "bucket",
        centre="max_by(node, struct(reach, ~node))",
        centre_reach="max(reach)",
    )
    return spill(
        lookup(members.drop("n"), centres, "bucket", ["centre", "centre_reach"])
    )


def map_tiles(
    members: DataFrame,
    kernel: Callable[[pa.Table], pa.Table],
    schema: str,
    block_weight: int,
    weight: str = "1",
    settled: str = "false",
) -> DataFrame:
    """Apply ``kernel`` to tiles that cover each pair of members in a ``pool`` exactly once, unless both are settled.

    Each pool is hash-partitioned on ``node`` into blocks of about ``block_weight``. A tile contains either one block,
    compared with itself, or two blocks, compared with each other; use ``split_tile_blocks`` to separate them.
    ``weight`` and ``settled`` are SQL expressions over ``members``.
    """
    members = members.withColumns({"weight": expr(weight), "settled": expr(settled)})
    block_counts = aggregate_by_key(
        members,
        "pool",
        n_open=f"ceil(sum(if(settled, 0, weight)) / {block_weight})",
        n_settled=f"ceil(sum(if(settled, weight, 0)) / {block_weight})",
    )
    assigned = lookup(members, block_counts, "pool", ["n_open", "n_settled"]).where(
        "n_open > 0"
    )
    assigned = assigned.selectExpr(
        "* EXCEPT (weight, settled, n_open, n_settled)",
        "if(settled, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS block",
        "explode(sequence(0, n_open + if(settled, 0, n_settled) - 1)) AS partner",
    )
    tiles = assigned.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
    )
    # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for a tile's cost.
    tiles = tiles.repartition(
        get_shuffle_partitions(members.sparkSession), "pool", "low", "high"
    )
    return tiles.groupBy("pool", "low", "high").applyInArrow(kernel, schema)


def split_tile_blocks(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return the row indices of a tile's two blocks, and whether they are the same block."""
    block = flat(tile["block"])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    return np.flatnonzero(block == low), np.flatnonzero(block == high), low == high
