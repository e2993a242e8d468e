"""Near-duplicate detection for embeddings, using p-stable LSH and exact cosine similarity verification."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from halfstar.functions.literals import named
from halfstar.llm.buckets import (
    map_tiles,
    build_star_edges,
    aggregate_by_key,
    split_tile_blocks,
)
from halfstar.llm.stable_hashing import (
    PStableHasher,
    cosine_to_euclidean,
    normalise_by_dimension,
)
from halfstar.operators.arrays import flat, list_lengths, to_list_array
from halfstar.operators.components import connected_components, relabel
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import frees_scratch, spill

# Vectors within this multiple of the match distance tend to collide in several hash tables, so it is cheaper to
# compare them once.
FAMILY_RADIUS = 1.6
# Unrelated vectors rarely collide in this many hash tables.
MIN_SIGNIFICANT_COLLISIONS = 3
# Groups of up to this many vectors are batched together when sent to Python.
SMALL_GROUP_SIZE = 32

_EDGE_SUMMARY_SCHEMA = "node long, n_linked long, root long"
_ROUNDING_TOLERANCE = 1e-12


def is_finite_sql(vector: str) -> str:
    """Return a SQL predicate that is false if the vector is null or has a null, infinite or NaN element."""
    return f"coalesce(forall({vector}, x -> abs(x) < double('inf')), false)"


@frees_scratch
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector: str = "embedding",
    miss_chance: float = 1e-3,
    seed: int = 0,
    block_rows: int = 1024,
    n_sampled: int = 1000,
) -> DataFrame:
    """Return ``(id, n_links, component_id, kept)`` for each row. A component's minimum id identifies it and is kept.

    Two rows match if their cosine similarity, in double precision, is at least ``threshold``. ``miss_chance`` is the
    false negative probability for a pair exactly at the threshold; it drops quickly at higher similarities.

    1. Identical vectors are deduplicated into one weighted node. The hasher is tuned on the pairwise distances of
       ``n_sampled`` nodes, which affects the cost but not the false negative probability.
    2. Each node is compared with its leader, the most frequent centre of its buckets. Nodes near the leader form a
       coarse cluster (``family``), which is verified once rather than once per hash table. Nodes within half the
       threshold angle form a clique (``ball``), so a tight cluster of any size costs one cosine per member.
    3. Nodes from different families are compared only within a shared bucket. Tasks return match counts and spanning
       edges, never the full set of pairs.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing. A row with a null id
    also matches nothing, has no component and is kept. Vectors of different lengths never match. Duplicate rows match
    each other, but rows that share only an id do not. Other columns are ignored regardless of their
    names, and empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not at {threshold}")
    vectors_df = embeddings.select(
        col(id_column).cast("long").alias("id"), col(vector).alias("vector")
    )
    is_valid = (
        f"id IS NOT NULL AND {is_finite_sql('vector')} AND exists(vector, x -> x != 0)"
    )
    distinct_df = (
        vectors_df.where(is_valid)
        .groupBy("vector")
        .agg(*named(n="count(1)", least_id="min(id)"))
    )
    nodes = measure(
        distinct_df.withColumn("node", monotonically_increasing_id()),
        weight="n",
        store=spill,
    )
    hasher = _tune_hasher(nodes, threshold, miss_chance, seed, n_sampled)

    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return to_list_array(hasher.buckets(vectors))

    entries = build_star_edges(
        nodes.df.select("node", explode(compute_buckets("vector")).alias("bucket"))
    )
    members = _cluster_bucket_members(entries, nodes, threshold)
    clique_sizes_df = lookup(
        members.df,
        aggregate_by_key(members.df, "ball", n_rows="sum(n)"),
        "ball",
        ["n_rows"],
    )
    group_edges_df = _check_groups(
        _build_comparison_groups(entries, members),
        members,
        hasher,
        threshold,
        block_rows,
    )
    edges_df = spill(
        clique_sizes_df.selectExpr(
            "node", "n_rows - n AS n_linked", "ball AS root"
        ).unionByName(group_edges_df)
    )
    components = connected_components(edges_df.selectExpr("root AS a", "node AS b"))
    match_counts = measure(
        edges_df.groupBy("node").agg(*named(n_linked="sum(n_linked)")), store=spill
    )

    assignments_df = relabel(lookup(nodes.df, match_counts, "node"), "node", components)
    component_ids = aggregate_by_key(
        assignments_df, "node", having="n > 1", name="min(least_id)"
    )
    assignments_df = lookup(assignments_df, component_ids, "node", ["name"]).selectExpr(
        "vector",
        "n",
        "n - 1 + coalesce(n_linked, 0) AS n_links",
        "coalesce(name, least_id) AS component_id",
    )
    valid_df = lookup(
        vectors_df.where(is_valid),
        measure(assignments_df, "n", spill),
        "vector",
        ["n_links", "component_id"],
    )
    invalid_df = vectors_df.where(f"NOT ({is_valid})").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    result_df = (
        valid_df.drop("vector")
        .unionByName(invalid_df)
        .withColumn("kept", expr("id <=> component_id"))
    )
    return result_df.withColumnRenamed("id", id_column)


def _tune_hasher(
    nodes: MeasuredTable,
    threshold: float,
    miss_chance: float,
    seed: int,
    n_sampled: int,
) -> PStableHasher:
    sample = (
        nodes.df.orderBy(xxhash64("vector"), "node")
        .limit(n_sampled)
        .select("vector")
        .toArrow()["vector"]
    )
    cosines = [
        (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]
        for _, unit_vectors in normalise_by_dimension(sample)
    ]
    distances = cosine_to_euclidean(np.concatenate([[0.0], *cosines]))
    unrelated_distances = distances[
        distances > FAMILY_RADIUS * cosine_to_euclidean(threshold)
    ]
    n_dimensions = int(list_lengths(sample).max(initial=1))
    return PStableHasher.designed_for(
        nodes.n_rows, threshold, miss_chance, seed, unrelated_distances, n_dimensions
    )


def _cluster_bucket_members(
    entries: DataFrame, nodes: MeasuredTable, threshold: float
) -> MeasuredTable:
    """Assign each node that shares a bucket to a ``family`` and a ``ball``, either of which may be a singleton."""
    collisions_df = entries.groupBy("node", "centre", "centre_reach").agg(
        *named(n=f"least(count(1), {MIN_SIGNIFICANT_COLLISIONS})")
    )
    leader_aggs = named(leader="max_by(centre, struct(n, centre_reach, ~centre))")
    leaders = measure(collisions_df.groupBy("node").agg(*leader_aggs), store=spill)
    members_df = lookup(nodes.df, leaders, "node", how="inner")
    members_df = lookup(
        members_df,
        nodes.select("node AS leader", "vector AS theirs"),
        "leader",
        hot_among=leaders.df,
    )

    @arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, leader_vectors: pa.Array) -> pa.Array:
        cosines = np.empty(len(vectors))
        for (indices, left), (_, right) in zip(
            normalise_by_dimension(vectors),
            normalise_by_dimension(leader_vectors),
            strict=True,
        ):
            cosines[indices] = (left * right).sum(axis=1)
        return pa.array(cosines)

    ball_threshold = math.cos(math.acos(threshold) / 2) + _ROUNDING_TOLERANCE
    family_threshold = 1 - FAMILY_RADIUS**2 * (1 - threshold)
    cluster_columns = named(
        ball=f"if(cosine > {ball_threshold}D, leader, node)",
        family=f"if(cosine > {family_threshold}D, leader, node)",
    )
    members_df = members_df.withColumn(
        "cosine", cosine_similarity("vector", "theirs")
    ).select("node", "n", "vector", *cluster_columns)
    return measure(members_df, store=spill)


def _build_comparison_groups(entries: DataFrame, members: MeasuredTable) -> DataFrame:
    """Return ``(pool, size, node, side, is_settled, is_bucket)``; nodes in a pool are compared if their ``side`` differs.

    A pool is a family with several balls, or a bucket with several families. The side containing the family's leader
    or the bucket's centre is flagged ``is_settled`` and is not partitioned into tiles of its own.
    """
    family_members_df = members.df.selectExpr(
        "xxhash64(family) AS pool",
        "node",
        "ball AS side",
        "ball = family AS leads",
        "false AS is_bucket",
    )
    bucket_members_df = lookup(entries, members, "node", ["family"]).selectExpr(
        "bucket AS pool",
        "node",
        "family AS side",
        "node = centre AS leads",
        "true AS is_bucket",
    )
    candidates_df = family_members_df.unionByName(bucket_members_df)
    mixed_pools = aggregate_by_key(
        candidates_df,
        "pool",
        "is_mixed",
        is_mixed="min(side) != max(side)",
        main="max(if(leads, side, NULL))",
    )
    mixed_df = lookup(
        candidates_df, mixed_pools, "pool", ["n AS size", "main"], "inner"
    )
    return mixed_df.selectExpr(
        "pool", "size", "node", "side", "side <=> main AS is_settled", "is_bucket"
    )


def _check_groups(
    groups: DataFrame,
    members: MeasuredTable,
    hasher: PStableHasher,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Verify the candidate pairs in each pool, returning each matched node's match count and a node in its component."""
    measured_groups = measure(
        groups, store=spill, n_small=f"count_if(size <= {SMALL_GROUP_SIZE})"
    )
    candidates_df = lookup(measured_groups.df, members, "node", ["n", "vector"])
    n_small = measured_groups.totals["n_small"]
    small_groups_df = candidates_df.where(f"size <= {SMALL_GROUP_SIZE}").withColumn(
        "bundle", pmod("pool", 1 + n_small // (8 * block_rows))
    )
    edges_df = small_groups_df.groupBy("bundle").applyInArrow(
        lambda bundle: _compare_bundle_pairs(bundle, hasher, threshold),
        _EDGE_SUMMARY_SCHEMA,
    )
    if n_small == measured_groups.n_rows:
        return edges_df
    large_groups_df = candidates_df.where(f"size > {SMALL_GROUP_SIZE}")
    return edges_df.unionByName(
        map_tiles(
            large_groups_df,
            lambda tile: _compare_tile_pairs(tile, hasher, threshold),
            _EDGE_SUMMARY_SCHEMA,
            block_rows,
            settled="is_settled",
        )
    )


def _compare_bundle_pairs(
    bundle: pa.Table, hasher: PStableHasher, threshold: float
) -> pa.Table:
    """Find matches in a batch of small pools by sorting on pool and comparing all rows at each offset in turn."""
    bundle = bundle.sort_by("pool")
    edges = [np.empty((2, 0), np.int64)]
    for indices, unit_vectors in normalise_by_dimension(bundle["vector"]):
        pools = flat(bundle["pool"])[indices]
        sides = flat(bundle["side"])[indices]
        for offset in range(1, SMALL_GROUP_SIZE):
            left = np.flatnonzero(
                (pools[:-offset] == pools[offset:])
                & (sides[:-offset] != sides[offset:])
            )
            left = left[
                np.vecdot(unit_vectors[left], unit_vectors[left + offset]) >= threshold
            ]
            edges.append([indices[left], indices[left + offset]])
    return _aggregate_edges(bundle, *np.concatenate(edges, axis=1), hasher)


def _compare_tile_pairs(
    tile: pa.Table, hasher: PStableHasher, threshold: float
) -> pa.Table:
    (left, right, is_diagonal), sides = split_tile_blocks(tile), flat(tile["side"])
    ((_, unit_vectors),) = normalise_by_dimension(tile["vector"])
    is_match = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
        sides[left, None] != sides[right]
    )
    left_matches, right_matches = np.nonzero(
        np.triu(is_match, 1) if is_diagonal else is_match
    )
    return _aggregate_edges(tile, left[left_matches], right[right_matches], hasher)


def _aggregate_edges(
    rows: pa.Table, a: np.ndarray, b: np.ndarray, hasher: PStableHasher
) -> pa.Table:
    """Aggregate the edges between rows ``a`` and ``b``. A pair sharing several buckets counts only in the lowest one."""
    is_counted = np.ones(len(a), bool)
    bucket_edges = np.flatnonzero(flat(rows["is_bucket"])[a])
    if len(bucket_edges):
        endpoints, inverse = np.unique(
            [a[bucket_edges], b[bucket_edges]], return_inverse=True
        )
        current_buckets = flat(rows["pool"])[endpoints]
        for table_buckets in hasher.buckets(rows["vector"].take(endpoints)).T:
            is_duplicate = (table_buckets < current_buckets)[inverse[0]] & (
                table_buckets[inverse[0]] == table_buckets[inverse[1]]
            )
            is_counted[bucket_edges[is_duplicate]] = False
            bucket_edges = bucket_edges[~is_duplicate]
            inverse = inverse[:, ~is_duplicate]
    a, b = np.append(a[is_counted], b[is_counted]), np.append(
        b[is_counted], a[is_counted]
    )
    n_linked = np.bincount(a, flat(rows["n"])[b], len(rows)).astype(np.int64)
    roots = np.arange(len(rows))
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, roots[a], roots[b])
        roots = roots[roots]
    nodes = flat(rows["node"])
    return pa.table({"node": nodes, "n_linked": n_linked, "root": nodes[roots]}).filter(
        n_linked > 0
    )
