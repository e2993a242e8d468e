"""Near-duplicate text detection: MinHash LSH generates candidate pairs, and exact Jaccard similarity verifies them."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    floor,
    inline,
    least,
    struct,
    xxhash64,
)

from halfstar.functions.literals import named
from halfstar.llm.buckets import (
    map_tiles,
    build_star_edges,
    aggregate_by_key,
    split_tile_blocks,
)
from halfstar.llm.shingles import (
    OnePermutationHasher,
    band_keys,
    choose_lsh_bands,
    shingle_sets,
)
from halfstar.llm.texts import (
    sizes_to_offsets,
    list_array,
    map_slices,
    offsets_to_segment_ids,
)
from halfstar.operators.arrays import flat, list_lengths, to_list_array
from halfstar.operators.components import connected_components, relabel
from halfstar.operators.lookup import lookup
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import frees_scratch, spill

# Fixed overhead per text in a tile, measured in shingles.
ROW_WEIGHT = 250
# A pool is skewed above this many unsettled members. Splitting is worthwhile above this many pairs per member.
CROWDED_ABOVE = 8
PAIRS_PER_MEMBER = 32
# The pair budget for skewed pools shrinks by this factor with each split, which limits the recursion depth.
DECAY = 0.7

_N_UNSETTLED_SQL = "count_if(NOT is_settled)"
_N_PAIRS_SQL = "n_open * (n - (n_open + 1) / 2)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_chance`` is the probability that a pair exactly at the threshold shares no LSH bucket (a false negative).
    It drops quickly as similarity increases.
    """

    n_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-5

    def __post_init__(self):
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"out of range: {self}")

    def links[T: (int, np.ndarray, Column)](self, n_common: T, size_sum: T) -> T:
        """Check the Jaccard threshold in integer arithmetic, given the intersection size and the summed set sizes."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return ratio.denominator * n_common >= ratio.numerator * (size_sum - n_common)


@frees_scratch
def near_duplicate_texts(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Return ``(id, n_shingles, component_id, kept)`` for each row. A component's minimum id labels it and is kept.

    1. Texts with identical shingle sets collapse into one node, so exact duplicates cost a single aggregation.
    2. Each bucket's members are compared only with its centre, so it produces fewer pairs than it has members.
    3. If a bucket still spans several components, each remaining member is used as the centre in turn, in tiles. Every
       edge between two texts that share a bucket is therefore either found or redundant. Texts that skew their buckets
       without reaching the threshold, such as those from one template, are compared only if they share rare shingles.

    A text that is null or has no words matches nothing. A row with a null id also matches nothing; it has no component
    and is kept. Rows with the same id each produce an output row and share their edges.
    """
    rows = documents.select(
        col(id_column).cast("long").alias("node"), col(text).alias("text")
    )
    sketches = spill(
        rows.select("node", _minhash_sketch("text", likeness).alias("sketch")).select(
            "node", "sketch.*"
        )
    )
    is_eligible = "n_shingles > 0 AND node IS NOT NULL"
    duplicate_groups = aggregate_by_key(
        sketches.where(is_eligible), "fingerprint", having="n > 1", first="min(node)"
    )
    # Ineligible rows bypass the join to avoid skew: all texts without words have the same fingerprint.
    eligible = lookup(
        sketches.where(is_eligible), duplicate_groups, "fingerprint", ["first"]
    )

    representatives = eligible.where("node = first").dropDuplicates(["fingerprint"])
    deduplicated = eligible.where("first IS NULL").unionByName(representatives)
    members = build_star_edges(
        deduplicated.select("node", explode("buckets").alias("bucket"))
    ).where("node != centre")
    candidate_pairs = spill(members.select("node", "centre").distinct())
    endpoints = candidate_pairs.selectExpr(
        "stack(2, node, false, centre, true) AS (node, is_centre)"
    )
    nodes = aggregate_by_key(
        endpoints,
        "node",
        is_centre="bool_or(is_centre)",
        is_rim="bool_or(NOT is_centre)",
    )
    sets = _shingle_sets_for_nodes(rows, nodes, likeness)
    star_components = connected_components(
        _verify_candidate_pairs(candidate_pairs, sets, likeness)
    )
    tile_components = connected_components(
        _find_remaining_edges(members, star_components, sets, likeness, block_shingles)
    )

    result = eligible.selectExpr(
        "node", "n_shingles", "coalesce(first, node) AS component_id"
    )
    result = relabel(
        relabel(result, "component_id", star_components),
        "component_id",
        tile_components,
    )
    result = result.union(
        sketches.where(f"NOT ({is_eligible})").select("node", "n_shingles", "node")
    )
    is_kept = expr("node <=> component_id AS kept")
    return result.select(
        col("node").alias(id_column), "n_shingles", "component_id", is_kept
    )


def drop_near_duplicate_texts(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``near_duplicate_texts`` keeps, with all their columns, deduplicated on id and text."""
    components = near_duplicate_texts(documents, likeness, id_column, text).select(
        col(id_column).alias("id"), "kept"
    )
    flagged_ids = aggregate_by_key(
        components.dropna(), "id", having="n > 1 OR NOT stays", stays="bool_or(kept)"
    )
    rows = documents.select(
        col(id_column).cast("long").alias("id"), struct("*").alias("row")
    )
    result = lookup(rows, flagged_ids, "id", how="anti")
    duplicate_ids = flagged_ids.where("stays")
    if not duplicate_ids.df.isEmpty():
        duplicate_rows = lookup(rows, duplicate_ids, "id", how="semi").withColumn(
            "text", col("row")[text]
        )
        result = result.unionByName(
            duplicate_rows.dropDuplicates(["id", "text"]).drop("text")
        )
    return result.select("row.*")


def _minhash_sketch(text: str, likeness: SimilarityConfig) -> Column:
    n_words = likeness.n_words
    n_bands, band_width = choose_lsh_bands(likeness.threshold, likeness.miss_chance)

    @arrow_udf("n_shingles long, fingerprint binary, buckets array<long>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = OnePermutationHasher(n_bands * band_width)
        return map_slices(
            lambda texts: _sketch_texts(texts, n_words, hasher, n_bands), batches
        )

    return compute_sketches(text)


def _sketch_texts(
    texts: pa.Array, n_words: int, hasher: OnePermutationHasher, n_bands: int
) -> pa.Array:
    sets = list(shingle_sets(texts, n_words))
    buckets = band_keys(
        np.array([hasher.signature(hashes) for hashes in sets]), n_bands
    )
    columns = [
        [len(hashes) for hashes in sets],
        [xxhash.xxh3_128_digest(hashes) for hashes in sets],
        to_list_array(buckets),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "fingerprint", "buckets"])


def _shingle_lists(texts: pa.Array, n_words: int) -> pa.Array:
    sets = list(shingle_sets(texts, n_words))
    return list_array(
        np.concatenate(sets).view(np.int64),
        sizes_to_offsets([len(hashes) for hashes in sets]),
    )


def _shingle_sets_for_nodes(
    rows: DataFrame, nodes: MeasuredTable, likeness: SimilarityConfig
) -> MeasuredTable:
    """Recompute full shingle sets for the given nodes only, which is cheaper than storing them for all texts."""
    n_words = likeness.n_words

    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map_slices(lambda texts: _shingle_lists(texts, n_words), batches)

    sets = (
        lookup(rows, nodes, "node", how="inner")
        .withColumn("shingles", compute_shingles("text"))
        .drop("text")
    )
    stored = measure(sets, weight="n", store=spill)
    # Duplicate rows would fan out in every downstream join.
    return (
        stored
        if stored.n_rows == nodes.n_rows
        else measure(stored.df.distinct(), weight="n", store=spill)
    )


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, sets: MeasuredTable, likeness: SimilarityConfig
) -> DataFrame:
    centres = sets.where("is_centre").select(
        "node AS centre", "n", "shingles AS theirs"
    )
    pairs = lookup(
        lookup(candidate_pairs, sets.where("is_rim"), "node", ["shingles"]),
        centres,
        "centre",
        ["theirs"],
    )
    n_common = F.size(array_intersect("shingles", "theirs")).cast("long")
    sizes = pairs.select(
        "node",
        "centre",
        inline(array(struct(n_common, F.size("shingles") + F.size("theirs")))),
    )
    return sizes.toDF("a", "b", "n_common", "n_both").where(
        likeness.links(col("n_common"), col("n_both"))
    )


def _find_remaining_edges(
    members: DataFrame,
    components: MeasuredTable,
    sets: MeasuredTable,
    likeness: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return edges ``(a, b)`` between components that still share a bucket.

    Buckets with the same largest component are merged into one candidate pool, so a group that fills a bucket in every
    band is processed only once. That component's members are marked ``is_settled`` and not compared with each other.
    """
    labelled = spill(
        relabel(
            members.selectExpr("node", "bucket", "node AS label"), "label", components
        )
    )
    sizes_by_bucket = (
        labelled.groupBy("bucket", "label")
        .agg(*named(size="count(1)"))
        .groupBy("bucket")
    )
    mixed_buckets = sizes_by_bucket.agg(
        *named(
            pool="max_by(label, struct(size, ~label))",
            n="sum(size)",
            n_parts="count(1)",
        )
    )
    mixed_buckets = measure(mixed_buckets.where("n_parts > 1"), weight="n", store=spill)
    pooled = (
        lookup(labelled, mixed_buckets, "bucket", ["pool"], "inner")
        .select("pool", "node", "label")
        .distinct()
    )
    leaf_sets = sets.df.where("is_rim").select("node", "shingles")
    pooled = measure(
        pooled.selectExpr("*", "label = pool AS is_settled"),
        store=spill,
        n_open=_N_UNSETTLED_SQL,
    )
    return map_tiles(
        spill(
            lookup(
                leaf_sets,
                _split_skewed_pools(pooled, leaf_sets, likeness, block_shingles),
                "node",
                how="inner",
            )
        ),
        lambda tile: _find_tile_edges(tile, likeness),
        "a long, b long",
        block_shingles,
        weight=f"size(shingles) + {ROW_WEIGHT}",
        settled="is_settled",
    )


def _pool_sizes(
    members: DataFrame, having: str = "true", **aggregates: str
) -> MeasuredTable:
    """Return the pools that satisfy ``having``, with their candidate pair count and total cost (``work``) in pairs."""
    sizes = members.groupBy("pool").agg(
        *named(n="count(1)", n_open=_N_UNSETTLED_SQL, **aggregates)
    )
    sizes = sizes.selectExpr(
        "*",
        f"{_N_PAIRS_SQL} AS n_pairs",
        f"{_N_PAIRS_SQL} + {PAIRS_PER_MEMBER} * n AS work",
    )
    totals = {name: f"coalesce(sum({name}), 0)" for name in ("n_pairs", "work")}
    return measure(sizes.where(having), weight="n", store=spill, **totals)


def _split_skewed_pools(
    members: MeasuredTable,
    sets: DataFrame,
    likeness: SimilarityConfig,
    pair_threshold: int,
) -> MeasuredTable:
    """Regroup the texts in skewed pools by their rare shingles, if that lowers the estimated cost."""
    if members.totals["n_open"] ** 2 <= 2 * pair_threshold:
        return members
    skewed_pools = _pool_sizes(
        members.df, having=f"n_open > {CROWDED_ABOVE} AND 2 * n_open > n"
    )
    if skewed_pools.totals["n_pairs"] <= max(
        pair_threshold, PAIRS_PER_MEMBER * skewed_pools.totals["weight_sum"]
    ):
        return members
    nodes = measure(
        lookup(members.df, skewed_pools, "pool", how="semi")
        .select("node", "label")
        .distinct(),
        store=spill,
    )
    refined = spill(
        _prefix_filter_pools(lookup(sets, nodes, "node", how="inner"), likeness)
    )
    if _pool_sizes(refined).totals["work"] >= skewed_pools.totals["work"]:
        return members
    return measure(
        lookup(members.df, skewed_pools, "pool", how="anti").unionByName(refined),
        store=spill,
    )


def _prefix_filter_pools(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Build pools that cover all matching pairs, using prefix filtering (Xiao et al., 2008) with adaptive key length.

    Two texts are pooled by the rarest shingle run they share or, if that pool is skewed, by the two rarest, and so on.
    Keys therefore get longer as the corpus grows, and the fraction of all pairs that is compared decreases.
    """
    runs = spill(_shared_shingle_runs(texts))
    members = _pool_by_run(
        runs.selectExpr("*", "0L AS parent", "0L AS n_common"), likeness
    )
    return (
        _extend_prefix_keys(members, runs, likeness)
        .select("pool", "node", "label", "is_settled")
        .distinct()
    )


def _extend_prefix_keys(
    members: DataFrame,
    runs: DataFrame,
    likeness: SimilarityConfig,
    max_pairs: float = math.inf,
) -> DataFrame:
    """Recursively split each skewed pool by the next runs its members share, if that lowers the total cost.

    A single split may save nothing, for example when one run implies the next. The recursion therefore continues while
    the pair count in skewed pools stays within ``max_pairs``, and each split is evaluated on its final pools.
    """
    is_skewed = f"NOT is_final AND n_pairs > greatest({PAIRS_PER_MEMBER} * n, n_next)"
    skewed_pools = _pool_sizes(
        members,
        is_skewed,
        is_final="bool_or(is_final)",
        n_next="sum(n_next)",
        above="min(parent)",
    )
    if not 0 < (n_pairs := skewed_pools.totals["n_pairs"]) <= max_pairs:
        return members
    skewed_members = lookup(members, skewed_pools, "pool", how="semi").selectExpr(
        "text", "pool", "n_common", "place AS last"
    )
    next_runs = (
        skewed_members.withColumnRenamed("pool", "parent")
        .join(runs, "text")
        .where("place < last")
    )
    refined = _extend_prefix_keys(
        _pool_by_run(next_runs, likeness),
        runs,
        likeness,
        DECAY * min(max_pairs, 2 * n_pairs),
    )

    costs = (
        _pool_sizes(refined, parent="min(parent)")
        .df.groupBy(*named(pool="parent"))
        .agg(*named(cost="sum(work)"))
    )
    split_pools = measure(
        skewed_pools.df.join(costs, "pool", "left").where("coalesce(cost, 0) < work"),
        weight="n",
        store=spill,
    )
    accepted = lookup(
        refined,
        split_pools.select("pool AS parent", "n", "above"),
        "parent",
        ["above"],
        "inner",
    ).drop("parent")
    return spill(
        lookup(members, split_pools, "pool", how="anti").unionByName(
            accepted.withColumnRenamed("above", "parent")
        )
    )


def _shared_shingle_runs(texts: DataFrame) -> DataFrame:
    """Group each text's shared shingles into runs: shingles that occur in exactly the same two or more texts.

    The shingles of a repeated sentence are a typical run. ``place`` ranks a text's runs by descending document
    frequency, and ``n_left`` is the cumulative shingle count of this run and all more frequent ones.
    """
    postings = texts.selectExpr(
        "node",
        "label",
        "xxhash64(node, shingles) AS text",
        "size(shingles) AS size",
        "shingles",
    )
    postings = postings.withColumn("shingle", explode("shingles")).drop("shingles")
    shared = lookup(
        postings,
        aggregate_by_key(postings, "shingle", having="n > 1", run="bit_xor(text)"),
        "shingle",
        how="inner",
    )
    runs = shared.groupBy("text", "node", "label", "size", "n", "run").agg(
        *named(length="count(1)")
    )
    window = (
        "OVER (PARTITION BY text ORDER BY n DESC, run DESC ROWS UNBOUNDED PRECEDING)"
    )
    return runs.selectExpr(
        "* EXCEPT (n)", f"count(1) {window} AS place", f"sum(length) {window} AS n_left"
    )


def _pool_by_run(runs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Regroup the members of each ``parent`` pool, which share ``n_common`` shingles, by each possible next shared run.

    A run qualifies if enough shingles remain in both texts to reach the threshold and, in the shorter text, enough to
    match a text of its own size. Members for which the run falls after that shorter prefix are marked ``is_settled``.
    ``n_next`` is an upper bound on the runs that could follow, and ``is_final`` marks members that need no further
    run to match.
    """
    max_overlap = expr("n_common + n_left")
    size = col("size").cast("long")
    pool_columns = {
        "pool": xxhash64("parent", "run"),
        "is_settled": ~likeness.links(max_overlap, 2 * size),
    }
    members = spill(
        runs.where(likeness.links(max_overlap, size + max_overlap)).withColumns(
            pool_columns
        )
    )
    pools = aggregate_by_key(
        members,
        "pool",
        having="is_divided AND shortest IS NOT NULL",
        is_divided="min(label) != max(label)",
        shortest="min(if(is_settled, NULL, size))",
    )
    members = lookup(members, pools, "pool", ["shortest"], "inner")
    return members.where(likeness.links(max_overlap, size + col("shortest"))).select(
        *("parent", "pool", "text", "node", "label", "place", "is_settled"),
        *named(n_common="n_common + length"),
        least("place", max_overlap + 1 - floor(likeness.threshold * size)).alias(
            "n_next"
        ),
        likeness.links(expr("n_common + length"), 2 * size).alias("is_final"),
    )


def _find_tile_edges(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Compare each centre row with the rows of other components, and return the edges that merge components."""
    centres, others, is_single_block = split_tile_blocks(tile)
    labels = flat(tile["label"]).copy()
    sizes = list_lengths(tile["shingles"])
    shingles = flat(tile["shingles"])
    offsets = sizes_to_offsets(sizes)
    sets = np.split(shingles, offsets[1:-1])
    bitmaps = _parity_bitmaps(shingles, offsets)
    edges = []
    for i, centre in enumerate(centres):
        candidates = others[i + 1 :] if is_single_block else others
        candidates = candidates[labels[candidates] != labels[centre]]
        size_sums = sizes[candidates] + sizes[centre]
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[centre]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (size_sums - hamming_distances) // 2,
            np.minimum(sizes[candidates], sizes[centre]),
        )
        candidates = candidates[likeness.links(max_overlap, size_sums)]
        while len(candidates):
            other, candidates = candidates[0], candidates[1:]
            n_common = len(
                np.intersect1d(sets[centre], sets[other], assume_unique=True)
            )
            if likeness.links(n_common, sizes[centre] + sizes[other]):
                edges.append((labels[centre], labels[other]))
                labels[labels == labels[other]] = labels[centre]
                candidates = candidates[labels[candidates] != labels[centre]]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    n_sets = len(offsets) - 1
    n_bits = 64 * (4 + len(shingles) // (32 * n_sets))
    toggle_counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_bits + shingles % n_bits,
        minlength=n_sets * n_bits,
    )
    return np.packbits(toggle_counts & 1).view(np.uint64).reshape(n_sets, -1)
