"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive."""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, monotonically_increasing_id

from halfstar.errors import DataCheckError
from halfstar.functions.literals import named, sql_number
from halfstar.llm.bond import ColumnarVectors
from halfstar.llm.vector_dedup import is_finite_sql
from halfstar.operators.arrays import flat, list_lengths
from halfstar.operators.lookup import get_shuffle_partitions
from halfstar.operators.ranking import top_k
from halfstar.runtime.measured import MeasuredTable, measure
from halfstar.runtime.scratch import frees_scratch, spill

MAX_SCORE = 1 << 61
_NO_SCORE = -MAX_SCORE - 1
_BLOCK_SCHEMA = "ids array<long>, labels array<string>, cells binary, cell_type string, largest double"


@frees_scratch
def mine_hard_negatives(
    anchors: DataFrame,
    candidates: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    band: tuple[float, float] = (0.3, 0.9),
    scale: float = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block_rows: int = 8192,
    anchors_per_task: int = 32_768,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` using exact search.

    Each component ``x`` is quantised to ``floor(scale * x)``, and candidates are scored by their inner product with the
    anchor. They are ranked by descending score, with ties broken by the smaller id. An anchor's positives are its top
    ``n_positives`` candidates with the same label and a different id. Each positive is paired with the top
    ``n_negatives`` candidates with a different label whose score is within ``band`` times its own (inclusive), so a
    positive with a score below 0 has no negatives.

    Candidates are stored once, in column-major blocks of up to ``block_rows`` rows. Each task holds up to roughly
    ``anchors_per_task`` anchors in memory and streams over the blocks; see ``ColumnarVectors.scan``. No rows are
    collected to the driver, and partitioning is independent of labels, so a frequent label or vector causes no skew.

    Rows are skipped if the id, label or vector is null, or if any component is null or not finite. Shorter vectors are
    treated as zero-padded. A duplicate candidate occupies two ranks, and a duplicate anchor gets its results twice.
    Raises ``DataCheckError`` if scores could overflow 64 bits. Other columns are ignored regardless of their names. The
    result is empty if there are no anchors or no candidates.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= band[0] <= band[1] <= 1:
        raise ValueError(
            "the numbers of positives and negatives must be at least 1, and the band within 0 to 1"
        )
    queries, corpus = (
        _quantise(df, scale, id_column, vector, label) for df in (anchors, candidates)
    )
    max_l1_norm = (
        "coalesce(max(aggregate(vector, 0D, (sum, x) -> sum + abs(double(x)))), 0D)"
    )
    queries = measure(
        queries.withColumn("key", monotonically_increasing_id()),
        store=spill,
        mass=max_l1_norm,
    )
    blocks = corpus.mapInArrow(
        lambda batches: _pack_candidate_blocks(batches, block_rows), _BLOCK_SCHEMA
    )
    blocks = blocks.withColumn("number", monotonically_increasing_id())
    blocks = measure(blocks, store=spill, largest="coalesce(max(largest), 0D)")
    if (
        not (score_bound := queries.totals["mass"] * blocks.totals["largest"])
        < MAX_SCORE
    ):
        raise DataCheckError(
            f"scores may reach {score_bound:.3g}, which is beyond 64 bits; lower the scale"
        )
    n_groups = max(1, -(-queries.n_rows // anchors_per_task))

    unbounded = expr(f"array(array({sql_number(-MAX_SCORE)}, {sql_number(MAX_SCORE)}))")
    positives = _search_top_k(
        queries.df.withColumn("windows", unbounded),
        n_groups,
        blocks,
        n_positives,
        same_label=True,
    )
    positives = spill(
        positives.select(
            "key", *named(window="place - 1L", positive_id="id", positive_score="score")
        )
    )

    low, high = (
        f"cast(positive_score AS decimal(19)) * {fraction:.15f}BD" for fraction in band
    )
    window_sql = (
        f"struct(window, array(bigint(ceil({low})), bigint(floor({high}))) AS ends)"
    )
    windows = positives.groupBy("key").agg(
        *named(windows=f"sort_array(collect_list({window_sql})).ends")
    )
    negatives = _search_top_k(
        queries.df.join(windows, "key"), n_groups, blocks, n_negatives, same_label=False
    )
    return negatives.join(positives, ["key", "window"]).selectExpr(
        "anchor_id",
        "positive_id",
        "place AS rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise(
    df: DataFrame, scale: float, id_column: str, vector: str, label: str
) -> DataFrame:
    df = df.select(col(id_column).cast("long"), col(label).cast("string"), vector).toDF(
        "id", "label", "vector"
    )
    valid = df.where(
        f"id IS NOT NULL AND label IS NOT NULL AND {is_finite_sql('vector')}"
    )
    return valid.withColumn(
        "vector",
        expr(f"transform(vector, x -> floor({sql_number(float(scale))} * double(x)))"),
    )


def _pack_candidate_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of candidates, storing the vectors column-major in the smallest dtype that fits."""
    for rows in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        values = flat(rows["vector"])
        lengths = list_lengths(rows["vector"])
        min_value = int(values.min(initial=-1))
        max_value = int(values.max(initial=0))
        matrix = np.zeros(
            (len(rows), lengths.max()),
            np.min_scalar_type(min(min_value, -max_value - 1)),
        )
        matrix[np.arange(lengths.max()) < lengths[:, None]] = values
        ids, labels = (
            pa.ListArray.from_arrays([0, len(rows)], rows[name])
            for name in ("id", "label")
        )
        block = (
            ids,
            labels,
            [matrix.T.tobytes()],
            [matrix.dtype.str],
            [float(max(-min_value, max_value))],
        )
        yield pa.record_batch(
            list(block), names=["ids", "labels", "cells", "cell_type", "largest"]
        )


def _search_top_k(
    anchors: DataFrame, n_groups: int, blocks: MeasuredTable, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` candidates per anchor and score window as ``(key, anchor_id, window, id, score, place)``.

    A tile pairs a group of anchors with a stripe of blocks. Anchors are replicated once per stripe and blocks once per
    group, so this uses the fewest stripes that still keep all tasks busy.
    """
    n_tasks = get_shuffle_partitions(anchors.sparkSession)
    n_stripes = max(1, min(blocks.n_rows, -(-n_tasks // n_groups)))
    replicated_anchors = anchors.selectExpr(
        f"pmod(xxhash64(key), {n_groups}) AS group",
        f"explode(sequence(0L, {n_stripes - 1}L)) AS stripe",
        "struct(key, id, label, vector, windows) AS anchor",
    )
    replicated_blocks = blocks.df.selectExpr(
        f"explode(sequence(0L, {n_groups - 1}L)) AS group",
        f"pmod(xxhash64(number), {n_stripes}) AS stripe",
        "struct(ids, labels, cells, cell_type) AS block",
    )
    tiles = replicated_anchors.unionByName(replicated_blocks, allowMissingColumns=True)
    tiles = tiles.selectExpr(f"group * {n_stripes} + stripe AS tile", "anchor", "block")
    # An explicit partition count stops AQE from coalescing by byte size, which is a poor proxy for a tile's cost.
    tiles = tiles.repartition(n_tasks, "tile").sortWithinPartitions(
        "tile", isnull("anchor")
    )
    schema = "key long, anchor_id long, window long, id long, score long"
    tile_results = tiles.mapInArrow(
        lambda batches: _scan_tiles(batches, k, same_label), schema
    )
    return top_k(tile_results, ["key", "window"], "score DESC, id", k)


def _scan_tiles(
    batches: Iterator[pa.RecordBatch], k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` results per tile. Its anchors must come first and are buffered; its blocks are streamed."""
    tile_slices = (
        (tile, batch.slice(start, count))
        for batch in batches
        for tile, start, count in zip(
            *np.unique(batch["tile"], return_index=True, return_counts=True),
            strict=True,
        )
    )
    for _, chunks in itertools.groupby(tile_slices, itemgetter(0)):
        anchors, accumulator = [], None
        for _, chunk in chunks:
            anchors.append(chunk["anchor"].drop_null())
            for block in chunk["block"].drop_null():
                accumulator = accumulator or _TopKAccumulator(
                    pa.concat_arrays(anchors), k
                )
                accumulator.meet(block, same_label)
        if accumulator:
            yield accumulator.found()


class _TopKAccumulator:
    """Tracks the running top ``k`` candidates in each score window of a group of anchors."""

    def __init__(self, anchors: pa.StructArray, k: int):
        self._anchors, self._k = anchors, k
        self._vectors = np.split(
            flat(anchors.field("vector")),
            np.cumsum(list_lengths(anchors.field("vector"))),
        )
        self._windows = flat(anchors.field("windows").flatten()).reshape(-1, 2).copy()
        self._owners = np.repeat(
            np.arange(len(anchors)), list_lengths(anchors.field("windows"))
        )
        self._scores, self._ids = np.full((2, len(self._windows), k), _NO_SCORE)

    def meet(self, block: pa.StructScalar, same_label: bool) -> None:
        ids = flat(block["ids"].values)
        labels = block["labels"].values.dictionary_encode()
        values = np.frombuffer(block["cells"].as_buffer(), block["cell_type"].as_py())
        vectors = ColumnarVectors(values.reshape(len(values) // len(ids), len(ids)))
        label_codes = flat(labels.indices)
        anchor_label_codes = flat(
            pc.index_in(self._anchors.field("label"), labels.dictionary).fill_null(-1)
        )
        anchor_ids = flat(self._anchors.field("id"))
        active_windows = np.flatnonzero(self._windows[:, 0] <= self._windows[:, 1])
        for anchor, window_indices in itertools.groupby(
            active_windows.tolist(), self._owners.item
        ):
            window_indices = list(window_indices)
            label_matches = label_codes == anchor_label_codes[anchor]
            is_candidate = (
                label_matches & (ids != anchor_ids[anchor])
                if same_label
                else ~label_matches
            )
            rows, scores = vectors.scan(
                self._vectors[anchor],
                is_candidate,
                self._windows[window_indices],
                self._k,
            )
            for window_index in window_indices if len(rows) else ():
                self._admit(window_index, ids[rows], scores)

    def _admit(self, window_index: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exact scores into a window's top ``k``. Once it is full, raise the lower bound for later blocks."""
        low, high = self._windows[window_index]
        mask = (scores >= low) & (scores <= high)
        ids = np.append(self._ids[window_index], ids[mask])
        scores = np.append(self._scores[window_index], scores[mask])
        top_indices = np.lexsort((ids, -scores))[: self._k]
        self._ids[window_index], self._scores[window_index] = (
            ids[top_indices],
            scores[top_indices],
        )
        self._windows[window_index, 0] = max(low, scores[top_indices[-1]])

    def found(self) -> pa.RecordBatch:
        window_indices, ranks = np.nonzero(self._scores != _NO_SCORE)
        anchor_indices = self._owners[window_indices]
        key, anchor_id = (
            flat(self._anchors.field(name))[anchor_indices] for name in ("key", "id")
        )
        window = window_indices - np.searchsorted(self._owners, anchor_indices)
        columns = [
            key,
            anchor_id,
            window,
            self._ids[window_indices, ranks],
            self._scores[window_indices, ranks],
        ]
        return pa.record_batch(
            columns, names=["key", "anchor_id", "window", "id", "score"]
        )
