"""Size-bounded stratified sampling of labelled texts for classifier training."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from halfstar.operators.lookup import key_counts, lookup
from halfstar.runtime.scratch import spill


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and bytes of text in a training sample, which is held in memory.

    Texts larger than ``largest_share * n_bytes`` are excluded from training so that a few outliers cannot exhaust
    the byte budget. They are still scored in full at inference time.
    """

    n_rows: int
    n_bytes: int
    largest_share: float = 1 / 16


def training_sample(
    examples: DataFrame,
    id_column: str,
    text: str,
    labels: Sequence[Column],
    limit: SampleLimit,
) -> DataFrame:
    """Return a stratified sample of untruncated texts within ``limit``, as ``(key, text, label_0, ...)``.

    The selected rows and their keys are deterministic. Each label combination contributes about the same number of
    rows, or all of its rows if it has fewer, so rare classes are still represented in a large corpus. Rows are
    sampled by id hash before any text is read. Rows whose labels are all null are dropped, texts are deduplicated,
    and a null text is treated as empty.
    """
    label_columns = [f"label_{i}" for i in range(len(labels))]
    labelled = examples.select(
        xxhash64(id_column).alias("ticket"),
        make_valid_utf8(coalesce(text, lit(""))).alias("text"),
        *(label.alias(name) for label, name in zip(labels, label_columns, strict=True)),
    ).dropna(how="all", subset=label_columns)
    class_counts = key_counts(labelled, label_columns)

    def with_expected_rank(df: DataFrame) -> DataFrame:
        """Add ``turn``, the row's expected rank within its class when ordered by id hash."""
        return lookup(df, class_counts, label_columns).withColumn(
            "turn", expr("n * (ticket / pow(2, 64) + 0.5)")
        )

    candidates = with_expected_rank(labelled.drop("text")).where(
        col("turn") <= limit.n_rows
    )
    id_hashes = [
        str(row.ticket)
        for row in candidates.orderBy("turn", "ticket").limit(limit.n_rows).collect()
    ]
    # Unlike a join, a filter is pushed down below any upstream joins, so only the sampled texts are shuffled.
    sampled = labelled.where(
        f"ticket IN ({', '.join(id_hashes) or 'NULL'})"
    ).withColumn("n_bytes", octet_length("text"))
    sampled = sampled.where(
        col("n_bytes") <= limit.largest_share * limit.n_bytes
    ).groupBy("text", "n_bytes", *label_columns)
    sampled = with_expected_rank(sampled.agg(F.min("ticket").alias("ticket")))
    sampled = spill(
        sampled.withColumn(
            "key", xxhash64("ticket", "text", to_json(struct(*label_columns)))
        )
    )

    ranked = (
        sampled.select("turn", "key", "n_bytes")
        .orderBy("turn", "key")
        .limit(limit.n_rows)
    )
    ranked = ranked.withColumn(
        "so_far", F.sum("n_bytes").over(Window.orderBy("turn", "key"))
    )
    selected_keys = ranked.where(col("so_far") <= limit.n_bytes).select("key")
    return sampled.join(broadcast(selected_keys), "key", "semi").select(
        "key", "text", *label_columns
    )
