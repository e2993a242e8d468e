"""Test that operators recover from executor loss. All chat turns are synthetic."""

from collections.abc import Callable

import numpy as np
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from halfstar.llm.conversations import plan_repairs, build_repair_report
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.histogram_packing import pack_by_histogram
from tests.llm.test_conversations import (
    TURNS_SCHEMA,
    reference_repairs,
    generate_malformed_conversations,
)
from tests.llm.test_hard_negatives import LABELLED_SCHEMA, brute_force_hard_negatives
from tests.llm.test_histogram_packing import PIECES_SCHEMA, make_numbered_pieces
from tests.support import rows


@pytest.fixture
def despite_losses(spark, monkeypatch) -> Callable[[DataFrame], list[tuple]]:
    """Drop all shuffle output and cached blocks after every Parquet write and between two collects of the result."""
    jsc = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss() -> None:
        jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)

    def collect_twice(df: DataFrame) -> list[tuple]:
        rows_before_loss = rows(df)
        simulate_executor_loss()
        assert rows(df) == rows_before_loss
        return rows_before_loss

    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **kwargs: original_write(*args, **kwargs)
        or simulate_executor_loss(),
    )
    return collect_twice


def test_conversation_repair_survives_executor_loss(frame, despite_losses):
    actual = despite_losses(
        build_repair_report(
            plan_repairs(
                frame(TURNS_SCHEMA, generate_malformed_conversations(2)), chunk_rows=16
            )
        )
    )
    assert {row[0]: row[1:] for row in actual} == reference_repairs(
        generate_malformed_conversations(2)
    )[0]


def test_packing_survives_executor_loss(frame, despite_losses):
    actual = despite_losses(
        pack_by_histogram(
            frame(PIECES_SCHEMA, make_numbered_pieces([5, 9, 14] * 40)), capacity=16
        )
    )
    assert (
        b"".join(row[3] for row in actual) == np.arange(28 * 40, dtype="<u4").tobytes()
    )


def test_hard_negative_mining_survives_executor_loss(frame, despite_losses):
    records = [
        (i, vector.tolist(), i % 3)
        for i, vector in enumerate(np.random.default_rng(0).random((200, 8)))
    ]
    hard_negatives = mine_hard_negatives(
        frame(LABELLED_SCHEMA, records[:4]),
        frame(LABELLED_SCHEMA, records),
        block_rows=30,
    )
    assert despite_losses(hard_negatives) == brute_force_hard_negatives(
        records[:4], records
    )
