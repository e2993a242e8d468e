from collections import Counter
from unittest import mock

from pyspark.sql.functions import col

from halfstar.llm import sampling
from halfstar.llm.sampling import SampleLimit, training_sample
from tests.llm.support import DOCUMENTS_SCHEMA
from tests.support import get_query_plan, rows


def draw(examples_df, *limits: float) -> list[tuple]:
    sample = training_sample(
        examples_df, "doc_id", "text", [col("kind")], SampleLimit(*limits)
    )
    return [row[1:] for row in rows(sample)]


def test_sample_is_bounded_deterministic_and_keeps_rare_classes(frame):
    records = [(i, f"{i:010d}", "common" if i % 200 else "rare") for i in range(2000)]
    examples_df = frame(
        f"{DOCUMENTS_SCHEMA}, kind string",
        [*records, *[records[1]] * 500, (-1, "x", None)],
    )
    sample = draw(examples_df, 100, 1 << 20)
    counts = Counter(kind for _, kind in sample)
    assert (
        counts["rare"] == 10
        and 80 <= counts["common"] <= 90
        and len(set(sample)) == len(sample) == counts.total()
    )
    assert draw(examples_df.repartition(5), 100, 1 << 20) == sample
    assert len(draw(examples_df, 100, 305)) == 30


def test_max_share_per_text_is_configurable(frame):
    examples_df = frame(
        f"{DOCUMENTS_SCHEMA}, kind string", [(1, "x" * 500, "a"), (2, "y", "a")]
    )
    assert [
        len(draw(examples_df, 10, 1000, *share_args)) for share_args in ([], [1])
    ] == [1, 2]


def test_sample_filter_is_pushed_below_label_join(spark, corpus, no_broadcasts):
    documents_df, labels_df = (
        spark.read.parquet(f"{corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    with mock.patch.object(sampling, "spill", wraps=sampling.spill) as spill_spy:
        assert (
            len(
                draw(
                    documents_df.join(
                        labels_df.withColumnRenamed("toxic", "kind"), "doc_id"
                    ),
                    50,
                    1 << 20,
                )
            )
            > 40
        )
    plan = (
        get_query_plan(spill_spy.call_args.args[0])
        .split("== Physical Plan ==")[1]
        .splitlines()
    )
    (text_scan_parent,) = (
        parent
        for parent, line in zip(plan, plan[1:])
        if "FileScan" in line and "text" in line
    )
    assert "INSET" in text_scan_parent
