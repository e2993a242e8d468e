"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage consumes the output of the previous one. The classifiers are trained on the ``documents`` and ``labels``
tables in the data directory, so a text's score does not depend on the other rows in a stage's input.

Every stage reads full texts, accepts nulls in any column and returns an empty result for empty input. Extra columns
of any name pass through until packing. Duplicate rows get identical scores, and the third stage deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from halfstar.llm.jobs import (
    TOKENIZER_FILE,
    fit_quality_model,
    fit_toxicity_model,
    read_corpus_table,
    tokenizer_path,
)
from halfstar.llm.packing import split_into_pieces, pack_pieces
from halfstar.llm.pii import redact_personal_data
from halfstar.llm.text_dedup import drop_near_duplicate_texts
from halfstar.llm.vocabulary import Vocabulary
from halfstar.runtime.scratch import frees_scratch, spill
from halfstar.runtime.session import build_session

# By default Spark sends Python batches of up to 64 MB and keeps several off-heap copies of each.
ARROW_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(ARROW_BATCH_BYTES[0], None) is None:
        spark.conf.set(*ARROW_BATCH_BYTES)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5. Null text is scored as an empty string."""
    _set_default_arrow_batch_size(spark)
    return docs.where(fit_quality_model(spark, sf_dir).score("text") >= 0.5)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score above 0.5. Null and empty texts are kept."""
    _set_default_arrow_batch_size(spark)
    return docs.where(fit_toxicity_model(spark, sf_dir).scores("text")["toxic"] <= 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per group of texts sharing 80% of their five-word shingles. Texts with no words are kept."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicate_texts(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars``. Rows without PII are unchanged."""
    redacted_df = redact_personal_data(docs.select(struct("*").alias("row"), "text"))
    is_unchanged = col("text").eqNullSafe(col("row.text"))
    updates = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("row.n_chars")).otherwise(length("text")),
    }
    return redacted_df.select(
        *(updates.get(name, col("row")[name]).alias(name) for name in docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split documents, then pack the pieces into 2,048-token sequences. Null text is treated as empty."""
    _set_default_arrow_batch_size(spark)
    return pack_pieces(
        split_into_pieces(
            docs, Vocabulary.from_tokenizer_file(tokenizer_path(TOKENIZER_FILE))
        )
    )


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("packing", pack),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet so executor loss does not rerun a stage.

    The stages lower the Arrow batch size unless the session already sets it. The original setting is restored on exit.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    was_unset = spark.conf.get(ARROW_BATCH_BYTES[0], None) is None
    try:
        for _, stage in STAGES:
            docs = spill(stage(spark, docs, sf_dir))
    finally:
        if was_unset:
            spark.conf.unset(ARROW_BATCH_BYTES[0])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
