import itertools

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from halfstar.llm.jobs import TOKENIZER_FILE
from halfstar.runtime.scratch import spill
from tests.llm.support import read

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, score int"


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the Arrow batch size after each test. A stage called directly leaves it set for its lazy result."""
    yield
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_BYTES[0])


def test_each_stage_affects_only_targeted_rows_and_handles_edge_cases(
    spark, frame, corpus, tokenizer_dir
):
    labelled_pdf = (
        read(corpus, "documents")
        .merge(read(corpus, "labels"))
        .query("lang == 'en' and n_chars > 1500")
    )
    clean_texts = labelled_pdf[
        (labelled_pdf.quality == 1)
        & (labelled_pdf.toxic == 0)
        & ~labelled_pdf.text.str.contains("[0-9@]")
    ].text.unique()
    low_quality_text = labelled_pdf.query("quality == 0").text.iloc[0]
    toxic_text = labelled_pdf.query("quality == 1 and toxic == 1").text.iloc[0]
    # The email address is synthetic.
    texts = [
        clean_texts[0],
        low_quality_text,
        toxic_text,
        clean_texts[0] + " the",
        clean_texts[0],
        clean_texts[1] + " jo@example.com",
        f"{clean_texts[2]}\n" * 300,
    ]
    records = [(i, text, None, None, len(text), 1, 2) for i, text in enumerate(texts)]
    records += [records[0], (None, clean_texts[3], "en", "s", None, None, None)]
    documents_df, stage_outputs, blank_counts = frame(DOCUMENTS_SCHEMA, records), [], []
    blank_df = frame(
        DOCUMENTS_SCHEMA,
        [(-1, None, None, None, None, None, None), (-2, "", "", "", 0, 0, 0)],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = spill(stage(spark, documents_df.unionByName(blank_df), corpus))
        assert result_df.dtypes == blank_df.dtypes
        documents_df = result_df.where("doc_id IS NULL OR doc_id >= 0")
        blank_counts.append(result_df.where("doc_id < 0").count())
        stage_outputs.append({row.doc_id: row for row in documents_df.collect()})

    dropped_ids = [
        set(before) - set(after)
        for before, after in itertools.pairwise([[None, *range(7)], *stage_outputs])
    ]
    assert dropped_ids == [{1}, {2}, {3, 4}, set()]
    redacted = stage_outputs[-1].pop(5)
    assert redacted.text == clean_texts[1] + " [EMAIL]" and redacted.n_chars == len(
        redacted.text
    )
    assert all(
        row == stage_outputs[0][doc_id] for doc_id, row in stage_outputs[-1].items()
    )
    assert blank_counts == [0, 2, 2, 2]
    pieces = corpus_pipeline.pack(spark, blank_df.union(blank_df), corpus).collect()
    assert sorted((row.offset, row.length) for row in pieces) == [
        (offset, 1) for offset in range(4)
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_packed_corpus_decodes_to_clean_documents(
    spark, corpus, tokenizer_dir, tmp_path, is_empty
):
    for name in ("documents", "labels"):
        table = pq.read_table(f"{corpus}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if is_empty else table, tmp_path / f"{name}.parquet"
        )
    pieces_pdf = (
        corpus_pipeline.run(spark, str(tmp_path))
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert (
        pieces_pdf.empty == is_empty
        and spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES[0], None) is None
    )
    if not is_empty:
        tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{TOKENIZER_FILE}")
        ids = pieces_pdf.groupby("doc_id").ids.agg(b"".join)
        texts = ids.map(
            lambda data: tokenizer.decode(np.frombuffer(data, "<u4")[:-1].tolist())
        )
        assert texts.is_unique and not texts.str.contains("@mail|[0-9a-f]{40}").any()
        labelled_pdf = (
            read(corpus, "documents")
            .drop_duplicates("text")
            .merge(read(corpus, "labels"))
        )
        retention_rates = (
            labelled_pdf.doc_id.isin(texts.index)
            .groupby((labelled_pdf.quality == 1) & (labelled_pdf.toxic == 0))
            .mean()
        )
        assert retention_rates[True] >= 0.85 and retention_rates[False] <= 0.1
