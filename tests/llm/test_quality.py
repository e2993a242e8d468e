import functools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from halfstar.llm.jobs import quality_scores
from halfstar.llm.quality import QualityModel, _train
from halfstar.sources.output import OutputFolder
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read
from tests.support import rows

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, quality int"


@pytest.fixture(scope="module")
def model(spark, frame, tmp_path_factory) -> QualityModel:
    rng = random.Random(0)
    examples = [
        (
            i,
            generate_text(rng, 40) if i % 2 else generate_text(rng, 40, "ZX Q## $$ K"),
            i % 2,
        )
        for i in range(60)
    ]
    examples += [(70, None, 0), (71, "kalo", None), (None, "kalo mi", 1), examples[0]]
    folder = OutputFolder(spark, tmp_path_factory.mktemp("quality"))
    QualityModel.fit(frame(LABELLED_SCHEMA, examples), n_steps=3000).save(folder)
    return QualityModel.load(folder)


def reference_buckets(text: str) -> list[int]:
    """Return the hash buckets of all words and character 1- to 4-grams. Consecutive word repeats map to bucket 0."""
    words = text.encode().split()
    buckets = [
        0 if word == prev_word else xxhash.xxh3_64_intdigest(word) >> 46
        for prev_word, word in zip([None, *words], words)
    ]
    for size in range(1, 5):
        buckets += [
            gram_bucket(text[max(0, end - size) : end], size)
            for end in range(1, len(text) + 1)
        ]
    return buckets


@functools.cache
def gram_bucket(gram: str, size: int) -> int:
    hash_value = size - len(gram)
    for character in gram:
        hash_value = (
            (hash_value ^ hash_value >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        )
    return hash_value >> 14


def reference_score(
    text: str, vectors: np.ndarray, output: np.ndarray, bias: np.ndarray
) -> float:
    buckets = reference_buckets(text)
    negative_logit, positive_logit = (
        vectors[buckets].sum(axis=0, dtype=np.float64) / max(len(buckets), 1) @ output
        + bias
    )
    return 1 / (1 + np.exp(negative_logit - positive_logit))


def test_training_steps_match_numerical_gradient_descent():
    text, n_steps = "ka ka lo", 3
    expected_params = [
        param.astype(np.float64)
        for param in _train(pa.array([text]), np.ones(1), 2, 0, seed=0)
    ]
    coordinates = [
        (0, (bucket, dim))
        for bucket in set(reference_buckets(text))
        for dim in range(2)
    ]
    coordinates += [
        (param_index, index)
        for param_index in (1, 2)
        for index in np.ndindex(expected_params[param_index].shape)
    ]

    def compute_loss(param_index: int, index: tuple, delta: float) -> float:
        expected_params[param_index][index] += delta
        loss = -np.log(reference_score(text, *expected_params))
        expected_params[param_index][index] -= delta
        return loss

    for step in range(n_steps):
        gradients = [
            (compute_loss(*coordinate, 1e-6) - compute_loss(*coordinate, -1e-6)) / 2e-6
            for coordinate in coordinates
        ]
        for (param_index, index), gradient in zip(coordinates, gradients, strict=True):
            expected_params[param_index][index] -= 0.5 * (1 - step / n_steps) * gradient
    for actual, expected in zip(
        _train(pa.array([text]), np.ones(1), 2, n_steps, seed=0),
        expected_params,
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-6)


def test_score_matches_softmax_of_per_text_mean_embedding(frame, model):
    texts = [None, "", "a", "a a", "é🙂 kalo", "kalo", "kalo", "ka lo " * 200_000]
    expected = [
        reference_score(text or "", model.vectors, model.output, model.bias)
        for text in texts
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).selectExpr(
        "*", "'old' AS score"
    )
    _, scores, predicted = zip(
        *rows(model.classify(documents_df).drop("text")), strict=True
    )
    np.testing.assert_allclose(scores, expected, atol=1e-5)
    assert list(predicted) == [score >= 0.5 for score in scores]


def test_classify_generalizes_to_unseen_words_and_uses_full_text(frame, model):
    texts = [
        "kalomirentuvospeldra",
        "ZXZXQ##$$KKZXQ##",
        "kalo mi " * 2_000 + "ZX Q## $$ " * 100_000,
    ]
    result_df = model.classify(frame(DOCUMENTS_SCHEMA, list(enumerate(texts))))
    assert rows(result_df.select("doc_id", "predicted")) == [(0, 1), (1, 0), (2, 0)]
    assert model.classify(frame(DOCUMENTS_SCHEMA, [])).collect() == []


def test_empty_training_set_accepts_all_documents(frame):
    result_df = QualityModel.fit(frame(LABELLED_SCHEMA, [])).classify(
        frame(DOCUMENTS_SCHEMA, [(None, "x")])
    )
    assert rows(result_df) == [(None, "x", 0.5, 1)]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, corpus, tmp_path
):
    result_pdf = quality_scores(spark, corpus).toPandas()
    labels_pdf = read(corpus, "labels")
    held_out_pdf = result_pdf[result_pdf.held_out].merge(labels_pdf)
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() >= 0.9

    read(corpus, "documents").to_parquet(tmp_path / "documents.parquet")
    labels_pdf.assign(
        quality=labels_pdf.quality ^ labels_pdf.doc_id.isin(held_out_pdf.doc_id)
    ).to_parquet(tmp_path / "labels.parquet")
    assert rows(quality_scores(spark, str(tmp_path))) == sorted(
        result_pdf.itertuples(index=False, name=None)
    )
