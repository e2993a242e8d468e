"""Tests for the toxicity classifier. The small datasets use made-up words ("zork", "blarg") as abusive terms."""

import math
import random
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from halfstar.llm import toxicity
from halfstar.llm.jobs import toxicity_scores
from halfstar.llm.toxicity import (
    TermMatrix,
    ToxicityModel,
    discover_categories,
    fit_classifier_chain,
)
from halfstar.sources.output import OutputFolder
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read
from tests.support import rows

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def model(spark, frame, tmp_path_factory) -> ToxicityModel:
    rng, examples = random.Random(0), []
    for i in range(400):
        insult, threat = int(i % 5 == 0), int(i % 7 == 0)
        text = (
            generate_text(rng, rng.randint(2, 80))
            + " zork" * insult
            + " blarg" * threat
        )
        examples.append(
            (i, text, insult, None if i % 11 == 0 else threat, insult | threat)
        )
    examples += [
        (500, None, 0, 0, 0),
        (501, "zork", None, None, None),
        (None, "", 0, 0, 0),
        examples[0],
    ]
    model_dir = OutputFolder(spark, tmp_path_factory.mktemp("toxicity"))
    ToxicityModel.fit(
        frame(LABELLED_SCHEMA, examples), ["insult", "threat", "toxic"]
    ).save(model_dir)
    return ToxicityModel.load(model_dir)


def test_detects_each_category_regardless_of_position_in_text(frame, model):
    padding = generate_text(random.Random(1), 200_000)
    texts = [
        None,
        "",
        padding,
        "ka ZORK! lo",
        "ka ZORK! lo",
        "mi blargs, blarging tu",
        padding + " zork" * 200,
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).selectExpr(
        "*", "'old' AS is_toxic"
    )
    actual = [
        row[1:]
        for row in rows(
            model.classify(documents_df).select(
                "doc_id", "is_insult", "is_threat", "is_toxic"
            )
        )
    ]
    assert actual == [(0, 0, 0)] * 3 + [(1, 0, 1), (1, 0, 1), (0, 1, 1), (1, 0, 1)]
    assert model.classify(frame(DOCUMENTS_SCHEMA, [])).collect() == []


def test_last_classifier_uses_earlier_predictions_as_features(model):
    assert [len(classifier.side_weights) for classifier in model.links] == [2, 3, 4]
    assert (model.links[-1].side_weights[2:] > 0).all()


def test_later_classifiers_train_on_out_of_fold_predictions():
    texts = pa.array(["zork ka", "ka lo", "mi"] * 12)

    def get_chained_predictions(first_label: int) -> np.ndarray:
        labels = np.array([first_label, 0, 0] + [1.0, 0, 0] * 11)
        with mock.patch.object(
            toxicity, "fit_link", wraps=toxicity.fit_link
        ) as fit_spy:
            fit_classifier_chain(TermMatrix.of(texts), [labels, labels], n_folds=4)
        return fit_spy.call_args.args[1][0]

    original = get_chained_predictions(1)
    flipped = get_chained_predictions(0)
    assert original[0] == flipped[0] and original[3] > flipped[3]


def test_discovers_categories_in_toxic_texts_and_omits_empty_ones():
    rng = random.Random(2)
    abusive_words = ["zork"] * 60 + ["blarg"] * 12 + [""] * 229
    texts = pa.array(
        [f"{generate_text(rng, 5, 'ka lo')} {word} {word}" for word in abusive_words]
    )
    toxic_labels = np.array([1] * 72 + [0] * 228 + [np.nan])
    expected = [
        [1] * 60 + [0] * 240 + [np.nan],
        [0] * 60 + [1] * 12 + [0] * 228 + [np.nan],
    ]
    np.testing.assert_array_equal(
        discover_categories(TermMatrix.of(texts), toxic_labels, n_kinds=5), expected
    )


def reference_chain_scores(model: ToxicityModel, text: str) -> list[float]:
    def hash_to_bucket(term: str, salt: int) -> int:
        value = (xxhash.xxh3_64_intdigest(term.encode()) + salt) % 2**64
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * multiplier % 2**64
        return value >> 42

    words = re.findall("[a-z0-9\x80-\U0010ffff]+", text.lower())
    counts = Counter(
        hash_to_bucket(word[:prefix_len], salt)
        for word in words
        for salt, prefix_len in enumerate([None, 4, 6])
    )
    scores = []
    for buckets, weights, side_weights in model.links:
        logit = sum(
            weight * math.log2(1 + counts[bucket])
            for bucket, weight in zip(buckets, weights, strict=True)
        )
        scores.append(
            1
            / (
                1
                + math.exp(
                    -logit - side_weights @ [1, math.log(1 + len(words)), *scores]
                )
            )
        )
    return scores


def test_scores_match_reference_and_cues_list_most_predictive_words(frame, model):
    texts = [
        "",
        "Zork, zork!",
        "blarging ka é",
        "zorky blarg " + generate_text(random.Random(3), 300),
    ]
    actual = rows(
        frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).select("doc_id", model.scores())
    )
    np.testing.assert_allclose(
        [scores for _, scores in actual],
        [reference_chain_scores(model, text) for text in texts],
        atol=1e-3,
    )
    assert [cues.split()[0] for cues in model.cues] == ["zork", "blarg", "zork"]


def test_model_fit_on_empty_data_flags_nothing(frame):
    result_df = ToxicityModel.fit(
        frame(LABELLED_SCHEMA, []), ["toxic"], n_kinds=3
    ).classify(frame(DOCUMENTS_SCHEMA, [(1, "x")]))
    assert rows(result_df.select("toxic_score", "is_toxic")) == [(0.5, False)]


def test_job_is_accurate_on_held_out_documents(spark, test_data):
    predictions = toxicity_scores(spark, data_dir := f"{test_data}/sf0.1").toPandas()
    held_out = predictions[predictions.held_out].merge(read(data_dir, "labels"))
    flag_rates = held_out.groupby("toxic").is_toxic.mean()
    assert flag_rates[1] >= 0.9 and flag_rates[0] <= 0.01
    true_positives = held_out[held_out.is_toxic & (held_out.toxic == 1)].merge(
        read(data_dir, "documents")
    )
    scores_by_language = true_positives.groupby("lang")[
        [f"kind{i}_score" for i in range(1, 5)]
    ].median()
    assert ((scores_by_language > 0.5).sum() == 1).all() and scores_by_language.max(
        axis=1
    ).min() > 0.5
    assert (predictions.kind.notna() == predictions.is_toxic).all()
