import random
import zlib

import numpy as np
import pytest

from halfstar.llm.gru import PADDING, ByteGRU
from halfstar.llm.jobs import document_languages
from halfstar.llm.language import LanguageModel
from halfstar.sources.output import OutputFolder
from tests.llm.support import DOCUMENTS_SCHEMA, generate_text, read
from tests.support import rows

LABELLED_SCHEMA = f"{DOCUMENTS_SCHEMA}, lang string"
# Two synthetic languages that share an alphabet and differ only in character order.
SYLLABLES = {"up": "abc abcd bcd", "down": "cba dcba dcb"}


@pytest.fixture(scope="module")
def model(spark, frame, tmp_path_factory) -> LanguageModel:
    rng = random.Random(0)
    examples = [
        (i, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 20)
    ]
    examples += [
        (50, None, "up"),
        (51, "", "empty"),
        (52, "abc", None),
        (None, "abc", "up"),
        examples[0],
    ]
    folder = OutputFolder(spark, tmp_path_factory.mktemp("language"))
    LanguageModel.fit(frame(LABELLED_SCHEMA, examples), n_steps=80).save(folder)
    return LanguageModel.load(folder)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGRU(
        *(param.astype(np.float64) for param in ByteGRU.initial(3, 2, rng))
    )
    windows = np.array([[1, 2, 1, 3, 2], [3, 1, 2, PADDING, PADDING]]).T
    classes = np.array([0, 1])

    def compute_loss(perturbed: ByteGRU) -> float:
        return -np.log(
            perturbed.probabilities(windows)[:, classes, [0, 1]][windows != PADDING]
        ).mean()

    for name, gradient in network.gradients(windows, classes)._asdict().items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-5
        )


def reference_probabilities(network: ByteGRU, window: bytes) -> np.ndarray:
    """Compute per-byte class probabilities directly from the GRU recurrence, one byte and direction at a time."""
    logits = np.tile(network.bias.T, (len(window), 1)).astype(np.float64)
    for direction, positions in enumerate(
        [range(len(window)), reversed(range(len(window)))]
    ):
        state = np.zeros(network.inputs.shape[2])
        for position in positions:
            input_proj = network.inputs[:, 257 * direction + window[position]]
            hidden_proj = state @ network.recurrent[:, direction]
            reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = update * state + (1 - update) * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_mean_pooled_reference_probabilities(frame, model):
    texts = ["a", "abc dcb é", generate_text(random.Random(1), 70, "abc cba bcd dcb")]
    predictions = rows(model.identify(frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))))
    for _, text, language, score in predictions:
        windows = (
            text.encode()[start : start + 128]
            for start in range(0, len(text.encode()), 128)
        )
        pooled = np.concatenate(
            [reference_probabilities(model.network, window) for window in windows]
        ).mean(axis=0)
        assert (language, score) == (
            model.languages[pooled.argmax()],
            pytest.approx(pooled.max(), abs=1e-5),
        )


def test_ties_resolve_to_first_language(frame, model):
    uniform_network = model.network._replace(
        output=0 * model.network.output, bias=0 * model.network.bias
    )
    result_df = LanguageModel(model.languages, uniform_network).identify(
        frame(DOCUMENTS_SCHEMA, [(1, "abc")])
    )
    assert rows(result_df) == [(1, "abc", "down", 0.5)]


def test_padding_does_not_affect_probabilities():
    network = ByteGRU.initial(4, 3, np.random.default_rng(0))
    padded = network.probabilities(np.array([[5], [6], [PADDING]]))
    np.testing.assert_allclose(
        padded[:2], network.probabilities(np.array([[5], [6]])), rtol=1e-5
    )
    assert not padded[2].any()


def test_identify_uses_full_text_and_marks_texts_without_letters_undetermined(
    frame, model
):
    texts = [
        None,
        "",
        "12 ?!",
        "abc bcd abcd",
        "abc bcd abcd",
        "abc bcd " * 5_000 + "dcb cba " * 150_000,
    ]
    documents_df = frame(DOCUMENTS_SCHEMA, list(enumerate(texts))).selectExpr(
        "*", "'old' AS score"
    )
    predictions = rows(
        model.identify(documents_df).select("doc_id", "lang_pred", "score")
    )
    assert [row[1] for row in predictions] == ["und", "und", "und", "up", "up", "down"]
    assert [row[2] for row in predictions[:3]] == [0, 0, 0] and all(
        0.5 < row[2] <= 1 for row in predictions[3:]
    )
    assert model.identify(frame(DOCUMENTS_SCHEMA, [])).collect() == []


def test_segment_detects_language_boundaries(frame, model):
    texts = [None, "", "abcd " * 60 + "dcba " * 60]
    null_segments, empty_segments, mixed_segments = (
        row[2]
        for row in rows(model.segment(frame(DOCUMENTS_SCHEMA, list(enumerate(texts)))))
    )
    labels = [
        segment.lang
        for segment in mixed_segments
        for _ in range(segment.byte_start, segment.byte_end)
    ]
    assert null_segments == empty_segments == [] and len(labels) == 600
    assert set(labels[:250]) == {"up"} and set(labels[-200:]) == {"down"}


def test_empty_training_set_predicts_undetermined(frame):
    result_df = LanguageModel.fit(frame(LABELLED_SCHEMA, [])).identify(
        frame(DOCUMENTS_SCHEMA, [(None, "abc")])
    )
    assert rows(result_df) == [(None, "abc", "und", 0)]


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    result_pdf = (
        document_languages(spark, corpus)
        .toPandas()
        .merge(read(corpus, "documents"), how="outer")
    )
    assert result_pdf.held_out.tolist() == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in result_pdf.doc_id
    ]
    assert (result_pdf.lang_pred == result_pdf.lang)[
        result_pdf.held_out
    ].mean() >= 0.97 and result_pdf.score.between(0, 1).all()
