"""Language identification with a byte-level recurrent network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from halfstar.llm.gru import PADDING, ByteGRU
from halfstar.llm.learning import (
    Adam,
    Parameters,
    load_parameters,
    save_parameters,
    train_in_task,
)
from halfstar.llm.sampling import SampleLimit, training_sample
from halfstar.llm.texts import (
    sizes_to_offsets,
    to_byte_buffer,
    list_array,
    map_slices,
    offsets_to_segment_ids,
)
from halfstar.runtime.scratch import frees_scratch
from halfstar.sources.output import OutputFolder

UNDETERMINED = "und"
WINDOW_BYTES = 128
INFERENCE_BATCH_SIZE = 512
TRAIN_BATCH_SIZE = 64
LEARNING_RATE = 0.05
MAX_GRADIENT = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier that reads whole texts in ``WINDOW_BYTES`` windows, so long and short texts share batches."""

    languages: tuple[str, ...]
    network: ByteGRU

    @classmethod
    @frees_scratch
    def fit(
        cls,
        examples: DataFrame,
        label: str = "lang",
        id_column: str = "doc_id",
        text: str = "text",
        limit: SampleLimit = SampleLimit(n_rows=8_000, n_bytes=24 << 20),
        n_units: int = 8,
        n_steps: int = 300,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on a sample of labelled rows bounded by ``limit``. If there are none, the model predicts ``und``."""
        sample = training_sample(
            examples, id_column, text, [col(label).cast("string")], limit
        )
        return cls._of(
            train_in_task(
                sample,
                lambda texts, labels: _train(texts, labels, n_units, n_steps, seed),
            )
        )

    @classmethod
    def load(cls, output: OutputFolder) -> LanguageModel:
        return cls._of(load_parameters(output, "language_model"))

    @classmethod
    def _of(cls, parameters: list[np.ndarray]) -> LanguageModel:
        return cls(tuple(parameters[0].tolist()), ByteGRU(*parameters[1:]))

    def save(self, output: OutputFolder) -> None:
        save_parameters(output, "language_model", [self.languages, *self.network])

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add the predicted language ``lang_pred`` and ``score``, its mean probability over all bytes of the text.

        Ties are broken alphabetically. A text that is null or contains no letters gets ``und`` with a score of 0.
        """
        network = self.network
        languages = pa.array(self.languages)

        @arrow_udf("language string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map_slices(
                lambda texts: _predict_languages(network, languages, texts), batches
            )

        result = predict_language(text)
        is_known = col(text).rlike(r"\p{L}") & (result["language"] != UNDETERMINED)
        language = when(is_known, result["language"]).otherwise(UNDETERMINED)
        return documents.withColumns(
            {
                "lang_pred": language,
                "score": when(is_known, result["score"]).otherwise(0.0),
            }
        )

    def segment(
        self, documents: DataFrame, text: str = "text", output: str = "segments"
    ) -> DataFrame:
        """Add an array of single-language spans ``(byte_start, byte_end, lang)``; a null or empty text has none."""
        network = self.network
        languages = pa.array(self.languages)

        @arrow_udf("array<struct<byte_start: long, byte_end: long, lang: string>>")
        def predict_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map_slices(
                lambda texts: _predict_language_spans(network, languages, texts),
                batches,
            )

        return documents.withColumn(output, predict_spans(text))


def _train(
    texts: pa.Array, labels: np.ndarray, n_units: int, n_steps: int, seed: int
) -> Parameters:
    """Train on mini-batches of one random window per sampled text, using the text's label for every byte."""
    rng, (data, offsets) = np.random.default_rng(seed), to_byte_buffer(texts)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    if not len(nonempty_rows):
        return [[UNDETERMINED], *ByteGRU.initial(n_units, 1, rng)]
    languages, targets = np.unique(labels[nonempty_rows], return_inverse=True)
    network = ByteGRU.initial(n_units, len(languages), rng)
    optimiser = Adam(network, LEARNING_RATE, n_steps)
    for batch_indices in rng.integers(
        len(nonempty_rows), size=(n_steps, TRAIN_BATCH_SIZE)
    ):
        text_starts = offsets[nonempty_rows[batch_indices]]
        text_ends = offsets[nonempty_rows[batch_indices] + 1]
        window_starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - WINDOW_BYTES) + 1
        )
        gradients = network.gradients(
            _windows(data, window_starts, text_ends), targets[batch_indices]
        )
        norm = sum(float(np.square(gradient).sum()) for gradient in gradients) ** 0.5
        optimiser.step(
            [gradient / max(1, norm / MAX_GRADIENT) for gradient in gradients]
        )
    return [languages.tolist(), *network]


def _predict_languages(
    network: ByteGRU, languages: pa.Array, texts: pa.Array
) -> pa.Array:
    """Return, for each text, the language with the highest mean per-byte probability and that probability."""
    data, offsets = to_byte_buffer(texts)
    totals = np.zeros((len(texts), len(network.bias)))
    for rows, _, probabilities in _predict_byte_probabilities(network, data, offsets):
        np.add.at(totals, rows, probabilities.sum(axis=0).T.astype(np.float64))
    scores = np.minimum(totals.max(axis=1) / np.maximum(np.diff(offsets), 1), 1)
    return pa.StructArray.from_arrays(
        [languages.take(totals.argmax(axis=1)), scores], ["language", "score"]
    )


def _predict_language_spans(
    network: ByteGRU, languages: pa.Array, texts: pa.Array
) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    label_batches = [np.empty(0, np.int64)]
    for _, windows, probabilities in _predict_byte_probabilities(
        network, data, offsets
    ):
        label_batches.append(probabilities.argmax(axis=1).T[windows.T != PADDING])
    labels = np.concatenate(label_batches)
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
    span_offsets = np.searchsorted(boundaries, offsets)
    text_starts = offsets[offsets_to_segment_ids(span_offsets)]
    columns = [
        boundaries[:-1] - text_starts,
        boundaries[1:] - text_starts,
        languages.take(labels[boundaries[:-1]]),
    ]
    return list_array(
        pa.StructArray.from_arrays(columns, ["byte_start", "byte_end", "lang"]),
        span_offsets,
    )


def _predict_byte_probabilities(
    network: ByteGRU, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(text row indices, window bytes, per-byte probabilities)`` for each batch of windows, in order."""
    window_offsets = sizes_to_offsets(-(-np.diff(offsets) // WINDOW_BYTES))
    rows = offsets_to_segment_ids(window_offsets)
    starts = offsets[rows] + WINDOW_BYTES * (
        np.arange(len(rows)) - window_offsets[rows]
    )
    for batch_start in range(0, len(rows), INFERENCE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + INFERENCE_BATCH_SIZE)
        windows = _windows(data, starts[batch], offsets[rows[batch] + 1])
        yield rows[batch], windows, network.probabilities(windows)


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(PADDING)
    )
