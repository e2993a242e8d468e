"""A fastText-style quality classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from halfstar.llm.learning import (
    Parameters,
    load_parameters,
    save_parameters,
    softmax,
    train_in_task,
)
from halfstar.llm.sampling import SampleLimit, training_sample
from halfstar.llm.texts import sizes_to_offsets, map_slices, iter_slices, word_hashes
from halfstar.runtime.scratch import frees_scratch
from halfstar.sources.output import OutputFolder

BUCKET_BITS = 18
NGRAM_SIZES = (1, 2, 3, 4)
LEARNING_RATE = 0.5
# Sentinel hash for any word that is identical to the previous word.
_REPEATED_WORD_HASH = np.uint64(0)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hash buckets and per-text offsets, first for words and then for each character n-gram size.

    Consecutive repeats of any word share one bucket, so the model learns repetition as a single feature.
    """
    hashed_words, offsets = word_hashes(texts)
    is_repeat = np.append(False, hashed_words[1:] == hashed_words[:-1])[
        : len(hashed_words)
    ]
    is_repeat[offsets[offsets < len(hashed_words)]] = False
    yield np.where(
        is_repeat, _REPEATED_WORD_HASH, hashed_words >> (64 - BUCKET_BITS)
    ).astype(np.uint32), offsets

    strings = [
        raw.decode(errors="replace")
        for raw in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    offsets = sizes_to_offsets([len(string) for string in strings])
    hashes = np.zeros_like(code_points)
    for size in range(1, max(NGRAM_SIZES) + 1):
        # One n-gram ends at each character. A start-of-text marker keeps n-grams from including the previous text.
        hashes = np.roll(hashes, 1)
        hashes[offsets[offsets < len(hashes)]] = size - 1
        hashes = (hashes ^ (hashes >> 15) ^ code_points) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            yield hashes >> (32 - BUCKET_BITS), offsets


def _bags_of_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their relative frequencies."""
    for batch in iter_slices(texts):
        feature_groups = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in subword_buckets(batch)
        ]
        for text_features in zip(*feature_groups, strict=True):
            buckets, counts = np.unique(
                np.concatenate(text_features), return_counts=True
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _train(
    texts: pa.Array, labels: np.ndarray, n_dimensions: int, n_steps: int, seed: int
) -> Parameters:
    """Minimise cross-entropy with SGD, using one text per step and a learning rate that decays linearly to 0."""
    rng = np.random.default_rng(seed)
    bags = list(_bags_of_features(texts))
    vectors = np.zeros((1 << BUCKET_BITS, n_dimensions), np.float32)
    output = rng.standard_normal((n_dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    for step, row in enumerate(
        rng.integers(len(bags), size=n_steps).tolist() if bags else []
    ):
        buckets, frequencies = bags[row]
        bucket_vectors = vectors.take(buckets, axis=0)
        mean_vector = frequencies @ bucket_vectors
        gradient = softmax(mean_vector @ output + bias, axis=0)
        gradient[int(labels[row])] -= 1
        gradient *= LEARNING_RATE * (1 - step / n_steps)
        vectors[buckets] = bucket_vectors - frequencies[:, None] * (output @ gradient)
        output -= mean_vector[:, None] * gradient
        bias -= gradient
    return vectors, output, bias


@dataclass(frozen=True)
class QualityModel:
    """Binary classifier (0 = poor, 1 = good) that computes ``softmax(mean bucket vector @ output + bias)``."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    @frees_scratch
    def fit(
        cls,
        examples: DataFrame,
        label: str = "quality",
        id_column: str = "doc_id",
        text: str = "text",
        limit: SampleLimit = SampleLimit(n_rows=6_000, n_bytes=24 << 20),
        n_dimensions: int = 8,
        n_steps: int = 20_000,
        seed: int = 0,
    ) -> QualityModel:
        """Train on a sample, bounded by ``limit``, of rows labelled 1 (good) or 0. With no such rows, all scores are 0.5."""
        sample = training_sample(
            examples, id_column, text, [col(label).cast("boolean")], limit
        )
        return cls(
            *train_in_task(
                sample,
                lambda texts, labels: _train(
                    texts, labels, n_dimensions, n_steps, seed
                ),
            )
        )

    @classmethod
    def load(cls, output: OutputFolder) -> QualityModel:
        return cls(*load_parameters(output, "quality_model"))

    def save(self, output: OutputFolder) -> None:
        save_parameters(output, "quality_model", [self.vectors, self.output, self.bias])

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text is good. A null or empty text is scored from the bias alone."""
        # Averaging commutes with the linear output layer, so tasks only need one log-odds weight per bucket.
        weights = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map_slices(
                lambda texts: pa.array(_predict_probabilities(texts, weights, bias)),
                batches,
            )

        return predict(text)

    def classify(
        self, documents: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if ``score >= threshold`` and 0 otherwise."""
        scored = documents.withColumn("score", self.score(text))
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _predict_probabilities(
    texts: pa.Array, weights: np.ndarray, bias: float
) -> np.ndarray:
    weight_sums = np.zeros(len(texts))
    n_features = np.zeros(len(texts))
    for buckets, offsets in subword_buckets(texts):
        sizes = np.diff(offsets)
        weight_sums[sizes > 0] += np.add.reduceat(
            weights[buckets], offsets[:-1][sizes > 0], dtype=np.float64
        )
        n_features += sizes
    logits = weight_sums / np.maximum(n_features, 1) + bias
    return softmax(np.stack([np.zeros_like(logits), logits]), axis=0)[1]
