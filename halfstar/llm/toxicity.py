"""Toxicity classification with a classifier chain (Read et al., 2011) of linear models over hashed word features."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from halfstar.llm.coclusters import cluster_rows
from halfstar.llm.learning import (
    Adam,
    Parameters,
    load_parameters,
    save_parameters,
    sigmoid,
    train_in_task,
)
from halfstar.llm.sampling import SampleLimit, training_sample
from halfstar.llm.texts import (
    binary_array,
    to_byte_buffer,
    hash_strings,
    map_slices,
    offsets_to_segment_ids,
    splitmix64,
    iter_slices,
    split_words,
)
from halfstar.runtime.scratch import frees_scratch
from halfstar.sources.output import OutputFolder

BUCKET_BITS = 22
# Prefixes of these lengths are used as terms alongside the whole word, so that inflected forms share features.
STEM_SIZES = (4, 6)
# A term's odds are smoothed with this pseudo-count. The term is kept only if they are at least about twice the prior odds.
SMOOTHING = 10.0
MIN_EVIDENCE = 0.7
L1_PENALTY, L2_PENALTY = 2.0, 1.0
LEARNING_RATE = 0.2
N_STEPS = 150
# Most weights end up at zero, so each step updates only an active set: the terms with non-zero weights, plus those
# with the lowest gradients at each pruning step.
PRUNE_INTERVAL = 15
TERMS_PER_PRUNE = 500
# The minimum number of toxic texts needed to report a discovered category, and the number of words that describe it.
MIN_CATEGORY_TEXTS = 5
N_TOP_WORDS = 3

_PUNCTUATION_TO_SPACE = np.array(
    [b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


def _tokenise_lower_case(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    words, word_ids, offsets = split_words(
        binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    return pc.utf8_lower(words), word_ids, offsets


class TermMatrix(NamedTuple):
    """A sparse document-term matrix of ``log2(1 + count)`` over hashed terms, plus each text's log word count.

    The matrix is stored as row blocks in ``strips``, each ``(start row, relative rows, buckets, values)`` in compact
    dtypes, so that no operation needs memory for a full copy.
    """

    strips: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]
    log_sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermMatrix:
        blocks, word_counts = [], []
        for batch in iter_slices(texts):
            words, word_ids, offsets = _tokenise_lower_case(batch)
            forms = [
                words,
                *(pc.utf8_slice_codeunits(words, 0, size) for size in STEM_SIZES),
            ]
            hashes = np.array(
                [
                    splitmix64(hash_strings(form) + np.uint64(i))
                    for i, form in enumerate(forms)
                ]
            )
            buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)[:, word_ids]
            flat_indices, counts = np.unique(
                offsets_to_segment_ids(offsets) << BUCKET_BITS | buckets,
                return_counts=True,
            )
            rows, buckets = np.divmod(flat_indices, 1 << BUCKET_BITS)
            rows = rows.astype(np.min_scalar_type(len(batch)))
            values = np.log2(1 + counts).astype(np.float16)
            blocks.append((len(word_counts), rows, buckets.astype(np.int32), values))
            word_counts += np.diff(offsets).tolist()
        return cls(blocks, np.log1p(word_counts))

    def holders(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each bucket's document frequency among the texts selected by ``row_mask``."""
        counts = np.zeros(1 << BUCKET_BITS, np.int32)
        for start_row, rows, buckets, _ in self.strips:
            np.add.at(counts, buckets[row_mask[start_row:].take(rows)], np.int32(1))
        return counts

    def among(self, selected_buckets: np.ndarray) -> Iterator[np.ndarray]:
        """Return the rows, columns and values of the submatrix for ``selected_buckets``, which must be sorted."""
        is_selected = np.zeros(1 << BUCKET_BITS, bool)
        blocks = [(*np.empty((2, 0), np.int32), np.empty(0, np.float32))]
        is_selected[selected_buckets] = True
        for start_row, rows, buckets, values in self.strips:
            indices = np.flatnonzero(is_selected.take(buckets))
            columns = np.searchsorted(selected_buckets, buckets[indices]).astype(
                np.int32
            )
            blocks.append(
                (start_row + rows[indices].astype(np.int32), columns, values[indices])
            )
        return map(np.concatenate, zip(*blocks, strict=True))


class CategoryClassifier(NamedTuple):
    """Logistic regression for one category, on selected terms, an intercept, text length and earlier probabilities."""

    buckets: np.ndarray
    weights: np.ndarray
    side_weights: np.ndarray

    def evidence(self, terms: TermMatrix) -> np.ndarray:
        """Return the contribution of each text's terms to its logit."""
        rows, columns, values = terms.among(self.buckets)
        return np.bincount(rows, self.weights[columns] * values, len(terms.log_sizes))

    def predict(self, terms: TermMatrix, earlier: Sequence[np.ndarray]) -> np.ndarray:
        return sigmoid(
            self.evidence(terms)
            + self.side_weights @ _build_dense_features(terms, earlier)
        )


def _build_dense_features(
    terms: TermMatrix, earlier: Sequence[np.ndarray]
) -> np.ndarray:
    return np.array([np.ones_like(terms.log_sizes), terms.log_sizes, *earlier])


def fit_link(
    terms: TermMatrix, earlier: Sequence[np.ndarray], labels: np.ndarray
) -> CategoryClassifier:
    """Fit one classifier with balanced class weights on the rows labelled 0 or 1, ignoring NaN labels.

    Each term is scaled by its log-count ratio (Wang and Manning, 2012) and kept only if that ratio favours the category.
    Benign words therefore have zero weight and cannot be added to offset an insult.
    """
    is_positive = labels == 1
    is_negative = labels == 0
    prior = (is_positive.sum() + 1) / (is_positive.sum() + is_negative.sum() + 2)
    n_positive = terms.holders(is_positive)
    buckets = np.flatnonzero(n_positive > 1)
    n_positive = n_positive[buckets]
    n_negative = terms.holders(is_negative)[buckets]
    log_ratios = np.log1p(n_positive / (SMOOTHING * prior)) - np.log1p(
        n_negative / (SMOOTHING * (1 - prior))
    )
    buckets = buckets[log_ratios >= MIN_EVIDENCE]
    log_ratios = log_ratios[log_ratios >= MIN_EVIDENCE]

    rows, columns, values = terms.among(buckets)
    sample_weights = (is_positive / prior + is_negative / (1 - prior)) / 2
    cells = rows, columns, values * log_ratios.astype(np.float32)[columns]
    weights, dense_weights = _minimise_logistic_loss(
        cells,
        len(buckets),
        _build_dense_features(terms, earlier),
        is_positive,
        sample_weights,
    )
    return CategoryClassifier(
        buckets[weights > 0], (weights * log_ratios)[weights > 0], dense_weights
    )


def _minimise_logistic_loss(
    cells: tuple[np.ndarray, ...],
    n_terms: int,
    dense_features: np.ndarray,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the regularised logistic loss over the non-negative term weights and the dense feature weights.

    The intercept and the length weight are capped so that a text with no weighted terms cannot score above 0.5.
    """
    weights = np.zeros(n_terms)
    dense_weights = np.zeros(len(dense_features))
    optimiser = Adam([weights, dense_weights], LEARNING_RATE, N_STEPS)
    active_cells = cells
    for step in range(N_STEPS):
        rows, columns, values = active_cells if step % PRUNE_INTERVAL else cells
        logits = (
            np.bincount(rows, weights[columns] * values, len(sample_weights))
            + dense_weights @ dense_features
        )
        errors = (sigmoid(logits) - is_positive) * sample_weights
        term_gradients = (
            np.bincount(columns, errors[rows] * values, n_terms)
            + L1_PENALTY
            + L2_PENALTY * weights
        )
        if step % PRUNE_INTERVAL == 0:
            is_active = weights > 0
            is_active[np.argsort(term_gradients)[:TERMS_PER_PRUNE]] = True
            active_cells = [array[is_active[columns]] for array in cells]
        optimiser.step(
            [
                term_gradients * is_active,
                dense_features @ errors + L2_PENALTY * dense_weights,
            ]
        )
        np.maximum(weights * is_active, 0, out=weights)
        np.minimum(
            dense_weights[:2],
            [-dense_weights[2:].clip(0).sum() / 2, 0],
            out=dense_weights[:2],
        )
    return weights, dense_weights


def discover_categories(
    terms: TermMatrix, toxic_labels: np.ndarray, n_kinds: int
) -> list[np.ndarray]:
    """Derive labels for up to ``n_kinds`` subcategories from binary toxicity labels, most frequent first.

    An initial classifier selects the terms that predict toxicity, and toxic texts are clustered on those terms.
    A label is NaN where ``toxic_labels`` is NaN, and for toxic texts with no selected term, whose subcategory is unknown.
    """
    classifier = fit_link(terms, [], toxic_labels)
    rows, columns, values = terms.among(classifier.buckets)
    is_toxic = toxic_labels[rows] == 1
    toxic_rows, inverse = np.unique(rows[is_toxic], return_inverse=True)
    contributions = np.zeros((len(toxic_rows), len(classifier.buckets)), np.float32)
    contributions[inverse, columns[is_toxic]] = (classifier.weights[columns] * values)[
        is_toxic
    ]
    cluster_ids = cluster_rows(contributions, n_kinds)
    category_labels = []
    cluster_sizes = np.bincount(cluster_ids)
    for cluster_id in np.argsort(-cluster_sizes, kind="stable")[
        : (cluster_sizes >= MIN_CATEGORY_TEXTS).sum()
    ]:
        category_labels.append(np.where(toxic_labels == 0, 0, np.nan))
        category_labels[-1][toxic_rows] = cluster_ids == cluster_id
    return category_labels


def top_evidence_words(classifier: CategoryClassifier, texts: pa.Array) -> str:
    """Return the words in ``texts`` with the largest total contribution to the classifier's logits."""
    totals = Counter()
    for batch in iter_slices(texts):
        words, word_ids, _ = _tokenise_lower_case(batch)
        contributions = classifier.evidence(TermMatrix.of(words)) * np.bincount(
            word_ids, minlength=len(words)
        )
        for word, weight in zip(
            words.filter(contributions > 0).to_pylist(),
            contributions[contributions > 0],
            strict=True,
        ):
            totals[word] += weight
    return " ".join(word for word, _ in totals.most_common(N_TOP_WORDS))


def fit_classifier_chain(
    terms: TermMatrix, labels: Sequence[np.ndarray], n_folds: int
) -> list[CategoryClassifier]:
    """Fit the chain, training later classifiers on out-of-fold probabilities to match the uncertainty on unseen texts."""
    folds = np.arange(len(terms.log_sizes)) % n_folds
    classifiers, earlier = [], []
    for targets in labels:
        classifiers.append(fit_link(terms, earlier, targets))
        if len(classifiers) < len(labels):
            fold_classifiers = (
                fit_link(terms, earlier, np.where(folds == fold, np.nan, targets))
                for fold in range(n_folds)
            )
            earlier.append(
                np.choose(
                    folds,
                    [
                        classifier.predict(terms, earlier)
                        for classifier in fold_classifiers
                    ],
                )
            )
    return classifiers


def predict_classifier_chain(
    classifiers: Sequence[CategoryClassifier], texts: pa.Array
) -> list[np.ndarray]:
    """Return each classifier's probabilities, passing them as features to the later classifiers."""
    terms, probabilities = TermMatrix.of(texts), []
    for classifier in classifiers:
        probabilities.append(classifier.predict(terms, probabilities))
    return probabilities


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain in which each category uses the probabilities of the preceding categories as features.

    ``cues`` holds the most predictive words for each category.
    """

    categories: tuple[str, ...]
    cues: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    @classmethod
    @frees_scratch
    def fit(
        cls,
        examples: DataFrame,
        categories: Sequence[str],
        n_kinds: int = 0,
        id_column: str = "doc_id",
        text: str = "text",
        limit: SampleLimit = SampleLimit(n_rows=10_000, n_bytes=32 << 20),
        n_folds: int = 4,
    ) -> ToxicityModel:
        """Train on the binary label columns ``categories``, in that order, using a sample bounded by ``limit``.

        Up to ``n_kinds`` subcategories, ``kind1`` and so on, are discovered among the last category's texts and
        prepended to the chain; see ``discover_categories``. A null label excludes its row from that category only, and
        a category with no labels always scores 0.5.
        """

        def train(texts: pa.Array, *input_labels: np.ndarray) -> Parameters:
            terms = TermMatrix.of(texts)
            discovered_labels = (
                discover_categories(terms, input_labels[-1], n_kinds) if n_kinds else []
            )
            names = [
                *(f"kind{i + 1}" for i in range(len(discovered_labels))),
                *categories,
            ]
            labels = [*discovered_labels, *input_labels]
            classifiers = fit_classifier_chain(terms, labels, n_folds)
            top_words = [
                top_evidence_words(classifier, texts.filter(targets == 1))
                for classifier, targets in zip(classifiers, labels, strict=True)
            ]
            return [names, top_words, *itertools.chain(*classifiers)]

        label_columns = [
            col(name).cast("boolean").cast("double") for name in categories
        ]
        return cls._of(
            train_in_task(
                training_sample(examples, id_column, text, label_columns, limit), train
            )
        )

    @classmethod
    def load(cls, output: OutputFolder) -> ToxicityModel:
        return cls._of(load_parameters(output, "toxicity_model"))

    @classmethod
    def _of(cls, parameters: list[np.ndarray]) -> ToxicityModel:
        classifiers = map(
            CategoryClassifier._make,
            itertools.batched(parameters[2:], len(CategoryClassifier._fields)),
        )
        return cls(
            tuple(parameters[0].tolist()),
            tuple(parameters[1].tolist()),
            tuple(classifiers),
        )

    def save(self, output: OutputFolder) -> None:
        save_parameters(
            output,
            "toxicity_model",
            [self.categories, self.cues, *itertools.chain(*self.links)],
        )

    def scores(self, text: str = "text") -> Column:
        """Return a struct column of per-category probabilities for the whole text. Null or empty text scores at most 0.5."""
        classifiers = self.links
        categories = self.categories

        @arrow_udf(", ".join(f"`{name}` double" for name in categories))
        def predict_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map_slices(
                lambda texts: pa.StructArray.from_arrays(
                    predict_classifier_chain(classifiers, texts), categories
                ),
                batches,
            )

        return predict_scores(make_valid_utf8(text))

    def classify(
        self, documents: DataFrame, text: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``<category>_score`` and ``is_<category>`` (score above ``threshold``) columns for every category."""
        scores = self.scores(text)
        scored_df = documents.withColumns(
            {f"{name}_score": scores[name] for name in self.categories}
        )
        return scored_df.withColumns(
            {f"is_{name}": col(f"{name}_score") > threshold for name in self.categories}
        )
