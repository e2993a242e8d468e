"""Shared utilities for the text classifiers: activation functions, an optimiser, training and model persistence."""

import io
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.texts import release_memory
from halfstar.sources.output import OutputFolder

Parameters = Sequence[np.ndarray | Sequence[str]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    values = 0.5 * logits
    np.tanh(values, out=values)
    values += 1
    values *= 0.5
    return values


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=axis, keepdims=True))
    return weights / weights.sum(axis=axis, keepdims=True)


class Adam:
    """Adam optimiser (Kingma and Ba) with in-place updates and linear learning rate decay to 0 over ``n_steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._n_steps = n_steps
        self._n_taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._n_taken / self._n_steps)
        self._n_taken += 1
        step_size *= (1 - 0.99**self._n_taken) ** 0.5 / (1 - 0.9**self._n_taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)


def train_in_task(
    sample: DataFrame, train_fn: Callable[..., Parameters]
) -> list[np.ndarray]:
    """Run ``train_fn(texts, *labels)`` on a bounded ``training_sample`` in one task, so only the model is collected."""

    def train(table: pa.Table) -> pa.Table:
        texts, *labels = table.sort_by("key").drop_columns("key").columns
        return _serialise_parameters(
            train_fn(texts.combine_chunks(), *(column.to_numpy() for column in labels))
        )

    def train_and_release_memory(table: pa.Table) -> pa.Table:
        model_table = train(table)
        release_memory()
        return model_table

    model_table = (
        sample.groupBy().applyInArrow(train_and_release_memory, "npz binary").toArrow()
    )
    return _deserialise_parameters(
        model_table if len(model_table) else train(sample.limit(0).toArrow())
    )


def save_parameters(output: OutputFolder, name: str, parameters: Parameters) -> None:
    """Publish a model as a single-row table, overwriting any existing model with the same name."""
    output.publish(
        name, **{name: output.spark.createDataFrame(_serialise_parameters(parameters))}
    )


def load_parameters(output: OutputFolder, name: str) -> list[np.ndarray]:
    return _deserialise_parameters(output.read(name).toArrow())


def _serialise_parameters(parameters: Parameters) -> pa.Table:
    np.savez(buffer := io.BytesIO(), *parameters)
    return pa.table({"npz": [buffer.getvalue()]})


def _deserialise_parameters(table: pa.Table) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(table["npz"][0].as_py())).values())
