"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Windows are the columns of a ``(time, window)`` matrix. In each direction, with ``x`` the byte's learned embedding::

    reset     = sigmoid(x[0] + state @ recurrent[0])
    update    = sigmoid(x[1] + state @ recurrent[1])
    candidate = tanh(x[2] + reset * (state @ recurrent[2]))
    state     = candidate + update * (state - candidate)
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from halfstar.llm.learning import sigmoid, softmax

# Pads a window past the end of its text. Its update gate saturates at 1, so the hidden state is unchanged.
PADDING = 256
_N_SYMBOLS = 257
_GATE_SATURATION = 1e4


class ByteGRU(NamedTuple):
    """GRU weights, shaped ``(gate, direction and symbol, unit)``, ``(gate, direction, unit, unit)``,
    ``(direction, class, unit)`` and ``(class, 1)``. Both directions are computed in the same array operations.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, n_units: int, n_classes: int, rng: np.random.Generator) -> ByteGRU:
        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return std * rng.standard_normal(shape, np.float32)

        inputs = sample_normal(0.3, 3, 2 * _N_SYMBOLS, n_units)
        # Bias the update gate towards keeping the state, so gradients propagate far from the start of training.
        inputs[1] += 1
        inputs[1, PADDING::_N_SYMBOLS] = _GATE_SATURATION
        recurrent = sample_normal(n_units**-0.5, 3, 2, n_units, n_units)
        return cls(
            inputs,
            recurrent,
            sample_normal(0.1, 2, n_classes, n_units),
            np.zeros((n_classes, 1), np.float32),
        )

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the ``(time, class, window)`` probabilities for every position, with zeros at padding."""
        return self._label(windows, self._run(_input_indices(windows)))

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> ByteGRU:
        """Backpropagate through time the mean cross-entropy of each position against its window's target class."""
        input_indices, cache = _input_indices(windows), []
        states = self._run(input_indices, cache)
        is_byte = windows != PADDING
        d_logits = self._label(windows, states)
        d_logits[:, targets, np.arange(len(targets))] -= is_byte
        d_logits /= is_byte.sum()
        d_direction_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_states = d_direction_logits.swapaxes(2, 3) @ self.output

        d_inputs = np.empty((3, *d_states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(windows))):
            (reset, update, candidate, hidden_proj), state = cache[step], states[step]
            d_state += d_states[step]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_update = d_state * (state - candidate) * update * (1 - update)
            d_inputs[:, step] = d_reset, d_update, d_candidate
            d_hidden_proj = np.array([d_reset, d_update, d_candidate * reset])
            d_recurrent += state.swapaxes(1, 2) @ d_hidden_proj
            d_state = d_state * update + (
                d_hidden_proj @ self.recurrent.swapaxes(2, 3)
            ).sum(axis=0)

        n_units = states.shape[3]
        flat_indices = (input_indices[..., None] * n_units + np.arange(n_units)).ravel()
        d_embeddings = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_inputs
        ]
        d_output = (d_direction_logits @ states[1:]).sum(axis=0)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return ByteGRU(
            np.array(d_embeddings, states.dtype).reshape(self.inputs.shape),
            d_recurrent,
            d_output,
            d_bias,
        )

    def _run(self, input_indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass from a zero state and return the ``(time + 1, direction, window, unit)`` states.

        If ``cache`` is given, each step's activations are appended to it for the backward pass.
        """
        states = np.zeros(
            (len(input_indices) + 1, *input_indices.shape[1:], self.inputs.shape[2]),
            self.inputs.dtype,
        )
        for step, state in enumerate(states[:-1]):
            input_proj = self.inputs.take(input_indices[step], axis=1)
            hidden_proj = state @ self.recurrent
            reset, update = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            np.add(candidate, update * (state - candidate), out=states[step + 1])
            if cache is not None:
                cache.append((reset, update, candidate, hidden_proj[2]))
        return states

    def _label(self, windows: np.ndarray, states: np.ndarray) -> np.ndarray:
        logits = self.output @ states[1:].swapaxes(2, 3)
        return (
            softmax(logits[:, 0] + logits[::-1, 1] + self.bias, axis=1)
            * (windows != PADDING)[:, None]
        )


def _input_indices(windows: np.ndarray) -> np.ndarray:
    """Return the ``(time, direction, window)`` row indices into ``inputs``; the second direction is reversed."""
    return np.stack([windows, windows[::-1] + _N_SYMBOLS], axis=1, dtype=np.int64)
