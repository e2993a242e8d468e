"""Non-negative least squares (Lawson and Hanson, 1974) for a wide matrix with sparse columns."""

import numpy as np

# Rank-one updates to the inverse are buffered and applied as a single matrix product.
UPDATE_BATCH_SIZE = 48
TOLERANCE = 1e-9
STEPS_PER_ROW = 20


class _GramInverse:
    """Inverse of ``A'A`` over the selected columns. Each occupies a slot; a free slot's row and column are 0."""

    def __init__(self, n_slots: int):
        self._matrix = np.zeros((n_slots, n_slots))
        self._vectors = np.zeros((UPDATE_BATCH_SIZE, n_slots))
        self._factors = np.zeros(UPDATE_BATCH_SIZE)
        self._n_pending = 0
        self.in_use = np.zeros(n_slots, bool)

    def times(self, vector: np.ndarray) -> np.ndarray:
        slots = np.flatnonzero(vector * self.in_use)
        pending = (
            self._vectors[:, slots] @ vector[slots] * self._factors
        ) @ self._vectors
        return (vector[slots] @ self._matrix[slots] + pending) * self.in_use

    def column(self, slot: int) -> np.ndarray:
        return self.times(np.arange(len(self.in_use)) == slot)

    def change(self, slot: int, vector: np.ndarray, factor: float) -> None:
        """Toggle whether a slot is in use and add the rank-one update ``factor * outer(vector, vector)``."""
        self.in_use[slot] ^= True
        self._vectors[self._n_pending], self._factors[self._n_pending] = vector, factor
        self._n_pending = (self._n_pending + 1) % UPDATE_BATCH_SIZE
        if not self._n_pending:
            self._matrix += (self._vectors.T * self._factors) @ self._vectors
            self._factors[:] = 0


def nonnegative_least_squares(
    row_indices: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``sum(weights * (A @ x - target) ** 2)``.

    ``A[i, j]`` is the number of times ``i`` occurs in ``row_indices[j]``. The selected columns stay linearly
    independent, so ``x`` has at most as many nonzero entries as ``A`` has rows, which keeps the rounding error small.
    """
    n_rows = len(target)
    row_indices_t = np.ascontiguousarray(row_indices.T)
    inverse = _GramInverse(n_rows)
    selected = np.zeros(n_rows, np.int64)
    solution = np.zeros(n_rows)
    gradient_tolerance = TOLERANCE * np.abs(weights * target).max()
    for _ in range(STEPS_PER_ROW * n_rows if len(row_indices) else 0):
        fitted = np.bincount(
            row_indices[selected].ravel(),
            np.repeat(solution, row_indices.shape[1]),
            n_rows,
        )
        gradient = (weights * (target - fitted)).take(row_indices_t).sum(axis=0)
        best = gradient.argmax()
        column = weights * np.bincount(row_indices[best], minlength=n_rows)
        inner_products = column[row_indices[selected]].sum(axis=1)
        direction = -inverse.times(inner_products)
        schur_complement = column[row_indices[best]].sum() + inner_products @ direction
        if (
            gradient[best] <= gradient_tolerance
            or schur_complement <= TOLERANCE * column.sum()
        ):
            break
        slot = inverse.in_use.argmin()
        selected[slot], direction[slot] = best, 1
        inverse.change(slot, direction, 1 / schur_complement)
        solution = _step_towards_solution(
            solution, solution + direction * gradient[best] / schur_complement, inverse
        )
    return np.bincount(selected, solution, len(row_indices))[: len(row_indices)]


def _step_towards_solution(
    current: np.ndarray, unconstrained: np.ndarray, inverse: _GramInverse
) -> np.ndarray:
    """Step towards the unconstrained solution, dropping any column whose coefficient reaches 0 and re-solving."""
    while len(infeasible := np.flatnonzero(unconstrained < 0)):
        step_sizes = current[infeasible] / (
            current[infeasible] - unconstrained[infeasible]
        )
        slot = infeasible[step_sizes.argmin()]
        current = current + step_sizes.min() * (unconstrained - current)
        column = inverse.column(slot)
        inverse.change(slot, column, -1 / column[slot])
        unconstrained = (
            unconstrained - column * unconstrained[slot] / column[slot]
        ) * inverse.in_use
    return unconstrained
