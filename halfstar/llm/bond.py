"""Branch-and-bound search over column-oriented vectors (BOND; de Vries, Mamoulis, Nes and Kersten, 2002)."""

import numpy as np

DIMENSIONS_PER_STEP = 8


class ColumnarVectors:
    """Integer vectors stored as a matrix with one row per dimension, along with each dimension's min and max."""

    def __init__(self, cells: np.ndarray):
        self._cells = cells
        self._ranges = np.stack([cells.min(axis=1), cells.max(axis=1)]).astype(np.int64)

    def scan(
        self,
        query: np.ndarray,
        is_candidate: np.ndarray,
        score_ranges: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate rows and exact inner products: a superset of each score range's top ``k``, including ties.

        Dimensions are read in descending order of query magnitude. The min and max contributions of unread dimensions
        bound every score, and a candidate is pruned once it cannot reach the top ``k`` of any ``(low, high)`` range.
        """
        query = query[: len(self._cells)]
        order = np.argsort(-np.abs(query), kind="stable")[: np.count_nonzero(query)]
        contributions = np.sort(query[order] * self._ranges[:, order], axis=0)
        remaining_bounds = contributions.sum(axis=1)
        rows = np.flatnonzero(is_candidate)
        partial_scores = np.zeros(len(rows), np.int64)
        for start in range(0, len(order), DIMENSIONS_PER_STEP):
            if not len(rows):
                break
            step = slice(start, start + DIMENSIONS_PER_STEP)
            partial_scores += np.einsum(
                "d,dr->r", query[order[step]], self._read(order[step], rows)
            )
            remaining_bounds -= contributions[:, step].sum(axis=1)
            keep_mask = _top_k_candidate_mask(
                partial_scores, *remaining_bounds.tolist(), score_ranges, k
            )
            if not keep_mask.all():
                rows = rows[keep_mask]
                partial_scores = partial_scores[keep_mask]
        return rows, partial_scores

    def _read(self, dimensions: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._cells[dimensions].take(rows, axis=1).astype(np.int64)


def _top_k_candidate_mask(
    scores: np.ndarray,
    min_remaining: int,
    max_remaining: int,
    score_ranges: np.ndarray,
    k: int,
) -> np.ndarray:
    """Given partial scores, return a mask of the candidates that can still reach the top ``k`` of any score range."""
    keep_mask = np.zeros(len(scores), bool)
    for low, high in score_ranges.tolist():
        if max_remaining - min_remaining <= high - low:
            # These scores stay in range whatever the unread dimensions add, so the k-th largest raises the lower bound.
            guaranteed_scores = scores[
                (scores >= low - min_remaining) & (scores <= high - max_remaining)
            ]
            if len(guaranteed_scores) >= k:
                low = np.partition(guaranteed_scores, -k)[-k] + min_remaining
        keep_mask |= (scores >= low - max_remaining) & (scores <= high - min_remaining)
    return keep_mask
