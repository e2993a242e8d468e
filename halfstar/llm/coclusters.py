"""Spectral co-clustering (Dhillon, 2001) of a bounded sample of texts by their shared terms."""

import numpy as np

N_STEPS = 30
# Adding this fraction of the mean degree to every degree prevents a few outlier rows from forming their own cluster.
REGULARISATION = 0.5


def cluster_rows(matrix: np.ndarray, n_clusters: int) -> np.ndarray:
    """Assign a cluster label to each row of a non-negative matrix so that different clusters use different columns.

    Unlike k-means on the raw rows, this finds a small cluster rather than splitting a large one.
    """
    if not matrix.size:
        return np.zeros(len(matrix), np.int64)
    row_scale, col_scale = (
        1 / np.sqrt(sums + REGULARISATION * sums.mean())
        for sums in (matrix.sum(1), matrix.sum(0))
    )
    normalised = row_scale[:, None] * matrix * col_scale
    embeddings = (
        normalised
        @ np.linalg.eigh(normalised.T @ normalised).eigenvectors[:, -n_clusters:]
    )

    centroids, residuals = [], embeddings
    for _ in range(embeddings.shape[1]):
        farthest = np.linalg.norm(residuals, axis=1).argmax()
        centroids.append(_l2_normalise(residuals[farthest]))
        residuals = residuals - np.outer(residuals @ centroids[-1], centroids[-1])
    for _ in range(N_STEPS):
        labels = (embeddings @ np.transpose(centroids)).argmax(axis=1)
        centroids = [
            _l2_normalise(embeddings[labels == label].sum(axis=0))
            for label in range(len(centroids))
        ]
    return labels


def _l2_normalise(vector: np.ndarray) -> np.ndarray:
    return vector / (np.linalg.norm(vector) or 1)
