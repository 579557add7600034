"""Nearest neighbor search within one block of vectors, with early pruning on partial distances.

After a random rotation, the fraction of a squared distance in the first d of D coordinates follows a
Beta(d/2, (D - d)/2) distribution. A candidate is pruned without reading its remaining dimensions once its partial
distance puts it outside the query radius at the chosen significance level. See Gao and Long, "High-dimensional
approximate nearest neighbor search: with reliable and efficient distance comparison operations" (2023).
"""

from dataclasses import dataclass

import numpy as np

BLOCK_DIMENSIONS = 16
# Distances are scanned in single precision. This tolerance preserves ties and near ties for the exact ranking.
DISTANCE_TOLERANCE = 1e-4
VALUES_PER_STEP = 1 << 18


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors, even if their squared values would overflow or underflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _steps(n_pairs: int, dimensions: int) -> list[slice]:
    batch_size = VALUES_PER_STEP // dimensions + 1
    return [slice(start, start + batch_size) for start in range(0, n_pairs, batch_size)]


def cosine_similarities(
    queries: np.ndarray, rows: np.ndarray, candidates: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each pair of unit vectors.

    Unlike a matrix product, this rounds identical pairs the same way regardless of their position.
    """
    products = np.empty(len(rows))
    for batch in _steps(len(rows), queries.shape[1]):
        products[batch] = (queries[rows[batch]] * candidates[columns[batch]]).sum(
            axis=1
        )
    return products.clip(-1, 1)


def distance_ratio_threshold(
    scanned_dims: int, total_dims: int, significance: float
) -> float:
    """Return the partial-to-total squared distance ratio that is exceeded with probability `significance`.

    The partial distance covers `scanned_dims` of the `total_dims` rotated coordinates.
    """
    if scanned_dims >= total_dims or significance <= 0:
        return 1.0
    # The ratio is the squared cosine of an angle whose density is smooth enough to integrate on a grid.
    angles = (np.arange(20_000) + 0.5) * np.pi / 40_000
    log_density = (scanned_dims - 1) * np.log(np.cos(angles)) + (
        total_dims - scanned_dims - 1
    ) * np.log(np.sin(angles))
    tail = np.cumsum(np.exp(log_density - log_density.max()))
    return float(np.cos(angles[np.searchsorted(tail, significance * tail[-1])]) ** 2)


@dataclass(frozen=True)
class Rotation:
    """A random orthogonal matrix, padded with zero columns to a multiple of `BLOCK_DIMENSIONS`."""

    matrix: np.ndarray

    @classmethod
    def random(cls, dimensions: int, rng: np.random.Generator) -> "Rotation":
        orthogonal, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
        return cls(np.pad(orthogonal, [(0, 0), (0, -dimensions % BLOCK_DIMENSIONS)]))

    def column_blocks(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the rotated vectors with shape (n_blocks, n_vectors, BLOCK_DIMENSIONS)."""
        rotated = (unit_vectors @ self.matrix).reshape(
            len(unit_vectors), -1, BLOCK_DIMENSIONS
        )
        return np.ascontiguousarray(rotated.swapaxes(0, 1), np.float32)

    def share_limits(self, significance: float) -> list[float]:
        """Return the `distance_ratio_threshold` after each block."""
        total_dims, padded_dims = self.matrix.shape
        block_ends = range(BLOCK_DIMENSIONS, padded_dims + 1, BLOCK_DIMENSIONS)
        return [
            distance_ratio_threshold(scanned_dims, total_dims, significance)
            for scanned_dims in block_ends
        ]


def scan_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    radii: np.ndarray,
    k: int,
    share_limits: list[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return query and candidate indices for each query's `k` nearest unpruned candidates, including ties.

    Both inputs use the `Rotation.column_blocks` layout. `radii` holds each query's maximum squared distance.
    """
    squared_norms = [(vectors[0] ** 2).sum(axis=1) for vectors in (queries, candidates)]
    partial_distances = (
        squared_norms[0][:, None] + squared_norms[1] - 2 * queries[0] @ candidates[0].T
    )
    if partial_distances.shape[1] > k:
        top_k = np.argpartition(partial_distances, k - 1, axis=1)[:, :k]
        radii = np.minimum(
            radii,
            ((candidates[:, top_k] - queries[:, :, None]) ** 2)
            .sum(axis=(0, 3))
            .max(axis=1),
        )

    rows, columns = np.nonzero(
        partial_distances <= (radii * share_limits[0] + DISTANCE_TOLERANCE)[:, None]
    )
    distances = partial_distances[rows, columns]
    for block in range(1, len(queries)):
        for batch in _steps(len(rows), BLOCK_DIMENSIONS):
            diffs = queries[block].take(rows[batch], axis=0) - candidates[block].take(
                columns[batch], axis=0
            )
            distances[batch] += np.einsum("ij,ij->i", diffs, diffs)
        unpruned = np.flatnonzero(
            distances <= (radii * share_limits[block] + DISTANCE_TOLERANCE)[rows]
        )
        rows = rows[unpruned]
        columns = columns[unpruned]
        distances = distances[unpruned]

    sorted_distances = distances[np.lexsort((distances, rows))]
    kth = (
        np.minimum(
            np.searchsorted(rows, rows) + k, np.searchsorted(rows, rows, side="right")
        )
        - 1
    )
    in_top_k = distances <= sorted_distances[kth] + DISTANCE_TOLERANCE
    return rows[in_top_k], columns[in_top_k]
