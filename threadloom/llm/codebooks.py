"""Codebook training and cell traversal for an inverted multi-index."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_ROWS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the ``first`` and ``second`` halves of a vector. Each centroid pair defines a numbered cell."""

    first: np.ndarray
    second: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of a full vector."""
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector, determined by the nearest centroid to each of its halves."""
        head, tail = np.hsplit(vectors, [self.first.shape[1]])
        return (
            _find_nearest_centroids(head, self.first) * len(self.second)
            + _find_nearest_centroids(tail, self.second)
        ).astype(np.int32)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell ids, ordered by the summed distance from the query's halves to the cell's centroids.

        Distance is the negated inner product. With both codebooks sorted by distance, a pair is never nearer
        than its predecessor along either axis. The heap therefore holds only the frontier of the pairs yielded
        so far, and cells that the caller does not consume cost nothing.
        """
        head, tail = np.split(query, [self.first.shape[1]])
        rows, row_distances = _rank_centroids_by_distance(self.first, head)
        columns, column_distances = _rank_centroids_by_distance(self.second, tail)
        n_columns = len(columns)
        frontier = [(row_distances[0] + column_distances[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * n_columns + columns[column]
            if column + 1 < n_columns:
                heapq.heappush(
                    frontier,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


def fit_codebooks(sample: np.ndarray, max_centroids: int) -> Codebooks:
    """Fit up to ``max_centroids`` centroids to each vector half. The rows of ``sample`` must be in random order."""
    return Codebooks(
        *(
            _fit_kmeans(half, max_centroids)
            for half in np.hsplit(sample, [(sample.shape[1] + 1) // 2])
        )
    )


def _fit_kmeans(points: np.ndarray, max_centroids: int) -> np.ndarray:
    # Initialise from distinct points so that a heavily duplicated vector does not seed multiple centroids.
    distinct_indices = list(
        {point.tobytes(): i for i, point in enumerate(points)}.values()
    )
    centroids = points[distinct_indices[:max_centroids]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(points[order], starts) / counts[:, None]
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    blocks = np.split(points, range(_ROWS_PER_BLOCK, len(points), _ROWS_PER_BLOCK))
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _rank_centroids_by_distance(
    centroids: np.ndarray, subvector: np.ndarray
) -> tuple[list[int], list[float]]:
    distances = -(centroids @ subvector)
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()
