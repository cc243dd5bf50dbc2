"""Inverted multi-index (Babenko and Lempitsky, 2012) for inner-product search."""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with the first `num_clusters` of the pre-shuffled `points`."""
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


@dataclass(frozen=True)
class SearchDepth:
    """The number of `cells` probed per query and the fraction (`share`) of entries they contain."""

    cells: int
    share: float


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each half of a vector. A cell is a pair of one left and one right centroid."""

    left: np.ndarray
    right: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, num_centroids: int) -> "Codebooks":
        return Codebooks(
            *(
                _kmeans(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cells(self) -> int:
        return len(self.left) * len(self.right)

    def cell_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest(left, self.left) * len(self.right) + _nearest(right, self.right)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of total distance from `query`.

        With each half's centroids sorted, a cell becomes a candidate only after its predecessor in
        the same row has been popped, so the heap holds at most one cell per row.
        """
        distances = self._distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        width = len(columns)
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * width + columns[column]
            if column + 1 < width:
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))

    def depth_for(
        self,
        queries: np.ndarray,
        target_cells: Sequence[np.ndarray],
        recall: float,
        sizes: np.ndarray,
    ) -> SearchDepth:
        """Return the search depth at which `queries` reach the given `recall` of `target_cells`."""
        if not any(map(len, target_cells)):
            return SearchDepth(self.cells, 1.0)
        ranks = [
            np.searchsorted(np.sort(distances), distances[cells], "right")
            for distances, cells in zip(
                map(self._summed, queries), target_cells, strict=True
            )
        ]
        depth = int(np.quantile(np.concatenate(ranks), recall, method="higher"))
        probed = (
            np.argpartition(self._summed(query), depth - 1)[:depth] for query in queries
        )
        return SearchDepth(
            depth,
            float(np.mean([sizes[cells].sum() for cells in probed]) / sizes.sum()),
        )

    def _summed(self, query: np.ndarray) -> np.ndarray:
        return np.add.outer(*self._distances(query)).ravel()

    def _distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return negated inner products, which are additive across halves like squared distances."""
        left, right = np.array_split(query, 2)
        return -(self.left @ left), -(self.right @ right)
