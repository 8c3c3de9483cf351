"""The inverted multi-index (Babenko and Lempitsky, CVPR 2012) for unit vectors.

Each half of a vector has its own k-means codebook, and a cell is a pair of centroids. A vector
is assigned to its nearest cell and probes other cells in order of increasing distance.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

_TINY = np.finfo(float).tiny
_ROW_BATCH_SIZE = 512
_MIN_TRIALS = 4000
_ROWS_PER_CENTROID = 4
_HELD_OUT_SHARE = 0.25
_KMEANS_TOLERANCE = 1e-3


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision. All-zero rows are unchanged."""
    vectors = vectors.astype(np.float64)
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), _TINY)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), _TINY)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_ROW_BATCH_SIZE, len(rows), _ROW_BATCH_SIZE))


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = [
        _squared_distances(batch, centroids).argmin(axis=1)
        for batch in _split_batches(points)
    ]
    return np.concatenate(nearest)


def _fit_codebook(
    points: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means until the relative decrease in error is within the tolerance."""
    centroids = rng.permutation(points)[:size]
    error = np.inf
    while True:
        nearest = _find_nearest_centroids(points, centroids)
        previous_error = error
        error = ((points - centroids[nearest]) ** 2).sum()
        if error >= previous_error * (1 - _KMEANS_TOLERANCE):
            return centroids
        sums = np.zeros_like(centroids)
        counts = np.bincount(nearest, minlength=len(centroids))
        np.add.at(sums, nearest, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]


def _find_exact_neighbors(
    sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find each vector's lowest-indexed neighbor and its farthest neighbor by brute force.

    Neighbors have a similarity of at least ``cosine`` and include the vector itself.
    """
    first, farthest = [], []
    for batch in _split_batches(sample):
        cosines = batch @ sample.T
        first.append((cosines >= cosine).argmax(axis=1))
        farthest.append(np.where(cosines >= cosine, cosines, np.inf).argmin(axis=1))
    return np.concatenate(first), np.concatenate(farthest)


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector so its similarity to the original equals ``cosine``."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a search radius, ``reach``.

    A cell is probed if its squared distance exceeds the nearest cell's by at most ``reach``.
    """

    codebooks: tuple[np.ndarray, ...]
    reach: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        codebook_size: int,
        cosine: float,
        recall: float,
        seed: int,
    ) -> MultiIndex:
        """Train the codebooks and calibrate the radius to achieve ``recall`` on the hardest pairs.

        These pairs are each sampled vector with its farthest neighbor in the sample, plus synthetic
        pairs at exactly the ``cosine`` threshold. Near-duplicates are removed before training so
        they can't dominate the grid, and the codebooks are smaller than ``codebook_size`` if too
        few training vectors remain.

        Training vectors lie unusually close to their centroids and need a smaller radius than
        unseen ones, so some vectors are held out, with their near-duplicates, for calibration.
        """
        rng = np.random.default_rng(seed)
        sample = l2_normalize(sample)
        first, farthest = _find_exact_neighbors(sample, cosine)
        representatives = rng.permutation(np.unique(first))
        held_out, training = np.split(
            representatives, [int(len(representatives) * _HELD_OUT_SHARE)]
        )
        size = min(codebook_size, max(len(training) // _ROWS_PER_CENTROID, 1))
        halves = np.array_split(sample[training], 2, axis=1)
        index = cls(tuple(_fit_codebook(half, size, rng) for half in halves), 0.0)
        if size == 1:
            return index

        trials = np.tile(sample[held_out], (-(-_MIN_TRIALS // len(held_out)), 1))
        required_radii = [
            index._reach_needed(trials, _rotate_randomly(trials, cosine, rng))
        ]
        has_neighbor = farthest != np.arange(len(sample))
        for mask in (has_neighbor, has_neighbor & np.isin(first, held_out)):
            if mask.any():
                required_radii.append(
                    index._reach_needed(sample[mask], sample[farthest[mask]])
                )
        return replace(
            index,
            reach=max(np.quantile(radii, recall) for radii in required_radii) + 1e-9,
        )

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    @property
    def width(self) -> int:
        """The number of cells per grid row. Cells are numbered in row-major order."""
        return len(self.codebooks[1])

    def cells(self, vectors: np.ndarray) -> list[list[int]]:
        """List the cells within each vector's search radius, nearest first."""
        probed_cells = []
        for batch in _split_batches(l2_normalize(vectors)):
            halves = zip(np.array_split(batch, 2, axis=1), self.codebooks)
            rows, columns = (self._centroids_in_reach(*half) for half in halves)
            probed_cells += map(self._traverse, rows, columns)
        return probed_cells

    def _centroids_in_reach(
        self, half: np.ndarray, codebook: np.ndarray
    ) -> list[list[tuple]]:
        """List the centroids within each vector's search radius, nearest first.

        Each entry is ``(squared distance minus the nearest centroid's, centroid index)``.
        """
        excess = _squared_distances(half, codebook)
        excess -= excess.min(axis=1, keepdims=True)
        in_radius = (np.flatnonzero(row <= self.reach) for row in excess)
        return [
            sorted(zip(row[ids].tolist(), ids.tolist()))
            for row, ids in zip(excess, in_radius)
        ]

    def _traverse(self, rows: list[tuple], columns: list[tuple]) -> list[int]:
        """Merge two sorted lists of centroids into cells using the multi-sequence algorithm."""
        cells, frontier = [], [(0.0, 0, 0)]
        while frontier and frontier[0][0] <= self.reach:
            _, i, j = heapq.heappop(frontier)
            cells.append(rows[i][1] * self.width + columns[j][1])
            if j + 1 < len(columns):
                heapq.heappush(frontier, (rows[i][0] + columns[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(frontier, (rows[i + 1][0], i + 1, 0))
        return cells

    def _reach_needed(self, vectors: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Return the minimum search radius at which each vector probes its neighbor's cell."""
        radii = np.zeros(len(vectors))
        halves = (np.array_split(side, 2, axis=1) for side in (vectors, neighbors))
        for query, neighbor, codebook in zip(*halves, self.codebooks):
            radii += (
                (query - codebook[_find_nearest_centroids(neighbor, codebook)]) ** 2
            ).sum(axis=1)
            radii -= (
                (query - codebook[_find_nearest_centroids(query, codebook)]) ** 2
            ).sum(axis=1)
        return radii
