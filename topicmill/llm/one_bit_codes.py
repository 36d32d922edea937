"""Randomly rotated one-bit quantization, with an error bound on every estimate (Gao and Long, 2024).

Each vector is encoded as its residual from the centroid of its cell. The residual is randomly
rotated, and only the sign of each coordinate is stored, along with two scalars: the residual's norm
and its cosine similarity to the sign vector. For any data distribution, the rotation makes the estimated
inner product with a query unbiased, with an error as small as that of a random direction.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Lower-dimensional vectors are rotated into this many dimensions, since the error scales with 1 / sqrt(n_bits).
MIN_CODE_BITS = 256
KMEANS_ITERATIONS = 8
# Maximum number of pairwise distances held in memory at once.
MAX_PAIRS_PER_CHUNK = 2**20


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the pairwise squared distance matrix. Using inner products is fast but loses some precision."""
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + np.square(others).sum(axis=1)
    )


def split_into_chunks(rows: np.ndarray, pairs_per_row: int) -> list[np.ndarray]:
    """Split the rows into chunks that each produce at most about :data:`MAX_PAIRS_PER_CHUNK` pairs."""
    return np.array_split(
        rows,
        max(
            1,
            min(len(rows), math.ceil(len(rows) * pairs_per_row / MAX_PAIRS_PER_CHUNK)),
        ),
    )


def nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector."""
    return np.concatenate(
        [
            squared_distances(chunk, centroids).argmin(axis=1)
            for chunk in split_into_chunks(vectors, len(centroids))
        ]
    )


@dataclass(frozen=True)
class Quantizer:
    """Holds the cell centroids (``centres``), the number of cells probed per query, and a ``rotation`` with orthonormal rows."""

    centres: np.ndarray
    n_probes: int
    rotation: np.ndarray

    def _directions(
        self, vectors: np.ndarray, cells: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        residuals = vectors - self.centres[cells]
        norms = np.linalg.norm(residuals, axis=1)
        return (residuals / np.where(norms > 0, norms, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, norms

    def encode(
        self, vectors: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits, residual norm, and cosine between the rotated residual and its signs."""
        directions, norms = self._directions(vectors, cells)
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        return (
            np.packbits(directions > 0, axis=1),
            norms,
            np.where(norms > 0, np.minimum(alignments, 1), 1),
        )

    def estimate(
        self,
        queries: np.ndarray,
        cell: int,
        codes: np.ndarray,
        norms: np.ndarray,
        alignments: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the squared distance from each query to each encoded vector in a cell, with its standard error."""
        directions, query_norms = self._directions(queries, cell)
        n_bits = directions.shape[1]
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        scale = np.outer(2 * query_norms, norms / alignments)
        estimates = np.add.outer(query_norms**2, norms**2) - scale * (
            directions @ signs.T / math.sqrt(n_bits)
        )
        return estimates, scale * np.sqrt((1 - alignments**2) / (n_bits - 1))


def _order_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Order the centroids by recursively bisecting them along their first principal component.

    Cells that are probed together then tend to have nearby indices, so they are stored in the same files.
    """
    if len(centroids) <= 2:
        return centroids
    centred = np.nan_to_num(centroids - centroids.mean(axis=0))
    projections = np.linalg.svd(centred, full_matrices=False).U[:, 0]
    return np.concatenate(
        [
            _order_by_locality(half)
            for half in np.array_split(centroids[np.argsort(projections)], 2)
        ]
    )


def fit_quantizer(sample: np.ndarray, n_cells: int) -> Quantizer:
    """Fit the centroids with k-means on the sample's distinct vectors. The returned quantizer probes every cell."""
    rng = np.random.default_rng(0)
    training_vectors = rng.permutation(np.unique(sample, axis=0))
    centroids = training_vectors[:n_cells].copy()
    for _ in range(KMEANS_ITERATIONS):
        cells = nearest_cells(training_vectors, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, cells, training_vectors)
        sizes = np.bincount(cells, minlength=len(centroids))
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    centroids = _order_by_locality(centroids)

    n_bits = max(MIN_CODE_BITS, 8 * math.ceil(sample.shape[1] / 8))
    basis, upper_triangular = np.linalg.qr(
        rng.standard_normal((n_bits, sample.shape[1]))
    )
    rotation = (basis * np.sign(np.diag(upper_triangular))).T.astype(np.float32)
    return Quantizer(centroids, len(centroids), rotation)


def estimate_probe_count(
    centroids: np.ndarray,
    queries: np.ndarray,
    target_cells: np.ndarray,
    coverage: float,
) -> int:
    """Return the number of nearest cells to probe so that a fraction ``coverage`` of queries reach their target cell."""
    ranks = []
    for chunk in split_into_chunks(np.arange(len(queries)), len(centroids)):
        distances = squared_distances(queries[chunk], centroids)
        ranks.append(
            (
                distances
                <= np.take_along_axis(distances, target_cells[chunk, None], axis=1)
            ).sum(axis=1)
        )
    return max(1, int(np.quantile(np.concatenate(ranks), coverage, method="higher")))
