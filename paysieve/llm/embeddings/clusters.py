"""Assignment of unit vectors to overlapping clusters, using a codebook of bounded size.

A cluster is a pair of centroids, one for the even and one for the odd dimensions (Babenko and Lempitsky's inverted
multi-index), so a thousand centroids per subspace yield a million clusters.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from paysieve.llm.arrays import from_list_array

_CONVERGENCE_TOLERANCE = 0.01
_POINTS_PER_CENTROID = 8
_BLOCK_ROWS = 1024
_PROBE_BLOCKS = 4


def normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimensionality and yield each group's row indices and L2-normalized float64 vectors."""
    offsets, values = from_list_array(embeddings)
    dims = np.diff(offsets)
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = values[offsets[rows, None] + np.arange(dim)].astype(np.float64)
        # Scale by a power of two first, so the norm can't overflow or underflow and no rounding error is added.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Codebook:
    """A codebook trained on ``sample``, with at least the requested number of ``clusters`` if the sample allows."""

    def __init__(self, sample: pa.ChunkedArray, clusters: int) -> None:
        vectors = max(
            (vectors for _, vectors in normalize_vectors(sample)),
            key=len,
            default=np.ones((1, 1)),
        )
        self._length = vectors.shape[1]
        self._side = max(
            1, min(math.ceil(math.sqrt(clusters)), len(vectors) // _POINTS_PER_CENTROID)
        )
        self._centroids = [
            _k_means(subvectors, self._side) for subvectors in self._halves(vectors)
        ]

    def nearest(self, embeddings: pa.Array, overlap: int) -> np.ndarray:
        """Return the sorted ids of each vector's ``overlap`` nearest clusters, or all ids if there are fewer."""
        cluster_ids = np.empty((len(embeddings), min(overlap, self._side**2)), np.int64)
        for rows, vectors in normalize_vectors(embeddings):
            for start in range(0, len(rows), _BLOCK_ROWS):
                block = slice(start, start + _BLOCK_ROWS)
                cluster_ids[rows[block]] = self._nearest_in_block(
                    vectors[block], overlap
                )
        return cluster_ids

    def meeting_share(
        self, sample: pa.ChunkedArray, similarity: float, overlap: int
    ) -> float:
        """Estimate the probability that two vectors with the given cosine ``similarity`` share a cluster.

        Each pair consists of a vector from ``sample`` and a synthetic neighbor in a random direction.
        """
        rng, collisions = np.random.default_rng(0), []
        for rows, vectors in normalize_vectors(sample):
            for _ in range(_PROBE_BLOCKS):
                probes = rng.choice(
                    vectors, math.ceil(_BLOCK_ROWS * len(rows) / len(sample))
                )
                orthogonal = rng.normal(size=probes.shape)
                orthogonal -= probes * np.sum(
                    orthogonal * probes, axis=1, keepdims=True
                )
                orthogonal /= np.maximum(
                    np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
                )
                neighbors = (
                    similarity * probes
                    + math.sqrt(max(0, 1 - similarity**2)) * orthogonal
                )
                probe_clusters, neighbor_clusters = (
                    self._nearest_in_block(block, overlap)
                    for block in (probes, neighbors)
                )
                collisions.append(
                    (probe_clusters[:, :, None] == neighbor_clusters[:, None]).any(
                        axis=(1, 2)
                    )
                )
        return float(np.concatenate(collisions).mean()) if collisions else 1.0

    def _nearest_in_block(self, vectors: np.ndarray, overlap: int) -> np.ndarray:
        """Find the nearest clusters. Only pairs of each subspace's top centroids can rank highest overall."""
        scores = [
            subvectors @ centroids.T
            for subvectors, centroids in zip(self._halves(vectors), self._centroids)
        ]
        top_even, top_odd = (_top_k_indices(score, overlap) for score in scores)
        pair_scores = (
            np.take_along_axis(scores[0], top_even, 1)[:, :, None]
            + np.take_along_axis(scores[1], top_odd, 1)[:, None]
        )
        cluster_ids = (top_even[:, :, None] * self._side + top_odd[:, None]).reshape(
            len(vectors), -1
        )
        return np.sort(
            np.take_along_axis(
                cluster_ids,
                _top_k_indices(pair_scores.reshape(len(vectors), -1), overlap),
                1,
            ),
            axis=1,
        )

    def _halves(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Truncate or zero-pad vectors to the codebook's dimensionality and split them into even and odd dimensions."""
        resized = np.pad(
            vectors, [(0, 0), (0, max(0, self._length - vectors.shape[1]))]
        )[:, : self._length]
        return [
            np.ascontiguousarray(resized[:, start::2], np.float32) for start in (0, 1)
        ]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    """Run spherical k-means until the fraction of points that would change cluster is within tolerance."""
    centroids = points[:k].astype(np.float64)
    assignments = np.zeros(len(points), np.int64)
    while True:
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        scores = points @ centroids.T
        gains = scores.max(axis=1) - scores[np.arange(len(points)), assignments]
        if np.mean(gains > 1e-6) <= _CONVERGENCE_TOLERANCE:
            return centroids.astype(np.float32)
        assignments = scores.argmax(axis=1)
        centroids[assignments] = 0
        np.add.at(centroids, assignments, points)
