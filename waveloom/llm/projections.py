"""Euclidean nearest neighbour search using a few stable random projections (Sun et al., "SRS", VLDB 2014).

Vectors are projected onto ``m`` Gaussian directions. The ratio of projected to original squared distance then follows a
chi-square distribution with ``m`` degrees of freedom. A kd-tree yields candidates in order of projected distance, and
each is verified against the original vectors until the chi-square test shows that a closer one is unlikely to remain.
"""

import math

import numpy as np

from waveloom.llm.kd_tree import KdTree

_MAX_VERIFY_BATCH_SIZE = 1024


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute the chi-square quantile by bisection on the CDF, which is a finite sum for even ``degrees``."""
    low, high = 0.0, 100.0 + 10 * degrees
    for _ in range(60):
        half_mid = (low + high) / 4
        tail_prob = sum(
            math.exp(i * math.log(half_mid) - half_mid - math.lgamma(i + 1))
            for i in range(degrees // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high


class Projection:
    """Project vectors of any length onto ``count`` directions, with an early termination bound at ``confidence``."""

    def __init__(self, count: int, confidence: float, seed: int) -> None:
        self._count, self._seed = count, seed
        self._stretch = chi_square_quantile(confidence, count)
        self._directions: dict[int, np.ndarray] = {}

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        dim = vectors.shape[-1]
        if dim not in self._directions:
            self._directions[dim] = np.random.default_rng(self._seed).standard_normal(
                (dim, self._count)
            )
        return vectors @ self._directions[dim]

    def reach(self, queries: np.ndarray, radius: np.ndarray | float) -> np.ndarray:
        """Return the squared projected distance beyond which no vector within ``radius`` of a query is expected."""
        # Allow for floating-point error: identical vectors may project slightly apart, but tie-breaking needs them all.
        return self._stretch * radius**2 + 1e-20 * np.vecdot(queries, queries)


class ProjectedIndex:
    """An index over one shard's vectors. ``verified`` counts the exact distances computed across its searches."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._projection = projection
        self._tree = KdTree(projection(vectors))
        self.verified = 0

    def _verify(
        self, indices: np.ndarray, query: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact distances of the candidates at ``indices`` that lie within ``radius``."""
        self.verified += len(indices)
        differences = self._vectors.take(indices, axis=0)
        differences -= query
        # The dot product is fast but its rounding is CPU-dependent, so use it only as a prefilter to preserve ties.
        candidates = np.flatnonzero(
            np.vecdot(differences, differences) <= radius**2 * (1 + 1e-9)
        )
        distances = np.sqrt(np.square(differences[candidates]).sum(axis=1))
        return (
            self._ids[indices[candidates[distances <= radius]]],
            distances[distances <= radius],
        )

    def search(
        self, query: np.ndarray, count: int, radius: float = math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of up to ``count`` nearest neighbours found within ``radius``."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        batch_size = 2 * count
        bound = self._projection.reach(query, radius)
        for indices, projected_distances in self._tree.nearest_first(
            self._projection(query)
        ):
            while len(indices):
                cutoff = np.searchsorted(
                    projected_distances[:batch_size], bound, "right"
                )
                if not cutoff:
                    return ids, distances
                batch = indices[:cutoff]
                indices = indices[cutoff:]
                projected_distances = projected_distances[cutoff:]
                batch_size = min(4 * batch_size, _MAX_VERIFY_BATCH_SIZE)
                new_ids, new_distances = self._verify(batch, query, radius)
                if len(new_ids):
                    ids = np.append(ids, new_ids)
                    distances = np.append(distances, new_distances)
                    order = np.lexsort((ids, distances))
                    top_k = order[
                        np.sort(np.unique(ids[order], return_index=True)[1])[:count]
                    ]
                    ids, distances = ids[top_k], distances[top_k]
                    if len(ids) == count:
                        radius = distances[-1]
                        bound = self._projection.reach(query, distances[-1])
        return ids, distances
