"""A two-tier kd-tree: the top levels partition points across tasks, and a local tree indexes each task's points."""

import heapq
from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 256


class RegionPartitioner:
    """Partition the whole space into regions using ``depth`` kd-tree levels, split at the medians of a sample.

    Nodes are numbered from 1. Node ``n`` has children ``2n`` (at or below the split value) and ``2n + 1`` (above it).
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._axes = np.zeros(1 << depth, np.intp)
        self._cuts = np.zeros(1 << depth)
        stack = [(1, sample)]
        while stack:
            node, points = stack.pop()
            if node < len(self._cuts) and len(points):
                low, median, high = np.quantile(points, [0.1, 0.5, 0.9], axis=0)
                axis = (high - low).argmax()
                self._axes[node], self._cuts[node] = axis, median[axis]
                is_above = points[:, axis] > median[axis]
                stack += [
                    (2 * node, points[~is_above]),
                    (2 * node + 1, points[is_above]),
                ]

    def of(self, points: np.ndarray) -> np.ndarray:
        """Return the region id of each point."""
        nodes = np.ones(len(points), np.int32)
        for _ in range(self._depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] > self._cuts[nodes]
            )
        return nodes

    def within(
        self, points: np.ndarray, max_sq_distances: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region within the squared distance bound of any point, with the indices of those points."""
        stack = [(1, np.arange(len(points)), np.zeros_like(points))]
        while stack:
            node, indices, axis_distances = stack.pop()
            if node >= len(self._cuts):
                yield node, indices
                continue
            axis = self._axes[node]
            split_offsets = points[indices, axis] - self._cuts[node]
            for child, signed_distances in (
                (2 * node, split_offsets),
                (2 * node + 1, -split_offsets),
            ):
                child_axis_distances = axis_distances.copy()
                child_axis_distances[:, axis] = np.maximum(
                    axis_distances[:, axis], signed_distances
                )
                in_range = (
                    np.square(child_axis_distances).sum(axis=1)
                    <= max_sq_distances[indices]
                )
                if in_range.any():
                    stack.append(
                        (child, indices[in_range], child_axis_distances[in_range])
                    )


class KdTree:
    """A kd-tree whose nodes are ranges of reordered points with bounding boxes, median-split on the widest axis."""

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE) -> None:
        self._order = np.arange(len(points))
        self._children: dict[tuple[int, int], tuple[int, np.ndarray, np.ndarray]] = {}
        stack = [(0, len(points))]
        while stack:
            start, end = stack.pop()
            if end - start <= leaf_size:
                continue
            indices = self._order[start:end]
            middle = (start + end) // 2
            axis = np.ptp(points[indices], axis=0).argmax()
            indices[:] = indices[np.argpartition(points[indices, axis], middle - start)]
            halves = np.split(points[indices], [middle - start])
            lows, highs = (
                [reduce_fn(half, axis=0) for half in halves]
                for reduce_fn in (np.min, np.max)
            )
            self._children[start, end] = middle, np.array(lows), np.array(highs)
            stack += [(start, middle), (middle, end)]
        self._points = points[self._order]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points as batches of (indices, squared distances), in ascending order of distance.

        Nodes are expanded best-first by bounding box distance, doubling the number of leaves per batch. A point is
        yielded once no unexpanded node can contain a closer one, so stopping early avoids expanding distant nodes.
        """
        heap = [(0.0, 0, len(self._order))]
        leaves_per_batch = 1
        index_chunks, distance_chunks = [], []
        while heap:
            while heap and len(index_chunks) <= leaves_per_batch:
                _, start, end = heapq.heappop(heap)
                if (start, end) in self._children:
                    middle, lows, highs = self._children[start, end]
                    left_distance, right_distance = (
                        np.square(query - query.clip(lows, highs)).sum(axis=1).tolist()
                    )
                    heapq.heappush(heap, (left_distance, start, middle))
                    heapq.heappush(heap, (right_distance, middle, end))
                else:
                    offsets = self._points[start:end] - query
                    index_chunks.append(self._order[start:end])
                    distance_chunks.append(np.einsum("ij,ij->i", offsets, offsets))
            indices = np.concatenate(index_chunks)
            distances = np.concatenate(distance_chunks)
            ready = distances <= (heap[0][0] if heap else np.inf)
            order = np.argsort(distances[ready])
            yield indices[ready][order], distances[ready][order]
            index_chunks = [indices[~ready]]
            distance_chunks = [distances[~ready]]
            leaves_per_batch = 2 * leaves_per_batch
