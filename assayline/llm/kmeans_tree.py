"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 10


@dataclass(frozen=True)
class _Branch:
    centres: np.ndarray
    reach: np.ndarray
    """Expected margin by which each child's best leaf outscores the child's centroid, for a unit-norm query."""
    children: list["_Branch | int"]
    """Child branches or leaf IDs."""


class KMeansTree:
    """Recursively splits a sample into up to ``branching`` clusters until each has about ``leaf_points`` points.

    Leaf IDs are assigned depth first, so leaves with adjacent IDs are close in vector space.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_points: float, seed: int = 0
    ):
        self.dimensions, self.leaves = sample.shape[1], 0
        rng = np.random.default_rng(seed)

        def build_subtree(points: np.ndarray) -> _Branch | int:
            num_clusters = min(branching, math.ceil(len(points) / leaf_points))
            centroids = _k_means(points, num_clusters, rng) if num_clusters > 1 else []
            if len(centroids) < 2:
                self.leaves += 1
                return self.leaves - 1
            labels = _nearest_centres(points, centroids)
            children = [
                build_subtree(points[labels == label])
                for label in range(len(centroids))
            ]
            return _Branch(
                centroids,
                np.array(
                    [_expected_max_offset(*pair) for pair in zip(children, centroids)]
                ),
                children,
            )

        self.root = build_subtree(sample)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector, following the nearest centroid at every level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(self.root, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_ids[rows] = node
            elif len(rows):
                labels = _nearest_centres(vectors[rows], node.centres)
                stack += [
                    (child, rows[labels == label])
                    for label, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaf IDs in best-bin-first order."""
        return (leaf_id for leaf_id, _ in self.promises(query))

    def promises(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield leaf IDs in best-bin-first order, each with the lowest estimated score of any node visited so far.

        Unexplored branches are held in a single priority queue.
        """
        norm = np.linalg.norm(query)
        heap = [(-math.inf, 0, self.root)]
        push_count = 0
        min_score = math.inf
        while heap:
            priority, _, node = heapq.heappop(heap)
            min_score = min(min_score, -priority)
            if isinstance(node, int):
                yield node, min_score
                continue
            for score, child in zip(
                (node.centres @ query + norm * node.reach).tolist(), node.children
            ):
                push_count += 1
                heapq.heappush(heap, (-score, push_count, child))

    def bins_above(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Compute the :meth:`promises` scores for a batch of queries, pruning those below ``thresholds``.

        Yields each leaf ID with the indices of the queries that visit it and their scores.
        """
        norms = np.linalg.norm(queries, axis=1)
        stack = [(self.root, np.arange(len(queries)), np.full(len(queries), math.inf))]
        while stack:
            node, rows, min_scores = stack.pop()
            if isinstance(node, int):
                yield node, rows, min_scores
                continue
            scores = np.minimum(
                node.centres @ queries[rows].T + np.outer(node.reach, norms[rows]),
                min_scores,
            )
            candidates = zip(node.children, scores, scores >= thresholds[rows])
            stack += [
                (child, rows[mask], child_scores[mask])
                for child, child_scores, mask in candidates
                if mask.any()
            ]

    def reach_from(self, centroid: np.ndarray) -> float:
        return _expected_max_offset(self.root, centroid)

    def extend_reach(self, reach_by_leaf: dict[int, float]) -> None:
        """Update each branch's ``reach`` in place so score estimates account for subtrees attached to these leaves."""

        def update_reach(node: _Branch | int, centroid: np.ndarray) -> float:
            if isinstance(node, int):
                return reach_by_leaf.get(node, 0.0)
            node.reach[:] = [
                update_reach(*pair) for pair in zip(node.children, node.centres)
            ]
            return _expected_max_offset(node, centroid)

        update_reach(self.root, np.zeros(self.dimensions))


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``num_clusters`` centroids, dropping empty clusters."""
    unique_points = np.unique(points, axis=0)
    centroids = unique_points[rng.permutation(len(unique_points))[:num_clusters]]
    for _ in range(_ITERATIONS):
        labels = _nearest_centres(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids[np.unique(_nearest_centres(points, centroids))]


def _nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _expected_max_offset(node: _Branch | int, centroid: np.ndarray) -> float:
    """Estimate the maximum child offset along a random direction, plus the children's mean ``reach``."""
    if isinstance(node, int):
        return 0.0
    return (
        math.sqrt(
            2 * math.log(len(node.children)) * ((node.centres - centroid) ** 2).mean()
        )
        + node.reach.mean()
    )
