"""An M-tree over integer vectors for best-first maximum inner product search.

The inner product is not a metric, so an extra coordinate maps all vectors onto a sphere. On that
sphere, a higher inner product with a query is equivalent to a smaller Euclidean distance to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from playtally.llm.tables import LONG_MAX, LONG_MIN

# Floating-point tolerance for distances, relative to the sphere's radius. Distances are only used
# for pruning; scores are exact.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """A node of the tree. Page 0 is the root.

    Attributes:
        sphere: The radius of the tree's sphere.
        targets: Each entry's row id in a leaf, or its child page index otherwise.
        vectors: Each entry's row vector in a leaf, or its child page's routing vector otherwise.
        radii: Each entry's covering radius: the maximum distance to any row in its subtree.
        parent_distances: The distance from each entry to this page's routing vector.
    """

    is_leaf: bool
    sphere: float
    targets: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[Page]:
    """Bulk-load a tree level by level, assigning rows to the nearest farthest-first pivot."""
    squared_norms = (vectors.astype(float) ** 2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    sphere_radius = float(np.sqrt(squared_norms.max()))

    def distances_to(rows: np.ndarray, center: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - center, axis=1)

    pages = []
    queue = [(np.arange(len(ids)), np.zeros(points.shape[1]))]
    for rows, center in queue:
        if is_leaf := len(rows) <= page_size:
            entries, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            groups = [rows[group] for group in _cluster_points(points[rows], page_size)]
            entries = np.array(
                [g[distances_to(g, points[g].mean(axis=0)).argmin()] for g in groups]
            )
            targets = len(queue) + np.arange(len(groups))
            radii = np.array(
                [distances_to(g, points[e]).max() for g, e in zip(groups, entries)]
            )
            queue.extend(zip(groups, points[entries]))
        parent_dists = distances_to(entries, center)
        pages.append(
            Page(is_leaf, sphere_radius, targets, vectors[entries], radii, parent_dists)
        )
    return pages


def _cluster_points(points: np.ndarray, page_size: int) -> list[np.ndarray]:
    """Cluster points by nearest pivot, falling back to an even split if one cluster dominates."""
    num_clusters = min(page_size, 3 * len(points) // (2 * page_size) + 1)
    # All points have the same norm, so the nearest pivot is the one with the highest inner product.
    similarity = points @ points[0]
    assignments = np.zeros(len(points), int)
    for cluster in range(1, num_clusters):
        products = points @ points[similarity.argmin()]
        assignments[products > similarity] = cluster
        similarity = np.maximum(similarity, products)
    order = np.lexsort([similarity, assignments])
    sizes = np.bincount(assignments)
    if sizes.max() > 0.9 * len(points):
        return np.array_split(order, num_clusters)
    return np.split(order, np.cumsum(sizes[sizes > 0])[:-1])


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the int64 range."""
    left = queries.astype(float)
    right = vectors.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ vectors.astype(object).T
    return np.clip(exact, LONG_MIN, LONG_MAX).astype(np.int64)


class BestFirstSearch:
    """A best-first top-k search that shares page reads across a batch of queries.

    Attributes:
        found: A mask of which of each query's ``k`` result slots are filled.
        scores: The results' inner products in descending order, with ties broken by smaller id.
        ids: The results' ids. A query's own id is excluded.
        products: The number of inner products computed.
    """

    def __init__(
        self, pages: list[Page], ids: np.ndarray, queries: np.ndarray, k: int
    ) -> None:
        self.found = np.zeros((len(ids), k), bool)
        self.scores, self.ids = np.zeros((2, len(ids), k), np.int64)
        self.products = 0
        self._own_ids = ids
        self._queries = queries
        self._sphere = pages[0].sphere
        # Scale each query onto the sphere, which preserves its ranking and tightens the bounds.
        norms = np.linalg.norm(queries.astype(float), axis=1)
        self._scales = np.divide(
            self._sphere, norms, out=np.zeros(len(ids)), where=norms > 0
        )
        self._lengths = self._scales * norms
        self._reach = np.full(len(ids), np.inf)

        queue = [(0.0, 0, np.arange(len(ids)), self._lengths, self._sphere)]
        while queue:
            _, page_index, active, distances, radius = heappop(queue)
            in_range = distances - radius <= self._reach[active]
            for entry in self._visit(
                pages[page_index], active[in_range], distances[in_range]
            ):
                heappush(queue, entry)

    def _visit(
        self, page: Page, active: np.ndarray, query_dists: np.ndarray
    ) -> list[tuple]:
        """Prune entries by the triangle inequality, score the rest, and return pages to visit."""
        lower_bounds = np.abs(query_dists[:, None] - page.parent_distances) - page.radii
        is_candidate = lower_bounds <= self._reach[active, None]
        active = active[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        if not len(active):
            return []
        scores = inner_products(self._queries[active], page.vectors[entries])
        self.products += scores.size
        if page.is_leaf:
            self._offer(active, page.targets[entries], scores)
            return []
        children = []
        for entry, distances in zip(entries, self._distances(active, scores).T):
            radius = page.radii[entry]
            if (in_range := distances - radius <= self._reach[active]).any():
                bound = distances[in_range].min() - radius
                children.append(
                    (
                        bound,
                        page.targets[entry],
                        active[in_range],
                        distances[in_range],
                        radius,
                    )
                )
        return children

    def _distances(self, active: np.ndarray, scores: np.ndarray) -> np.ndarray:
        squared_norms = self._lengths[active, None] ** 2 + self._sphere**2
        return np.sqrt(
            np.maximum(squared_norms - 2 * self._scales[active, None] * scores, 0)
        )

    def _offer(self, active: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        can_improve = ~self.found[active, -1] | (
            scores.max(axis=1) >= self.scores[active, -1]
        )
        active = active[can_improve]
        scores = scores[can_improve]
        found = np.hstack([self.found[active], self._own_ids[active, None] != ids])
        ids = np.hstack([self.ids[active], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[active], scores])
        top_k = np.lexsort([ids, ~scores, ~found])[:, : self.found.shape[1]]
        for results, candidates in (
            (self.found, found),
            (self.ids, ids),
            (self.scores, scores),
        ):
            results[active] = np.take_along_axis(candidates, top_k, axis=1)
        filled = active[self.found[active, -1] & (self.scores[active, -1] > LONG_MIN)]
        kth_distances = self._distances(filled, self.scores[filled, -1:])[:, 0]
        self._reach[filled] = kth_distances + _TOLERANCE * self._sphere
