"""A k-d tree with batched queries, used both to partition rows into blocks and to search within a block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from pointshoal.kernels.arrays import expand_ranges, runs
from pointshoal.kernels.metrics import UNLIMITED, Metric, euclidean

LEAF_SIZE = 16
# Maximum number of (query, node) pairs processed per traversal step.
_SEARCH_BATCH_SIZE = 1 << 13


@dataclass
class KdTree:
    """Arrays indexed by node. The children of a node are ``child`` and ``child + 1``; a leaf has ``child`` 0."""

    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray

    @cached_property
    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.child == 0)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose region contains each point."""
        node = np.zeros(points.shape[1], dtype=np.int64)
        active = np.flatnonzero(self.child[node])
        while len(active):
            current = node[active]
            node[active] = self.child[current] + (
                points[self.axis[current], active] >= self.cut[current]
            )
            active = active[self.child[node[active]] > 0]
        return node

    def closest_leaf(self, points: np.ndarray, metric: Metric) -> np.ndarray:
        """Return the leaf with the closest bounding box to each point, or the heaviest leaf if none is admissible."""
        leaf = np.full(
            points.shape[1], self.leaves[np.argmax(self.weight[self.leaves])]
        )
        bound = np.full(points.shape[1], UNLIMITED)
        for query_idx, node, sq_dist in self.search(points, bound, metric):
            np.minimum.at(bound, query_idx, sq_dist)
            is_closest = sq_dist == bound[query_idx]
            leaf[query_idx[is_closest]] = node[is_closest]
        return leaf

    def refit(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray, weight: np.ndarray
    ) -> None:
        """Set the bounding boxes and weights of ``leaves``, clear all other leaves, and update the internal nodes."""
        self.low[:], self.high[:], self.weight[:] = np.inf, -np.inf, 0
        self.low[:, leaves], self.high[:, leaves], self.weight[leaves] = (
            low,
            high,
            weight,
        )
        levels = [np.flatnonzero(self.child[:1])]
        while len(levels[-1]):
            children = np.concatenate(
                [self.child[levels[-1]], self.child[levels[-1]] + 1]
            )
            levels.append(children[self.child[children] > 0])
        for node in reversed(levels):
            left = self.child[node]
            self.low[:, node] = np.minimum(self.low[:, left], self.low[:, left + 1])
            self.high[:, node] = np.maximum(self.high[:, left], self.high[:, left + 1])
            self.weight[node] = self.weight[left] + self.weight[left + 1]

    def _offsets(
        self, origin: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.low.take(node, axis=1) - origin,
            self.high.take(node, axis=1) - origin,
        )

    def search(
        self, queries: np.ndarray, bound: np.ndarray, metric: Metric, slack: float = 1.0
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query, leaf, squared distance) for leaves within each query's bound, visiting nearer children first.

        The caller may lower ``bound`` in place between iterations. ``slack`` prunes leaves that cannot improve on
        the bound by that factor.
        """
        n_queries = queries.shape[1]
        root = np.zeros(n_queries, dtype=np.int64)
        stack = [(np.arange(n_queries), root, metric(*self._offsets(queries, root)))]
        while stack:
            query_idx, node, sq_dist = stack.pop()
            active = np.flatnonzero(sq_dist * slack <= bound[query_idx])
            if len(active) > _SEARCH_BATCH_SIZE:
                batches = np.array_split(active, len(active) // _SEARCH_BATCH_SIZE + 1)
                stack += [
                    (query_idx[batch], node[batch], sq_dist[batch]) for batch in batches
                ]
                continue
            leaf_hits, deferred = [], []
            while len(active):
                left = self.child[node[active]]
                at_leaf, is_internal = active[left == 0], left > 0
                leaf_hits.append((query_idx[at_leaf], node[at_leaf], sq_dist[at_leaf]))
                query_idx, left = query_idx[active[is_internal]], left[is_internal]
                origin = queries.take(query_idx, axis=1)
                left_dist, right_dist = (
                    metric(*self._offsets(origin, child)) for child in (left, left + 1)
                )
                go_right = right_dist < left_dist
                deferred.append(
                    (query_idx, left + ~go_right, np.maximum(left_dist, right_dist))
                )
                node, sq_dist = left + go_right, np.minimum(left_dist, right_dist)
                active = np.flatnonzero(sq_dist * slack <= bound[query_idx])
            if leaf_hits:
                yield tuple(map(np.concatenate, zip(*leaf_hits)))
                stack.append(tuple(map(np.concatenate, zip(*deferred))))

    def cover(
        self, queries: np.ndarray, bound: np.ndarray, total: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Add the weight of nodes fully within each query's bound to ``total``; yield partial (query, leaf) overlaps."""
        stack = [
            (np.arange(queries.shape[1]), np.zeros(queries.shape[1], dtype=np.int64))
        ]
        while stack:
            query_idx, node = stack.pop()
            if len(query_idx) > _SEARCH_BATCH_SIZE:
                stack.append(
                    (query_idx[_SEARCH_BATCH_SIZE:], node[_SEARCH_BATCH_SIZE:])
                )
                query_idx = query_idx[:_SEARCH_BATCH_SIZE]
                node = node[:_SEARCH_BATCH_SIZE]
            low, high = self._offsets(queries.take(query_idx, axis=1), node)
            far_corner = np.maximum(np.abs(low), np.abs(high))
            inside = euclidean(far_corner, far_corner) <= bound[query_idx]
            np.add.at(total, query_idx[inside], self.weight[node[inside]])
            on_boundary = (euclidean(low, high) <= bound[query_idx]) & ~inside
            query_idx = query_idx[on_boundary]
            node = node[on_boundary]
            left = self.child[node]
            is_internal = left > 0
            yield query_idx[~is_internal], node[~is_internal]
            if is_internal.any():
                stack.append(
                    (
                        np.tile(query_idx[is_internal], 2),
                        np.concatenate([left[is_internal], left[is_internal] + 1]),
                    )
                )


def build_tree(
    points: np.ndarray, leaf_size: int, weights: np.ndarray
) -> tuple[KdTree, np.ndarray]:
    """Split nodes at the median of their widest axis down to ``leaf_size``. Return the tree and each point's leaf.

    Equal values stay on the same side of a split unless all values in the node are equal.
    """
    n_points = points.shape[1]
    ranks = np.array([np.unique(values, return_inverse=True)[1] for values in points])
    leaf = np.zeros(n_points, dtype=np.int64)
    rows = np.arange(n_points)
    size = np.array([n_points])
    first_node = 0
    levels = []
    while len(size):
        start = np.cumsum(size) - size
        node_idx = np.repeat(np.arange(len(size)), size)
        leaf[rows] = first_node + node_idx
        coords = points.take(rows, axis=1)
        low = np.minimum.reduceat(coords, start, axis=1)
        high = np.maximum.reduceat(coords, start, axis=1)
        axis = np.argmax(high - low, axis=0)
        key = node_idx * n_points + ranks[axis[node_idx], rows]
        order = np.argsort(key)
        rows, key = rows[order], key[order]

        half = size // 2
        tie_start, tie_end = (
            np.searchsorted(key, key[start + half], side) - start
            for side in ("left", "right")
        )
        n_left = np.where(tie_start >= size - tie_end, tie_start, tie_end)
        n_left = np.where(n_left == 0, half, n_left)
        should_split = size > leaf_size
        first_node += len(size)
        child = np.where(
            should_split, first_node + 2 * (np.cumsum(should_split) - 1), 0
        )
        weight = np.add.reduceat(weights[rows], start)
        levels.append(
            (child, axis, points[axis, rows[start + n_left]], low, high, weight)
        )
        rows = rows[should_split[node_idx]]
        size = np.column_stack([n_left, size - n_left])[should_split].ravel()
    return KdTree(*(np.concatenate(field, axis=-1) for field in zip(*levels))), leaf


class BlockSearch:
    """Spatial index over the points of one block, stored by leaf. Bounds are squared distances."""

    def __init__(
        self,
        points: np.ndarray,
        metric: Metric = euclidean,
        weights: np.ndarray | None = None,
    ):
        n_points = points.shape[1]
        self.metric = metric
        self.weights = np.append(
            np.ones(n_points, dtype=np.int64) if weights is None else weights, 0
        )
        self.tree, leaf = build_tree(points, LEAF_SIZE, self.weights)
        self.slot = np.cumsum(self.tree.child == 0) - 1
        size = np.bincount(self.slot[leaf])
        # Pad smaller leaves with a zero-weight sentinel point at infinity.
        self.rows = np.full((len(size), size.max()), n_points)
        self.rows[expand_ranges(np.zeros_like(size), size)] = np.argsort(leaf)
        self.points = np.pad(points, ((0, 0), (0, 1)), constant_values=np.inf).take(
            self.rows, axis=1
        )

    def _scan(
        self, queries: np.ndarray, query_idx: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        offset = self.points.take(self.slot[leaf], axis=1)
        offset -= queries.take(query_idx, axis=1)[:, :, None]
        return self.metric(offset, offset)

    def nearest(
        self, queries: np.ndarray, k: int, bound: np.ndarray, slack: float
    ) -> tuple[np.ndarray, ...]:
        """Return (query, row, squared distance) for each query's ``k`` nearest rows, breaking ties by lowest row.

        Lowers ``bound`` in place to the k-th distance found.
        """
        best_dist = np.full((len(bound), k), np.inf)
        best_row = np.zeros(best_dist.shape, dtype=np.int64)
        for query_idx, leaf, _ in self.tree.search(queries, bound, self.metric, slack):
            sq_dist = self._scan(queries, query_idx, leaf)
            if k <= sq_dist.shape[1]:
                np.minimum.at(bound, query_idx, np.sort(sq_dist, axis=1)[:, k - 1])
            pair, position = np.nonzero(sq_dist <= bound[query_idx][:, None])
            improved = np.unique(query_idx[pair])
            prev_idx, rank = np.nonzero(best_dist[improved] <= bound[improved][:, None])
            prev_idx = improved[prev_idx]
            row = np.concatenate(
                [self.rows[self.slot[leaf[pair]], position], best_row[prev_idx, rank]]
            )
            sq_dist = np.concatenate(
                [sq_dist[pair, position], best_dist[prev_idx, rank]]
            )
            query_idx = np.concatenate([query_idx[pair], prev_idx])
            order = np.lexsort((row, sq_dist, query_idx))
            start, size = runs(query_idx[order])
            run, index = expand_ranges(start, np.minimum(size, k))
            top_k, rank = order[index], index - start[run]
            best_dist[query_idx[top_k], rank], best_row[query_idx[top_k], rank] = (
                sq_dist[top_k],
                row[top_k],
            )
            bound[improved] = np.minimum(bound[improved], best_dist[improved, -1])
        found = np.isfinite(best_dist)
        return np.nonzero(found)[0], best_row[found], best_dist[found]

    def any_within(self, queries: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Return whether each query has a point within its bound."""
        bound = bound.copy()
        for query_idx, leaf, _ in self.tree.search(queries, bound, self.metric):
            bound[
                query_idx[
                    self._scan(queries, query_idx, leaf).min(axis=1) <= bound[query_idx]
                ]
            ] = -1.0
        return bound < 0

    def weight_within(self, queries: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Return the total weight of the points within each query's bound."""
        total = np.zeros(len(bound), dtype=np.int64)
        for query_idx, leaf in self.tree.cover(queries, bound, total):
            in_range = self._scan(queries, query_idx, leaf) <= bound[query_idx][:, None]
            np.add.at(
                total,
                query_idx,
                (self.weights[self.rows[self.slot[leaf]]] * in_range).sum(axis=1),
            )
        return total
