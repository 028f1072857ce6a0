"""KD-tree for top-k inner product search over one shard of integer vectors within a single task."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LEAF_ROWS = 128

# Sentinel that is lower than any valid score and exactly representable as a double.
NO_SCORE = -(2**62)
_NO_ID = np.iinfo(np.int64).max


@dataclass
class _Node:
    """A tree node with the minimum bounding box and maximum squared norm of its points."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    longest: float
    axis: int = 0
    children: tuple["_Node", ...] = ()

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return, per query, an upper bound on the score of any point in the bounding box.

        2 q.x = |q|^2 + |x|^2 - |q - x|^2, where |q - x| is at least the distance to the box. The
        score is also bounded by that of the box's highest-scoring corner.
        """
        squared_distances = _squared_norms(
            queries - np.clip(queries, self.low, self.high)
        )
        corner_scores = (
            np.maximum(queries, 0) @ self.high + np.minimum(queries, 0) @ self.low
        )
        return np.minimum(
            (_squared_norms(queries) + self.longest - squared_distances) // 2,
            corner_scores,
        )


class TopK:
    """Running top `k` scores per query. Entries not yet `found` hold the query's minimum score."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, _NO_ID)
        self.found = np.zeros(self.scores.shape, bool)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the scores of the points `ids` into the top k of the queries at `query_indices`."""
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        is_better = ((scores > kth_score) | (scores == kth_score) & (ids <= kth_id)) & (
            scores > NO_SCORE
        )
        needs_update = is_better.any(axis=1)
        query_indices = query_indices[needs_update]
        is_better = is_better[needs_update]
        scores = np.hstack([scores[needs_update], self.scores[query_indices]])
        ids = np.hstack(
            [np.broadcast_to(ids, is_better.shape), self.ids[query_indices]]
        )
        found = np.hstack([is_better, self.found[query_indices]])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        for target, candidates in (
            (self.scores, scores),
            (self.ids, ids),
            (self.found, found),
        ):
            target[query_indices] = np.take_along_axis(candidates, order, axis=1)


class KDTree:
    """KD-tree split at the median of the widest dimension, so duplicate points don't unbalance it."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self._ids = ids
        self._points = points
        self._lengths = _squared_norms(points)
        self._root = self._grow(np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopK:
        """Return each query's top `k` points that meet its minimum score, excluding self-matches.

        Queries traverse the tree as a batch in best-first order. A node is pruned for a query when
        its upper bound is below that query's current k-th score.
        """
        all_indices = np.arange(len(queries))
        min_scores = min_scores.copy()
        for leaf, query_indices in self._home_leaves(self._root, queries, all_indices):
            if len(leaf.rows) >= k:
                scores = self._scores(
                    leaf, query_ids[query_indices], queries[query_indices]
                )
                min_scores[query_indices] = np.maximum(
                    min_scores[query_indices], np.partition(scores, -k)[:, -k]
                )

        top_k, tiebreaker = TopK(min_scores, k), count()
        heap = [
            (0.0, next(tiebreaker), self._root, all_indices, self._root.bounds(queries))
        ]
        while heap:
            _, _, node, query_indices, bounds = heapq.heappop(heap)
            query_indices = query_indices[bounds >= top_k.scores[query_indices, -1]]
            if len(query_indices) == 0:
                continue
            active_queries = queries[query_indices]
            for child in node.children:
                bounds = child.bounds(active_queries)
                heapq.heappush(
                    heap,
                    (-bounds.mean(), next(tiebreaker), child, query_indices, bounds),
                )
            if not node.children:
                scores = self._scores(node, query_ids[query_indices], active_queries)
                top_k.offer(query_indices, self._ids[node.rows], scores)
        return top_k

    def _grow(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        node = _Node(
            rows, points.min(axis=0), points.max(axis=0), self._lengths[rows].max()
        )
        if len(rows) > LEAF_ROWS:
            node.axis, mid = int((node.high - node.low).argmax()), len(rows) // 2
            order = rows[np.argpartition(points[:, node.axis], mid)]
            node.children = self._grow(order[:mid]), self._grow(order[mid:])
        return node

    def _home_leaves(self, node: _Node, queries: np.ndarray, query_indices: np.ndarray):
        """Route queries down the splits and yield each leaf with the indices of its queries."""
        if not node.children:
            yield node, query_indices
        elif len(query_indices):
            left, right = node.children
            is_left = queries[query_indices, node.axis] < right.low[node.axis]
            yield from self._home_leaves(left, queries, query_indices[is_left])
            yield from self._home_leaves(right, queries, query_indices[~is_left])

    def _scores(
        self, leaf: _Node, query_ids: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        scores = queries @ self._points[leaf.rows].T
        scores[query_ids[:, None] == self._ids[leaf.rows]] = NO_SCORE
        return scores


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
