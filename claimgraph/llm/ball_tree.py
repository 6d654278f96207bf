"""Exact maximum inner-product search within a shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer vectors. Scores within a ball are at most ``dot(query, centre) + norm(query) * radius``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = 64):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._points = vectors.astype(np.float64)
        self._longest = np.linalg.norm(self._points, axis=1).max()
        self._root = self._build(np.argsort(ids))
        self.scored_pairs = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores per query, excluding self-matches. Unfilled slots hold ``NO_SCORE``.

        ``min_scores`` are the k-th best scores already found elsewhere; lower scores are not returned. Balls are
        visited in descending order of their upper bound, and only for queries whose results they could still improve.
        """
        points = queries.astype(np.float64)
        norms = np.linalg.norm(points, axis=1)
        is_float_exact = norms.max() * self._longest < _EXACT_DOUBLE_LIMIT
        left, right = (
            (points, self._points) if is_float_exact else (queries, self._vectors)
        )
        best_ids = np.full((len(queries), k), NO_ID)
        best_scores = np.full((len(queries), k), NO_SCORE)
        thresholds = min_scores.copy()
        tiebreaker = count()
        heap = [
            (
                -np.inf,
                next(tiebreaker),
                self._root,
                np.arange(len(queries)),
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            *_, ball, active, bounds = heapq.heappop(heap)
            active = active[bounds >= thresholds[active]]
            if not len(active):
                continue
            for child in ball.children:
                bounds = points[active] @ child.centre + norms[active] * child.radius
                heapq.heappush(
                    heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                )
            if not ball.children:
                ids = self._ids[ball.rows]
                scores = (left[active] @ right[ball.rows].T).astype(np.int64)
                self.scored_pairs += scores.size
                scores[
                    (query_ids[active, None] == ids)
                    | (scores < thresholds[active, None])
                ] = NO_SCORE
                has_candidates = scores.max(axis=1) > NO_SCORE
                active = active[has_candidates]
                scores = np.hstack([best_scores[active], scores[has_candidates]])
                ids = np.hstack([best_ids[active], np.tile(ids, (len(active), 1))])
                order = np.lexsort((ids, ~scores))[:, :k]
                best_ids[active] = np.take_along_axis(ids, order, axis=1)
                best_scores[active] = np.take_along_axis(scores, order, axis=1)
                thresholds[active] = np.maximum(
                    thresholds[active], best_scores[active, -1]
                )
        return best_ids, best_scores

    def _build(self, rows: np.ndarray) -> _Ball:
        """Build a subtree by median split along the axis between two distant points. Duplicate vectors are split too."""
        points = self._points[rows]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * self._longest
        if len(rows) <= self._leaf_size:
            return _Ball(rows, centre, radius, ())
        left_pivot = points[distances.argmax()]
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (right_pivot - left_pivot), kind="stable")], 2
        )
        return _Ball(rows, centre, radius, tuple(map(self._build, halves)))
