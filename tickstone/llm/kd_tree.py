"""A k-d tree for batched range searches over vectors of small counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickstone.llm import arrays

MAX_COORDINATE = np.iinfo(np.uint8).max

# Number of query-box or query-point pairs to compare in one batch.
_PAIRS_PER_BATCH = 1 << 15

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


class KdTree:
    """A k-d tree over uint8 ``points``, split until each leaf has at most ``leaf_size`` points or only duplicates.

    By default, each node stores the minimum bounding box of its points. With ``covering``, the boxes extend
    to the splitting planes instead, so that every possible vector lies in exactly one leaf.

    A search bounds the two components of the L1 distance separately: ``max_surplus`` limits how far a query
    may exceed a point, summed over all dimensions, and ``max_shortfall`` limits how far it may fall below it.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, covering: bool = False
    ) -> None:
        root_box = np.zeros(points.shape[1], np.uint8), np.full(
            points.shape[1], MAX_COORDINATE, np.uint8
        )
        self._points = points
        self._order = np.arange(len(points))
        nodes, boxes, children = [(0, len(points), *root_box)], [], []
        for start, end, low, high in nodes:
            point_ids = self._order[start:end]
            node_points = points[point_ids]
            mins = node_points.min(axis=0)
            maxes = node_points.max(axis=0)
            boxes.append((low, high) if covering else (mins, maxes))
            if len(node_points) <= leaf_size or (mins == maxes).all():
                children.append(0)
                continue
            dimension, split_value = _find_balanced_split(node_points)
            is_left = node_points[:, dimension] <= split_value
            self._order[start:end] = np.concatenate(
                [point_ids[is_left], point_ids[~is_left]]
            )
            middle = start + int(is_left.sum())
            left_high = high.copy()
            right_low = low.copy()
            left_high[dimension], right_low[dimension] = split_value, split_value + 1
            children.append(len(nodes))
            nodes += [(start, middle, low, left_high), (middle, end, right_low, high)]
        self._low, self._high = map(np.array, zip(*boxes, strict=True))
        self._first_child = np.array(children)
        self._start, self._end = np.array([node[:2] for node in nodes]).T

    def leaves_near(
        self, queries: np.ndarray, max_surplus: int, max_shortfall: int
    ) -> PairBatches:
        """Yield bounded batches of (query indices, leaf indices) for the leaves whose box is in a query's range."""
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > _PAIRS_PER_BATCH:
                stack += zip(
                    np.array_split(query_ids, 2), np.array_split(nodes, 2), strict=True
                )
                continue
            boxes = self._low.take(nodes, 0), self._high.take(nodes, 0)
            is_in_range = _in_range(
                queries.take(query_ids, 0), *boxes, max_surplus, max_shortfall
            )
            query_ids = query_ids[is_in_range]
            nodes = nodes[is_in_range]
            children = self._first_child[nodes]
            is_leaf = children == 0
            yield query_ids[is_leaf], nodes[is_leaf]
            if not is_leaf.all():
                stack.append(
                    (
                        np.repeat(query_ids[~is_leaf], 2),
                        (children[~is_leaf, None] + [0, 1]).ravel(),
                    )
                )

    def points_near(
        self, queries: np.ndarray, max_surplus: int, max_shortfall: int
    ) -> PairBatches:
        """Yield bounded batches of (query indices, point indices) for all points in a query's range."""
        for query_ids, leaves in self.leaves_near(queries, max_surplus, max_shortfall):
            starts = self._start[leaves]
            sizes = self._end[leaves] - self._start[leaves]
            for batch in arrays.slice_by_weight(sizes, _PAIRS_PER_BATCH):
                pair_query_ids = np.repeat(query_ids[batch], sizes[batch])
                point_ids = self._order[arrays.ranges(starts[batch], sizes[batch])]
                points = self._points.take(point_ids, 0)
                is_in_range = _in_range(
                    queries.take(pair_query_ids, 0),
                    points,
                    points,
                    max_surplus,
                    max_shortfall,
                )
                yield pair_query_ids[is_in_range], point_ids[is_in_range]


def _find_balanced_split(points: np.ndarray) -> tuple[int, int]:
    """Return the dimension whose mean splits the points most evenly, and the lower half's inclusive upper bound."""
    means = points.sum(axis=0) // len(points)
    dimension = int(np.abs(2 * (points <= means).sum(axis=0) - len(points)).argmin())
    return dimension, int(means[dimension])


def _in_range(
    queries: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    max_surplus: int,
    max_shortfall: int,
) -> np.ndarray:
    surplus = np.maximum(queries, high) - high
    shortfall = np.maximum(queries, low) - queries
    return (surplus.sum(axis=1, dtype=np.uint16) <= max_surplus) & (
        shortfall.sum(axis=1, dtype=np.uint16) <= max_shortfall
    )
