"""A kd-tree for incremental nearest-neighbour search over a few thousand points."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits points at the median of their widest dimension until each leaf has at most ``leaf_size`` points.

    Only the leaves and their bounding boxes are stored. Sorting the boxes by distance gives the best-first
    traversal order in one vectorized operation instead of one Python iteration per node.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 32) -> None:
        leaves = [np.arange(len(points))]
        while len(leaves[0]) > leaf_size:
            leaves = [
                half for rows in leaves for half in _split_at_median(points, rows)
            ]
        self._low = np.array([points[rows].min(axis=0) for rows in leaves])
        self._high = np.array([points[rows].max(axis=0) for rows in leaves])
        # Leaf sizes differ by at most one. Pad shorter leaves with a NaN point, which is never returned.
        self._rows = np.zeros((len(leaves), len(leaves[0])), np.intp)
        self._points = np.full(
            (len(leaves), points.shape[1], len(leaves[0])), np.nan, points.dtype
        )
        for leaf, rows in enumerate(leaves):
            self._rows[leaf, : len(rows)] = rows
            self._points[leaf, :, : len(rows)] = points[rows].T

    def nearest_first(
        self, query: np.ndarray, initial_batch_size: int
    ) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of row indices, each with a lower bound on the squared distance of later points."""
        box_offsets = np.maximum(np.maximum(self._low - query, query - self._high), 0)
        lower_bounds = np.einsum("ld,ld->l", box_offsets, box_offsets)
        leaf_order = lower_bounds.argsort()
        rows = self._rows[0, :0]
        distances = lower_bounds[:0]
        num_visited, batch_size = 0, initial_batch_size
        while num_visited < len(leaf_order):
            leaves = leaf_order[num_visited : 4 * num_visited + 8]
            num_visited += len(leaves)
            offsets = self._points[leaves] - query[:, None]
            rows = np.concatenate([rows, self._rows[leaves].ravel()])
            distances = np.concatenate(
                [distances, np.einsum("ldp,ldp->lp", offsets, offsets).ravel()]
            )
            next_bound = (
                lower_bounds[leaf_order[num_visited]]
                if num_visited < len(leaf_order)
                else np.inf
            )
            ready = np.flatnonzero(distances <= next_bound)
            ready = ready[distances[ready].argsort()]
            while len(ready):
                batch = ready[:batch_size]
                ready = ready[batch_size:]
                yield rows[batch], distances[batch[-1]]
                batch_size = min(batch_size + len(batch), 1024)
            pending = distances > next_bound
            rows = rows[pending]
            distances = distances[pending]


def _split_at_median(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    node_points = points[rows]
    return np.array_split(
        rows[
            node_points[:, np.ptp(node_points, axis=0).argmax()].argsort(kind="stable")
        ],
        2,
    )
