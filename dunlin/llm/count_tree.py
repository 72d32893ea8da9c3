"""An R-tree over count vectors for set similarity search.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
Tokens are hashed into groups, and each set is represented by its vector of token counts per group. Within a group, the
overlap of two sets is at most the smaller count, so the sum of element-wise minima is an upper bound on their total
overlap. Computed against the upper corner of a node's bounding box, it bounds the overlap with every set in the subtree.
"""

from typing import NamedTuple

import numpy as np

from dunlin.llm.arrays import sizes_to_parent_indices

FANOUT = 16


def count_vectors(tokens: np.ndarray, sizes: np.ndarray, groups: int) -> np.ndarray:
    """Build one count vector per set from the concatenated token hashes and the set sizes."""
    flat_indices = sizes_to_parent_indices(sizes) * groups + (
        tokens % np.uint64(groups)
    ).view(np.int64)
    return (
        np.bincount(flat_indices, minlength=len(sizes) * groups)
        .astype(np.int32)
        .reshape(len(sizes), groups)
    )


class _Level(NamedTuple):
    """One tree level: the upper corner of each node's bounding box, and its minimum and maximum set sizes."""

    corner: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. The children of node i start at index `FANOUT * i`, and the leaves are the points."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = _packing_order(
            np.column_stack((sizes, points)), np.arange(len(points))
        )
        self._levels = [
            _Level(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len((top_level := self._levels[0]).corner) > FANOUT:
            offsets = np.arange(0, len(top_level.corner), FANOUT)
            corner = np.maximum.reduceat(top_level.corner, offsets)
            max_sizes = np.maximum.reduceat(top_level.largest, offsets)
            self._levels.insert(
                0,
                _Level(
                    corner, np.minimum.reduceat(top_level.smallest, offsets), max_sizes
                ),
            )

    def search(self, query: np.ndarray, threshold_percent: int) -> np.ndarray:
        """Return the indices of all sets whose Jaccard similarity with the query may be at least `threshold_percent`."""
        query_size = query.sum()
        nodes = np.zeros(1, np.int64)
        for level in self._levels:
            nodes = (FANOUT * nodes[:, None] + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.corner)]
            overlap = np.minimum(
                np.minimum(level.corner[nodes], query).sum(axis=1), level.largest[nodes]
            )
            union = query_size + np.maximum(level.smallest[nodes] - overlap, 0)
            nodes = nodes[100 * overlap >= threshold_percent * union]
        return self._order[nodes]


def _packing_order(coordinates: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points by recursively bisecting along the highest-variance dimension, splitting only at node boundaries."""
    if len(indices) <= FANOUT:
        return indices
    points = coordinates[indices]
    indices = indices[np.argsort(points[:, points.var(axis=0).argmax()], kind="stable")]
    subtree_size = FANOUT
    while subtree_size * FANOUT < len(indices):
        subtree_size *= FANOUT
    split = max(len(indices) // (2 * subtree_size), 1) * subtree_size
    return np.concatenate(
        [
            _packing_order(coordinates, part)
            for part in (indices[:split], indices[split:])
        ]
    )
