"""An R-tree over count vectors (Zhang et al., "An Efficient Framework for Exact Set Similarity Search", 2017).

Keys are hashed into groups, and each set is represented by its vector of counts per group. The overlap of two sets is
at most the sum of their element-wise minimum. The upper corner of a bounding box gives that bound for its whole subtree.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_FANOUT = 8
_MIN_GROUPS = 16


class _TreeLevel(NamedTuple):
    """One tree level: each bounding box's upper corner (``corners``) and minimum set size (``smallest``)."""

    corners: np.ndarray
    smallest: np.ndarray


def is_similar(
    overlap: np.ndarray | int, size: int, other_size: np.ndarray | int, percent: int
) -> np.ndarray | bool:
    """Return whether the Jaccard similarity is at least ``percent`` percent, using integer arithmetic."""
    return 100 * overlap >= percent * (size + other_size - overlap)


class CountTree:
    """A bulk-loaded R-tree over sets of the given ``sizes``. ``keys`` may omit elements that are unique to one set."""

    def __init__(self, keys: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        # With about one key per group, the overlap bound for unrelated sets is roughly half their size.
        self._groups = max(_MIN_GROUPS, sum(map(len, keys)) // len(keys))
        points = np.stack([self._point(set_keys) for set_keys in keys])
        self._order = _order_for_bulk_load(points, np.arange(len(keys)))
        self._levels = [_TreeLevel(points[self._order], sizes[self._order])]
        while len((children := self._levels[0]).corners) > _FANOUT:
            starts = np.arange(0, len(children.corners), _FANOUT)
            parents = _TreeLevel(
                np.maximum.reduceat(children.corners, starts),
                np.minimum.reduceat(children.smallest, starts),
            )
            self._levels.insert(0, parents)

    def candidates(self, keys: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Return the indices of the sets that may be similar to the query, in descending order of overlap bound."""
        point = self._point(keys)
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            boxes = boxes[boxes < len(level.corners)]
            bounds = np.minimum(level.corners[boxes], point).sum(axis=1)
            may_match = is_similar(bounds, size, level.smallest[boxes], percent)
            boxes = boxes[may_match]
            bounds = bounds[may_match]
        return self._order[boxes[np.argsort(-bounds)]]

    def _point(self, keys: np.ndarray) -> np.ndarray:
        return np.bincount(keys % self._groups, minlength=self._groups).astype(np.int32)


def _order_for_bulk_load(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Group nearby points by splitting recursively along the highest-variance dimension, at box boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    split_dim = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _order_for_bulk_load(points, indices[:split]),
            _order_for_bulk_load(points, indices[split:]),
        ]
    )
