"""Groups of linked rows inside one block of an all-against-all comparison."""

from __future__ import annotations

import numpy as np


class LinkedRows:
    """Counts links and joins linked rows of one block into groups, without keeping the links.

    A block of near copies can hold a link for every pair of its rows, so only one count and one
    group root per row are kept: memory is bounded by the rows.
    """

    def __init__(self, rows: int) -> None:
        self.links = np.zeros(rows, np.int64)
        self.roots = np.arange(rows)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the rows ``left[k]`` and ``right[k]`` for every k."""
        while len(left):
            a, b = self.roots[left], self.roots[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.roots, higher := self.roots[self.roots]):
                self.roots = higher
