"""Spatial partitioning of a batch of points into compact regions that can be accepted or pruned as a whole."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Larger values could overflow the sum of squares.
_MAX_MAGNITUDE = 1e100


class RegionSplitter:
    """Splits a matrix at the mean of its highest-variance column until no region exceeds ``max_rows`` distinct rows.

    The trailing columns may hold category indexes; ``squared_weights`` holds the squared one-hot weights of each.
    ``members`` lists the row indices of each region.
    """

    def __init__(
        self,
        matrix: np.ndarray,
        max_rows: int,
        squared_weights: Sequence[np.ndarray] = (),
    ):
        self.members: list[np.ndarray] = []
        self._cuts: dict[int, tuple[int, float]] = {}
        matrix, stack = matrix.clip(-_MAX_MAGNITUDE, _MAX_MAGNITUDE), [
            (1, np.arange(len(matrix)))
        ]
        while stack:
            node, rows = stack.pop()
            if len(rows) > max_rows:
                column, threshold = _find_max_variance_split(
                    matrix.take(rows, axis=0), squared_weights
                )
                above = matrix[rows, column] > threshold
                if 0 < np.count_nonzero(above) < len(rows):
                    self._cuts[node] = column, threshold
                    stack += [
                        (2 * len(self._cuts), rows[~above]),
                        (2 * len(self._cuts) + 1, rows[above]),
                    ]
                    continue
            self.members.append(rows)

    def divide(self, matrix: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Apply the fitted splits to another matrix, yielding the id and row indices of each non-empty region."""
        rows_by_node = {1: np.arange(len(matrix))}
        for split_id, (node, (column, threshold)) in enumerate(
            self._cuts.items(), start=1
        ):
            rows = rows_by_node.pop(node)
            above = matrix[rows, column] > threshold
            rows_by_node[2 * split_id], rows_by_node[2 * split_id + 1] = (
                rows[~above],
                rows[above],
            )
        return ((node, rows) for node, rows in rows_by_node.items() if len(rows))


def _find_max_variance_split(
    points: np.ndarray, squared_weights: Sequence[np.ndarray]
) -> tuple[int, float]:
    """Return the index and mean of the highest-variance column. Modifies ``points`` in place."""
    origin = points[0].copy()
    row_weight = 1 / len(points)
    points -= origin
    means = np.full(len(points), row_weight) @ points
    variances = np.einsum("ij,ij->j", points, points) * row_weight - means * means
    for column, slot_weights in enumerate(
        squared_weights, start=len(origin) - len(squared_weights)
    ):
        freqs = (
            np.bincount((points[:, column] + origin[column]).astype(np.intp))
            * row_weight
        )
        variances[column] = (
            (freqs * (1 - freqs)) @ slot_weights[: len(freqs)]
            if variances[column]
            else 0
        )
    column = variances.argmax()
    return int(column), float(origin[column] + means[column])
