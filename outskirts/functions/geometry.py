"""Executor-side nearest-center computation on a batch of rows.

Comparing a row with k centers is a matrix product, which Spark SQL has no expression for. One-hot
vectors are never materialized: each category's contribution to the distance to each center is looked up,
so the cost per row does not grow with the number of categories.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from outskirts.model import ClusterModel, Encoding

# Entries per tile of the rows-by-centers matrix, sized to fit in the CPU cache.
_TILE_ENTRIES = 65_536
# Relative to the squared norms involved; well above the rounding error of the matrix product.
_TIE_TOLERANCE = 1e-12


class Batch(NamedTuple):
    """Unscaled numeric features and dictionary-encoded categories, whose codes index into ``values``."""

    numbers: np.ndarray
    codes: np.ndarray
    values: list[str | None]

    @classmethod
    def from_arrow(cls, numbers: pa.Array, categories: pa.Array) -> Batch:
        encoded = categories.flatten().dictionary_encode(null_encoding="encode")
        return cls(
            numbers.flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1),
            encoded.indices.to_numpy().reshape(len(numbers), -1),
            encoded.dictionary.to_pylist(),
        )

    def take(self, selection: np.ndarray) -> Batch:
        return Batch(self.numbers[selection], self.codes[selection], self.values)

    def is_finite(self) -> np.ndarray:
        """Return a mask of rows with no null, NaN or infinite numeric values."""
        return _valid_row_mask(~np.isfinite(self.numbers))

    def complete(self) -> Batch:
        """Return the rows with finite numeric values and no null categories."""
        is_valid = self.is_finite()
        if None in self.values:
            is_valid &= _valid_row_mask(self.codes == self.values.index(None))
        return self if is_valid.all() else self.take(is_valid)


class Points(NamedTuple):
    """Scaled numeric features and each category's index in the encoding, or -1 for unknown categories."""

    numbers: np.ndarray
    indexes: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Points:
        return Points(self.numbers[selection], self.indexes[selection])


class Encoder:
    """Applies an encoding to batches."""

    def __init__(self, encoding: Encoding):
        self._divisors = encoding.divisors
        self._lists = [
            {value: index for index, value in enumerate(values)}
            for values in encoding.categories
        ]

    def points(self, batch: Batch) -> Points:
        indexes = np.empty((len(batch.codes), len(self._lists)), dtype=np.intp)
        for column, lookup in enumerate(self._lists):
            indexes[:, column] = np.array(
                [lookup.get(value, -1) for value in batch.values]
            )[batch.codes[:, column]]
        with np.errstate(over="ignore", invalid="ignore"):
            return Points(
                batch.numbers / self._divisors[: batch.numbers.shape[1]], indexes
            )

    def scorable(
        self, batch: Batch, keep_unknown: bool = False
    ) -> tuple[np.ndarray, Points]:
        """Return the mask and points of finite rows, excluding rows with unknown categories unless ``keep_unknown``."""
        points = self.points(batch)
        is_valid = batch.is_finite()
        if not keep_unknown:
            is_valid &= _valid_row_mask(points.indexes < 0)
        return is_valid, points if is_valid.all() else points.take(is_valid)


class VectorAccumulator:
    """Sums full-length feature vectors per group, updating only the slots that each row populates."""

    def __init__(self, encoding: Encoding, num_groups: int):
        self._divisors = encoding.divisors
        self._first_slots = np.array(
            [slot_range.start for slot_range in encoding.category_slots], dtype=np.intp
        )
        self._numbers = np.zeros((num_groups, len(encoding.spec.numeric)))
        self._hits = np.zeros((num_groups, encoding.slots))

    def add(
        self, points: Points, group_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> VectorAccumulator:
        """Add each point to its group's sum, with optional frequency ``weights``. All categories must be known."""
        num_numeric = self._numbers.shape[1]
        num_slots = self._hits.shape[1]
        flat_indexes = group_ids[:, None] * num_numeric + np.arange(num_numeric)
        numbers, counts = points.numbers, 1.0
        if weights is not None:
            numbers = numbers * weights[:, None]
            counts = weights.astype(float).repeat(len(self._first_slots))
        sums = np.bincount(flat_indexes.ravel(), numbers.ravel(), self._numbers.size)
        self._numbers += sums.reshape(self._numbers.shape)
        np.add.at(
            self._hits.ravel(),
            (
                group_ids[:, None] * num_slots + self._first_slots + points.indexes
            ).ravel(),
            counts,
        )
        return self

    def totals(self) -> np.ndarray:
        totals = self._hits / self._divisors
        totals[:, : self._numbers.shape[1]] = self._numbers
        return totals


class Centers:
    """Computes squared distances from points to a model's centers."""

    def __init__(self, model: ClusterModel):
        self._numbers = np.ascontiguousarray(
            model.centers[:, : len(model.spec.numeric)]
        )
        self._doubled = -2 * self._numbers.T
        self._lengths = np.square(self._numbers).sum(axis=1)
        scales = 1 / model.encoding.divisors
        self._category_costs = [
            _category_costs(model.centers[:, slot_range].T, scales[slot_range])
            for slot_range in model.encoding.category_slots
        ]

    def squared_distances(
        self, points: Points, clusters: np.ndarray | int
    ) -> np.ndarray:
        """Return squared distances to the given centers. Identical rows get bitwise-identical results in any batch."""
        diffs = points.numbers - self._numbers.take(clusters, axis=0)
        sq_dist = np.square(diffs, out=diffs).sum(axis=1)
        for column, costs in enumerate(self._category_costs):
            sq_dist += costs[points.indexes[:, column], clusters]
        return sq_dist

    def ranks(self, points: Points) -> np.ndarray:
        """Return points-by-centers scores (squared distance minus a per-point constant) using one matrix product."""
        scores = points.numbers @ self._doubled
        scores += self._lengths
        for column, costs in enumerate(self._category_costs):
            scores += costs.take(points.indexes[:, column], axis=0)
        return scores

    def nearest(self, points: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest center and squared distance, breaking ties by lowest cluster id."""
        count = len(points.numbers)
        tile_size = max(1, _TILE_ENTRIES // len(self._numbers))
        clusters = np.empty(count, dtype=np.intp)
        sq_dist = np.empty(count)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, count, tile_size):
                tile = slice(start, start + tile_size)
                clusters[tile], sq_dist[tile] = self._nearest_in_tile(points.take(tile))
        return clusters, sq_dist

    def _nearest_in_tile(self, points: Points) -> tuple[np.ndarray, np.ndarray]:
        """Rank centers with the fast matrix product, then resolve near-ties by computing distances directly."""
        scores = self.ranks(points)
        clusters = scores.argmin(axis=1)
        sq_dist = self.squared_distances(points, clusters)

        rows = np.arange(len(clusters))
        best_scores = scores[rows, clusters]
        scores[rows, clusters] = np.inf
        margins = scores[rows, scores.argmin(axis=1)] - best_scores
        is_near_tie = ~(
            margins
            > _TIE_TOLERANCE
            * (sq_dist + np.einsum("ij,ij->i", points.numbers, points.numbers))
        )
        if is_near_tie.any():
            near_ties = points.take(is_near_tie)
            exact_sq_dist = np.column_stack(
                [
                    self.squared_distances(near_ties, cluster)
                    for cluster in range(len(self._numbers))
                ]
            )
            clusters[is_near_tie], sq_dist[is_near_tie] = exact_sq_dist.argmin(
                axis=1
            ), exact_sq_dist.min(axis=1)
        return clusters, sq_dist


def _valid_row_mask(invalid_mask: np.ndarray) -> np.ndarray:
    """Return a mask of all-false rows. Invalid values are rare, so indexing them is faster than testing each row."""
    is_valid = np.ones(len(invalid_mask), dtype=bool)
    is_valid[np.flatnonzero(invalid_mask) // invalid_mask.shape[1]] = False
    return is_valid


def _category_costs(center_values: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Return one column's squared-distance contribution by category and center; the last row is for unknown values.

    The other slots are totaled with prefix and suffix sums. Subtracting one slot from the overall total would lose
    precision for small distances.
    """
    squares = np.pad(np.square(center_values), ((1, 1), (0, 0)))
    prefix_sums = squares.cumsum(axis=0)
    suffix_sums = squares[::-1].cumsum(axis=0)[::-1]
    known_costs = (
        prefix_sums[:-2] + np.square(scales[:, None] - center_values) + suffix_sums[2:]
    )
    return np.ascontiguousarray(np.vstack([known_costs, prefix_sums[-1]]))
