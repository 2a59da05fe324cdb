"""Group similar rows into bundles (micro-clusters) within a task so a K-means iteration can assign them together.

Rows in a bundle have identical categories, and their numeric features lie within a bounding sphere and bounding box.
If no cluster boundary intersects both, every row has the same nearest center as the bundle mean. Otherwise the bundle
is expanded and its rows are assigned individually, so the result always matches per-row assignment.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from outskirts.functions.geometry import Centers, Points
from outskirts.functions.regions import RegionSplitter
from outskirts.model import ClusterModel, Encoding

BUNDLE_SCHEMA = "outlines binary, contents array<binary>, loose_rows long, loose binary"

_MAX_ROWS = 128
# Below this size, assigning rows individually is faster.
_MIN_ROWS = 3
_CODEC = "zstd"
# Relative to the squared norms involved; well above the rounding error of the ranking scores.
_DISTANCE_TOLERANCE = 1e-10
_PAIRS_PER_BATCH = 32_768


class BundleStats(NamedTuple):
    """Per-bundle row count and mean, with the radius, sum of squares and bounding box relative to that mean."""

    rows: np.ndarray
    radius: np.ndarray
    scatter: np.ndarray
    mean: np.ndarray
    below: np.ndarray
    above: np.ndarray
    indexes: np.ndarray


class Bundles(NamedTuple):
    """A block's ``chosen`` bundles and unbundled (``loose``) rows. ``content`` returns a bundle's scaled features."""

    outlines: BundleStats
    content: Callable[[int], np.ndarray]
    chosen: np.ndarray
    loose: Points

    @property
    def means(self) -> Points:
        return Points(
            self.outlines.mean[self.chosen], self.outlines.indexes[self.chosen]
        )

    def opened(self, mask: np.ndarray) -> Bundles:
        """Return the same rows with the bundles selected by ``mask`` expanded into unbundled rows."""
        bundle_ids = self.chosen[mask]
        if not len(bundle_ids):
            return self
        indexes = self.outlines.indexes[bundle_ids].repeat(
            self.outlines.rows[bundle_ids], axis=0
        )
        numbers = np.concatenate(
            [self.loose.numbers, *map(self.content, bundle_ids.tolist())]
        )
        unbundled = Points(numbers, np.concatenate([self.loose.indexes, indexes]))
        return self._replace(chosen=self.chosen[~mask], loose=unbundled)


class BundleAssignment(NamedTuple):
    """Cluster ids and squared distances for bundle means and unbundled rows. Each bundle lies within one cluster."""

    bundles: Bundles
    clusters: np.ndarray
    squared: np.ndarray
    loose_clusters: np.ndarray
    loose_squared: np.ndarray

    def members(self, cluster: int) -> Bundles:
        bundle_ids = self.bundles.chosen
        unbundled = self.bundles.loose
        return self.bundles._replace(
            chosen=bundle_ids[self.clusters == cluster],
            loose=unbundled.take(self.loose_clusters == cluster),
        )


class BundleAssigner:
    """Assigns bundles to a model's nearest centers."""

    def __init__(self, model: ClusterModel):
        self._centers = Centers(model)
        self._numbers = np.ascontiguousarray(
            model.centers[:, : len(model.spec.numeric)]
        )
        self._apart = np.array(
            [np.linalg.norm(self._numbers - center, axis=1) for center in self._numbers]
        )

    def divide(self, bundles: Bundles) -> BundleAssignment:
        count = len(bundles.chosen)
        tile_size = max(1, _PAIRS_PER_BATCH // len(self._numbers))
        clusters = np.empty(count, np.intp)
        sq_dist = np.empty(count)
        is_ambiguous = np.empty(count, bool)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, count, tile_size):
                tile = slice(start, start + tile_size)
                clusters[tile], sq_dist[tile], is_ambiguous[tile] = self._place(
                    bundles._replace(chosen=bundles.chosen[tile])
                )
        bundles = bundles.opened(is_ambiguous)
        return BundleAssignment(
            bundles,
            clusters[~is_ambiguous],
            sq_dist[~is_ambiguous],
            *self._centers.nearest(bundles.loose),
        )

    def _place(self, bundles: Bundles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each mean's nearest center and squared distance, and whether its bundle may span multiple clusters."""
        stats = bundles.outlines
        means = bundles.means
        rows = np.arange(len(bundles.chosen))
        margins = self._centers.ranks(means)
        radius = stats.radius[bundles.chosen]
        clusters = margins.argmin(axis=1)
        sq_dist = self._centers.squared_distances(means, clusters)
        tolerance = _DISTANCE_TOLERANCE * (
            sq_dist
            + radius * radius
            + np.einsum("ij,ij->i", means.numbers, means.numbers)
        )
        margins -= (margins[rows, clusters] + tolerance)[:, None]
        margins[rows, clusters] = np.inf

        row, candidate = np.nonzero(
            ~(margins > 2 * radius[:, None] * self._apart[clusters])
        )
        directions = self._numbers[candidate] - self._numbers[clusters[row]]
        bundle_ids = bundles.chosen[row]
        max_projections = np.maximum(
            directions * stats.below[bundle_ids], directions * stats.above[bundle_ids]
        ).sum(axis=1)
        is_ambiguous = np.zeros(len(rows), bool)
        is_ambiguous[row[~(margins[row, candidate] > 2 * max_projections)]] = True
        return clusters, sq_dist, is_ambiguous


def pack_bundles(unscaled: np.ndarray, points: Points) -> pa.RecordBatch:
    """Serialize a block's points as one ``BUNDLE_SCHEMA`` row. Bundles store ``unscaled`` values to compress better."""
    groups = _group_similar_rows(points)
    is_unbundled = np.ones(len(unscaled), bool)
    codec = pa.Codec(_CODEC)
    stats = np.zeros(0)
    if groups:
        sizes = np.array(list(map(len, groups)))
        bundled_rows = np.concatenate(groups)
        starts, is_unbundled[bundled_rows] = sizes.cumsum() - sizes, False
        offsets = points.numbers[bundled_rows]
        with np.errstate(over="ignore", invalid="ignore"):
            low = np.minimum.reduceat(offsets, starts)
            high = np.maximum.reduceat(offsets, starts)
            means = (np.add.reduceat(offsets, starts) / sizes[:, None]).clip(low, high)
            offsets -= means.repeat(sizes, axis=0)
            sq_dist = np.einsum("ij,ij->i", offsets, offsets)
            spread = np.sqrt(np.maximum.reduceat(sq_dist, starts)), np.add.reduceat(
                sq_dist, starts
            )
            stats = np.column_stack(
                [
                    sizes,
                    *spread,
                    means,
                    low - means,
                    high - means,
                    points.indexes[bundled_rows[starts]],
                ]
            )
    contents = [
        codec.compress(unscaled[rows].tobytes(), asbytes=True) for rows in groups
    ]
    return pa.RecordBatch.from_pydict(
        {
            "outlines": [stats.tobytes()],
            "contents": pa.array([contents], pa.list_(pa.binary())),
            "loose_rows": [np.count_nonzero(is_unbundled)],
            "loose": [
                codec.compress(
                    np.hstack(points.take(is_unbundled)).tobytes(), asbytes=True
                )
            ],
        }
    )


def unpack_bundles(
    record_batch: pa.RecordBatch, position: int, encoding: Encoding
) -> Bundles:
    """Deserialize one stored block. Each bundle is decompressed lazily on first access."""
    num_numeric = len(encoding.spec.numeric)
    num_features = len(encoding.spec.names)
    codec = pa.Codec(_CODEC)
    contents = record_batch["contents"][position].values
    divisors = encoding.divisors[:num_numeric]

    def decompress_matrix(compressed: pa.BinaryScalar, *shape: int) -> np.ndarray:
        return np.frombuffer(
            codec.decompress(compressed.as_buffer(), 8 * shape[0] * shape[1])
        ).reshape(shape)

    table = np.frombuffer(record_batch["outlines"][position].as_buffer()).reshape(
        -1, 3 + 2 * num_numeric + num_features
    )
    (sizes, radius, scatter), (*box, indexes) = table[:, :3].T, np.hsplit(
        table[:, 3:], np.arange(1, 4) * num_numeric
    )
    stats = BundleStats(
        sizes.astype(np.intp), radius, scatter, *box, indexes.astype(np.intp)
    )
    unbundled = decompress_matrix(
        record_batch["loose"][position],
        record_batch["loose_rows"][position].as_py(),
        num_features,
    )
    load_bundle = cache(
        lambda bundle_id: decompress_matrix(
            contents[bundle_id], stats.rows[bundle_id], num_numeric
        )
        / divisors
    )
    return Bundles(
        stats,
        load_bundle,
        np.arange(len(table)),
        Points(unbundled[:, :num_numeric], unbundled[:, num_numeric:].astype(np.intp)),
    )


def _group_similar_rows(points: Points) -> list[np.ndarray]:
    """Group row indexes by identical categories and similar numeric features, omitting groups below ``_MIN_ROWS``."""
    order = (
        np.lexsort(points.indexes.T)
        if points.indexes.size
        else np.arange(len(points.numbers))
    )
    boundaries = np.flatnonzero(np.diff(points.indexes[order], axis=0).any(axis=1)) + 1
    groups = (group for group in np.split(order, boundaries) if len(group) >= _MIN_ROWS)
    if not points.numbers.size:
        return list(groups)
    regions = (
        group[rows]
        for group in groups
        for rows in RegionSplitter(points.numbers[group], _MAX_ROWS).members
    )
    return [rows for rows in regions if len(rows) >= _MIN_ROWS]
