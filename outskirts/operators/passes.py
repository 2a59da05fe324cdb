"""Assign cached training rows to clusters and aggregate per cluster, for many models in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import Centers, Encoder, Points, VectorAccumulator
from outskirts.model import ClusterModel, validate_total_model_size
from outskirts.operators.blocks import Blocks, GroupedBatches

# Up to this many partial sums are collected directly to the driver; more are first aggregated with a shuffle.
MAX_COLLECTED_PARTIALS = 2_000_000
# Statistics that precede each cluster's vector sum: maximum distance, row count, distance sum and cost.
_MEASURES = 4


@dataclass(frozen=True, eq=False)
class ClusterTotals:
    """Aggregates of the rows assigned to each cluster of one model. Arrays are indexed by cluster."""

    max_dist: np.ndarray
    rows: np.ndarray
    dist_sum: np.ndarray
    cost: np.ndarray
    vector_sums: np.ndarray

    @property
    def mean_dist(self) -> np.ndarray:
        return self.dist_sum / np.maximum(self.rows, 1)

    def means(self, centers: np.ndarray) -> np.ndarray:
        """Return each cluster's mean vector, falling back to ``centers`` for empty clusters."""
        row_counts = self.rows[:, None]
        return np.where(
            row_counts > 0, self.vector_sums / np.maximum(row_counts, 1), centers
        )


class Assignment(NamedTuple):
    """The rows of one batch that one model can score, with their clusters and squared distances."""

    name: str
    points: Points
    clusters: np.ndarray
    squared: np.ndarray

    def within(self, max_dist: float) -> Assignment:
        mask = np.sqrt(self.squared) <= max_dist
        return Assignment(
            self.name, self.points.take(mask), self.clusters[mask], self.squared[mask]
        )


class TotalsAccumulator:
    """Accumulates one model's partial per-cluster totals within a task."""

    def __init__(self, model: ClusterModel):
        self._measures = np.zeros((_MEASURES, model.k))
        self._vectors = VectorAccumulator(model.encoding, model.k)

    def add(self, assignment: Assignment) -> None:
        _, points, clusters, squared_dist = assignment
        dist, (max_dist, *sums) = np.sqrt(squared_dist), self._measures
        np.maximum.at(max_dist, clusters, dist)
        for total, weights in zip(sums, (None, dist, squared_dist)):
            total += np.bincount(clusters, weights, len(total))
        self._vectors.add(points, clusters)

    def add_means(
        self,
        means: Points,
        clusters: np.ndarray,
        costs: np.ndarray,
        rows: np.ndarray | None = None,
    ) -> None:
        """Add means weighted by ``rows`` (default 1), without updating the maximum distance or the distance sum."""
        _, row_counts, _, cost = self._measures
        row_counts += np.bincount(clusters, rows, len(row_counts))
        cost += np.bincount(clusters, costs, len(cost))
        self._vectors.add(means, clusters, rows)

    def cells(self) -> np.ndarray:
        return np.hstack([self._measures.T, self._vectors.totals()]).ravel()


def assign_batches(
    batches: GroupedBatches, models: Mapping[str, ClusterModel], grouped: bool
) -> Iterator[Assignment]:
    """Assign each batch to clusters using every model or, if ``grouped``, its group's model. Runs inside a task."""
    get_shared_encoder = cache(Encoder)
    get_centers = cache(Centers)
    get_encoder = cache(lambda model: get_shared_encoder(model.encoding))
    for group, batch in batches:
        encoded: dict[Encoder, Points] = {}
        for name in models.keys() & {group} if grouped else models:
            encoder = get_encoder(models[name])
            if encoder not in encoded:
                _, encoded[encoder] = encoder.scorable(batch)
            yield Assignment(
                name,
                encoded[encoder],
                *get_centers(models[name]).nearest(encoded[encoder]),
            )


def compute_cluster_totals(
    data: Blocks, models: Mapping[str, ClusterModel], within: float | None = None
) -> dict[str, ClusterTotals]:
    """Compute all models' cluster totals in one pass, excluding rows farther than ``within`` from their center."""
    read, grouped = data.read, data.grouped

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> dict[str, TotalsAccumulator]:
        accumulators: dict[str, TotalsAccumulator] = {}
        for assignment in assign_batches(read(batches), models, grouped):
            if assignment.name not in accumulators:
                accumulators[assignment.name] = TotalsAccumulator(
                    models[assignment.name]
                )
            accumulators[assignment.name].add(
                assignment if within is None else assignment.within(within)
            )
        return accumulators

    return collect_totals(data.frame, data.partitions, models, aggregate_partition)


def collect_totals(
    frame: DataFrame,
    partitions: int,
    models: Mapping[str, ClusterModel],
    aggregate_partition: Callable[
        [Iterator[pa.RecordBatch]], Mapping[str, TotalsAccumulator]
    ],
) -> dict[str, ClusterTotals]:
    """Run ``aggregate_partition`` on every partition and merge the partial totals per model.

    Each task emits its non-zero sums once, keyed by a flat cell index that encodes model, cluster and
    statistic. Shuffle size therefore scales with model size, and no cluster is a hot key.
    """
    validate_total_model_size(models.values())
    shapes = {
        name: (model.k, _MEASURES + model.encoding.slots)
        for name, model in models.items()
    }
    *offsets, cell_count = accumulate(
        (k * width for k, width in shapes.values()), initial=0
    )
    model_offsets = dict(zip(models, offsets))

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if tables := {
            name: accumulator.cells()
            for name, accumulator in aggregate_partition(batches).items()
        }:
            cells = np.concatenate(
                [
                    model_offsets[name] + np.flatnonzero(table)
                    for name, table in tables.items()
                ]
            )
            values = np.concatenate([table[table != 0] for table in tables.values()])
            yield pa.RecordBatch.from_pydict(
                {"cell": cells, "total": values, "largest": values}
            )

    partials_df = frame.mapInArrow(
        emit_partial_sums, "cell long, total double, largest double"
    )
    if partitions * cell_count > MAX_COLLECTED_PARTIALS:
        partials_df = partials_df.groupBy("cell").agg(
            F.sum("total").alias("total"), F.max("largest").alias("largest")
        )
    cell_indices, partial_sums, partial_maxima = (
        column.to_numpy() for column in partials_df.toArrow().columns
    )
    sums = np.zeros(cell_count)
    maxima = np.zeros(cell_count)
    np.add.at(sums, cell_indices, partial_sums)
    np.maximum.at(maxima, cell_indices, partial_maxima)

    totals = {}
    for name, (k, width) in shapes.items():
        model_slice = slice(model_offsets[name], model_offsets[name] + k * width)
        table = sums[model_slice].reshape(k, width)
        row_counts = table[:, 1].astype(np.int64)
        totals[name] = ClusterTotals(
            maxima[model_slice][::width],
            row_counts,
            table[:, 2],
            table[:, 3],
            table[:, _MEASURES:],
        )
    return totals


def compute_model_totals(
    data: Blocks, model: ClusterModel, within: float | None = None
) -> ClusterTotals:
    return compute_cluster_totals(data, {model.name: model}, within)[model.name]


def compute_row_distances(data: Blocks, model: ClusterModel) -> DataFrame:
    """Compute the distance (``dist``) from every scorable row to its nearest center."""

    def compute_distances(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        for assignment in assign_batches(batches, {model.name: model}, grouped=False):
            yield pa.RecordBatch.from_pydict({"dist": np.sqrt(assignment.squared)})

    return data.map(compute_distances, "dist double")
