"""Principal component analysis (PCA) of the prepared features, for plotting rows and clusters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.errors import InvalidInputError
from outskirts.functions.columns import constant_array, quoted
from outskirts.functions.geometry import Encoder, VectorAccumulator
from outskirts.functions.vectors import category_index
from outskirts.operators.blocks import Blocks, GroupedBatches
from outskirts.operators.preparation import SlotStatistics, fit_statistics

# Every task holds a slots x slots matrix; this limit caps it at 128 MB.
MAX_PROJECTED_SLOTS = 4096
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True, eq=False)
class PrincipalComponent:
    """A unit ``direction`` in the scaled feature space and its explained variance ratio, ``share``.

    ``share`` is None if the total variance is zero.
    """

    statistics: SlotStatistics
    direction: np.ndarray
    share: float | None

    def position(self) -> Column:
        """Project a mean-centered row onto this component. The row must be complete, with no unseen categories."""
        encoding = self.statistics.encoding
        means = np.array(self.statistics.means)
        weights = self.direction / encoding.divisors
        terms = zip(encoding.spec.numeric, means.tolist(), weights.tolist())
        score = F.expr(
            " + ".join(
                f"({quoted(name)} - {mean}D) * {weight}D"
                for name, mean, weight in terms
            )
            or "0D"
        )
        for name, slot_slice in zip(encoding.spec.categorical, encoding.category_slots):
            contributions = (
                weights[slot_slice] - weights[slot_slice] @ means[slot_slice]
            )
            score += constant_array(contributions.tolist(), "double")[
                category_index(encoding, name)
            ]
        return score


def compute_principal_components(
    data: Blocks, num_components: int
) -> list[PrincipalComponent]:
    """Return the top principal components, each oriented so that its largest-magnitude loading is positive."""
    statistics = fit_statistics(data)
    scatter = _compute_scatter_matrix(data, statistics)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    components = []
    for eigenvalue, eigenvector in zip(
        eigenvalues[::-1][:num_components], eigenvectors.T[::-1]
    ):
        sign = np.sign(eigenvector[np.abs(eigenvector).round(10).argmax()])
        variance_ratio = (
            float(max(eigenvalue, 0) / scatter.trace()) if scatter.trace() else None
        )
        components.append(
            PrincipalComponent(statistics, sign * eigenvector, variance_ratio)
        )
    return components


def _compute_scatter_matrix(data: Blocks, statistics: SlotStatistics) -> np.ndarray:
    """Sum the outer products of the centered feature vectors. Each task emits its partial sums once."""
    encoding = statistics.encoding
    num_slots = statistics.encoding.slots
    if num_slots > MAX_PROJECTED_SLOTS:
        raise InvalidInputError(
            f"{num_slots} slots exceed the {MAX_PROJECTED_SLOTS} that can be projected"
        )
    mean = np.array(statistics.means) / encoding.divisors

    def sum_outer_products(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(encoding)
        sums = np.zeros((num_slots, num_slots))
        for _, batch in batches:
            points = encoder.points(batch)
            for start in range(0, len(batch.numbers), _ROWS_PER_BATCH):
                chunk = points.take(slice(start, start + _ROWS_PER_BATCH))
                chunk_size = len(chunk.numbers)
                centered = (
                    VectorAccumulator(encoding, chunk_size)
                    .add(chunk, np.arange(chunk_size))
                    .totals()
                    - mean
                )
                sums += centered.T @ centered
        yield pa.RecordBatch.from_pydict(
            {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
        )

    cells = (
        data.map(sum_outer_products, "cell long, total double")
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    scatter = np.zeros(num_slots * num_slots)
    scatter[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return scatter.reshape(num_slots, num_slots)
