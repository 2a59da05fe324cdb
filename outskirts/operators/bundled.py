"""A secondary cache that bundles similar training rows for the repeated passes that only update cluster centers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.bundles import (
    BUNDLE_SCHEMA,
    Bundles,
    BundleAssigner,
    pack_bundles,
    unpack_bundles,
)
from outskirts.functions.geometry import Encoder, Points
from outskirts.model import ClusterModel, Encoding
from outskirts.operators.blocks import Blocks, GroupedBatches
from outskirts.operators.passes import ClusterTotals, TotalsAccumulator, collect_totals
from outskirts.session import persisted

# Approximate number of feature values a task buffers before bundling. Larger buffers give tighter bundles.
_BLOCK_ENTRIES = 6_000_000

# Routes a block's rows to models by yielding (model name, row subset) pairs.
Router = Callable[[Bundles], Iterator[tuple[str, Bundles]]]


@dataclass(frozen=True)
class BundledBlocks:
    """Bundles of the rows that are scorable under a given encoding."""

    frame: DataFrame
    encoding: Encoding
    partitions: int

    def totals(
        self, models: Mapping[str, ClusterModel], router: Router | None = None
    ) -> dict[str, ClusterTotals]:
        """Compute each cluster's row count, vector sum and cost in a single pass.

        Without a ``router``, every model receives all rows. Per-row distances are not computed, so ``max_dist``
        and ``dist_sum`` remain 0.
        """
        encoding = self.encoding

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> dict[str, TotalsAccumulator]:
            accumulators = {
                name: TotalsAccumulator(model) for name, model in models.items()
            }
            get_assigner = cache(BundleAssigner)
            for block in (
                unpack_bundles(batch, index, encoding)
                for batch in batches
                for index in range(len(batch))
            ):
                for name, routed_bundles in (
                    router(block) if router else dict.fromkeys(models, block).items()
                ):
                    bundles, cluster_ids, sq_dists, *row_assignments = get_assigner(
                        models[name]
                    ).divide(routed_bundles)
                    sizes = bundles.outlines.rows[bundles.chosen]
                    scatter = bundles.outlines.scatter[bundles.chosen]
                    accumulators[name].add_means(
                        bundles.means, cluster_ids, sizes * sq_dists + scatter, sizes
                    )
                    accumulators[name].add_means(bundles.loose, *row_assignments)
            return accumulators

        return collect_totals(self.frame, self.partitions, models, aggregate_partition)


@contextmanager
def bundled_blocks(data: Blocks, encoding: Encoding) -> Iterator[BundledBlocks]:
    """Bundle the rows of ``data`` within each partition and persist them for the duration of the context."""
    with persisted(
        data.map(partial(_bundle_batches, encoding), BUNDLE_SCHEMA)
    ) as bundles_df:
        yield BundledBlocks(bundles_df, encoding, data.partitions)


def _bundle_batches(
    encoding: Encoding, pieces: GroupedBatches
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(encoding)
    buffer = []
    num_entries = 0

    def flush_buffer() -> pa.RecordBatch:
        unscaled, *points = map(np.concatenate, zip(*buffer))
        buffer.clear()
        return pack_bundles(unscaled, Points(*points))

    for _, batch in pieces:
        scorable, points = encoder.scorable(batch)
        buffer.append((batch.numbers[scorable], *points))
        num_entries += len(points.numbers) * len(encoding.spec.names)
        if num_entries >= _BLOCK_ENTRIES:
            yield flush_buffer()
            num_entries = 0
    if buffer:
        yield flush_buffer()
