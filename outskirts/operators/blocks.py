"""Represent a table's complete rows as small matrices for linear algebra and iterative algorithms.

Converting Spark rows to Arrow costs several times as much as one K-means iteration, so a fit converts
them once and caches them as compressed blocks. The cache is a regular persisted DataFrame that keeps
its lineage, so blocks are recomputed after executor loss. Blocks store unscaled values and can be
shared by models with different encodings.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.functions.geometry import Batch
from outskirts.functions.vectors import CATEGORIES, NUMBERS, feature_arrays
from outskirts.model import FeatureSpec
from outskirts.session import checkpointed, partition_count, persisted

# Repartition below this many partitions per core, where skewed partitions would slow down every pass.
_PARTITIONS_PER_CORE = 2
_CODEC = "lz4"
_BLOCK_SCHEMA = "group string, rows_read long, size long, numbers binary, codes binary, values array<string>"

GroupedBatches = Iterator[tuple[str, Batch]]


@dataclass(frozen=True)
class Blocks:
    """A DataFrame with a ``read`` function that decodes each partition into ``(group, batch)`` pairs.

    If ``grouped`` is true, each group has its own model; otherwise all rows have an empty string as their group key.
    """

    frame: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], GroupedBatches]
    spec: FeatureSpec
    partitions: int
    grouped: bool

    def map(
        self, func: Callable[[GroupedBatches], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the ``(group, batch)`` pairs of each partition."""
        read = self.read
        return self.frame.mapInArrow(lambda stored: iter(func(read(stored))), schema)

    def groups(self) -> DataFrame:
        """Return the distinct ``group`` keys that have complete rows in the cached blocks."""
        return self.frame.filter("size > 0").select("group").distinct()

    def rows_read(self) -> int:
        """Return the input row count of the cached blocks, including incomplete rows."""
        return self.frame.agg(F.sum("rows_read")).first()[0] or 0

    def only(self, groups: Collection[str]) -> Blocks:
        """Filter to ``groups`` before the data is sent to Python workers."""
        return replace(self, frame=self.frame.filter(F.col("group").isin(*groups)))

    def routed(self, router: Callable[[Batch], GroupedBatches]) -> Blocks:
        """Return a view of these blocks that ``router`` splits into groups on every read."""
        read = self.read

        def read_routed(stored: Iterator[pa.RecordBatch]) -> GroupedBatches:
            for _, batch in read(stored):
                yield from router(batch)

        return replace(self, read=read_routed, grouped=True)


def uncached_blocks(
    rows: DataFrame, spec: FeatureSpec, group: Column | None = None
) -> Blocks:
    """Build blocks of complete rows that are reread from the source on every pass, dropping null ``group`` keys.

    Rows are not shuffled, so even a heavily skewed group stays distributed across all tasks.
    """
    spec.require_in(rows.schema)
    if group is None:
        features_df = rows.select(feature_arrays(spec))
    else:
        features_df = (
            rows.select(feature_arrays(spec), group.cast("string").alias("group"))
            .filter("group IS NOT NULL")
            .sortWithinPartitions("group")
        )
    return Blocks(
        features_df,
        _iter_complete_batches,
        spec,
        partition_count(rows),
        grouped=group is not None,
    )


@contextmanager
def cached_blocks(
    rows: DataFrame, spec: FeatureSpec, group: Column | None = None
) -> Iterator[Blocks]:
    """Build blocks as in ``uncached_blocks`` and persist them in memory or on disk for the duration of the context."""
    source = uncached_blocks(rows, spec, group)
    packed_df = source.frame.mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
    num_partitions = source.partitions
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if num_partitions < _PARTITIONS_PER_CORE * num_cores:
        # Checkpoint before the shuffle because a retried task could produce different block boundaries.
        packed_df = checkpointed(packed_df).repartition(num_cores)
        num_partitions = num_cores
    with persisted(packed_df):
        yield replace(
            source,
            frame=packed_df,
            read=partial(_unpack_blocks, spec),
            partitions=num_partitions,
        )


def _iter_complete_batches(batches: Iterator[pa.RecordBatch]) -> GroupedBatches:
    return (
        (group, batch)
        for group, batch, _ in _iter_batches_with_counts(batches)
        if len(batch.numbers)
    )


def _iter_batches_with_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Batch, int]]:
    """Yield the group key, complete rows (possibly none) and input row count for each contiguous group slice."""
    for rows in batches:
        for group, group_rows in _split_by_group(rows):
            yield group, Batch.from_arrow(
                group_rows[NUMBERS], group_rows[CATEGORIES]
            ).complete(), len(group_rows)


def _split_by_group(rows: pa.RecordBatch) -> list[tuple[str, pa.RecordBatch]]:
    if "group" not in rows.column_names:
        return [("", rows)]
    codes = rows["group"].dictionary_encode().indices.to_numpy()
    offsets = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
    return [
        (rows["group"][start].as_py(), rows[start:stop])
        for start, stop in pairwise(offsets)
    ]


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group, batch, rows_read in _iter_batches_with_counts(batches):
        yield pa.RecordBatch.from_pydict(
            {
                "group": [group],
                "rows_read": [rows_read],
                "size": [len(batch.numbers)],
                "numbers": [pa.compress(batch.numbers.tobytes(), _CODEC, asbytes=True)],
                "codes": [pa.compress(batch.codes.tobytes(), _CODEC, asbytes=True)],
                "values": pa.array([batch.values], pa.list_(pa.string())),
            }
        )


def _unpack_blocks(
    spec: FeatureSpec, stored: Iterator[pa.RecordBatch]
) -> GroupedBatches:
    for record_batch in stored:
        for index in np.flatnonzero(record_batch["size"]):
            (block,) = record_batch.slice(index, 1).to_pylist()
            numbers = _decompress_matrix(
                block["numbers"], block["size"], len(spec.numeric), np.float64
            )
            codes = _decompress_matrix(
                block["codes"], block["size"], len(spec.categorical), np.int32
            )
            yield block["group"], Batch(numbers, codes, block["values"])


def _decompress_matrix(
    compressed: bytes, rows: int, columns: int, dtype: type
) -> np.ndarray:
    buffer = pa.decompress(
        compressed, rows * columns * np.dtype(dtype).itemsize, _CODEC
    )
    return np.frombuffer(buffer, dtype).reshape(rows, columns)
