"""Utilities for limiting Arrow batch sizes and indexing the ragged arrays they contain."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

type Batches = Iterable[pa.RecordBatch]

BATCH_BYTES, SLICE_BYTES = 1 << 22, 1 << 21
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Minimum size counted per row, which also bounds the row count in slices of very short texts.
_ROW_BYTES = 1 << 10


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` on large values. If no batch byte limit is configured, set one for the rest of the session.

    With Spark's defaults, batches of full texts use hundreds of megabytes of off-heap memory per task.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def slice_text_batches(
    batches: Batches, column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``size`` bytes of ``column`` to bound each task's working memory."""
    for batch in filter(len, batches):
        offsets = sizes_to_offsets(
            np.maximum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy(), _ROW_BYTES
            )
        )
        for start, stop in pairwise(
            run_bounds(offsets[:-1] * round(offsets[-1] / size) // offsets[-1])
        ):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``column`` so that all rows with the same key are in the same batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_bounds(batch[column].to_numpy())[-2]
        if last_group_start or (
            buffered and buffered[-1][column][0] != batch[column][0]
        ):
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row of a ragged array as binary, which Spark transfers far more cheaply than numeric arrays."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def from_binary(array: pa.Array, dtype: type | str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a string or binary column into values and offsets. The column must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
