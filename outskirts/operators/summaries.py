"""Single-pass summary statistics: mean, standard deviation and range of numeric features, and category counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.operators.blocks import Blocks, GroupedBatches

_SLOT_KEYS = ["group", "position", "category"]
_MEASURES = ("total", "squares", "lowest", "highest")
_PARTIAL_SCHEMA = """
    group string, position long, category string, row_count long,
    total double, squares double, lowest double, highest double
"""


class _Moments(NamedTuple):
    """Mergeable statistics per numeric feature: sum, sum of squared deviations from the mean, min and max."""

    row_count: int
    total: np.ndarray
    squares: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _Moments:
        total = values.sum(axis=0)
        centered = values - total / len(values)
        return cls(
            len(values),
            total,
            np.einsum("ij,ij->j", centered, centered),
            values.min(axis=0),
            values.max(axis=0),
        )

    def merged(self, other: _Moments) -> _Moments:
        row_count = self.row_count + other.row_count
        squared_mean_diff = np.square(
            self.total / self.row_count - other.total / other.row_count
        )
        return _Moments(
            row_count,
            self.total + other.total,
            self.squares
            + other.squares
            + squared_mean_diff * (self.row_count * other.row_count / row_count),
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )


def summarize_slots(blocks: Blocks) -> DataFrame:
    """Return summary statistics per ``group`` and feature slot, where ``position`` indexes the feature names.

    Numeric features get ``mean``, ``lowest``, ``highest`` and the sample standard deviation ``std``, which is
    exactly 0 if all values are equal. Categorical features get one row per ``category`` with its ``row_count``.

    Each task pre-aggregates to one row per slot before the shuffle. Sums of squares are centered on the mean
    to avoid catastrophic cancellation when the mean is large relative to the spread.
    """
    slot_window = Window.partitionBy(_SLOT_KEYS)
    mean_diff = F.col("total") / F.col("row_count") - F.col("mean")
    variance = F.try_divide(
        F.sum(F.col("squares") + F.col("row_count") * mean_diff * mean_diff),
        F.sum("row_count") - 1,
    )
    return (
        blocks.map(_compute_partial_summaries, _PARTIAL_SCHEMA)
        .withColumn(
            "mean",
            F.sum("total").over(slot_window) / F.sum("row_count").over(slot_window),
        )
        .groupBy(_SLOT_KEYS)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.first("mean").alias("mean"),
            F.when(F.min("lowest") < F.max("highest"), F.sqrt(variance))
            .otherwise(0.0)
            .alias("std"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
    )


def _compute_partial_summaries(pieces: GroupedBatches) -> Iterator[pa.RecordBatch]:
    moments: dict[str, _Moments] = {}
    category_counts: dict[tuple[str, int], Counter[str]] = defaultdict(Counter)
    for group, batch in pieces:
        batch_moments = _Moments.of(batch.numbers)
        moments[group] = (
            moments[group].merged(batch_moments) if group in moments else batch_moments
        )
        for position, codes in enumerate(batch.codes.T, start=batch.numbers.shape[1]):
            row_counts = zip(batch.values, np.bincount(codes).tolist())
            category_counts[group, position].update(
                {value: row_count for value, row_count in row_counts if row_count}
            )

    for group, (row_count, *measures) in moments.items():
        if width := len(measures[0]):
            yield _build_slot_batch(
                group,
                list(range(width)),
                [""] * width,
                [row_count] * width,
                np.array(measures),
            )
    for (group, position), counts in category_counts.items():
        zero_measures = np.zeros((len(_MEASURES), len(counts)))
        yield _build_slot_batch(
            group,
            [position] * len(counts),
            list(counts),
            list(counts.values()),
            zero_measures,
        )


def _build_slot_batch(
    group: str,
    positions: list[int],
    categories: list[str],
    row_counts: list[int],
    measures: np.ndarray,
) -> pa.RecordBatch:
    columns = {
        "group": [group] * len(positions),
        "position": positions,
        "category": categories,
        "row_count": row_counts,
    }
    return pa.RecordBatch.from_pydict(columns | dict(zip(_MEASURES, measures)))
