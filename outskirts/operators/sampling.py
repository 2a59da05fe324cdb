"""Sampling without replacement, deduplication and related row counts."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import quoted
from outskirts.functions.validity import is_complete
from outskirts.model import FeatureSpec
from outskirts.session import checkpointed

SAMPLE_SEED = 42

log = logging.getLogger(__name__)


class Sample(NamedTuple):
    rows: DataFrame
    sampled_rows: int
    total_rows: int


def uniform_random(seed: int = SAMPLE_SEED, key: str | None = None) -> Column:
    """Return a uniform value in [0, 1) per row. Pass a unique ``key`` to make it independent of partitioning."""
    if key is None:
        return F.rand(seed)
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.col(quoted(key))), 11
    ) / float(2**53)


def is_sampled(
    fraction: float, seed: int = SAMPLE_SEED, key: str | None = None
) -> Column:
    if not 0 <= fraction <= 1:
        raise ConfigurationError(
            f"the sample fraction must lie between 0 and 1, not {fraction}"
        )
    return F.lit(True) if fraction == 1 else uniform_random(seed, key) < fraction


def draw_sample(
    rows: DataFrame,
    fraction: float = 1.0,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
) -> Sample:
    """Draw a Bernoulli sample with probability ``fraction`` and return it with the sampled and total row counts."""
    in_sample = is_sampled(fraction, seed, key)
    sampled_count, total_count = (
        rows.select(in_sample.alias("drawn"))
        .agg(F.count_if("drawn"), F.count("*"))
        .first()
    )
    log.info("sampled %d of %d rows", sampled_count, total_count)
    return Sample(rows.filter(in_sample), sampled_count, total_count)


def thin_out_copies(rows: DataFrame, key: str = "conn_id") -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, so that heavily duplicated keys do not skew a later shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())


def distinct_records(rows: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the distinct feature rows, checkpointed to shared storage so that fitting does not repeat the shuffle."""
    return checkpointed(rows.select(*map(quoted, spec.columns)).distinct())


def count_dataset_rows(
    rows: DataFrame, spec: FeatureSpec, fraction: float = 1.0, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Compute exact counts of total, sampled, complete and distinct complete rows in one scan.

    Duplicates are partially aggregated within each task, so they do not skew the shuffle.
    """
    complete = is_complete(spec)
    return (
        rows.withColumn("_drawn", is_sampled(fraction, seed))
        .groupBy(*map(quoted, spec.columns))
        .agg(F.count("*").alias("_copies"), F.count_if("_drawn").alias("_drawn"))
        .agg(
            F.sum("_copies").alias("total_rows"),
            F.sum("_drawn").alias("sampled_rows"),
            F.sum(F.when(complete, F.col("_copies"))).alias("complete_rows"),
            F.count_if(complete).alias("distinct_records"),
        )
        .fillna(0)
    )
