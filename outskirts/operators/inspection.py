"""Inspect a model's clusters: membership, feature profiles and distinct counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import constant_array, quoted
from outskirts.functions.geometry import Centers, Encoder, VectorAccumulator
from outskirts.model import ClusterModel, Encoding
from outskirts.operators.blocks import GroupedBatches, uncached_blocks
from outskirts.operators.preparation import with_features
from outskirts.operators.scoring import (
    assign,
    build_center_table,
    aggregate_cluster_distances,
)

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%, in at most 16 KB per cluster.
_SKETCH_BITS = 14


def cluster_sizes(df: DataFrame, model: ClusterModel) -> list[int]:
    """Return the number of rows in each cluster."""
    return [
        size
        for _, size in sorted(
            aggregate_cluster_distances(df, [model])
            .select("prediction", "row_count")
            .collect()
        )
    ]


def members(
    df: DataFrame, model: ClusterModel, cluster: int | None = None
) -> DataFrame:
    """Return a cluster's rows with ``features`` and ``dist``. Defaults to the largest cluster (lowest ID on ties)."""
    if cluster is None:
        sizes = cluster_sizes(df, model)
        cluster = sizes.index(max(sizes))
    if not 0 <= cluster < model.k:
        raise ConfigurationError(f"model {model.name} has no cluster {cluster}")
    return with_features(
        assign(df, model).filter(F.col("prediction") == cluster), model.encoding
    )


def profile_clusters(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Return the stored center (scaled and in original units) and the member mean per cluster and feature slot."""
    encoding = model.encoding
    center_slots_df = build_center_table(df.sparkSession, [model]).select(
        "prediction", F.posexplode("center").alias("slot", "center_scaled")
    )
    return center_slots_df.join(
        _slot_totals(df, model), ["prediction", "slot"], "left"
    ).select(
        "prediction",
        "slot",
        constant_array(encoding.slot_names, "string")[F.col("slot")].alias("slot_name"),
        "center_scaled",
        (
            F.col("center_scaled")
            * constant_array(encoding.stds, "double")[F.col("slot")]
        ).alias("center_value"),
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        (F.col("total") / F.col("row_count")).alias("member_mean"),
    )


def _slot_totals(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Compute the unscaled ``total`` and the ``row_count`` per non-empty cluster and feature slot."""
    unscaled_encoding = Encoding.unscaled(model.spec, model.encoding.categories)

    def aggregate_partition(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.encoding)
        unscaled_encoder = Encoder(unscaled_encoding)
        centers = Centers(model)
        sizes = np.zeros(model.k, dtype=np.int64)
        sums = VectorAccumulator(unscaled_encoding, model.k)
        for _, batch in batches:
            clusters, _ = centers.nearest(encoder.scorable(batch)[1])
            sizes += np.bincount(clusters, minlength=model.k)
            sums.add(unscaled_encoder.scorable(batch)[1], clusters)
        if len(non_empty := np.flatnonzero(sizes).astype(np.int32)):
            totals = list(sums.totals()[non_empty])
            yield pa.RecordBatch.from_pydict(
                {"prediction": non_empty, "size": sizes[non_empty], "totals": totals}
            )

    return (
        uncached_blocks(df, model.spec)
        .map(aggregate_partition, "prediction int, size long, totals array<double>")
        .select("prediction", "size", F.posexplode("totals").alias("slot", "total"))
        .groupBy("prediction", "slot")
        .agg(F.sum("total").alias("total"), F.sum("size").alias("row_count"))
    )


def estimate_distinct_counts(
    df: DataFrame, model: ClusterModel, host_col: str = "host_id"
) -> DataFrame:
    """Count rows and estimate distinct records and hosts per cluster. Low cardinality in either suggests a flood."""
    record_hash = F.expr(f"xxhash64({', '.join(map(quoted, model.spec.columns))})")
    return (
        assign(df, model)
        .select("prediction", record_hash.alias("record"), host_col)
        .groupBy("prediction")
        .agg(
            F.count("*").alias("row_count"),
            _estimate_distinct("record").alias("distinct_records"),
            _estimate_distinct(host_col).alias("distinct_hosts"),
        )
    )


def _estimate_distinct(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))
