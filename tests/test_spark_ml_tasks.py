"""Tests for how Spark ML training data is partitioned across tasks."""

import pytest
from pyspark.sql import functions as F

from outskirts import FeatureSpec
from outskirts.sources.spark_ml import fit_spark_ml


def test_fit_splits_large_partition_and_uses_all_rows(spark):
    df = spark.range(300_000, numPartitions=1).selectExpr(
        "double(id % 2 * 100 + id % 5) AS x"
    )
    *_, scaler, kmeans = fit_spark_ml(df, FeatureSpec(("x",)), k=2, seed=1).stages
    partition_sizes = [
        size
        for _, size in kmeans.summary.predictions.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) <= 250_000
    assert sorted(
        center[0] * scaler.std[0] for center in kmeans.clusterCenters()
    ) == pytest.approx([2, 102])
