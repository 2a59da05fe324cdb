"""Estimate clustering scores using importance sampling.

The score weights all clusters equally, and a single outlier can dominate its cluster's mean, so the
error from uniform sampling often exceeds the score itself. Instead, a row's inclusion probability
increases with its vector norm, which is cheap to compute and large for outliers and rare rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import project_once
from outskirts.functions.vectors import squared_norm
from outskirts.model import ClusterModel
from outskirts.operators.sampling import SAMPLE_SEED, uniform_random
from outskirts.operators.scoring import assign_all, join_cluster_centers

DEFAULT_FRACTION = 0.1


def estimate_scores(
    df: DataFrame,
    models: Sequence[ClusterModel],
    fraction: float = DEFAULT_FRACTION,
    seed: int = SAMPLE_SEED,
    key: str | None = None,
) -> DataFrame:
    """Estimate each model's ``score`` and ``standard_error`` in a single scan.

    Each row is sampled with a probability of at least ``fraction``.
    """
    if not 0 < fraction <= 1:
        raise ConfigurationError(
            f"the sample fraction must be above 0 and at most 1, not {fraction}"
        )
    encoding = models[0].encoding
    # After scaling, a row with common categories has a squared norm of about 1 per feature.
    oversampling_factor = F.greatest(
        F.lit(1.0), squared_norm(encoding) / len(encoding.spec.names)
    )
    sample_df = _weighted_sample(df, oversampling_factor * fraction, seed, key)
    return _aggregate_scores(assign_all(sample_df, models), models)


def _weighted_sample(
    df: DataFrame, probability: Column, seed: int, key: str | None
) -> DataFrame:
    """Sample each row with its own probability, capped at 1, and add the inverse probability as ``_weight``."""
    weighted_df = df.select(
        "*", project_once({"_weight": 1 / F.least(F.lit(1.0), probability)})
    )
    return weighted_df.filter(uniform_random(seed, key) * F.col("_weight") < 1)


def _aggregate_scores(
    assigned_df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    moments = [
        f"sum(_weight * (_weight - 1) * pow(dist, {power})) AS moment{power}"
        for power in range(3)
    ]
    agg_exprs = (
        "count(*) AS drawn",
        "sum(_weight) AS size",
        "sum(_weight * dist) / sum(_weight) AS mean",
        *moments,
    )
    sum_of_squares = F.expr(
        "greatest(moment2 - 2 * mean * moment1 + mean * mean * moment0, 0)"
    )
    cluster_stats_df = (
        assigned_df.groupBy("model_name", "prediction")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("variance", sum_of_squares / F.col("size") ** 2)
    )
    return (
        join_cluster_centers(cluster_stats_df, models)
        .fillna(0)
        .groupBy("model_name")
        .agg(
            F.count("*").cast("int").alias("k"),
            F.sum("drawn").alias("sampled_rows"),
            F.round(F.sum("size")).cast("long").alias("estimated_rows"),
            F.avg("mean").alias("score"),
            (F.sqrt(F.sum("variance")) / F.count("*")).alias("standard_error"),
        )
    )
