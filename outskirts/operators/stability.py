"""Measure the stability of anomaly flags across random initializations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outskirts.model import FeatureSpec
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.kmeans import fit_block_encoding, fit_models
from outskirts.operators.seeding import FitRequest
from outskirts.operators.triage import votes


def compare_alarms_across_seeds(
    train_df: DataFrame,
    test_df: DataFrame,
    spec: FeatureSpec,
    k: int,
    seeds: Sequence[int],
) -> DataFrame:
    """Fit one model per seed, in shared passes, and return every test connection flagged by at least one model.

    ``flagged_seeds`` lists the seeds whose models flag the connection, and ``firm`` is true if all of them do.
    """
    with cached_blocks(train_df, spec) as data:
        encoding = fit_block_encoding(data)
        requests = [FitRequest(f"seed{seed}", encoding, k, seed) for seed in seeds]
        detectors = {fit.model.name: fit.detector for fit in fit_models(data, requests)}
    return votes(
        test_df, [detectors[request.name] for request in requests], seeds
    ).select(
        "conn_id",
        F.lit(len(seeds)).alias("fits"),
        F.col("votes").alias("flagged_fits"),
        F.col("marks").alias("flagged_seeds"),
        (F.col("votes") / len(seeds)).alias("flagged_share"),
        (F.col("votes") == len(seeds)).alias("firm"),
    )
