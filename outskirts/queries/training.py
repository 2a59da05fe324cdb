"""Queries that fit and save models."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.blocks import cached_blocks
from outskirts.operators.kmeans import (
    TOLERANCE,
    build_fit_table,
    refine_models,
    refine_trimmed,
)
from outskirts.operators.passes import compute_model_totals
from outskirts.plans import training
from outskirts.queries.inputs import Inputs
from outskirts.session import create_small_dataframe, work_folder
from outskirts.sources.models import save_detector


def train_sweep_from_csv(
    spark: SparkSession, data_dir: str, fraction: float = 1.0
) -> DataFrame:
    """Read the raw training files, then fit and save a model for each k in the sweep from 20 to 100."""
    input_path = Inputs(spark, data_dir).raw_folders("train_lines")
    work_dir = work_folder(spark, "sweep")
    sweep = training.sweep_files(
        spark,
        input_path,
        f"{work_dir}/models",
        fraction,
        metrics_path=f"{work_dir}/metrics",
    )
    total_rows = F.lit(sweep.total_rows).cast("long").alias("total_rows")
    return build_fit_table(spark, sweep.fits).select(
        "k", "prediction", "center", "train_rows", "mean_dist", total_rows, "used_rows"
    )


def sweep_to_spark_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Spark ML pipeline for each k in the sweep from 20 to 100, and summarize the reloaded models."""
    fits = training.sweep(
        Inputs(spark, data_dir).train,
        work_folder(spark, "spark-ml-sweep"),
        model_format="spark-ml",
    )
    return build_fit_table(spark, fits).select(
        "k", "prediction", "center", "train_rows", "threshold", "used_rows", "slots"
    )


def train_model(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Fit and save one model from the typed training table, and summarize the reloaded model."""
    fit = training.train(Inputs(spark, data_dir).train, k, work_folder(spark, "model"))
    return build_fit_table(spark, [fit]).select(
        "prediction",
        "center",
        "train_rows",
        "mean_dist",
        "threshold",
        "used_rows",
        "slots",
    )


def resume_training_sweep(
    spark: SparkSession, data_dir: str, stop_after: int = 40
) -> DataFrame:
    """Stop the sweep once k = ``stop_after`` is saved, then resume it, fitting only the missing models."""
    train_df = Inputs(spark, data_dir).train
    work_dir = work_folder(spark, "resumed-sweep")
    training.resume_sweep(
        train_df, f"{work_dir}/models", f"{work_dir}/metrics", stop_after=stop_after
    )
    models = training.resume_sweep(
        train_df, f"{work_dir}/models", f"{work_dir}/metrics"
    )
    return create_small_dataframe(
        spark,
        [
            (
                m.k,
                m.facts["run"],
                m.facts["used_rows"],
                list(m.centers),
                m.facts["score"],
            )
            for m in models
        ],
        "k int, fitted_in_run int, used_rows long, centers array<array<double>>, score double",
    )


def retrain_on_recent_days(
    spark: SparkSession,
    data_dir: str,
    base_date: date = date(2024, 1, 25),
    days: int = 30,
    k: int = 20,
) -> DataFrame:
    """Scheduled retraining: fit a new model on the raw files from the ``days`` days before ``base_date``."""
    base_path = Inputs(spark, data_dir).raw_folders("train_lines")
    work_dir = work_folder(spark, "retrained")
    fit = training.retrain_recent(
        spark, base_path, base_date, days, f"{work_dir}/model", k, f"{work_dir}/metrics"
    )
    folders = F.lit(fit.model.facts["folders"]).alias("folders")
    return build_fit_table(spark, [fit]).select(
        "prediction", "center", "train_rows", "threshold", "used_rows", folders, "slots"
    )


def train_on_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, k: int = 20
) -> DataFrame:
    """Fit centers on a random sample to save time, then compute thresholds on the full training set."""
    train_df = Inputs(spark, data_dir).train
    fit = training.train_sampled(
        train_df, k, work_folder(spark, "sampled-model"), fraction, key="conn_id"
    )
    sampled_rows = (
        F.lit(fit.model.facts["sampled_rows"]).cast("long").alias("sampled_rows")
    )
    return build_fit_table(spark, [fit]).select(
        "prediction",
        "center",
        "train_rows",
        "threshold",
        "cost",
        "used_rows",
        sampled_rows,
    )


def compare_preparations(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Fit with three preprocessing techniques to measure the effect of encoding and scaling."""
    fits = training.compare_techniques(
        Inputs(spark, data_dir).train, k, work_folder(spark, "run-history")
    )
    return build_fit_table(spark, fits).select(
        "technique",
        "prediction",
        "center",
        "train_rows",
        "mean_dist",
        "score",
        "used_rows",
        "slots",
    )


def warm_start_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the deployed model starting from its current centers, so that cluster IDs stay stable."""
    inputs = Inputs(spark, data_dir)
    deployed_model = inputs.deployed_model()
    with cached_blocks(inputs.train, deployed_model.spec) as blocks:
        (fit,) = refine_models(blocks, [deployed_model])
    save_detector(spark, fit.detector, work_folder(spark, "refitted-model"))
    center_shifts = np.linalg.norm(fit.model.centers - deployed_model.centers, axis=1)
    clusters = zip(
        range(deployed_model.k), fit.model.centers, fit.totals.rows, center_shifts
    )
    return create_small_dataframe(
        spark,
        [(*cluster, fit.iterations, fit.totals.cost.sum()) for cluster in clusters],
        "prediction int, center array<double>, train_rows long, moved double, rounds int, cost double",
    )


def trimmed_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit centers and thresholds excluding the farthest 1% of rows, which would mask future anomalies."""
    inputs = Inputs(spark, data_dir)
    deployed_model = inputs.deployed_model()
    with cached_blocks(inputs.train, deployed_model.spec) as blocks:
        fit = refine_trimmed(blocks, deployed_model)
        trimmed_rows = compute_model_totals(blocks, fit.model).rows - fit.totals.rows
    thresholds = np.where(fit.totals.max_dist < TOLERANCE, 0.0, fit.totals.max_dist)
    return create_small_dataframe(
        spark,
        zip(
            range(deployed_model.k),
            fit.model.centers,
            fit.totals.rows,
            trimmed_rows,
            thresholds,
        ),
        "prediction int, center array<double>, kept_rows long, trimmed_rows long, threshold double",
    )
