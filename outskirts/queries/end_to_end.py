"""Queries that train a model and then use it to detect anomalies."""

from __future__ import annotations

from datetime import date
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from outskirts.functions.validity import is_complete
from outskirts.model import Detector
from outskirts.operators.bisecting import fit_bisecting
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.evaluation import is_attack
from outskirts.operators.grouped import (
    fit_group_models,
    summarize_group_clusters,
    score_by_group,
)
from outskirts.operators.kmeans import (
    TOLERANCE,
    FitResult,
    fit_block_encoding,
    fit_kmeans,
    build_fit_table,
    refine_models,
    init_from_categories,
)
from outskirts.operators.sampling import distinct_records
from outskirts.operators.scoring import flag_anomalies_by_model
from outskirts.operators.seeding import FitRequest
from outskirts.operators.stability import compare_alarms_across_seeds
from outskirts.plans import training
from outskirts.plans.configured import (
    JobConfig,
    train_and_detect,
    train_and_detect_vectors,
)
from outskirts.plans.detection import detect_files
from outskirts.queries.inputs import Inputs
from outskirts.schema import BENIGN_LABEL, CONNECTION_FEATURES
from outskirts.session import work_folder
from outskirts.sources.files import load, save
from outskirts.sources.lines import RecordLayout, read_records, write_records

# Margin added to the thresholds of a reproducible fit, so that floating-point error cannot flip an anomaly flag.
_REPRODUCIBILITY_TOLERANCE = 1e-9
_EVENT_FIELDS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def train_then_detect(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Run end to end from raw files: train, save and reload a model, then write the anomalous test records."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_folder(spark, "train-then-detect")
    fit = training.train(
        read_records(spark, inputs.raw_folders("train_lines")), k, f"{work_dir}/model"
    )
    result = detect_files(
        spark,
        None,
        f"{work_dir}/model",
        inputs.raw_folders("test_lines"),
        f"{work_dir}/output",
    )
    return _build_cluster_report(fit, result.per_cluster())


def spark_ml_detection(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Fit and save a native Spark ML pipeline, import the saved copy, and detect anomalies with it."""
    inputs = Inputs(spark, data_dir)
    fit = training.train_spark_ml(inputs.train, k, work_folder(spark, "spark-ml-model"))
    return _build_cluster_report(fit, _aggregate_test_counts(inputs.test, fit.detector))


def configured_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run config-driven detection on order line items, training on every fifth order and testing on the rest."""
    work_dir = work_folder(spark, "configured")
    config = JobConfig.from_settings(
        {
            "numeric": ["l_quantity", "l_extendedprice", "l_discount", "l_tax"],
            "categorical": ["l_returnflag", "l_linestatus"],
            "k": 20,
            "model_destination": f"{work_dir}/model",
            "model_source": f"{work_dir}/model",
            "output": f"{work_dir}/output",
        }
    )
    fit, result = train_and_detect(
        *_split_train_test(Inputs(spark, data_dir).table("lineitem"), "l_orderkey"),
        config,
    )
    return _build_cluster_report(fit, result.per_cluster())


def own_schema_csv_detection(
    spark: SparkSession,
    data_dir: str,
    ks: tuple[int, ...] = (10, 20, 30),
    test_from: date = date(2024, 1, 16),
) -> DataFrame:
    """Sweep cluster counts and detect anomalies in raw user event files with a custom schema."""
    schema = StructType.fromDDL(_EVENT_FIELDS)
    work_dir = work_folder(spark, "event-files")
    events_df = Inputs(spark, data_dir).table("events").select(schema.names)
    is_train = F.coalesce(F.to_date("ts") < test_from, F.lit(False))
    splits = {"train": events_df.filter(is_train), "test": events_df.filter(~is_train)}
    has_line_breaks = [
        write_records(df, f"{work_dir}/{name}") for name, df in splits.items()
    ]
    layout = RecordLayout(
        schema, ("event_id", "ts", "user_id", "props"), any(has_line_breaks)
    )
    reports = []
    for fit in training.sweep_files(
        spark, f"{work_dir}/train", f"{work_dir}/models", ks=ks, layout=layout
    ).fits:
        model_path, output_path = (
            training.get_sweep_path(f"{work_dir}/{name}", fit.model.k)
            for name in ("models", "output")
        )
        result = detect_files(
            spark, None, model_path, f"{work_dir}/test", output_path, layout=layout
        )
        k_col = F.lit(fit.model.k).alias("k")
        value_std_col = F.lit(fit.model.encoding.stds[0]).alias("value_std")
        reports.append(
            _build_cluster_report(fit, result.per_cluster()).select(
                k_col, "*", value_std_col
            )
        )
    return reduce(DataFrame.union, reports)


def embedding_anomalies(
    spark: SparkSession, data_dir: str, length: int = 64, k: int = 10
) -> DataFrame:
    """Cluster precomputed embeddings without preprocessing, training on every fifth vector and testing on the rest."""
    work_dir = work_folder(spark, "vectors")
    train_df, test_df = _split_train_test(
        Inputs(spark, data_dir).table("embeddings"), "vec_id"
    )
    fit, result = train_and_detect_vectors(
        train_df,
        test_df,
        "embedding",
        length,
        k,
        f"{work_dir}/model",
        f"{work_dir}/output",
    )
    return _build_cluster_report(fit, result.per_cluster())


def seeded_kmeans_detection(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Initialize K-means from the means of the most frequent services, so that detection is deterministic."""
    inputs = Inputs(spark, data_dir)
    with cached_blocks(inputs.train, CONNECTION_FEATURES) as blocks:
        (fit,) = refine_models(
            blocks,
            [init_from_categories(blocks, fit_block_encoding(blocks), "service", k)],
        )
    detector = Detector(
        fit.model, tuple(np.add(fit.detector.thresholds, _REPRODUCIBILITY_TOLERANCE))
    )
    reported_threshold = F.when(F.col("threshold") < TOLERANCE, 0.0).otherwise(
        F.col("threshold")
    )
    report_df = _build_cluster_report(
        fit, _aggregate_test_counts(inputs.test, detector)
    )
    return report_df.withColumn("threshold", reported_threshold).drop(
        "used_rows", "scored_rows"
    )


def benign_only_detection(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Train only on benign rows, so that known attacks form no clusters, and count the detected attacks."""
    inputs = Inputs(spark, data_dir)
    fit = fit_kmeans(
        inputs.train.filter(F.col("label") == BENIGN_LABEL), CONNECTION_FEATURES, k
    )
    return _build_attack_detection_report(fit, inputs.test)


def distinct_record_detection(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Train on deduplicated records, so that duplicates do not bias the scaling or the cluster centers."""
    inputs = Inputs(spark, data_dir)
    fit = fit_kmeans(
        distinct_records(inputs.train, CONNECTION_FEATURES), CONNECTION_FEATURES, k
    )
    return _build_attack_detection_report(fit, inputs.test)


def bisecting_kmeans_detection(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Detect anomalies with bisecting K-means, using the same preprocessing and threshold rule as standard K-means."""
    inputs = Inputs(spark, data_dir)
    with cached_blocks(inputs.train, CONNECTION_FEATURES) as blocks:
        request = FitRequest(
            f"bisecting{k}",
            fit_block_encoding(blocks),
            k,
            technique="Bisecting K-means one-hot scaled",
        )
        fit = fit_bisecting(blocks, request)
    return _build_cluster_report(
        fit, _aggregate_test_counts(inputs.test, fit.detector), ["cost", "anomalies"]
    )


def per_service_models(
    spark: SparkSession, data_dir: str, k: int = 5, min_distinct: int = 50
) -> DataFrame:
    """Fit and save a small model per service, and score each test connection with the model for its service."""
    inputs = Inputs(spark, data_dir)
    path = work_folder(spark, "service-models")
    complete_filter = is_complete(CONNECTION_FEATURES)
    numeric_columns = CONNECTION_FEATURES.numeric
    fitted_df = fit_group_models(
        inputs.train.filter(complete_filter),
        "service",
        numeric_columns,
        k,
        min_distinct,
    )
    save(fitted_df, path, max_files=None)
    models_df = load(spark, path, schema=fitted_df.schema)
    scored_df = score_by_group(
        inputs.test.filter(complete_filter), models_df, "service", numeric_columns
    )
    return summarize_group_clusters(models_df, scored_df, "service")


def alarm_stability_across_seeds(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    seeds: tuple[int, ...] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """Refit with several random seeds and report how many of the models flag each test connection."""
    inputs = Inputs(spark, data_dir)
    return compare_alarms_across_seeds(
        inputs.train, inputs.test, CONNECTION_FEATURES, k, seeds
    )


def _split_train_test(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a table with no predefined train and test periods into disjoint sets by ``key`` modulo 5."""
    is_train = F.col(key) % 5 == 0
    return df.filter(is_train), df.filter(~is_train)


def _aggregate_test_counts(
    test_df: DataFrame, detector: Detector, *extra_aggs: Column
) -> DataFrame:
    count_aggs = (F.count("*").alias("test_rows"), F.sum("anomaly").alias("anomalies"))
    return (
        flag_anomalies_by_model(test_df, [detector])
        .groupBy("prediction")
        .agg(*count_aggs, *extra_aggs)
    )


def _build_attack_detection_report(fit: FitResult, test_df: DataFrame) -> DataFrame:
    true_positives = F.count_if((F.col("anomaly") == 1) & is_attack()).alias(
        "caught_attacks"
    )
    return _build_cluster_report(
        fit,
        _aggregate_test_counts(test_df, fit.detector, true_positives),
        ["anomalies", "caught_attacks"],
    )


def _build_cluster_report(
    fit: FitResult, cluster_counts_df: DataFrame, metrics: list[str] | None = None
) -> DataFrame:
    """Join each fitted cluster to its test counts and add the total training and test row counts."""
    return (
        build_fit_table(cluster_counts_df.sparkSession, [fit])
        .coalesce(1)
        .join(F.broadcast(cluster_counts_df), "prediction", "left")
        .fillna(0)
        .select(
            *("prediction", "center", "train_rows", "test_rows", "threshold"),
            *(metrics or ["anomalies"]),
            "used_rows",
            F.sum("test_rows")
            .over(Window.partitionBy("model_name"))
            .alias("scored_rows"),
        )
    )
