"""Assign rows to clusters, fit thresholds, and flag anomalies.

Scoring is a narrow transformation with no shuffle or join, and also supports streaming DataFrames. Multiple
models share one scan. Everything collected or broadcast here has one row per cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import project_once, constant_array
from outskirts.functions.nearest import (
    DISTANCE_TOTALS_SCHEMA,
    distance_totals,
    nearest_centers,
)
from outskirts.functions.validity import is_complete
from outskirts.functions.vectors import FEATURE_ARRAYS, feature_arrays
from outskirts.model import (
    ClusterModel,
    Detector,
    FeatureSpec,
    validate_total_model_size,
)
from outskirts.operators.validation import require_scorable
from outskirts.session import create_small_dataframe

# How to handle a row with a null, NaN or infinite feature or an unseen category. "skip" leaves it unscored,
# "error" rejects the whole input, and "keep" scores it if only its categorical features are invalid.
InvalidRowPolicy = Literal["skip", "keep", "error"]
INVALID_ROW_POLICIES = get_args(InvalidRowPolicy)


def assign_all(
    df: DataFrame, models: Sequence[ClusterModel], policy: InvalidRowPolicy = "skip"
) -> DataFrame:
    """Return each scorable (row, model) pair with ``model_position``, ``prediction``, ``dist`` and ``model_name``."""
    return _with_nearest_centers(df, models, policy, F.inline).select(
        "*", model_name(models)
    )


def model_name(models: Sequence[ClusterModel]) -> Column:
    """Look up the name of the model at ``model_position``."""
    return constant_array([model.name for model in models], "string")[
        F.col("model_position")
    ].alias("model_name")


def assign(
    df: DataFrame, model: ClusterModel, policy: InvalidRowPolicy = "skip"
) -> DataFrame:
    """Return the scorable rows with their nearest cluster (``prediction``) and Euclidean distance to it (``dist``)."""
    return _with_nearest_centers(df, [model], policy, F.inline).drop("model_position")


def assign_as_columns(df: DataFrame, **models: ClusterModel) -> DataFrame:
    """Add a struct column with ``prediction`` and ``dist`` per named model; null if the model cannot score the row."""
    assigned_df = _with_nearest_centers(
        df,
        list(models.values()),
        "skip",
        lambda nearest: project_once({"_found": nearest}),
    )
    by_position = F.map_from_arrays("_found.model_position", "_found")
    return assigned_df.withColumns(
        {name: by_position[position] for position, name in enumerate(models)}
    ).drop("_found")


def flag_anomalies_by_model(
    df: DataFrame, detectors: Sequence[Detector], policy: InvalidRowPolicy = "skip"
) -> DataFrame:
    """Return the output of ``assign_all`` with each model's ``threshold`` and a 0/1 ``anomaly`` flag."""
    assigned_df = assign_all(df, [detector.model for detector in detectors], policy)
    thresholds = constant_array(
        [detector.thresholds for detector in detectors], "array<double>"
    )
    return with_anomaly_flag(
        assigned_df, thresholds[F.col("model_position")][F.col("prediction")]
    ).drop("model_position")


def flag_anomalies(
    df: DataFrame, detector: Detector, policy: InvalidRowPolicy = "skip"
) -> DataFrame:
    """Add ``prediction``, ``dist``, ``threshold``, a 0/1 ``anomaly`` flag and a ``status`` to every row.

    The status is 'scored', 'incomplete' or 'unlisted'. Unscored rows have null results and an ``anomaly`` of 0.
    """
    model = detector.model
    assigned_df = _with_nearest_centers(df, [model], policy, F.inline_outer).drop(
        "model_position"
    )
    status = (
        F.when(F.isnotnull("prediction"), "scored")
        .when(is_complete(model.spec), "unlisted")
        .otherwise("incomplete")
    )
    threshold = constant_array(detector.thresholds, "double")[F.col("prediction")]
    return with_anomaly_flag(assigned_df, threshold).withColumn("status", status)


def anomalies(
    df: DataFrame, detector: Detector, policy: InvalidRowPolicy = "skip"
) -> DataFrame:
    """Return the rows whose distance strictly exceeds their cluster's threshold."""
    return flag_anomalies(df, detector, policy).filter("anomaly = 1").drop("status")


def with_anomaly_flag(assigned_df: DataFrame, threshold: Column) -> DataFrame:
    """Add ``threshold`` and ``anomaly``. Spark orders NaN above every number, so it is excluded explicitly."""
    anomaly_flag = F.expr("if(dist > threshold AND NOT isnan(dist), 1, 0)")
    return assigned_df.withColumn("threshold", threshold).withColumn(
        "anomaly", anomaly_flag
    )


def fit_detectors(
    train_df: DataFrame,
    models: Sequence[ClusterModel],
    policy: InvalidRowPolicy = "skip",
) -> list[Detector]:
    """Use each cluster's maximum training distance as its threshold, or 0 for an empty cluster."""
    thresholds = [[0.0] * model.k for model in models]
    max_dist_df = (
        _aggregate_batch_distances(train_df, models, policy)
        .groupBy("model_position", "prediction")
        .max("max_dist")
    )
    for position, cluster, dist in max_dist_df.collect():
        thresholds[position][cluster] = dist
    return [Detector(model, tuple(values)) for model, values in zip(models, thresholds)]


def fit_detector(
    train_df: DataFrame, model: ClusterModel, policy: InvalidRowPolicy = "skip"
) -> Detector:
    return fit_detectors(train_df, [model], policy)[0]


def build_center_table(
    spark: SparkSession, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return one row per model and cluster, with its ``center``."""
    rows = [
        (model.name, cluster, center)
        for model in models
        for cluster, center in enumerate(model.centers)
    ]
    return create_small_dataframe(
        spark, rows, "model_name string, prediction int, center array<double>"
    )


def join_cluster_centers(
    cluster_stats_df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Left join each cluster's ``center`` to its aggregates. Unmatched clusters get null aggregates."""
    centers_df = build_center_table(cluster_stats_df.sparkSession, models)
    return centers_df.join(
        F.broadcast(cluster_stats_df), ["model_name", "prediction"], "left"
    )


def aggregate_cluster_distances(
    df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Compute ``row_count``, ``dist_sum``, ``cost``, ``mean_dist`` and ``max_dist`` per model and cluster.

    Empty clusters get zeros.
    """
    cluster_stats_df = (
        _aggregate_batch_distances(df, models)
        .groupBy(model_name(models), "prediction")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("dist_sum").alias("dist_sum"),
            F.sum("cost").alias("cost"),
            (F.sum("dist_sum") / F.sum("row_count")).alias("mean_dist"),
            F.max("max_dist").alias("max_dist"),
        )
    )
    return join_cluster_centers(cluster_stats_df, models).fillna(0)


def aggregate_cluster_distances_by(
    df: DataFrame, models: Sequence[ClusterModel], group_col: str
) -> DataFrame:
    """Compute ``row_count`` and ``max_dist`` for each observed combination of model, cluster and ``group_col``."""
    group_value = F.col("group").cast(df.schema[group_col].dataType).alias(group_col)
    return (
        _aggregate_batch_distances(df, models, group=F.col(group_col))
        .groupBy(model_name(models), "prediction", group_value)
        .agg(F.sum("row_count").alias("row_count"), F.max("max_dist").alias("max_dist"))
    )


def find_farthest_rows(df: DataFrame, model: ClusterModel, key: str) -> DataFrame:
    """Return ``row_count``, ``mean_dist``, ``max_dist`` and the farthest row's ``key`` (lowest on ties) per cluster."""
    cluster_stats_df = (
        assign(df, model)
        .groupBy("prediction")
        .agg(
            F.count("*").alias("row_count"),
            F.avg("dist").alias("mean_dist"),
            F.max("dist").alias("max_dist"),
            F.min(F.struct(-F.col("dist"), key))[key].alias(f"farthest_{key}"),
        )
        .withColumn("model_name", F.lit(model.name))
    )
    return join_cluster_centers(cluster_stats_df, [model]).fillna(
        0, ["row_count", "mean_dist", "max_dist"]
    )


def compute_model_scores(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Return one row of metrics per model.

    ``score`` is the unweighted mean of the per-cluster mean distances, counting empty clusters as 0.
    """
    return (
        aggregate_cluster_distances(df, models)
        .groupBy("model_name")
        .agg(
            F.count("*").cast("int").alias("k"),
            F.sum("row_count").alias("scored_rows"),
            F.sum("dist_sum").alias("dist_sum"),
            F.sum("cost").alias("cost"),
            F.count_if(F.col("row_count") == 0).cast("int").alias("empty_clusters"),
            F.avg("mean_dist").alias("score"),
        )
    )


def _aggregate_batch_distances(
    df: DataFrame,
    models: Sequence[ClusterModel],
    policy: InvalidRowPolicy = "skip",
    group: Column | None = None,
) -> DataFrame:
    """Pre-aggregate distances per Arrow batch to avoid sending per-row results from Python back to the JVM."""
    group_key = F.lit(None) if group is None else group
    features_df = df.select(
        feature_arrays(_validate_scoring_inputs(df, models, policy)),
        group_key.cast("string").alias("group"),
    )
    return features_df.mapInArrow(
        partial(distance_totals, models, policy == "keep"), DISTANCE_TOTALS_SCHEMA
    )


def _with_nearest_centers(
    df: DataFrame,
    models: Sequence[ClusterModel],
    policy: InvalidRowPolicy,
    generator: Callable[[Column], Column],
) -> DataFrame:
    """Add the nearest centers through a Spark ``generator``, so that a downstream filter does not recompute them."""
    features_df = df.select(
        "*", feature_arrays(_validate_scoring_inputs(df, models, policy))
    )
    if conflicting_cols := {"model_position", "prediction", "dist"}.intersection(
        df.columns
    ):
        raise ConfigurationError(
            f"drop or rename column {', '.join(sorted(conflicting_cols))} before scoring"
        )
    return features_df.select(
        "*", generator(nearest_centers(models, policy == "keep"))
    ).drop(*FEATURE_ARRAYS)


def _validate_scoring_inputs(
    df: DataFrame, models: Sequence[ClusterModel], policy: InvalidRowPolicy
) -> FeatureSpec:
    """Validate that ``df`` can be scored under ``policy`` and return the models' shared feature spec."""
    if policy not in INVALID_ROW_POLICIES:
        raise ConfigurationError(
            f"the policy must be one of {INVALID_ROW_POLICIES}, not {policy!r}"
        )
    if len({model.spec for model in models}) != 1:
        raise ConfigurationError(
            "scoring needs at least one model, and all must use the same feature columns"
        )
    validate_total_model_size(models)
    models[0].spec.require_in(df.schema)
    if policy == "error":
        for encoding in dict.fromkeys(model.encoding for model in models):
            require_scorable(df, encoding)
    return models[0].spec
