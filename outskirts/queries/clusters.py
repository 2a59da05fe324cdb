"""Queries on the clusters of the saved models: members, thresholds and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.validity import is_complete
from outskirts.operators.blocks import cached_blocks
from outskirts.operators.estimation import DEFAULT_FRACTION, estimate_scores
from outskirts.operators.inspection import (
    estimate_distinct_counts,
    members,
    profile_clusters,
)
from outskirts.operators.projection import compute_principal_components
from outskirts.operators.quality import compare_cluster_counts, compute_silhouettes
from outskirts.operators.scoring import (
    assign,
    assign_as_columns,
    aggregate_cluster_distances,
    find_farthest_rows,
)
from outskirts.operators.thresholds import estimate_distance_quantiles
from outskirts.plans.training import report_scores
from outskirts.queries import sql
from outskirts.queries.inputs import SWEEP_MODELS, Inputs
from outskirts.schema import CONNECTION_FEATURES
from outskirts.session import get_persistent_dir, work_folder
from outskirts.sources.models import load_model, save_model


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scorable training connection with its nearest cluster and its distance to that center."""
    inputs = Inputs(spark, data_dir)
    return assign(inputs.train, inputs.deployed_model()).select(
        "conn_id", "prediction", "dist"
    )


ASSIGN_CLUSTERS_SQL = f"SELECT conn_id, prediction, dist FROM {sql.build_assignment_subquery('train_connections')}"


def cluster_members(
    spark: SparkSession, data_dir: str, cluster: int | None = None
) -> DataFrame:
    """Return the feature vectors and distances of the training connections in a cluster (default: the largest)."""
    inputs = Inputs(spark, data_dir)
    return members(inputs.train, inputs.deployed_model(), cluster).select(
        "conn_id", "prediction", "features", "dist"
    )


CLUSTER_MEMBERS_SQL = f"""
    WITH {sql.trained()}
    SELECT conn_id, prediction, features, dist FROM trained
    WHERE prediction = (SELECT first(prediction ORDER BY train_rows DESC, prediction) FROM clusters)
"""


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's stored center and the mean of its currently assigned training rows, in original units."""
    inputs = Inputs(spark, data_dir)
    return profile_clusters(inputs.train, inputs.deployed_model()).withColumnRenamed(
        "row_count", "train_rows"
    )


CLUSTER_PROFILES_SQL = f"""
    WITH {sql.trained()}
    SELECT prediction, slot::INT AS slot, slot_name, center_scaled, center_scaled * std AS center_value, train_rows,
           member_mean
    FROM (SELECT prediction, train_rows, unnest(range(len(stds))) AS slot, unnest({sql.SLOT_NAMES}) AS slot_name,
                 unnest(center) AS center_scaled, unnest(stds) AS std
          FROM clusters JOIN saved_models USING (model_name))
    LEFT JOIN (SELECT prediction, slot, avg(entry) AS member_mean
               FROM (SELECT prediction, unnest(range(len(stds))) AS slot, unnest(unscaled) AS entry FROM trained)
               GROUP BY ALL) USING (prediction, slot)
"""


def cluster_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's threshold (its maximum training distance) and the connection at that distance."""
    inputs = Inputs(spark, data_dir)
    return find_farthest_rows(
        inputs.train, inputs.deployed_model(), "conn_id"
    ).selectExpr(
        "prediction",
        "row_count AS train_rows",
        "max_dist AS threshold",
        "mean_dist",
        "farthest_conn_id",
    )


CLUSTER_THRESHOLDS_SQL = f"""
    WITH {sql.trained()}
    SELECT prediction, train_rows, threshold, mean_dist, min(conn_id) FILTER (dist = threshold) AS farthest_conn_id
    FROM clusters LEFT JOIN trained USING (prediction) GROUP BY ALL
"""


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sweep's models by their distances on training and test data, and mark the best score."""
    inputs = Inputs(spark, data_dir)
    return compare_cluster_counts(
        inputs.train, inputs.test, inputs.models(*SWEEP_MODELS)
    ).drop("scored_rows")


CHOOSE_CLUSTER_COUNT_SQL = f"""
    WITH {sql.build_detection_ctes(models=sql.SWEEP_MODEL_FILTER)}
    SELECT model_name, k, coalesce(dist_sum, 0) AS dist_sum, coalesce(cost, 0) AS cost, empty_clusters, score,
           coalesce(test_means, 0) / k AS test_score, row_number() OVER (ORDER BY score, k) = 1 AS is_best
    FROM (SELECT model_name, k, count(*) FILTER (train_rows = 0)::INT AS empty_clusters, avg(mean_dist) AS score
          FROM clusters GROUP BY ALL)
    LEFT JOIN (SELECT model_name, sum(dist) AS dist_sum, sum(dist * dist) AS cost
               FROM trained GROUP BY ALL) USING (model_name)
    LEFT JOIN (SELECT model_name, sum(mean) AS test_means
               FROM (SELECT model_name, prediction, avg(dist) AS mean FROM judged GROUP BY ALL)
               GROUP BY ALL) USING (model_name)
"""


def score_run_report(
    spark: SparkSession, data_dir: str, metrics_path: str | None = None
) -> DataFrame:
    """Score every saved model on the training data and append technique, score and duration to the run history.

    Sessions with the same settings share one history, stored by default under ``spark.checkpoint.dir`` or else in
    the warehouse. Only this run's reports are returned. All models are scored in one scan and share its duration.
    """
    inputs = Inputs(spark, data_dir)
    return report_scores(
        inputs.train,
        inputs.models(),
        metrics_path or get_persistent_dir(spark, "run-history"),
    )


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each model to its own path, reload it, and aggregate test distances per cluster with the reloaded copy."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_folder(spark, "models")
    reloaded_models = []
    for model in inputs.models():
        save_model(spark, model, f"{work_dir}/{model.name}")
        reloaded_models.append(load_model(spark, f"{work_dir}/{model.name}"))
    return aggregate_cluster_distances(inputs.test, reloaded_models).selectExpr(
        "model_name", "prediction", "center", "row_count AS test_rows", "dist_sum"
    )


MODEL_ROUND_TRIP_SQL = f"""
    SELECT model_name, prediction, center, coalesce(test_rows, 0) AS test_rows, coalesce(dist_sum, 0) AS dist_sum
    FROM (SELECT model_name, unnest(range(len(centers)))::INT AS prediction, unnest(centers) AS center
          FROM saved_models)
    LEFT JOIN (SELECT model_name, prediction, count(*) AS test_rows, sum(dist) AS dist_sum
               FROM {sql.build_assignment_subquery("test_connections", models="true")} GROUP BY ALL) USING (model_name, prediction)
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cluster's silhouette score over all training rows."""
    inputs = Inputs(spark, data_dir)
    return compute_silhouettes(inputs.train, inputs.deployed_model()).withColumnRenamed(
        "row_count", "train_rows"
    )


CLUSTER_SILHOUETTE_SQL = f"""
    WITH {sql.trained()},
    shapes AS (
        SELECT prediction AS other, list(mean ORDER BY slot) AS mean, sum(variance) AS variance, max(size) AS size
        FROM (SELECT prediction, slot, avg(entry) AS mean, var_pop(entry) AS variance, count(*) AS size
              FROM (SELECT prediction, unnest(range(len(stds))) AS slot, unnest(features) AS entry FROM trained)
              GROUP BY ALL)
        GROUP BY ALL),
    gaps AS (
        SELECT conn_id, prediction, min(gap * size / nullif(size - 1, 0)) FILTER (other = prediction) AS a,
               min(gap) FILTER (other <> prediction) AS b
        FROM (SELECT conn_id, prediction, other, size, list_distance(features, mean) ** 2 + variance AS gap
              FROM trained JOIN shapes ON size > 0)
        GROUP BY ALL),
    widths AS (SELECT prediction, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS width FROM gaps)
    SELECT prediction, count(*) AS train_rows, avg(width) AS silhouette,
           (SELECT avg(width) FROM widths) AS overall_silhouette
    FROM widths GROUP BY prediction
"""


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the training distances per saved model and cluster."""
    inputs = Inputs(spark, data_dir)
    return estimate_distance_quantiles(inputs.train, inputs.models()).withColumnRenamed(
        "row_count", "train_rows"
    )


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct record and host counts per cluster, to identify clusters dominated by duplicates."""
    inputs = Inputs(spark, data_dir)
    return estimate_distinct_counts(
        inputs.train, inputs.deployed_model()
    ).withColumnRenamed("row_count", "train_rows")


def approx_clustering_score(
    spark: SparkSession, data_dir: str, fraction: float = DEFAULT_FRACTION
) -> DataFrame:
    """Estimate each saved model's clustering score and its standard error from a sample of the training data."""
    inputs = Inputs(spark, data_dir)
    return estimate_scores(inputs.train, inputs.models(), fraction, key="conn_id")


def traffic_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete training connection onto the first two principal components, with its cluster, if any."""
    inputs = Inputs(spark, data_dir)
    with cached_blocks(inputs.train, CONNECTION_FEATURES) as blocks:
        components = dict(zip("xy", compute_principal_components(blocks, 2)))
    complete_df = inputs.train.filter(is_complete(CONNECTION_FEATURES))
    return assign_as_columns(complete_df, deployed=inputs.deployed_model()).select(
        "conn_id",
        *(component.position().alias(name) for name, component in components.items()),
        *(
            F.lit(component.share).cast("double").alias(f"{name}_share")
            for name, component in components.items()
        ),
        "deployed.prediction",
    )
