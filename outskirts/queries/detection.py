"""Queries that find anomalies with the saved models and prepare them for analysts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.functions.columns import received_date
from outskirts.functions.validity import unknown_category_count
from outskirts.model import Detector
from outskirts.operators import triage
from outskirts.operators.preparation import (
    get_index_columns,
    with_features,
    with_indexes,
)
from outskirts.operators.scoring import (
    anomalies,
    aggregate_cluster_distances,
    fit_detector,
    flag_anomalies,
)
from outskirts.plans.daily_export import DailyExport
from outskirts.plans.detection import detect, detect_files, load_or_fit_detector
from outskirts.queries import sql
from outskirts.queries.inputs import (
    DEPLOYED_MODEL,
    PREVIOUS_MODEL,
    SWEEP_MODELS,
    Inputs,
)
from outskirts.schema import CONNECTION_SCHEMA, RECORD_SCHEMA
from outskirts.session import work_folder
from outskirts.sources.folders import load_recent, list_recent_days, save_by_day
from outskirts.sources.models import save_model


def detect_anomalies_from_csv(
    spark: SparkSession, data_dir: str, checkpoint: bool = False
) -> DataFrame:
    """Load a saved model, compute thresholds from the training data, and return the anomalies in the raw test files."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_folder(spark, "detection")
    save_model(spark, inputs.deployed_model(), f"{work_dir}/model")
    test_files = inputs.raw_folders("test_lines")
    result = detect_files(
        spark,
        inputs.train,
        f"{work_dir}/model",
        test_files,
        f"{work_dir}/output",
        checkpoint=checkpoint,
    )
    encoding = result.detector.model.encoding
    feature_columns = [
        name for name in RECORD_SCHEMA.names if name in encoding.spec.columns
    ]
    return with_features(result.anomalies, encoding).select(
        *feature_columns,
        *get_index_columns(encoding.spec),
        "features",
        "prediction",
        "dist",
        "anomaly",
    )


DETECT_ANOMALIES_FROM_CSV_SQL = f"""
    WITH {sql.build_detection_ctes(sql.records("test_lines"))}
    SELECT {sql.FEATURE_COLUMNS},
           {", ".join(f"(list_position({name}s, {name}) - 1)::INT AS {name}_index" for name in sql.CATEGORICAL_FEATURES)},
           features, prediction, dist, 1 AS anomaly
    FROM judged WHERE alarm
"""


def detect_from_spark_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deployed model as a Spark ML pipeline, reload it from its path, and detect anomalies with it."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_folder(spark, "spark-ml-detection")
    save_model(spark, inputs.deployed_model(), f"{work_dir}/model", "spark-ml")
    result = detect(
        inputs.test,
        load_or_fit_detector(spark, f"{work_dir}/model", inputs.train),
        f"{work_dir}/output",
    )
    encoding = result.detector.model.encoding
    return with_indexes(result.anomalies, encoding).select(
        "conn_id", *get_index_columns(encoding.spec), "prediction", "dist", "threshold"
    )


DETECT_FROM_SPARK_MODEL_SQL = f"""
    WITH {sql.build_detection_ctes()}
    SELECT conn_id,
           {", ".join(f"(list_position({name}s, {name}) - 1)::INT AS {name}_index" for name in sql.CATEGORICAL_FEATURES)},
           prediction, dist, threshold
    FROM judged WHERE alarm
"""


def detect_from_dated_parquet(
    spark: SparkSession,
    data_dir: str,
    train_window: tuple[date, int] = (date(2024, 2, 18), 60),
    test_window: tuple[date, int] = (date(2024, 3, 10), 21),
) -> DataFrame:
    """Archive all connections as date-partitioned Parquet and score the test window with training-window thresholds.

    Each window is a base date and a lookback in days. Returns one row per test day that has a partition.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = work_folder(spark, "dated-parquet")
    save_by_day(
        inputs.train.union(inputs.test).withColumn("folder_date", received_date()),
        base_dir,
    )
    train_df, test_df = (
        load_recent(spark, base_dir, *window, schema=CONNECTION_SCHEMA)
        for window in (train_window, test_window)
    )
    model = inputs.deployed_model()
    clusters = sorted(
        aggregate_cluster_distances(train_df, [model])
        .select("prediction", "row_count", "max_dist")
        .collect()
    )
    is_anomaly = F.col("anomaly") == 1
    return (
        flag_anomalies(
            test_df, Detector(model, tuple(cluster.max_dist for cluster in clusters))
        )
        .groupBy("folder_date")
        .agg(
            F.count("*").alias("records"),
            F.count("prediction").alias("scored_rows"),
            F.count_if(is_anomaly).alias("anomalies"),
            F.max(F.when(is_anomaly, F.col("dist"))).alias("max_dist"),
            F.lit(len(list_recent_days(spark, base_dir, *train_window))).alias(
                "train_folders"
            ),
            F.lit(sum(cluster.row_count for cluster in clusters))
            .cast("long")
            .alias("train_rows"),
        )
    )


_ARCHIVE_FILTER_SQL = "(FROM main.train_connections UNION ALL FROM main.test_connections) WHERE received_at::DATE"
DETECT_FROM_DATED_PARQUET_SQL = f"""
    WITH train_connections AS (FROM {_ARCHIVE_FILTER_SQL} BETWEEN DATE '2023-12-20' AND DATE '2024-02-17'),
    tested_days AS (SELECT *, received_at::DATE AS folder_date
                    FROM {_ARCHIVE_FILTER_SQL} BETWEEN DATE '2024-02-18' AND DATE '2024-03-09'),
    {sql.build_detection_ctes("tested_days")}
    SELECT folder_date, records, count(dist) AS scored_rows, count(*) FILTER (alarm) AS anomalies,
           max(dist) FILTER (alarm) AS max_dist,
           (SELECT count(DISTINCT received_at::DATE)::INT FROM train_connections) AS train_folders,
           (SELECT count(*) FROM trained) AS train_rows
    FROM (SELECT folder_date, count(*) AS records FROM tested_days GROUP BY ALL) LEFT JOIN judged USING (folder_date)
    GROUP BY folder_date, records
"""


def anomaly_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each anomaly's nearest benign connection and nearest known attack in the training data."""
    inputs = Inputs(spark, data_dir)
    return triage.find_anomaly_neighbors(
        inputs.train, inputs.test, inputs.deployed_detector()
    )


def flag_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test connection's anomaly flag, cluster, distance and threshold, or the reason it was not scored."""
    inputs = Inputs(spark, data_dir)
    scored_df = flag_anomalies(inputs.test, inputs.deployed_detector())
    return scored_df.select(
        "conn_id", "status", "prediction", "dist", "threshold", "anomaly"
    )


FLAG_CONNECTIONS_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)}
    SELECT conn_id,
           CASE WHEN NOT {sql.IS_COMPLETE} THEN 'incomplete' WHEN dist IS NULL THEN 'unlisted' ELSE 'scored' END AS status,
           prediction, dist, threshold, if(alarm, 1, 0) AS anomaly
    FROM test_connections LEFT JOIN (SELECT conn_id, prediction, dist, threshold, alarm FROM judged) USING (conn_id)
"""


def detect_keeping_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies with the ``keep`` policy, which also scores rows with null or unknown categories."""
    inputs = Inputs(spark, data_dir)
    model = inputs.deployed_model()
    anomalies_df = anomalies(
        inputs.test, fit_detector(inputs.train, model, policy="keep"), policy="keep"
    )
    unknown_fields = unknown_category_count(model.encoding).alias("unknown_fields")
    return anomalies_df.select(
        "conn_id", "prediction", "dist", "threshold", unknown_fields
    )


DETECT_KEEPING_UNSEEN_SQL = f"""
    WITH {sql.build_detection_ctes(keep_unknown=True)}
    SELECT conn_id, prediction, dist, threshold,
           {" + ".join(f"if(list_contains({name}s, {name}), 0, 1)" for name in sql.CATEGORICAL_FEATURES)} AS unknown_fields
    FROM judged WHERE alarm
"""


def daily_detection_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection on every test date partition, export each day's anomalies, and summarize the output."""
    inputs = Inputs(spark, data_dir)
    work_dir = work_folder(spark, "daily-export")
    export = DailyExport(
        spark,
        inputs.raw_folders("test_lines"),
        f"{work_dir}/anomalies",
        f"{work_dir}/quarantine",
    )
    export.run(inputs.deployed_detector())
    return export.summary()


DAILY_DETECTION_EXPORT_SQL = f"""
    WITH parsed AS {sql.records("test_lines")}, {sql.build_detection_ctes("parsed")}
    SELECT folder_date, records, count(dist) AS scored_rows, count(*) FILTER (alarm) AS anomalies,
           max(dist) FILTER (alarm) AS max_dist
    FROM (SELECT folder_date, count(*) FILTER (trim(line, ' ') <> '') AS records FROM test_lines GROUP BY ALL)
    LEFT JOIN judged USING (folder_date) GROUP BY ALL
"""


def top_anomalies(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top ``count`` anomalies per day, ranked by how far they exceed their cluster's threshold."""
    inputs = Inputs(spark, data_dir)
    return triage.get_top_anomalies_per_day(
        inputs.test, inputs.deployed_detector(), count
    )


TOP_ANOMALIES_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)}
    SELECT received_at::DATE AS received_date,
           row_number() OVER (PARTITION BY received_date ORDER BY dist - threshold DESC, conn_id)::INT AS place,
           conn_id, host_id, service, prediction, dist, dist - threshold AS excess
    FROM judged WHERE alarm QUALIFY place <= 20
"""


def explain_anomalies(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the ``count`` features that contribute most to each anomaly's distance."""
    inputs = Inputs(spark, data_dir)
    return triage.compute_feature_contributions(
        inputs.test, inputs.deployed_detector(), count
    )


EXPLAIN_ANOMALIES_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)}
    SELECT conn_id, row_number() OVER (PARTITION BY conn_id ORDER BY (entry - middle) ** 2 DESC, slot)::INT AS place,
           slot_name, observed, middle * std AS expected, (entry - middle) ** 2 / dist ** 2 AS dist_share
    FROM (SELECT conn_id, dist, unnest(range(len(stds))) AS slot, unnest({sql.SLOT_NAMES}) AS slot_name,
                 unnest(unscaled) AS observed, unnest(features) AS entry, unnest(center) AS middle, unnest(stds) AS std
          FROM judged JOIN clusters USING (prediction) WHERE alarm)
    QUALIFY place <= 3
"""


def alarm_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group anomalies by their top contributing feature, so that analysts can triage them in bulk."""
    inputs = Inputs(spark, data_dir)
    return triage.count_anomalies_by_cause(inputs.test, inputs.deployed_detector())


ALARM_CAUSES_SQL = f"""
    SELECT slot_name, if(observed > expected, 'above', 'below') AS direction, count(*) AS anomalies,
           avg(dist_share) AS mean_dist_share, min(observed) AS lowest_observed, max(observed) AS highest_observed,
           min(conn_id) AS first_conn_id
    FROM ({EXPLAIN_ANOMALIES_SQL}) WHERE place = 1 GROUP BY slot_name, direction
"""


def host_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize test traffic per host: anomaly rate, first and last anomaly time, and most flagged service."""
    inputs = Inputs(spark, data_dir)
    return triage.summarize_hosts(inputs.test, inputs.deployed_detector())


HOST_ANOMALY_SUMMARY_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)},
    services AS (
        SELECT host_id, first(service ORDER BY alarms DESC, service) AS top_service
        FROM (SELECT host_id, service, count(*) AS alarms FROM judged WHERE alarm GROUP BY ALL) GROUP BY ALL)
    SELECT host_id, count(*) AS connections, count(*) FILTER (alarm) AS anomalies,
           anomalies / connections AS anomaly_rate, min(received_at) FILTER (alarm) AS first_anomaly_at,
           max(received_at) FILTER (alarm) AS last_anomaly_at, top_service
    FROM judged LEFT JOIN services USING (host_id) WHERE host_id IS NOT NULL GROUP BY host_id, top_service
"""


def model_swap_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connections whose anomaly flag differs between the previous and the deployed model."""
    inputs = Inputs(spark, data_dir)
    return triage.diff_alarms(
        inputs.test, *inputs.detectors(PREVIOUS_MODEL, DEPLOYED_MODEL)
    )


MODEL_SWAP_DIFF_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS, models="model_name IN ('old_k40', 'k40')")}
    SELECT conn_id,
           coalesce(min(if(alarm, 'anomaly', 'normal')) FILTER (model_name = 'old_k40'), 'unscored') AS old_verdict,
           coalesce(min(if(alarm, 'anomaly', 'normal')) FILTER (model_name = 'k40'), 'unscored') AS new_verdict,
           min(dist) FILTER (model_name = 'old_k40') AS old_dist, min(dist) FILTER (model_name = 'k40') AS new_dist
    FROM judged GROUP BY conn_id HAVING count(*) FILTER (alarm) = 1
"""


def model_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sweep models that flag each connection, to find anomalies that are robust to the choice of k."""
    inputs = Inputs(spark, data_dir)
    detectors = inputs.detectors(*SWEEP_MODELS)
    cluster_counts = [detector.model.k for detector in detectors]
    return triage.votes(inputs.test, detectors, cluster_counts).withColumnRenamed(
        "marks", "flagged_ks"
    )


MODEL_VOTES_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS, models=sql.SWEEP_MODEL_FILTER)}
    SELECT conn_id, count(*)::INT AS votes, list(k ORDER BY k) AS flagged_ks, count(*) >= 5 AS majority
    FROM judged WHERE alarm GROUP BY conn_id
"""
