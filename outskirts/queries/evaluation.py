"""Queries that evaluate clusters and alarms against the analysts' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outskirts.operators.evaluation import (
    alarm_quality,
    alarm_quality_by_factor,
    alarm_quality_by_window,
    alarms_by_novelty,
    detection_delays,
    label_confusion,
    label_entropy,
    recall_per_label,
    roc_areas,
)
from outskirts.queries import sql
from outskirts.queries.inputs import Inputs

THRESHOLD_FACTORS = (0.1, 0.25, 0.5, 0.75, 1.0, 1.5, 2.0)
TRAINING_WINDOWS = (1, 3, 7, 14, 30, 60)

_DETECTION_METRICS_SQL = """
    count(*) FILTER (alarm AND label <> 'benign') AS true_alarms,
    count(*) FILTER (alarm AND label = 'benign') AS false_alarms,
    count(*) FILTER (NOT alarm AND label <> 'benign') AS missed_attacks,
    count(*) FILTER (NOT alarm AND label = 'benign') AS quiet_benign,
    true_alarms / nullif(true_alarms + false_alarms, 0) AS alarm_precision,
    true_alarms / nullif(true_alarms + missed_attacks, 0) AS attack_recall,
    false_alarms / nullif(false_alarms + quiet_benign, 0) AS false_alarm_rate
"""


def cluster_label_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved model's cluster entropy and purity against the training labels."""
    inputs = Inputs(spark, data_dir)
    return label_entropy(inputs.train, inputs.models())


CLUSTER_LABEL_ENTROPY_SQL = f"""
    WITH cells AS (
        SELECT model_name, count(*) AS n, n / sum(n) OVER (PARTITION BY model_name, prediction) AS share,
               row_number() OVER (PARTITION BY model_name, prediction ORDER BY n DESC) AS place
        FROM {sql.build_assignment_subquery("train_connections", models="true")}
        WHERE label IS NOT NULL GROUP BY model_name, prediction, label)
    SELECT model_name, coalesce(sum(n), 0)::BIGINT AS labelled_rows, -sum(n * ln(share)) / sum(n) AS entropy,
           sum(n) FILTER (place = 1) / sum(n) AS purity
    FROM saved_models LEFT JOIN cells USING (model_name) GROUP BY model_name
"""


def classify_by_cluster_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the test confusion matrix, using each cluster's most frequent training label as its prediction."""
    inputs = Inputs(spark, data_dir)
    return label_confusion(inputs.train, inputs.test, inputs.deployed_model())


CLASSIFY_BY_CLUSTER_LABEL_SQL = f"""
    WITH {sql.build_detection_ctes()},
    named AS (
        SELECT prediction, first(label ORDER BY n DESC, label) AS name
        FROM (SELECT prediction, label, count(*) AS n FROM trained WHERE label IS NOT NULL GROUP BY ALL) GROUP BY ALL)
    SELECT label, coalesce(name, 'unknown') AS predicted_label, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
    FROM judged LEFT JOIN named USING (prediction) WHERE label IS NOT NULL GROUP BY label, predicted_label
"""


def detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision and recall for each saved model against the test labels."""
    inputs = Inputs(spark, data_dir)
    return alarm_quality(inputs.test, inputs.detectors())


DETECTION_QUALITY_SQL = f"""
    WITH {sql.build_detection_ctes(models="true")}
    SELECT model_name, {_DETECTION_METRICS_SQL} FROM saved_models LEFT JOIN judged USING (model_name) GROUP BY model_name
"""


def threshold_factor_curve(
    spark: SparkSession, data_dir: str, factors: tuple[float, ...] = THRESHOLD_FACTORS
) -> DataFrame:
    """Compute detection metrics with all thresholds scaled by each of ``factors``."""
    inputs = Inputs(spark, data_dir)
    return alarm_quality_by_factor(inputs.test, inputs.deployed_detector(), factors)


THRESHOLD_FACTOR_CURVE_SQL = f"""
    WITH {sql.build_detection_ctes()},
    tried AS (SELECT label, unnest({list(THRESHOLD_FACTORS)}::DOUBLE[]) AS factor, dist, threshold FROM judged)
    SELECT factor, {_DETECTION_METRICS_SQL}
    FROM (SELECT unnest({list(THRESHOLD_FACTORS)}::DOUBLE[]) AS factor)
    LEFT JOIN (SELECT *, dist > threshold * factor AS alarm FROM tried) USING (factor) GROUP BY factor
"""


def training_window_curve(
    spark: SparkSession, data_dir: str, days: tuple[int, ...] = TRAINING_WINDOWS
) -> DataFrame:
    """Compute detection metrics with thresholds fitted on the last N training days, to choose a retention period."""
    inputs = Inputs(spark, data_dir)
    return alarm_quality_by_window(
        inputs.train, inputs.test, inputs.deployed_model(), days
    )


TRAINING_WINDOW_CURVE_SQL = f"""
    WITH {sql.build_detection_ctes()},
    cuts AS (
        SELECT training_days, prediction, max(dist) AS cut
        FROM (SELECT received_at, prediction, dist, unnest({list(TRAINING_WINDOWS)}) AS training_days FROM trained)
        WHERE received_at::DATE + training_days > (SELECT max(received_at)::DATE FROM train_connections) GROUP BY ALL),
    tried AS (SELECT label, prediction, dist, unnest({list(TRAINING_WINDOWS)}) AS training_days FROM judged)
    SELECT training_days, {_DETECTION_METRICS_SQL}
    FROM (SELECT *, dist > coalesce(cut, 0) AS alarm FROM tried LEFT JOIN cuts USING (training_days, prediction))
    RIGHT JOIN (SELECT unnest({list(TRAINING_WINDOWS)}) AS training_days) USING (training_days) GROUP BY training_days
"""


def novel_record_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and alarms for novel test records and for duplicates of training records, which are never flagged."""
    inputs = Inputs(spark, data_dir)
    return alarms_by_novelty(inputs.train, inputs.test, inputs.deployed_detector())


NOVEL_RECORD_ALARMS_SQL = f"""
    WITH {sql.build_detection_ctes()}
    SELECT if(label = 'benign', 'benign', 'attack') AS traffic, seen IS NOT NULL AS seen_in_training,
           count(DISTINCT ({sql.FEATURE_COLUMNS})) AS distinct_records, count(*) AS scored_rows,
           count(*) FILTER (alarm) AS anomalies, anomalies / scored_rows AS flagged_share
    FROM judged LEFT JOIN (SELECT DISTINCT {sql.FEATURE_COLUMNS}, true AS seen FROM train_connections) USING ({sql.FEATURE_COLUMNS})
    WHERE label IS NOT NULL GROUP BY traffic, seen_in_training
"""


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report detected episodes and detection delay per attack type, with episodes grouped by host and day."""
    inputs = Inputs(spark, data_dir)
    return detection_delays(inputs.test, inputs.deployed_detector())


ATTACK_DETECTION_DELAY_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)},
    episodes AS (
        SELECT label, (min(epoch_us(started_at)) FILTER (alarm) - min(epoch_us(started_at))) / 1e6 AS delay
        FROM test_connections LEFT JOIN (SELECT conn_id, alarm FROM judged) USING (conn_id)
        WHERE label <> 'benign' AND host_id IS NOT NULL AND started_at IS NOT NULL
        GROUP BY label, host_id, started_at::DATE)
    SELECT label, count(*) AS episodes, count(delay) AS detected_episodes, avg(delay) AS mean_delay_s,
           max(delay) AS max_delay_s
    FROM episodes GROUP BY label
"""


def recall_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall and scoring coverage for each test label, and whether the label appears in training."""
    inputs = Inputs(spark, data_dir)
    return recall_per_label(inputs.train, inputs.test, inputs.deployed_detector())


RECALL_BY_LABEL_SQL = f"""
    WITH {sql.build_detection_ctes()}
    SELECT label, test_rows, count(dist) AS scored_rows, count(*) FILTER (alarm) AS anomalies,
           anomalies / nullif(scored_rows, 0) AS flagged_share,
           label IN (SELECT label FROM train_connections WHERE label IS NOT NULL) AS in_training
    FROM (SELECT label, count(*) AS test_rows FROM test_connections WHERE label IS NOT NULL GROUP BY ALL)
    LEFT JOIN judged USING (label) GROUP BY label, test_rows
"""


def detection_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for two anomaly scores: raw distance and distance minus the cluster threshold."""
    inputs = Inputs(spark, data_dir)
    return roc_areas(inputs.test, inputs.deployed_detector())


DETECTION_ROC_AREA_SQL = f"""
    WITH {sql.build_detection_ctes()},
    ranked AS (
        SELECT ranked_by, attack,
               rank() OVER (PARTITION BY ranked_by ORDER BY level)
               + (count(*) OVER (PARTITION BY ranked_by, level) - 1) / 2 AS middle_rank
        FROM (SELECT label <> 'benign' AS attack, unnest(['dist', 'excess']) AS ranked_by,
                     unnest([dist, dist - threshold]) AS level
              FROM judged WHERE label IS NOT NULL))
    SELECT ranked_by, count(*) FILTER (attack) AS attack_rows, count(*) FILTER (NOT attack) AS benign_rows,
           (sum(middle_rank) FILTER (attack) - attack_rows * (attack_rows + 1) / 2)
           / nullif(attack_rows * benign_rows, 0) AS roc_area
    FROM (SELECT unnest(['dist', 'excess']) AS ranked_by) LEFT JOIN ranked USING (ranked_by) GROUP BY ranked_by
"""
