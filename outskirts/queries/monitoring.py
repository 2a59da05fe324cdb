"""Queries that monitor data drift and thresholds over time for a deployed model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outskirts.operators.drift import (
    cluster_transitions,
    numeric_drift,
    share_drift,
    find_unknown_categories,
)
from outskirts.operators.thresholds import (
    count_leave_one_day_out_alarms,
    count_quantile_alarms,
    detect_with_rolling_thresholds,
)
from outskirts.plans.threshold_table import ThresholdTable
from outskirts.queries import sql
from outskirts.queries.inputs import DEPLOYED_MODEL, PREVIOUS_MODEL, Inputs
from outskirts.schema import BENIGN_LABEL, CONNECTION_FEATURES
from outskirts.session import work_folder


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values in test traffic that are missing from the deployed model's encoding."""
    inputs = Inputs(spark, data_dir)
    return find_unknown_categories(
        inputs.train, inputs.test, inputs.deployed_model().encoding
    )


UNSEEN_CATEGORIES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, {name} AS category, count(DISTINCT conn_id) AS connections,
               count(DISTINCT host_id) AS hosts, min(received_at) AS first_received_at,
               max(received_at) AS last_received_at,
               {name} IN (SELECT {name} FROM train_connections WHERE {name} IS NOT NULL) AS in_training
        FROM test_connections JOIN saved_models ON {sql.DEPLOYED_MODEL_FILTER} AND NOT list_contains({name}s, {name})
        GROUP BY {name}"""
    for name in sql.CATEGORICAL_FEATURES
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean shift from training per test day, in training standard deviations."""
    inputs = Inputs(spark, data_dir)
    return numeric_drift(inputs.train, inputs.test, CONNECTION_FEATURES)


_UNPIVOT_NUMERIC_SQL = f"""
    received_at::DATE AS received_date, unnest({list(sql.NUMERIC_FEATURES)}) AS field, unnest({sql.NUMERIC_ARRAY}) AS entry
"""
FEATURE_DRIFT_SQL = f"""
    WITH baseline AS (
        SELECT field, avg(entry) AS train_mean, min(entry) AS lowest, max(entry) AS highest,
               if(lowest = highest, 0, stddev_samp(entry)) AS train_std
        FROM (SELECT {_UNPIVOT_NUMERIC_SQL} FROM train_connections WHERE {sql.IS_COMPLETE}) GROUP BY field)
    SELECT received_date, field, count(*) AS test_rows, avg(entry) AS test_mean, train_mean, train_std,
           (test_mean - train_mean) / nullif(train_std, 0) AS shift,
           count(*) FILTER (entry < lowest OR entry > highest) AS outside_rows
    FROM (SELECT {_UNPIVOT_NUMERIC_SQL} FROM test_connections WHERE {sql.IS_COMPLETE}) LEFT JOIN baseline USING (field)
    GROUP BY received_date, field, train_mean, train_std
"""


def cluster_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each test day's cluster distribution with training, and report mean distances and alarm counts."""
    inputs = Inputs(spark, data_dir)
    return share_drift(inputs.train, inputs.test, inputs.deployed_model())


CLUSTER_SHARE_DRIFT_SQL = f"""
    WITH {sql.build_detection_ctes()},
    days AS (SELECT received_at::DATE AS received_date, * FROM judged),
    grid AS (SELECT received_date, count(*) AS day_rows, unnest(range(k))::INT AS prediction FROM days GROUP BY 1, k)
    SELECT received_date, prediction, count(dist) AS test_rows, test_rows / day_rows AS test_share,
           train_rows / (SELECT count(*) FROM trained) AS train_share, avg(dist) AS mean_dist,
           count(*) FILTER (alarm) AS anomalies
    FROM grid JOIN clusters USING (prediction) LEFT JOIN days USING (received_date, prediction)
    GROUP BY received_date, prediction, day_rows, train_rows
"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows by cluster transition from the previous to the deployed model, so cluster names can be remapped."""
    inputs = Inputs(spark, data_dir)
    return cluster_transitions(
        inputs.test, *inputs.models(PREVIOUS_MODEL, DEPLOYED_MODEL)
    )


CLUSTER_MIGRATION_SQL = f"""
    WITH moves AS (
        SELECT former.prediction AS old_prediction, deployed.prediction AS new_prediction, count(*) AS row_count
        FROM test_connections
        LEFT JOIN {sql.build_assignment_subquery(sql.DISTINCT_TEST_ROWS, models="model_name = 'old_k40'")} AS former USING (conn_id)
        LEFT JOIN {sql.build_assignment_subquery(sql.DISTINCT_TEST_ROWS)} AS deployed USING (conn_id)
        GROUP BY ALL),
    successors AS (
        SELECT old_prediction, first(new_prediction ORDER BY row_count DESC, new_prediction) AS successor
        FROM moves WHERE new_prediction IS NOT NULL GROUP BY ALL)
    SELECT old_prediction, new_prediction, row_count,
           row_count / sum(row_count) OVER (PARTITION BY old_prediction) AS old_share,
           coalesce(new_prediction = successor, false) AS is_successor
    FROM moves LEFT JOIN successors USING (old_prediction)
"""


def upsert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a persisted threshold table from training data and merge in each test day's benign traffic."""
    inputs = Inputs(spark, data_dir)
    table = ThresholdTable(spark, work_folder(spark, "thresholds"))
    model = inputs.deployed_model()
    table.start(inputs.train, model)
    table.merge(inputs.test.filter(F.col("label") == BENIGN_LABEL), model)
    return table.read(model).select(
        "prediction", "row_count", "first_threshold", "threshold", "raised_on"
    )


UPSERT_THRESHOLDS_SQL = f"""
    WITH {sql.build_detection_ctes(sql.DISTINCT_TEST_ROWS)}
    SELECT prediction, train_rows + count(dist) AS row_count, clusters.threshold AS first_threshold,
           greatest(clusters.threshold, max(dist)) AS threshold,
           first(received_at::DATE ORDER BY dist DESC, received_at) FILTER (alarm) AS raised_on
    FROM clusters LEFT JOIN (FROM judged WHERE label = 'benign') USING (prediction)
    GROUP BY prediction, train_rows, clusters.threshold
"""


def rolling_threshold_detection(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Detect anomalies on each test day using thresholds from the preceding ``days`` calendar days."""
    inputs = Inputs(spark, data_dir)
    return detect_with_rolling_thresholds(
        inputs.train, inputs.test, inputs.deployed_model(), days
    )


ROLLING_THRESHOLD_DETECTION_SQL = f"""
    WITH {sql.build_detection_ctes()},
    tested AS (SELECT received_at::DATE AS received_date, prediction, dist FROM judged),
    history AS (
        SELECT received_date, prediction, count(*) AS earlier_rows, max(dist) AS earlier_max
        FROM (SELECT received_date + unnest(range(1, 8))::INT AS received_date, prediction, dist
              FROM (FROM tested UNION ALL SELECT received_at::DATE, prediction, dist FROM trained))
        GROUP BY ALL)
    SELECT received_date, prediction, coalesce(earlier_rows, 0) AS history_rows, coalesce(earlier_max, 0) AS threshold,
           count(*) AS test_rows, count(*) FILTER (dist > coalesce(earlier_max, 0)) AS anomalies
    FROM tested LEFT JOIN history USING (received_date, prediction) GROUP BY ALL
"""


def quantile_thresholds(
    spark: SparkSession,
    data_dir: str,
    permilles: tuple[int, ...] = (950, 990, 999, 1000),
) -> DataFrame:
    """Compare the maximum training distance with exact upper quantiles, which are robust to a single outlier."""
    inputs = Inputs(spark, data_dir)
    return count_quantile_alarms(
        inputs.train, inputs.test, inputs.deployed_model(), permilles
    )


QUANTILE_THRESHOLDS_SQL = f"""
    WITH {sql.build_detection_ctes()},
    cuts AS (
        SELECT prediction, permille, train_rows, coalesce(dists[(train_rows * permille + 999) // 1000], 0) AS cut
        FROM (SELECT prediction, train_rows, unnest([950, 990, 999, 1000]) AS permille FROM clusters)
        LEFT JOIN (SELECT prediction, list(dist ORDER BY dist) AS dists FROM trained GROUP BY ALL) USING (prediction))
    SELECT prediction, permille, train_rows, cut AS threshold, count(*) FILTER (dist > cut) AS anomalies,
           count(*) FILTER (dist > cut AND label = 'benign') AS false_alarms
    FROM cuts LEFT JOIN judged USING (prediction) GROUP BY prediction, permille, train_rows, cut
"""


def leave_one_day_out_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily alarm volume by scoring each training day against thresholds from all other days."""
    inputs = Inputs(spark, data_dir)
    return count_leave_one_day_out_alarms(inputs.train, inputs.deployed_model())


LEAVE_ONE_DAY_OUT_ALARMS_SQL = f"""
    WITH days AS (SELECT received_at::DATE AS received_date, prediction, dist FROM {sql.build_assignment_subquery("train_connections")}),
    others AS (
        SELECT received_date, prediction, max(max(dist)) OVER (
            PARTITION BY prediction ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS cut
        FROM days GROUP BY received_date, prediction)
    SELECT received_date, count(*) AS scored_rows, count(*) FILTER (dist > coalesce(cut, 0)) AS alarms,
           count(DISTINCT prediction) FILTER (dist > coalesce(cut, 0))::INT AS clusters_hit,
           alarms / scored_rows AS alarm_rate
    FROM days JOIN others USING (received_date, prediction) GROUP BY received_date
"""
