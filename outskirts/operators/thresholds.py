"""Alternative thresholding strategies and the alarms each would raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import received_date
from outskirts.model import ClusterModel
from outskirts.operators.evaluation import is_attack
from outskirts.operators.ranking import compute_exact_quantiles
from outskirts.operators.scoring import (
    assign,
    assign_all,
    aggregate_cluster_distances_by,
    model_name,
    with_anomaly_flag,
)
from outskirts.session import checkpointed, persisted, create_small_dataframe

# Row limit for broadcasting the per-day, per-cluster thresholds: about 27 years for a model with 100 clusters.
MAX_BROADCAST_ROWS = 1_000_000
_SALT_BUCKETS = 64
# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5000


def count_quantile_alarms(
    train_df: DataFrame,
    test_df: DataFrame,
    model: ClusterModel,
    permilles: Sequence[int],
) -> DataFrame:
    """For each cluster and permille, compute the exact training distance quantile and count the test rows above it."""
    with persisted(
        assign(train_df, model).select("prediction", "dist")
    ) as distances_df:
        quantile_rows = compute_exact_quantiles(
            distances_df, F.col("prediction"), F.col("dist"), permilles
        )
    quantiles = {
        (row.group, row.permille): (row.group_rows, row.value) for row in quantile_rows
    }
    thresholds_df = create_small_dataframe(
        train_df.sparkSession,
        [
            (cluster, p, *quantiles.get((cluster, p), (0, 0.0)))
            for cluster in range(model.k)
            for p in permilles
        ],
        "prediction int, permille int, train_rows long, threshold double",
    )
    alarms_df = (
        with_anomaly_flag(
            assign(test_df, model).join(F.broadcast(thresholds_df), "prediction"),
            F.col("threshold"),
        )
        .filter("anomaly = 1")
        .groupBy("prediction", "permille")
        .agg(
            F.count("*").alias("anomalies"),
            F.count_if(~is_attack()).alias("false_alarms"),
        )
    )
    return thresholds_df.join(
        F.broadcast(alarms_df), ["prediction", "permille"], "left"
    ).fillna(0)


def estimate_distance_quantiles(
    df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    """Return approximate ``p50``, ``p90`` and ``p99`` distances and the maximum per model and non-empty cluster.

    The grouping key is packed into a single integer because tasks fall back to sort-based aggregation
    when they hold many sketches.
    """
    return (
        assign_all(df, models)
        .groupBy(
            (F.col("prediction") * len(models) + F.col("model_position")).alias("cell")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("dist", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "p"
            ),
            F.max("dist").alias("max_dist"),
        )
        .selectExpr(
            "*",
            f"cell % {len(models)} AS model_position",
            f"int(cell div {len(models)}) AS prediction",
        )
        .withColumn("model_name", model_name(models))
        .selectExpr(
            "model_name",
            "prediction",
            "row_count",
            "p[0] AS p50",
            "p[1] AS p90",
            "p[2] AS p99",
            "max_dist",
        )
    )


def detect_with_rolling_thresholds(
    history_df: DataFrame,
    test_df: DataFrame,
    model: ClusterModel,
    days: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count anomalies in ``test_df`` per day and cluster using rolling thresholds.

    Each threshold is the cluster's maximum distance across both inputs over the preceding ``days`` calendar days.
    The window runs over pre-aggregated rows, one per day and cluster, rather than individual connections.
    """
    if days < 1:
        raise ConfigurationError(f"the day count must be at least 1, not {days}")
    join_keys = ["received_date", "prediction"]
    scored_df = checkpointed(_compute_daily_distances(test_df, model))
    lookback_window = (
        Window.partitionBy("prediction")
        .orderBy(F.unix_date("received_date"))
        .rangeBetween(-days, -1)
    )
    thresholds_df = (
        aggregate_cluster_distances_by(
            history_df.withColumn("received_date", received_date()),
            [model],
            "received_date",
        )
        .select(*join_keys, "row_count", "max_dist")
        .union(scored_df.select(*join_keys, F.lit(1), "dist"))
        .groupBy(join_keys)
        .agg(F.sum("row_count").alias("row_count"), F.max("max_dist").alias("max_dist"))
        .select(
            *join_keys,
            F.sum("row_count").over(lookback_window).alias("history_rows"),
            F.max("max_dist").over(lookback_window).alias("threshold"),
        )
        .fillna(0)
    )
    return (
        with_anomaly_flag(
            _look_up(scored_df, thresholds_df, join_keys, max_broadcast_rows),
            F.col("threshold"),
        )
        .groupBy(*join_keys, "history_rows", "threshold")
        .agg(F.count("*").alias("test_rows"), F.sum("anomaly").alias("anomalies"))
    )


def count_leave_one_day_out_alarms(df: DataFrame, model: ClusterModel) -> DataFrame:
    """Count the alarms each day would raise against thresholds fitted on all other days.

    Only the day with a cluster's maximum distance can raise alarms, and only for rows above the
    second-highest daily maximum. A single threshold per cluster therefore works for every day.
    """
    distances_df = checkpointed(_compute_daily_distances(df, model))
    cluster_thresholds_df = (
        distances_df.groupBy("prediction", "received_date")
        .agg(F.max("dist").alias("runner_up"))
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("prediction").orderBy(F.desc("runner_up"))
            ),
        )
        .filter("place = 2")
        .select("prediction", "runner_up")
    )
    joined_df = distances_df.join(
        F.broadcast(cluster_thresholds_df), "prediction", "left"
    )
    return (
        with_anomaly_flag(joined_df, F.coalesce("runner_up", F.lit(0.0)))
        .groupBy("received_date", "prediction")
        .agg(F.count("*").alias("row_count"), F.sum("anomaly").alias("raised"))
        .groupBy("received_date")
        .agg(
            F.sum("row_count").alias("scored_rows"),
            F.sum("raised").alias("alarms"),
            F.count_if(F.col("raised") > 0).cast("int").alias("clusters_hit"),
        )
        .withColumn("alarm_rate", F.col("alarms") / F.col("scored_rows"))
    )


def _compute_daily_distances(df: DataFrame, model: ClusterModel) -> DataFrame:
    return assign(df, model).select(received_date(), "prediction", "dist")


def _look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], max_broadcast_rows: int
) -> DataFrame:
    """Join a lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise."""
    lookup_df = checkpointed(lookup_df)
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_keys)
    salted_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return (
        df.withColumn("salt", F.spark_partition_id() % _SALT_BUCKETS)
        .join(salted_df, [*join_keys, "salt"])
        .drop("salt")
    )
