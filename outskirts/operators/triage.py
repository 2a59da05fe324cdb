"""Rank, explain and summarize anomalies for analyst triage.

Duplicate connections are counted once. Duplicates are identical in every column and score identically,
so deduplication runs after scoring, when rows are narrow and most have been filtered out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.columns import constant_array, quoted, received_date
from outskirts.model import Detector, Encoding
from outskirts.operators.precedents import find_nearest_neighbors
from outskirts.operators.preparation import with_features
from outskirts.operators.sampling import thin_out_copies
from outskirts.operators.scoring import (
    anomalies,
    assign_as_columns,
    flag_anomalies_by_model,
)
from outskirts.schema import BENIGN_LABEL
from outskirts.session import checkpointed


def get_top_anomalies_per_day(
    test_df: DataFrame, detector: Detector, count: int
) -> DataFrame:
    """Return each day's top ``count`` anomalies by ``excess`` over their threshold, breaking ties by ``conn_id``.

    Spark applies the rank limit within each task before the shuffle, so a busy day does not become a hot key.
    """
    rank_window = Window.partitionBy("received_date").orderBy(
        F.desc("excess"), "conn_id"
    )
    detail_cols = ["conn_id", "host_id", "service", "prediction", "dist", "excess"]
    return (
        anomalies(test_df, detector)
        .withColumn("excess", F.col("dist") - F.col("threshold"))
        .select(received_date(), *detail_cols)
        .transform(thin_out_copies)
        .select(
            "received_date",
            F.dense_rank().over(rank_window).alias("place"),
            *detail_cols,
        )
        .filter(F.col("place") <= count)
        .distinct()
    )


def compute_feature_contributions(
    test_df: DataFrame, detector: Detector, count: int
) -> DataFrame:
    """Return each anomaly's top ``count`` slots by distance contribution, with ``observed`` and ``expected`` values."""
    encoding = detector.model.encoding
    anomalies_df = anomalies(test_df, detector).select(
        "conn_id", *map(quoted, encoding.spec.columns), "prediction", "dist"
    )
    features_df = with_features(anomalies_df.distinct(), encoding, "scaled")
    features_df = with_features(
        features_df, Encoding.unscaled(encoding.spec, encoding.categories), "unscaled"
    )
    center = constant_array(detector.model.centers.tolist(), "array<double>")[
        F.col("prediction")
    ]
    squared_diffs = F.zip_with(
        "scaled",
        center,
        lambda value, expected: (value - expected) * (value - expected),
    )
    contributions = F.transform(
        squared_diffs, lambda x, i: F.struct((-x).alias("minus"), i.alias("slot"))
    )
    top_contributions = F.slice(F.sort_array(contributions), 1, count)
    slot = F.col("cause.slot")
    return features_df.select(
        "*", F.posexplode(top_contributions).alias("position", "cause")
    ).select(
        "conn_id",
        (F.col("position") + 1).alias("place"),
        constant_array(encoding.slot_names, "string")[slot].alias("slot_name"),
        F.col("unscaled")[slot].alias("observed"),
        (center[slot] * constant_array(encoding.stds, "double")[slot]).alias(
            "expected"
        ),
        F.try_divide(F.abs("cause.minus"), F.col("dist") * F.col("dist")).alias(
            "dist_share"
        ),
    )


def count_anomalies_by_cause(test_df: DataFrame, detector: Detector) -> DataFrame:
    """Count anomalies by their top contributing feature slot and the ``direction`` of its deviation."""
    direction = (
        F.when(F.col("observed") > F.col("expected"), "above")
        .otherwise("below")
        .alias("direction")
    )
    return (
        compute_feature_contributions(test_df, detector, count=1)
        .groupBy("slot_name", direction)
        .agg(
            F.count("*").alias("anomalies"),
            F.avg("dist_share").alias("mean_dist_share"),
            F.min("observed").alias("lowest_observed"),
            F.max("observed").alias("highest_observed"),
            F.min("conn_id").alias("first_conn_id"),
        )
    )


def find_anomaly_neighbors(
    train_df: DataFrame, test_df: DataFrame, detector: Detector
) -> DataFrame:
    """Find each anomaly's nearest benign and nearest attack training row, with nulls where there is none."""
    anomalies_df = anomalies(test_df, detector).select(
        "conn_id", "prediction", *map(quoted, detector.model.spec.columns)
    )
    anomalies_df = checkpointed(anomalies_df.distinct())
    kind = F.when(F.col("label") == BENIGN_LABEL, "benign").when(
        F.isnotnull("label"), "attack"
    )
    neighbors_df = find_nearest_neighbors(
        anomalies_df, train_df.withColumn("kind", kind), detector.model, "conn_id"
    )
    return (
        anomalies_df.join(neighbors_df, "conn_id", "left")
        .groupBy("conn_id", "prediction")
        .pivot("kind", ["benign", "attack"])
        .agg(
            F.min("precedent").alias("conn_id"),
            F.min("dist").alias("dist"),
            F.min("label").alias("label"),
        )
        .drop("benign_label")
    )


def summarize_hosts(test_df: DataFrame, detector: Detector) -> DataFrame:
    """Summarize each host's scored connections, anomalies, anomaly time range and service with the most anomalies."""
    is_anomaly = F.col("anomaly") == 1
    return (
        flag_anomalies_by_model(test_df.filter("host_id IS NOT NULL"), [detector])
        .select(
            "conn_id",
            "host_id",
            F.when(is_anomaly, F.col("service")).alias("service"),
            F.when(is_anomaly, F.col("received_at")).alias("alarm_at"),
        )
        .distinct()
        .groupBy("host_id", "service")
        .agg(
            F.count("*").alias("row_count"),
            F.count("alarm_at").alias("alarms"),
            F.min("alarm_at").alias("first_at"),
            F.max("alarm_at").alias("last_at"),
        )
        .groupBy("host_id")
        .agg(
            F.sum("row_count").alias("connections"),
            F.sum("alarms").alias("anomalies"),
            (F.sum("alarms") / F.sum("row_count")).alias("anomaly_rate"),
            F.min("first_at").alias("first_anomaly_at"),
            F.max("last_at").alias("last_anomaly_at"),
            F.min(F.struct(-F.col("alarms"), "service"))["service"].alias(
                "top_service"
            ),
        )
    )


def diff_alarms(
    test_df: DataFrame, old_detector: Detector, new_detector: Detector
) -> DataFrame:
    """Return connections flagged by exactly one of two detectors, with both verdicts. Uses one scan and no join."""
    return (
        assign_as_columns(test_df, old=old_detector.model, new=new_detector.model)
        .select(
            "conn_id",
            _classify_match(old_detector, F.col("old")).alias("old_verdict"),
            _classify_match(new_detector, F.col("new")).alias("new_verdict"),
            F.col("old.dist").alias("old_dist"),
            F.col("new.dist").alias("new_dist"),
        )
        .filter("(old_verdict = 'anomaly') != (new_verdict = 'anomaly')")
        .distinct()
    )


def _classify_match(detector: Detector, match: Column) -> Column:
    threshold = F.get(
        constant_array(detector.thresholds, "double"), match["prediction"]
    )
    return (
        F.when(F.isnull(match), "unscored")
        .when(match["dist"] > threshold, "anomaly")
        .otherwise("normal")
    )


def votes(
    test_df: DataFrame, detectors: Sequence[Detector], detector_ids: Sequence[int]
) -> DataFrame:
    """Count ensemble ``votes`` for each connection flagged by at least one detector.

    ``marks`` holds the sorted ids of the detectors that flagged it, and ``majority`` is true if more than half did.
    """
    id_by_model_name = F.map_from_arrays(
        F.lit([detector.model.name for detector in detectors]),
        F.lit(list(detector_ids)),
    )
    return (
        flag_anomalies_by_model(test_df, detectors)
        .filter("anomaly = 1")
        .groupBy("conn_id")
        .agg(F.collect_set("model_name").alias("voters"))
        .select(
            "conn_id",
            F.size("voters").alias("votes"),
            F.sort_array(
                F.transform("voters", lambda name: id_by_model_name[name])
            ).alias("marks"),
            (2 * F.size("voters") > len(detectors)).alias("majority"),
        )
    )
