"""Evaluate clusters and alarms against the analyst-assigned ``label``. Labels are never used to fit a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.columns import constant_array, quoted, received_date
from outskirts.model import ClusterModel, Detector
from outskirts.operators.ranking import with_preceding_total
from outskirts.operators.scoring import (
    assign,
    aggregate_cluster_distances_by,
    flag_anomalies,
    flag_anomalies_by_model,
    with_anomaly_flag,
)
from outskirts.schema import BENIGN_LABEL
from outskirts.session import create_small_dataframe

UNNAMED_CLUSTER = "unknown"


def is_attack() -> Column:
    """Return a column that is true for any non-benign label and null for unlabelled rows."""
    return F.col("label") != BENIGN_LABEL


def label_entropy(df: DataFrame, models: Sequence[ClusterModel]) -> DataFrame:
    """Compute the size-weighted label ``entropy`` and ``purity`` of each model's clusters."""
    label_count = F.col("row_count")
    metrics_df = (
        aggregate_cluster_distances_by(_filter_labelled(df), models, "label")
        .groupBy("model_name", "prediction")
        .agg(
            F.sum(label_count).alias("size"),
            F.max(label_count).alias("commonest"),
            F.sum(label_count * F.log(label_count)).alias("weighted_logs"),
        )
        .groupBy("model_name")
        .agg(
            F.sum("size").alias("labelled_rows"),
            F.expr("sum(size * ln(size) - weighted_logs) / sum(size)").alias("entropy"),
            F.expr("sum(commonest) / sum(size)").alias("purity"),
        )
    )
    return _include_all_models(metrics_df, models).fillna(0, ["labelled_rows"])


def label_confusion(
    train_df: DataFrame, test_df: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compute the test confusion matrix, using each cluster's most frequent training label as ``predicted_label``."""
    cluster_labels_df = (
        aggregate_cluster_distances_by(_filter_labelled(train_df), [model], "label")
        .groupBy("prediction")
        .agg(
            F.min(F.struct(-F.col("row_count"), "label"))["label"].alias(
                "predicted_label"
            )
        )
    )
    return (
        aggregate_cluster_distances_by(_filter_labelled(test_df), [model], "label")
        .join(F.broadcast(cluster_labels_df), "prediction", "left")
        .fillna(UNNAMED_CLUSTER, ["predicted_label"])
        .groupBy("label", "predicted_label")
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn(
            "label_share",
            F.col("row_count") / F.sum("row_count").over(Window.partitionBy("label")),
        )
    )


def alarm_quality(test_df: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Compute each model's confusion matrix counts, precision, recall and false alarm rate over labelled rows."""
    outcomes_df = (
        flag_anomalies_by_model(_filter_labelled(test_df), detectors)
        .groupBy("model_name")
        .agg(*_outcome_counts())
    )
    return _with_rates(
        _include_all_models(outcomes_df, [detector.model for detector in detectors])
    )


def alarm_quality_by_factor(
    test_df: DataFrame, detector: Detector, factors: Sequence[float]
) -> DataFrame:
    """Compute the ``alarm_quality`` metrics for one detector with its thresholds scaled by each ``factor``."""
    candidates = {
        factor: [threshold * factor for threshold in detector.thresholds]
        for factor in factors
    }
    return _evaluate_thresholds(test_df, detector.model, candidates, "factor double")


def alarm_quality_by_window(
    train_df: DataFrame,
    test_df: DataFrame,
    model: ClusterModel,
    lookback_days: Sequence[int],
) -> DataFrame:
    """Compute the ``alarm_quality`` metrics using thresholds from the last ``training_days`` calendar days of training."""
    (max_date,) = train_df.agg(F.max(received_date())).first()
    with_age_df = train_df.withColumn(
        "age", F.date_diff(F.lit(max_date), received_date())
    )
    thresholds_df = (
        aggregate_cluster_distances_by(with_age_df, [model], "age")
        .withColumn("training_days", F.explode(constant_array(lookback_days, "int")))
        .filter("age < training_days")
        .groupBy("training_days", "prediction")
        .max("max_dist")
    )
    candidates = {window: [0.0] * model.k for window in lookback_days}
    for window, cluster_id, threshold in thresholds_df.collect():
        candidates[window][cluster_id] = threshold
    return _evaluate_thresholds(test_df, model, candidates, "training_days int")


def alarms_by_novelty(
    train_df: DataFrame, test_df: DataFrame, detector: Detector
) -> DataFrame:
    """Count scorable attack and benign rows and their alarms, split by whether identical features occur in training.

    A union and a single aggregation replace a join, so heavily duplicated records are combined map-side
    and each distinct record is scored once.
    """
    feature_cols = [quoted(name) for name in detector.model.spec.columns]
    train_features_df = train_df.select(
        *feature_cols, F.lit(None).cast("boolean").alias("attack")
    )
    distinct_records_df = (
        train_features_df.union(
            _filter_labelled(test_df).select(*feature_cols, is_attack())
        )
        .groupBy(feature_cols)
        .agg(
            F.bool_or(F.isnull("attack")).alias("seen_in_training"),
            F.count_if("attack").alias("attack"),
            F.count_if(~F.col("attack")).alias("benign"),
        )
        .filter("attack + benign > 0")
    )
    return (
        flag_anomalies_by_model(distinct_records_df, [detector])
        .unpivot(
            ["seen_in_training", "anomaly"], ["attack", "benign"], "traffic", "copies"
        )
        .filter("copies > 0")
        .groupBy("traffic", "seen_in_training")
        .agg(
            F.count("*").alias("distinct_records"),
            F.sum("copies").alias("scored_rows"),
            F.sum(F.col("copies") * F.col("anomaly")).alias("anomalies"),
        )
        .withColumn("flagged_share", F.col("anomalies") / F.col("scored_rows"))
    )


def detection_delays(test_df: DataFrame, detector: Detector) -> DataFrame:
    """Compute total episodes, detected episodes and time to first alarm for each attack label.

    An episode is the set of connections with the same label, host and start date. Unscorable connections
    can start an episode but never trigger its alarm.
    """
    attacks_df = test_df.filter(is_attack()).filter(
        "host_id IS NOT NULL AND started_at IS NOT NULL"
    )
    first_alarm_at = F.min(F.when(F.col("anomaly") == 1, F.col("started_at")))
    delay_seconds = (
        (first_alarm_at - F.min("started_at")).cast("decimal(18, 6)").cast("double")
    )
    return (
        flag_anomalies(attacks_df, detector)
        .groupBy("label", "host_id", F.col("started_at").cast("date"))
        .agg(delay_seconds.alias("delay_s"))
        .groupBy("label")
        .agg(
            F.count("*").alias("episodes"),
            F.count("delay_s").alias("detected_episodes"),
            F.avg("delay_s").alias("mean_delay_s"),
            F.max("delay_s").alias("max_delay_s"),
        )
    )


def recall_per_label(
    train_df: DataFrame, test_df: DataFrame, detector: Detector
) -> DataFrame:
    """Count total, scored and flagged rows per test label, and mark the labels that also occur in training."""
    train_labels_df = (
        _filter_labelled(train_df)
        .select("label")
        .distinct()
        .withColumn("in_training", F.lit(True))
    )
    return (
        flag_anomalies(_filter_labelled(test_df), detector)
        .groupBy("label")
        .agg(
            F.count("*").alias("test_rows"),
            F.count("dist").alias("scored_rows"),
            F.sum("anomaly").alias("anomalies"),
        )
        .withColumn("flagged_share", F.try_divide("anomalies", "scored_rows"))
        .join(train_labels_df, "label", "left")
        .fillna(False, ["in_training"])
    )


def roc_areas(test_df: DataFrame, detector: Detector) -> DataFrame:
    """Compute the exact ROC AUC for two rankings: by ``dist`` and by its ``excess`` over the threshold.

    Rows are first grouped by value. The Mann-Whitney U statistic is then computed from a running total of
    lower-valued benign rows, with ties counting as half, which avoids a pairwise comparison.
    """
    rankings = {"dist": F.col("dist"), "excess": F.col("dist") - F.col("threshold")}
    value_counts_df = (
        flag_anomalies_by_model(_filter_labelled(test_df), [detector])
        .select(
            is_attack().alias("attack"),
            F.posexplode(F.array(*rankings.values())).alias("ranking", "value"),
        )
        .groupBy("ranking", "value")
        .agg(
            F.count_if("attack").alias("attacks"),
            F.count_if(~F.col("attack")).alias("benign"),
        )
    )
    ranking_stats_df = (
        with_preceding_total(
            value_counts_df,
            "ranking",
            [F.col("value")],
            F.col("benign"),
            "benign_below",
        )
        .groupBy("ranking")
        .agg(
            F.sum("attacks").alias("attack_rows"),
            F.sum("benign").alias("benign_rows"),
            F.sum(F.expr("attacks * (benign_below + benign / 2)")).alias("wins"),
        )
    )
    return (
        create_small_dataframe(
            test_df.sparkSession, enumerate(rankings), "ranking int, ranked_by string"
        )
        .join(F.broadcast(ranking_stats_df), "ranking", "left")
        .fillna(0)
        .withColumn(
            "roc_area", F.expr("try_divide(wins, double(attack_rows) * benign_rows)")
        )
        .drop("ranking", "wins")
    )


def _filter_labelled(df: DataFrame) -> DataFrame:
    return df.filter("label IS NOT NULL")


def _evaluate_thresholds(
    test_df: DataFrame,
    model: ClusterModel,
    candidates: Mapping[float, Sequence[float]],
    key_ddl: str,
) -> DataFrame:
    """Evaluate each candidate set of thresholds in a single scan. ``key_ddl`` is the key column's name and type."""
    thresholds_by_cluster = constant_array(
        list(zip(*candidates.values())), "array<double>"
    )
    exploded_thresholds = F.posexplode(
        F.get(thresholds_by_cluster, "prediction")
    ).alias("candidate", "threshold")
    scored_df = assign(_filter_labelled(test_df), model).select(
        "label", "dist", exploded_thresholds
    )
    outcomes_df = (
        with_anomaly_flag(scored_df, F.col("threshold"))
        .groupBy("candidate")
        .agg(*_outcome_counts())
    )
    keys_df = create_small_dataframe(
        test_df.sparkSession, enumerate(candidates), f"candidate int, {key_ddl}"
    )
    return _with_rates(
        keys_df.join(F.broadcast(outcomes_df), "candidate", "left").drop("candidate")
    )


def _outcome_counts() -> list[Column]:
    is_alarm = F.col("anomaly") == 1
    return [
        F.count_if(is_alarm & is_attack()).alias("true_alarms"),
        F.count_if(is_alarm & ~is_attack()).alias("false_alarms"),
        F.count_if(~is_alarm & is_attack()).alias("missed_attacks"),
        F.count_if(~is_alarm & ~is_attack()).alias("quiet_benign"),
    ]


def _with_rates(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.fillna(0).withColumns(
        {
            "alarm_precision": F.expr(
                "try_divide(true_alarms, true_alarms + false_alarms)"
            ),
            "attack_recall": F.expr(
                "try_divide(true_alarms, true_alarms + missed_attacks)"
            ),
            "false_alarm_rate": F.expr(
                "try_divide(false_alarms, false_alarms + quiet_benign)"
            ),
        }
    )


def _include_all_models(
    metrics_df: DataFrame, models: Sequence[ClusterModel]
) -> DataFrame:
    names_df = create_small_dataframe(
        metrics_df.sparkSession,
        [(model.name,) for model in models],
        "model_name string",
    )
    return names_df.join(F.broadcast(metrics_df), "model_name", "left")
