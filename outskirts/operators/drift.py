"""Measure drift between new traffic and a model's training data."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outskirts.functions.columns import constant_array, quoted, received_date
from outskirts.functions.validity import is_known_category, unknown_category_count
from outskirts.model import ClusterModel, Detector, Encoding, FeatureSpec
from outskirts.operators.blocks import GroupedBatches, uncached_blocks
from outskirts.operators.scoring import (
    assign_as_columns,
    aggregate_cluster_distances,
    flag_anomalies_by_model,
)
from outskirts.operators.summaries import summarize_slots


def find_unknown_categories(
    train_df: DataFrame, test_df: DataFrame, encoding: Encoding
) -> DataFrame:
    """Summarize the test categories missing from the encoding, per field, and flag those present in ``train_df``.

    Connections that were sent more than once are deduplicated before counting.
    """
    train_categories_df = (
        _explode_unknown_categories(train_df, encoding)
        .distinct()
        .withColumn("in_training", F.lit(True))
    )
    return (
        _explode_unknown_categories(
            test_df, encoding, "conn_id", "host_id", "received_at"
        )
        .distinct()
        .groupBy("field", "category")
        .agg(
            F.count("*").alias("connections"),
            F.countDistinct("host_id").alias("hosts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .join(train_categories_df, ["field", "category"], "left")
        .fillna(False, ["in_training"])
    )


def numeric_drift(
    train_df: DataFrame, test_df: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute the shift in the mean and the row count outside the training range, per day and numeric feature.

    ``shift`` is measured in training standard deviations.
    """
    num_features = len(spec.numeric)
    baseline = sorted(
        summarize_slots(uncached_blocks(train_df, spec))
        .filter(F.col("position") < num_features)
        .collect()
    )
    train_min = [stats.lowest for stats in baseline] or -np.inf
    train_max = [stats.highest for stats in baseline] or np.inf

    def get_train_stat(stat_name: str) -> Column:
        return F.get(
            constant_array([stats[stat_name] for stats in baseline], "double"),
            "position",
        )

    def aggregate_batches(batches: GroupedBatches) -> Iterator[pa.RecordBatch]:
        for day, batch in batches:
            yield pa.RecordBatch.from_pydict(
                {
                    "day": [day] * num_features,
                    "position": np.arange(num_features, dtype=np.int32),
                    "row_count": [len(batch.numbers)] * num_features,
                    "total": batch.numbers.sum(axis=0),
                    "outside": (
                        (batch.numbers < train_min) | (batch.numbers > train_max)
                    ).sum(axis=0),
                }
            )

    return (
        uncached_blocks(test_df, spec, group=received_date())
        .map(
            aggregate_batches,
            "day string, position int, row_count long, total double, outside long",
        )
        .groupBy(F.col("day").cast("date").alias("received_date"), "position")
        .agg(
            F.sum("row_count").alias("test_rows"),
            (F.sum("total") / F.sum("row_count")).alias("test_mean"),
            F.sum("outside").alias("outside_rows"),
        )
        .select(
            "received_date",
            constant_array(spec.numeric, "string")[F.col("position")].alias("field"),
            "test_rows",
            "test_mean",
            get_train_stat("mean").alias("train_mean"),
            get_train_stat("std").alias("train_std"),
            F.try_divide(
                F.col("test_mean") - get_train_stat("mean"), get_train_stat("std")
            ).alias("shift"),
            "outside_rows",
        )
    )


def share_drift(
    train_df: DataFrame, test_df: DataFrame, model: ClusterModel
) -> DataFrame:
    """Compute the test and training traffic shares, mean distance and anomaly count per day and cluster."""
    train_stats = sorted(
        aggregate_cluster_distances(train_df, [model])
        .select("prediction", "row_count", "max_dist")
        .collect()
    )
    sizes = [cluster.row_count for cluster in train_stats]
    metrics = F.struct(
        F.count("*").alias("rows"),
        F.avg("dist").alias("dist"),
        F.sum("anomaly").alias("alarms"),
    )
    daily_df = (
        flag_anomalies_by_model(
            test_df,
            [Detector(model, tuple(cluster.max_dist for cluster in train_stats))],
        )
        .groupBy(received_date(), "prediction")
        .agg(metrics.alias("seen"))
        .groupBy("received_date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("prediction", "seen"))).alias(
                "by_cluster"
            )
        )
    )
    test_stats = F.col("by_cluster")[F.col("prediction")]
    test_rows = F.coalesce(test_stats["rows"], F.lit(0))
    return daily_df.select(
        "*",
        F.posexplode(constant_array(sizes, "long")).alias("prediction", "train_rows"),
    ).select(
        "received_date",
        "prediction",
        test_rows.alias("test_rows"),
        (test_rows / F.sum(test_rows).over(Window.partitionBy("received_date"))).alias(
            "test_share"
        ),
        F.try_divide("train_rows", F.lit(sum(sizes))).alias("train_share"),
        test_stats["dist"].alias("mean_dist"),
        F.coalesce(test_stats["alarms"], F.lit(0)).alias("anomalies"),
    )


def cluster_transitions(
    df: DataFrame, old_model: ClusterModel, new_model: ClusterModel
) -> DataFrame:
    """Count rows per pair of old and new cluster. Rows that a model cannot score have a null cluster ID.

    ``is_successor`` marks the new cluster that receives the most rows from an old one; ties go to the lowest ID.
    """
    old_cluster_window = Window.partitionBy("old_prediction")
    rank_window = old_cluster_window.orderBy(
        F.isnull("new_prediction"), F.desc("row_count"), "new_prediction"
    )
    scored_by_both = F.isnotnull("old_prediction") & F.isnotnull("new_prediction")
    return (
        assign_as_columns(df, old=old_model, new=new_model)
        .groupBy(
            F.col("old.prediction").alias("old_prediction"),
            F.col("new.prediction").alias("new_prediction"),
        )
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "old_share",
            F.col("row_count") / F.sum("row_count").over(old_cluster_window),
        )
        .withColumn(
            "is_successor", scored_by_both & (F.row_number().over(rank_window) == 1)
        )
    )


def _explode_unknown_categories(
    df: DataFrame, encoding: Encoding, *passthrough_cols: str
) -> DataFrame:
    """Explode each row into one ``(field, category)`` row per non-null categorical value missing from the encoding."""

    def build_unknown_category_struct(name: str) -> Column:
        unknown_value = F.when(
            ~is_known_category(encoding, name), F.col(quoted(name)).cast("string")
        )
        return F.struct(F.lit(name).alias("field"), unknown_value.alias("category"))

    category_structs = F.array(
        *map(build_unknown_category_struct, encoding.spec.categorical)
    )
    unknown_df = df.filter(unknown_category_count(encoding) > 0)
    return unknown_df.select(*passthrough_cols, F.inline(category_structs)).filter(
        "category IS NOT NULL"
    )
