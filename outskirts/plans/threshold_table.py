"""A persisted threshold table, updated incrementally from daily cleared traffic without rereading older data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outskirts.errors import ConfigurationError
from outskirts.functions.columns import constant_array, received_date
from outskirts.model import ClusterModel
from outskirts.operators.scoring import assign, aggregate_cluster_distances
from outskirts.session import checkpointed
from outskirts.sources.upserts import UpsertTable

_SCHEMA = """
    model_name string, prediction int, row_count long, first_threshold double, threshold double,
    raised_on date, merged_days array<date>
"""


class ThresholdTable:
    """Thresholds keyed by model and cluster. Each row tracks its ``merged_days``, which makes merges idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(
            spark, path, _SCHEMA, key=["model_name", "prediction"]
        )

    def read(self, model: ClusterModel) -> DataFrame:
        return self._table.read().filter(F.col("model_name") == model.name)

    def start(self, train_df: DataFrame, model: ClusterModel) -> None:
        """Insert a model's clusters with their training thresholds, unless the model is already in the table."""
        if self.read(model).isEmpty():
            clusters_df = aggregate_cluster_distances(train_df, [model]).selectExpr(
                "model_name",
                "prediction",
                "row_count",
                "max_dist AS first_threshold",
                "max_dist AS threshold",
                "NULL AS raised_on",
                "array() AS merged_days",
            )
            self._table.upsert(clusters_df.coalesce(1), self._table.last_version() + 1)

    def merge(self, cleared_df: DataFrame, model: ClusterModel) -> list[date]:
        """Upsert full days of traffic in date order, updating only the clusters seen on each day.

        The traffic is scanned once and aggregated by day and cluster. Each day is then written as a new
        table version. Returns the newly merged days.
        """
        daily_stats_df = checkpointed(
            assign(cleared_df, model)
            .groupBy(received_date(), "prediction")
            .agg(
                F.countDistinct("conn_id").alias("day_rows"),
                F.max("dist").alias("day_max"),
            )
            .join(F.broadcast(self.read(model)), "prediction", "left")
            .filter("array_contains(merged_days, received_date) IS NOT TRUE")
        )
        pending_rows = (
            daily_stats_df.select("received_date", "model_name").distinct().collect()
        )
        if any(row.model_name is None for row in pending_rows):
            raise ConfigurationError(
                f"the threshold table has not been started for model {model.name}"
            )
        days = sorted(row.received_date for row in pending_rows)
        last_version = self._table.last_version()
        version = last_version + F.array_position(
            constant_array(map(str, days), "date"), F.col("received_date")
        )
        self._table.upsert_each(
            _accumulate_daily_updates(daily_stats_df),
            version,
            range(last_version + 1, last_version + 1 + len(days)),
        )
        return days


def _accumulate_daily_updates(daily_stats_df: DataFrame) -> DataFrame:
    """Compute each cluster's cumulative state per day from daily aggregates joined to its stored row."""
    running_window = Window.partitionBy("prediction").orderBy("received_date")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_threshold = F.col("day_max") > F.greatest(
        "threshold", F.max("day_max").over(preceding_window)
    )
    return daily_stats_df.withColumn(
        "raising_day", F.when(exceeds_threshold, F.col("received_date"))
    ).withColumns(
        {
            "row_count": F.col("row_count") + F.sum("day_rows").over(running_window),
            "threshold": F.greatest("threshold", F.max("day_max").over(running_window)),
            "raised_on": F.coalesce(
                F.max("raising_day").over(running_window), "raised_on"
            ),
            "merged_days": F.concat(
                "merged_days", F.collect_list("received_date").over(running_window)
            ),
        }
    )
