"""Streaming aggregates: hourly traffic counts, and thresholds updated from incoming training traffic.

Neither sets a watermark, because late rows must not be dropped, and neither has state that grows with traffic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from outskirts.model import ClusterModel, Detector
from outskirts.operators.scoring import assign, flag_anomalies_by_model
from outskirts.session import create_small_dataframe
from outskirts.sources.upserts import DailyUpsertTable, UpsertTable
from outskirts.streaming.base import SeenConnections, upsert_sink


@dataclass(frozen=True)
class HourlyCounts:
    """Aggregates connection count, anomaly count and maximum distance by protocol and connection start hour."""

    spark: SparkSession
    path: str

    def job(self, connections: DataFrame, detector: Detector) -> DataStreamWriter:
        """Build a writer that upserts only the hours affected by each batch, so a late row updates its own hour."""
        scored = flag_anomalies_by_model(
            connections.filter("started_at IS NOT NULL"), [detector]
        )
        projected = scored.select(
            "conn_id", "started_at", "protocol_type", "dist", "anomaly"
        )
        return upsert_sink(
            projected, self._table(), f"{self.path}/progress", "append", self._changes
        )

    def read(self) -> DataFrame:
        return self._table().read().drop("day")

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        new_rows, days = SeenConnections(self.spark, f"{self.path}/seen").admit(
            batch, batch_id
        )
        hour_start = F.expr(
            "timestampadd(HOUR, hour(started_at), cast(day AS timestamp_ntz))"
        )
        increments = new_rows.select(
            hour_start, "protocol_type", F.lit(1), "anomaly", "dist", "day", F.lit(True)
        )
        return (
            self._table()
            .read(days)
            .withColumn("is_new", F.lit(False))
            .union(increments)
            .groupBy("day", "hour_start", "protocol_type")
            .agg(
                F.sum("connections").alias("connections"),
                F.sum("anomalies").alias("anomalies"),
                F.max("max_dist").alias("max_dist"),
                F.bool_or("is_new").alias("changed"),
            )
            .filter("changed")
        )

    def _table(self) -> DailyUpsertTable:
        schema = "hour_start timestamp_ntz, protocol_type string, connections long, anomalies long, max_dist double"
        return DailyUpsertTable(
            self.spark,
            f"{self.path}/table",
            schema,
            key=["hour_start", "protocol_type"],
        )


@dataclass(frozen=True)
class RunningThresholds:
    """Publishes each cluster's row count, threshold and mean distance, plus the model score, after every batch."""

    spark: SparkSession
    path: str
    model: ClusterModel

    _MEASURES = "prediction int, train_rows long, threshold double, mean_dist double"

    def job(self, connections: DataFrame) -> DataStreamWriter:
        metrics = (
            assign(connections, self.model)
            .groupBy("prediction")
            .agg(F.count("*"), F.max("dist"), F.avg("dist"))
        )
        checkpoint_dir = f"{self.path}/progress"
        return upsert_sink(
            metrics,
            self._table(),
            checkpoint_dir,
            "complete",
            lambda df, _: self._for_all_clusters(df),
        )

    def read(self) -> DataFrame:
        table = self._table()
        if table.last_version() < 0:
            return self._for_all_clusters(
                create_small_dataframe(self.spark, [], self._MEASURES)
            )
        return table.read()

    def _for_all_clusters(self, cluster_metrics: DataFrame) -> DataFrame:
        metrics_by_cluster = {row.prediction: row for row in cluster_metrics.collect()}
        rows = [
            metrics_by_cluster.get(cluster, (cluster, 0, 0.0, 0.0))
            for cluster in range(self.model.k)
        ]
        all_metrics = create_small_dataframe(self.spark, rows, self._MEASURES).coalesce(
            1
        )
        return all_metrics.withColumn(
            "score", F.avg("mean_dist").over(Window.partitionBy())
        )

    def _table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.path}/table",
            f"{self._MEASURES}, score double",
            key=["prediction"],
        )
