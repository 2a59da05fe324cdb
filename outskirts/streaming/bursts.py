"""Sessionize streaming anomalies into per-host incidents, so that one attack raises one alert."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from outskirts.model import Detector
from outskirts.operators.scoring import anomalies
from outskirts.session import checkpointed
from outskirts.sources.upserts import TOMBSTONE_COLUMN, DailyUpsertTable
from outskirts.streaming.base import SeenConnections, upsert_sink

_SCHEMA = "host_id long, burst_start timestamp_ntz, burst_end timestamp_ntz, anomalies long, max_dist double"


@dataclass(frozen=True)
class Bursts:
    """Groups each host's anomalies into bursts, split where start times are more than ``gap_minutes`` apart.

    Spark's session windows either drop late rows or rewrite all sessions in every batch. Instead, each batch is
    merged with the stored bursts for its hosts and days, and only the changes are written. A burst is stored in
    every day partition where an anomaly could still extend it, so a batch only has to read its own days.
    """

    spark: SparkSession
    path: str
    gap_minutes: int = 10

    def job(self, connections: DataFrame, detector: Detector) -> DataStreamWriter:
        flagged = anomalies(
            connections.filter("host_id IS NOT NULL AND started_at IS NOT NULL"),
            detector,
        )
        projected = flagged.select("conn_id", "host_id", "started_at", "dist")
        return upsert_sink(
            projected, self._table(), f"{self.path}/progress", "append", self._changes
        )

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .filter(F.col("day") == F.to_date("burst_start"))
            .drop("day")
        )

    def _changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return new and updated bursts, plus a tombstone for each stored burst merged into an earlier one.

        Anomalies in the same tumbling window of ``gap_minutes`` always share a burst, so they are pre-aggregated.
        This limits skew: a heavily attacked host contributes one row per tumbling window, not one per anomaly.
        """
        new_rows, days = SeenConnections(self.spark, f"{self.path}/seen").admit(
            batch, batch_id
        )
        gap = timedelta(minutes=self.gap_minutes)
        partial_bursts = checkpointed(
            new_rows.groupBy(
                "host_id", F.window("started_at", f"{self.gap_minutes} minutes")
            )
            .agg(
                F.min("started_at").alias("burst_start"),
                F.max("started_at").alias("burst_end"),
                F.count("*").alias("anomalies"),
                F.max("dist").alias("max_dist"),
            )
            .drop("window")
        )
        stored_bursts = (
            self._table()
            .read(days)
            .drop("day")
            .distinct()
            .join(partial_bursts, "host_id", "left_semi")
        )
        host_window = Window.partitionBy("host_id").orderBy("burst_start")
        max_previous_end = F.max("burst_end").over(
            host_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = F.col("burst_start") <= max_previous_end + gap
        partition_days = F.sequence(
            F.to_date(F.col("burst_start") - gap), F.to_date(F.col("burst_end") + gap)
        )
        return (
            partial_bursts.withColumn("is_new", F.lit(True))
            .unionByName(stored_bursts.withColumn("is_new", F.lit(False)))
            .withColumn(
                "opening", F.when(is_within_gap, None).otherwise(F.col("burst_start"))
            )
            .withColumn("merged_start", F.max("opening").over(host_window))
            .groupBy("host_id", "merged_start")
            .agg(
                F.max("burst_end").alias("burst_end"),
                F.sum("anomalies").alias("anomalies"),
                F.max("max_dist").alias("max_dist"),
                F.bool_or("is_new").alias("changed"),
                F.collect_list(F.when(~F.col("is_new"), F.col("burst_start"))).alias(
                    "stored_starts"
                ),
            )
            .filter("changed")
            .withColumn(
                "burst_start",
                F.explode(F.array_union("stored_starts", F.array("merged_start"))),
            )
            .withColumn(TOMBSTONE_COLUMN, F.col("burst_start") != F.col("merged_start"))
            .withColumn("day", F.explode(partition_days))
        )

    def _table(self) -> DailyUpsertTable:
        return DailyUpsertTable(
            self.spark, f"{self.path}/table", _SCHEMA, key=["host_id", "burst_start"]
        )
